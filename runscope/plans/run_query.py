"""A run query: filters, update-time bounds, sort keys and paging, as one request object.

``apply`` turns the request into a plan over current runs; paging is keyset-based, so a
page is a filtered top-k and never needs the whole sorted result. A continuation token
carries the sort keys it was made for and the last row's key values; using it with a
different sort order is an error.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions.rows import number_rows
from runscope.operators import runs as R


@dataclass(frozen=True)
class RunFilter:
    column: str
    operator: str  # Equals, NotEquals, In, NotIn
    values: tuple = ()


@dataclass(frozen=True)
class RunQuery:
    filters: tuple = ()
    after: object = None
    before: object = None
    order_by: tuple = ()  # ((column, "ASC"|"DESC"), ...)
    page_size: int | None = None
    continuation: str | None = None

    def filter_tuples(self):
        return [(f.column, f.operator, f.values) if isinstance(f, RunFilter) else tuple(f) for f in self.filters]


def _plain(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    return value


def make_token(order_by, last_row: dict) -> str:
    """A continuation token for the row after ``last_row`` in the order ``order_by``."""
    keys = [list(k) for k in order_by]
    cols = [c for c, _ in order_by] + ["run_id"]
    payload = {"order_by": keys, "point": {c: _plain(last_row.get(c)) for c in cols}}
    return base64.urlsafe_b64encode(json.dumps(payload, sort_keys=True).encode()).decode()


def read_token(token: str, order_by) -> dict:
    payload = json.loads(base64.urlsafe_b64decode(token.encode()).decode())
    if [list(k) for k in order_by] != payload["order_by"]:
        raise ValueError("continuation token belongs to a different sort order")
    return payload["point"]


def apply(pipeline_runs: DataFrame, query: RunQuery) -> DataFrame:
    """Matching current runs in query order with their positions (one page when a page size is set)."""
    current = R.runs_in_window(pipeline_runs, query.after, query.before)
    matching = R.filter_runs(current, query.filter_tuples())
    order = R.sort_columns(query.order_by)
    if query.page_size:
        point = read_token(query.continuation, query.order_by) if query.continuation else None
        return R.page_runs(matching, query.order_by, query.page_size, point)
    return number_rows(matching, order)


def next_token(page: DataFrame, query: RunQuery) -> str | None:
    """Token for the page after ``page`` (None when the page is not full)."""
    if query.page_size is None:
        return None
    columns = [*dict.fromkeys([*(c for c, _ in query.order_by), "run_id"])]
    # times leave Spark as microseconds, so the zone of this process plays no part
    times = {c for c, t in page.dtypes if t == "timestamp" and c in columns}
    last = F.struct(*[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in columns])
    row = page.agg(F.count(F.lit(1)).alias("rows"), F.max_by(last, "position").alias("last")).first()
    if row.rows < query.page_size:
        return None
    point = row.last.asDict()
    for c in times:
        if point[c] is not None:
            point[c] = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=point[c])
    return make_token(query.order_by, point)
