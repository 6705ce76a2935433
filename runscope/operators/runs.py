"""Run history: the current record of each run and the lookups, filters, sorts and pages over it.

Exports overlap, so a run appears several times; ``current_runs`` keeps one record per run.
Operators that only need recently updated runs filter *before* the reduction: a run's
current record is its newest row, so "current record updated at or after t" equals "some
row updated at or after t", and the bound reaches the Parquet scan and its partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import time as TM
from runscope.functions.rows import distinct_rows, number_rows, number_small, sort_key

FINAL_STATUSES = ("Succeeded", "Failed", "Cancelled")
ACTIVE_STATUSES = ("InProgress", "Queued", "Cancelling")
ACTIVITY_STATUSES = ("InProgress", "Succeeded", "Failed", "Cancelled", "Skipped")
RUN_STATUSES = ("InProgress", "Succeeded", "Failed", "Cancelled", "Queued", "Cancelling")


# Columns the choice of a run's current record reads, with the cheap tie-breakers; the long
# text columns (message, parameters) only join the ordering when a caller keeps them.
CURRENT_KEYS = ["run_id", "last_updated", "status", "duration_ms", "run_end", "run_start", "run_group_id"]
TIE_BREAKERS = [("status", False), ("run_end", True), ("run_start", True), ("message", False),
                ("parameters", False), ("run_group_id", False), ("pipeline_name", False), ("is_latest", True),
                ("annotations", False)]


def current_order(columns=None) -> list[Column]:
    """Which export of a run is current: newest update, then a final status, then the longest duration.

    The remaining keys only make ties between different rows deterministic; only those
    present in ``columns`` are used, so a caller that projects first keeps long text
    columns out of the scan.
    """
    present = set(columns) if columns is not None else {c for c, _ in TIE_BREAKERS}
    order = [F.col("last_updated").desc_nulls_last(),
             F.col("status").isin(*FINAL_STATUSES).desc_nulls_last(),
             F.col("duration_ms").desc_nulls_last()]
    for col, desc in TIE_BREAKERS:
        if col in present:
            order.append(F.col(col).desc_nulls_last() if desc else F.col(col).asc_nulls_last())
    return order


def for_current(pipeline_runs: DataFrame, *columns: str) -> DataFrame:
    """Narrow exports to ``columns`` plus what choosing the current record needs."""
    if not columns:
        return pipeline_runs
    keep = list(dict.fromkeys([*CURRENT_KEYS, *columns]))
    return pipeline_runs.select(*keep)


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ``order``.

    Spark plans this as a partial per-key limit before the shuffle, so repeated rows of a
    key are cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


MARK_WORDS = 1 << 20  # of 64 bits each


def keep_first_of_long(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """``keep_first`` for rows with long texts: only rows whose key may repeat are sorted and shuffled.

    Keys are counted by their hashes, and each repeated one sets a bit in a map that goes to every task. The map
    has a fixed size: a key that shares its bit with a repeated one is merely sorted and shuffled as well.
    """
    word = F.pmod(F.shiftright("_hash", 6), F.lit(MARK_WORDS)).alias("_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_hash").bitwiseAND(63).cast("int"))
    repeated = df.select(F.xxhash64(key).alias("_hash")).groupBy("_hash").count().where("count > 1")
    marks = repeated.groupBy(word).agg(F.bit_or(bit).alias("_marks"))
    hashed = df.withColumn("_hash", F.xxhash64(key)).select("*", word).join(F.broadcast(marks), "_word", "left")
    may_repeat = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return hashed.where(~may_repeat).select(*df.columns).unionByName(
        keep_first(hashed.where(may_repeat).select(*df.columns), [key], order))


def current_runs(pipeline_runs: DataFrame) -> DataFrame:
    """One row per run_id: its current record (exact repeats do not matter)."""
    return keep_first(pipeline_runs, ["run_id"], current_order(pipeline_runs.columns))


def current_runs_since(pipeline_runs: DataFrame, since: Column) -> DataFrame:
    """Current records of the runs whose current record was updated at or after ``since``."""
    return current_runs(pipeline_runs.where(F.col("last_updated") >= since))


def is_active(status="status") -> Column:
    return F.coalesce(F.col(status).isin(*ACTIVE_STATUSES), F.lit(False))


# --- lookups and filters -------------------------------------------------------------

def get_runs(pipeline_runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Current record of each requested run id (column ``run_id``); unknown ids give no row.

    The request narrows the exports before the reduction, so only requested runs shuffle.
    """
    wanted = run_ids.select("run_id").where(F.col("run_id").isNotNull()).distinct()
    return current_runs(pipeline_runs.join(wanted, "run_id", "left_semi"))


FILTER_OPERATORS = ("Equals", "NotEquals", "In", "NotIn")


def filter_predicate(df: DataFrame, filters) -> Column:
    """All filters ANDed. Each filter is ``(column, operator, values)``.

    Comparison is exact on the text value. An empty In list matches nothing, an empty NotIn list
    everything; a NULL field matches no other filter.
    """
    pred = F.lit(True)
    for column, operator, values in filters:
        if column not in df.columns:
            raise ValueError(f"Unknown filter column: {column}")
        if operator not in FILTER_OPERATORS:
            raise ValueError(f"Unknown filter operator: {operator}")
        vals = [values] if isinstance(values, str) else list(values or [])
        field = F.col(column)
        text = field if dict(df.dtypes)[column] == "string" else field.cast("string")
        if operator in ("Equals", "NotEquals") and len(vals) != 1:
            raise ValueError(f"{operator} takes exactly one value")
        if operator == "Equals":
            cond = text == F.lit(vals[0])
        elif operator == "NotEquals":
            cond = text != F.lit(vals[0])
        elif operator == "In":
            cond = text.isin(*vals) if vals else F.lit(False)
        else:
            cond = ~text.isin(*vals) if vals else F.lit(True)
        pred = pred & F.coalesce(cond, F.lit(False))
    return pred


def filter_runs(current: DataFrame, filters) -> DataFrame:
    return current.where(filter_predicate(current, filters))


def window_predicate(after=None, before=None, column: str = "last_updated") -> Column:
    """Inclusive bounds on a timestamp column for ``where``; an omitted bound does not limit.

    A NULL timestamp makes a bound NULL, which ``where`` drops; plain comparisons keep the
    predicate pushable to the Parquet scan.
    """
    pred = None
    if after is not None:
        pred = F.col(column) >= TM.ts_literal(after)
    if before is not None:
        upper = F.col(column) <= TM.ts_literal(before)
        pred = upper if pred is None else pred & upper
    return F.lit(True) if pred is None else pred


def runs_in_window(pipeline_runs: DataFrame, after=None, before=None) -> DataFrame:
    """Current runs whose last update lies within the bounds."""
    base = pipeline_runs.where(F.col("last_updated") >= TM.ts_literal(after)) if after is not None \
        else pipeline_runs
    return current_runs(base).where(window_predicate(after, before))


def stored_runs_in_window(runs: DataFrame, after=None, before=None) -> DataFrame:
    """``runs_in_window`` over the ingested run table, which has one row per run and is partitioned by ``update_date``.

    Only the partitions of the days asked for are read.
    """
    for bound, limit in ((after, ">="), (before, "<=")):
        if bound is not None:
            day = TM.utc_day(TM.ts_literal(bound))
            runs = runs.where(F.col("update_date") >= day if limit == ">=" else F.col("update_date") <= day)
    return runs.where(window_predicate(after, before))


def active_runs(current: DataFrame) -> DataFrame:
    return current.where(F.col("status").isin(*ACTIVE_STATUSES))


def stuck_runs(current: DataFrame, as_of, hours: float = 6) -> DataFrame:
    """Active runs whose last update is older than ``hours`` at ``as_of`` (or unknown)."""
    cutoff = TM.hours_back(as_of, hours)
    return (current.where(F.col("status").isin(*ACTIVE_STATUSES)
                          & (F.col("last_updated").isNull() | (F.col("last_updated") < cutoff)))
            .withColumn("idle_hours", TM.hours_between(TM.ts_literal(as_of), "last_updated")))


# --- ordering and paging -------------------------------------------------------------

def sort_columns(keys) -> list[Column]:
    """Sort keys ``(column, 'ASC'|'DESC')`` with NULLs last, then run_id ascending."""
    cols = []
    for column, direction in keys or []:
        d = str(direction).upper()
        if d not in ("ASC", "DESC"):
            raise ValueError(f"Unknown sort direction: {direction}")
        cols.append(sort_key(column, d == "DESC"))
    if not any(c == "run_id" for c, _ in (keys or [])):
        cols.append(F.col("run_id").asc_nulls_last())
    return cols


def order_runs(current: DataFrame, keys) -> DataFrame:
    """Every current run with its 1-based position in the sort order."""
    for column, _ in keys or []:
        if column not in current.columns:
            raise ValueError(f"Unknown sort column: {column}")
    return number_rows(current, sort_columns(keys))


def after_point(keys, point: dict) -> Column:
    """Rows strictly after ``point`` in the order of ``keys`` (NULLs last, run_id tie-break).

    ``point`` maps each sort column and ``run_id`` to the last row's value.
    """
    spec = [(c, str(d).upper() == "DESC") for c, d in (keys or [])]
    if not any(c == "run_id" for c, _ in spec):
        spec.append(("run_id", False))
    result = F.lit(False)
    equal_so_far = F.lit(True)
    for column, desc in spec:
        value = point.get(column)
        col = F.col(column)
        if value is None:
            # the point sits among the NULLs, which come last: only later NULL-equal rows follow
            beyond = F.lit(False)
            same = col.isNull()
        else:
            lit = F.lit(value)
            if column in ("run_start", "run_end", "last_updated"):
                lit = TM.ts_literal(value)
            strictly = (col < lit) if desc else (col > lit)
            beyond = col.isNull() | strictly
            same = col.isNotNull() & (col == lit)
        result = result | (equal_so_far & beyond)
        equal_so_far = equal_so_far & same
    return F.coalesce(result, F.lit(False))


def page_runs(current: DataFrame, keys, page_size: int = 100, point: dict | None = None) -> DataFrame:
    """The next ``page_size`` runs after ``point`` in the sort order, numbered over the whole order.

    The page is a top-k (no global sort); its first position is one plus the number of
    runs at or before the point, which is a plain filtered count.
    """
    if page_size <= 0:
        raise ValueError("page size must be positive")
    order = sort_columns(keys)
    rest = current.where(after_point(keys, point)) if point else current
    page = rest.orderBy(*order).limit(page_size)
    if point:
        before = current.where(~after_point(keys, point)).agg(F.count(F.lit(1)))
        page = page.withColumn("_before", before.scalar())
    else:
        page = page.withColumn("_before", F.lit(0).cast("long"))
    return (number_small(page, order, "_pos")
            .withColumn("position", F.col("_before") + F.col("_pos"))
            .drop("_before", "_pos"))


# --- top-k -----------------------------------------------------------------------------

def latest_runs(current: DataFrame, pipeline_name: str, limit: int = 10) -> DataFrame:
    """The newest ``limit`` runs of one pipeline by run start (NULLs last, run_id ties)."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    order = [F.col("run_start").desc_nulls_last(), F.col("run_id").asc_nulls_last()]
    top = current.where(F.col("pipeline_name") == pipeline_name).orderBy(*order).limit(limit)
    return number_small(top, order)


def latest_runs_all(current: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` runs of every pipeline; the per-pipeline limit is applied map-side first."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    w = Window.partitionBy("pipeline_name").orderBy(F.col("run_start").desc_nulls_last(),
                                                    F.col("run_id").asc_nulls_last())
    return (current.withColumn("position", F.row_number().over(w).cast("long"))
            .where(F.col("position") <= limit))


def recent_failed_runs(pipeline_runs: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Runs that failed and were last updated within ``hours`` before ``as_of``, newest update first."""
    cutoff = TM.hours_back(as_of, hours)
    runs = for_current(pipeline_runs, "pipeline_name", "message")
    failed = current_runs_since(runs, cutoff).where(F.col("status") == "Failed")
    return number_rows(failed, [F.col("last_updated").desc_nulls_last(), F.col("run_id").asc_nulls_last()])


# --- activities and triggers -------------------------------------------------------------

def run_activities(activity_runs: DataFrame, run_ids: DataFrame, start, end, pipeline_name: str | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Distinct activity rows of the requested runs that started within ``[start, end]``.

    Only the columns to ``keep``, all by default, are shuffled, though repeats are judged by the whole row.

    ``pipeline_name`` is accepted for symmetry with the service call and filters nothing.
    """
    wanted = run_ids.select(F.col("run_id").alias("pipeline_run_id")).distinct()
    in_range = activity_runs.where(window_predicate(start, end, "activity_run_start"))
    return distinct_rows(in_range.join(wanted, "pipeline_run_id", "left_semi"), keep or in_range.columns)


def trigger_links(trigger_runs: DataFrame) -> DataFrame:
    """One row per pipeline a firing started (name, run id); one NULL row for firings that started none."""
    return (trigger_runs
            .select("*", F.explode_outer("triggered_pipelines").alias("pipeline_name", "run_id"))
            .drop("triggered_pipelines"))


def trigger_history(trigger_runs: DataFrame, current: DataFrame, names=None, statuses=None,
                    after=None, before=None) -> DataFrame:
    """Selected firings with the runs they started and each run's current status."""
    t = trigger_runs
    if names is not None:
        t = t.where(F.col("trigger_name").isin(*names))
    if statuses is not None:
        t = t.where(F.col("status").isin(*statuses))
    if after is not None or before is not None:
        t = t.where(window_predicate(after, before, "trigger_run_timestamp"))
    runs = current.select("run_id", F.col("status").alias("run_status"))
    return trigger_links(t).join(runs, "run_id", "left")
