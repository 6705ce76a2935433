"""Every query that SQL can state returns the same rows as its SQL, on the sf0.01 sample."""

from __future__ import annotations

import pytest

from runscope import expected, jobs
from tests.conftest import norm_rows, spark_rows

SQL = expected.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(name, spark, duck, sample_dir):
    df = getattr(jobs, name)(spark, sample_dir)
    got = spark_rows(df)
    res = duck.execute(SQL[name])
    cols = [d[0] for d in res.description]
    want = norm_rows(res.fetchall())
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)} expected"
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, f"{name}: first differences {mismatched[:3]}"
