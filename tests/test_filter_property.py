"""Run filters agree with a direct statement of their rules for any combination of filters."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runscope.operators import runs as R

ROWS = [("r1", "p", "Succeeded"), ("r2", "p", "Failed"), ("r3", "P", "Failed"), ("r4", None, "Queued"),
        ("r5", "q", None), ("r6", "", "Cancelled")]
VALUES = ["p", "P", "q", "", "Failed", "Succeeded", "Queued", "x"]

filters = st.lists(st.tuples(st.sampled_from(["pipeline_name", "status"]),
                             st.sampled_from(["Equals", "NotEquals", "In", "NotIn"]),
                             st.lists(st.sampled_from(VALUES), max_size=3)), max_size=3)


def holds(value, operator, values):
    if value is None:
        return operator == "NotIn" and not values
    if operator == "Equals":
        return value == values[0]
    if operator == "NotEquals":
        return value != values[0]
    if operator == "In":
        return value in values
    return value not in values


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fs=filters)
def test_filters_match_rules(spark, fs):
    fs = [(c, o, v if o in ("In", "NotIn") else (v[:1] or ["x"])) for c, o, v in fs]
    df = spark.createDataFrame(ROWS, "run_id string, pipeline_name string, status string")
    got = sorted(r["run_id"] for r in R.filter_runs(df, fs).collect())
    cols = {"pipeline_name": 1, "status": 2}
    want = sorted(r[0] for r in ROWS if all(holds(r[cols[c]], o, v) for c, o, v in fs))
    assert got == want
