"""Plan shape: per-reading windows never gather a whole trip, and nothing runs per-row Python."""

from tripscope.operators.sensors import enrich
from tripscope.operators.summary import trip_features
from tripscope.sources.readers import load_readings


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_windows_are_per_block_and_stay_in_the_jvm(spark, sf001):
    plan = plan_of(trip_features(enrich(load_readings(spark, sf001), spreads=True)))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, plan
    assert all("_part" in line for line in windows), windows
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "rangepartitioning" not in plan.lower()


def test_stored_ranking_is_range_partitioned(spark, sf001):
    from tripscope.operators.ordering import rank_rows

    plan = plan_of(rank_rows(load_readings(spark, sf001)))
    assert "rangepartitioning(bookingID" in plan
