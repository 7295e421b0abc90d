import os

import duckdb
import numpy as np
import pytest

from made_readings import readings_df
from tripscope.models.features import enriched_for_models
from tripscope.operators.labels import join_one_to_one
from tripscope.operators.metrics import auc_of
from tripscope.operators.repair import repair
from tripscope.operators.sensors import enrich
from tripscope.operators.summary import trip_durations, trip_features
from tripscope.plans import deliveries, validation
from tripscope.schema import READING_COLUMNS
from tripscope.sources.readers import load_readings


def test_repair_counts_each_reading_once(spark):
    # bookingID, Accuracy, Bearing, acceleration x y z, gyro x y z, second, Speed: made up for this test
    rows = [
        (1, 3, 0, 0, 1, 0, 0, 0, 0, 1, -1), (1, 9, 90, 0, 1, 0, 0, 0, 0, 1, -1), (1, None, 90, 0, 1, 0, 0, 0, 0, 1, 4),
        (2, 3, 90, 0, 9, 0, 0, 0, 0, 1, 4), (2, 3, 90, 0, 9, 0, 0, 0, None, 1, 4), (3, 1, 1, None, 1, 1, 0, 0, 0, 1, 4),
    ]
    got = sorted(map(tuple, repair(readings_df(spark, rows)).collect()), key=str)
    g = 9.80665
    assert got == sorted([
        (1, 9.0, None, 0.0, g, 0.0, 0.0, 0.0, 0.0, 1.0, None, 2, True), (1, None, 90.0, 0.0, g, 0.0, 0.0, 0.0, 0.0, 1.0, 4.0, 1, True),
        (2, 3.0, 90.0, 0.0, 9.0, 0.0, 0.0, 0.0, 0.0, 1.0, 4.0, 1, False), (2, 3.0, 90.0, 0.0, 9.0, 0.0, 0.0, 0.0, None, 1.0, 4.0, 1, False),
        (3, 1.0, 1.0, None, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0, 4.0, 1, False),
    ], key=str)


def test_supplied_calibration_is_kept(spark, sf001):
    rows = deliveries.device_readings(spark, sf001)
    got = deliveries.enrich_device_readings(spark, sf001)
    path = os.path.join(sf001, "daily_readings.parquet")
    one = "sum(case when isnan(gyro_x_filtered) then null else gyro_x_filtered end)"
    total, n = duckdb.sql(f"select {one}, count(*) from '{path}'").fetchall()[0]
    have = got.selectExpr("sum(gyro_x_filtered)", "count(*)").first()
    assert have[1] == n == rows.count() and have[0] == pytest.approx(total)
    same = ["Speed_dps", "Accuracy_sum", "acceleration_std", "gyro_x_stable", "orientation_phi"]
    sums = [f"sum(case when abs({c}) < 1e9 then {c} end)" for c in same]
    plain = enrich(rows.select(READING_COLUMNS)).selectExpr(*sums).first()
    assert tuple(got.selectExpr(*sums).first()) == pytest.approx(tuple(plain), rel=1e-6)


def test_drift_of_a_date_equals_its_own_trip_features(spark, sf001):
    got = deliveries.trip_feature_drift(spark, sf001).collect()
    dates = {r.delivery_date for r in got}
    assert len(got) == 18 * len(dates) and len(dates) == 15
    day = min(dates)
    rows = deliveries.device_readings(spark, sf001).where(f"source_file like '%delivery_date={day}%'").select(READING_COLUMNS)
    trips = trip_features(enriched_for_models(rows)).toPandas()
    for r in got:
        if r.delivery_date == day:
            values = trips[r.feature].astype(float).to_numpy()
            values = values[np.isfinite(values)]
            assert (r.trips, r.usable_trips) == (len(trips), len(values)) and r.mean == pytest.approx(values.mean(), rel=1e-6, abs=1e-9)


def test_durations_equal_those_of_enriched_trips(spark, sf001):
    r = load_readings(spark, sf001)
    columns = ["bookingID", "second_max", "sequence_max", "second_sequence_ratio"]
    want = trip_features(enriched_for_models(r)).select(columns).collect()
    assert sorted(map(tuple, trip_durations(r).select(columns).collect())) == sorted(map(tuple, want))


def test_one_to_one_join_refuses_repeated_keys(spark):
    once, twice = spark.createDataFrame([(1, 2)], "bookingID long, a int"), spark.createDataFrame([(1, 2), (1, 3)], "bookingID long, b int")
    assert join_one_to_one(once, once.withColumnRenamed("a", "b")).count() == 1
    for pair in ((once, twice), (twice, once)):
        with pytest.raises(ValueError):
            join_one_to_one(*pair)


def test_out_of_fold_scores_and_early_warning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = validation.out_of_fold_scores(spark, folder, k=3).collect()
    sizes = np.bincount([r.fold for r in scores])[1:]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1 and all(0 <= r.prediction <= 1 for r in scores)
    rows = {r.minutes: r for r in validation.early_warning_auc(spark, folder, horizons=(1, 10), k=3).collect()}
    assert rows[1].trips <= rows[10].trips <= rows[None].trips == len(scores)
    pairs = spark.createDataFrame([(r.prediction, r.label) for r in scores], "prediction double, label int")
    assert rows[None].auc == pytest.approx(auc_of(pairs).first()["auc"])
