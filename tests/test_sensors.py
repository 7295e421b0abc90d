import math

import pytest
from pyspark.sql import functions as F

from made_readings import readings_df
from tripscope.operators.sensors import calibrate_gyro, enrich
from tripscope.operators.sequences import top_scores, trip_sequences
from tripscope.operators.summary import trip_features
from tripscope.operators.profile import duration_bins

INF = float("inf")


def rows_by_trip(df, cols):
    out = {}
    for r in df.orderBy("bookingID", "sequence").collect():
        out.setdefault(r["bookingID"], []).append(tuple(r[c] for c in cols))
    return out


def close(a, b, tol=1e-5):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol


EXPECTED = {
    # trip: rows of (sequence, gyro_x_filtered, x gravity, x gravity diff, second_diff, Bearing_diff,
    #                Bearing_dps, Speed_dps, Accuracy_sum, theta, psi, phi)
    1: [
        (1, -2, 5, -5, 0, 0, 0, 0, 3, 53.130102, 0, 53.130102),
        (2, -1, 5, 0, 1, 150, 150, 4, 8, 53.130102, 0, 53.130102),
        (3, 0, 4, 6, 2, 10, 5, 3, 9, 43.602819, 0, 43.602819),
        (4, 1, 5, 0, 1, -160, -160, -8, 10, 53.130102, 0, 53.130102),
        (5, 2, 5, -5, 4, 180, 45, 0, 9, 53.130102, 0, 53.130102),
    ],
    2: [(1, 0, 0, 0, 0, 0, 0, 0, 8, None, None, None)],
    3: [
        (1, 0, 3, 0, 0, 0, 0, 0, 2, 73.739795, 106.260205, 180),
        (2, 0, 3, 0, 0, 0, 0, INF, 4, 73.739795, 106.260205, 180),
    ],
    4: [(1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 90, -90)],
}
COLS = ["sequence", "gyro_x_filtered", "acceleration_x_gravity", "acceleration_x_gravity_diff", "second_diff",
        "Bearing_diff", "Bearing_dps", "Speed_dps", "Accuracy_sum", "orientation_theta", "orientation_psi",
        "orientation_phi"]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_enrich_hand_worked_values(spark, edge, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = rows_by_trip(enrich(edge), COLS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for trip, rows in EXPECTED.items():
        assert len(got[trip]) == len(rows)
        for g, e in zip(got[trip], rows):
            assert all(close(a, b) for a, b in zip(g, e)), (trip, g, e)


def test_trip_features_hand_worked(spark, edge):
    t = {r["bookingID"]: r for r in trip_features(enrich(edge, spreads=False)).collect()}
    assert close(t[1]["gyro_filtered_magnitude_std"], 0.836660)
    assert close(t[1]["acceleration_gravity_diff_magnitude_std"], 2.949576)
    assert t[2]["gyro_filtered_magnitude_std"] is None and t[4]["acceleration_gravity_diff_magnitude_std"] is None
    assert t[3]["Speed_dps_max"] == INF
    assert [t[i]["second_sequence_ratio"] for i in (1, 2, 3, 4)] == [1.6, 7.0, 1.0, 0.0]
    assert [t[i]["sequence_max"] for i in (1, 2, 3, 4)] == [5, 1, 2, 1]
    assert close(t[1]["acceleration_magnitude_max"], 14.142136) and t[1]["Bearing_dps_max"] == 150


def test_supplied_gyro_bias_is_kept(spark, edge):
    trip1 = edge.where("bookingID = 1").withColumn("gyro_x_stable", F.lit(1.0))
    got = [r["gyro_x_filtered"] for r in enrich(trip1).orderBy("sequence").collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 4.0]


def test_rolling_mean_skips_nulls(spark):
    df = readings_df(spark, [(7, 1, 0, 3, 0, 0, 0, 0, 0, 1, 0), (7, 1, 0, None, 0, 0, 0, 0, 0, 2, 0),
                             (7, 1, 0, 9, 0, 0, 0, 0, 0, 3, 0)])
    got = [r["acceleration_x_gravity"] for r in enrich(df, smoothing=3).orderBy("sequence").collect()]
    assert got == [3.0, 6.0, 9.0]


def test_shortest_bearing_wrap(spark, edge):
    got = [r["Bearing_diff"] for r in enrich(edge.where("bookingID = 1"), wrap="shortest").orderBy("sequence").collect()]
    assert got == [0.0, -30.0, 10.0, 20.0, -180.0]


def test_null_second_sorts_last_without_sequence(spark):
    df = readings_df(spark, [(5, 1, 0, 0, 0, 0, 0, 0, 0, None, 0), (5, 1, 0, 0, 0, 0, 0, 0, 0, 4, 0),
                             (5, 1, 0, 0, 0, 0, 0, 0, 0, 2, 0)])
    got = sorted((r["second"] is None, r["sequence"]) for r in enrich(df).collect())
    assert got == [(False, 1), (False, 2), (True, None)]


def test_row_count_and_calibration_law(spark, sf001):
    from tripscope.sources.readers import load_readings

    r = load_readings(spark, sf001)
    g = calibrate_gyro(r)
    assert g.count() == r.count()
    means = g.groupBy("bookingID").agg(*[F.avg(f"gyro_{a}_filtered").alias(a) for a in "xyz"]).collect()
    assert all(abs(m[a]) < 1e-9 for m in means for a in "xyz" if m[a] is not None)


def test_top_scores_ties_and_padding(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.9), (1, 0.9), (2, None)], "bookingID long, score double")
    got = {r["bookingID"]: [r[f"val_{i}"] for i in range(1, 6)] for r in top_scores(df, "score").collect()}
    assert got == {1: [0.9, 0.9, 0.2, 0.0, 0.0], 2: [0.0] * 5}


def test_sequence_padding_and_truncation(spark, edge):
    seqs = {r["bookingID"]: r["values"] for r in trip_sequences(enrich(edge, spreads=False), maxlen=3).collect()}
    speed = 9  # channel index of Speed (divided by 35)
    assert [round(seqs[1][i * 16 + speed] * 35, 9) for i in range(3)] == [10, 2, 2]
    assert [round(seqs[3][i * 16 + speed] * 35, 9) for i in range(3)] == [0, 1, 3]
    assert all(len(v) == 48 for v in seqs.values())


def test_duration_bins_right_closed(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate([0.0, 120.0, 121.0, 2399.0, 2400.0])],
                               "bookingID long, second_max double")
    got = sorted((r["bookingID"], r["duration_bin"]) for r in duration_bins(df).collect())
    assert got == [(1, 0), (2, 2), (3, 38)]


def test_enrich_ignores_partitioning(spark, sf001):
    from tripscope.schema import ENRICHED_COLUMNS
    from tripscope.sources.readers import load_readings

    r = load_readings(spark, sf001)

    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            rows = enrich(r.repartition(parts)).select(*ENRICHED_COLUMNS).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        return sorted((tuple(row) for row in rows), key=lambda t: tuple((v is None, 0.0 if v is None else v) for v in t))

    one, many = run(1), run(64)
    assert len(one) == r.count()
    for a, b in zip(one, many):
        assert all(close(x, y, 1e-9) if isinstance(x, float) else x == y for x, y in zip(a, b)), (a, b)
