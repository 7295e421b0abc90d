import random

import numpy as np
import pytest

from tripscope.operators.metrics import EvaluationError, auc_of, roc_curve, trip_auc
from tripscope.operators.ranking import interpolated_quantiles, lowest_n, running_totals


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_hand_case(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "prediction double, label int")
    assert auc_of(df).collect()[0]["auc"] == 0.875


def test_auc_matches_brute_force_with_ties_and_signs(spark):
    rng = random.Random(3)
    pairs = [(rng.choice([-2.5, -1e-300, 0.0, 0.25, 0.25, 1.0, 3e5, float("inf")]) * rng.choice([1, 1, 2]),
              rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "prediction double, label int")
    assert abs(auc_of(df).collect()[0]["auc"] - brute_auc(pairs)) < 1e-12


def test_auc_fails_on_one_class_or_unlabelled(spark):
    with pytest.raises(EvaluationError):
        auc_of(spark.createDataFrame([(0.3, 1), (0.5, 1)], "prediction double, label int")).collect()
    scores = spark.createDataFrame([(1, 0.3), (2, 0.6)], "bookingID long, prediction double")
    labels = spark.createDataFrame([(1, 0)], "bookingID long, label int")
    with pytest.raises(EvaluationError):
        trip_auc(scores, labels)


def test_roc_area_equals_auc(spark):
    rng = random.Random(5)
    rows = [(i, round(rng.random(), 2), rng.randint(0, 1)) for i in range(300)]
    scores = spark.createDataFrame([(i, s) for i, s, _ in rows], "bookingID long, prediction double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "bookingID long, label int")
    pts = sorted((r["point"], r["fpr"], r["tpr"]) for r in roc_curve(scores, labels).collect())
    assert pts[0][1:] == (0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert abs(area - trip_auc(scores, labels).collect()[0]["auc"]) < 1e-12


def test_lowest_n_is_exact(spark):
    rng = random.Random(7)
    vals = [(i, rng.random()) for i in range(2000)]
    df = spark.createDataFrame(vals, "k long, h double")
    for n in (0, 1, 17, 1999, 2000, 5000):
        got = sorted(r["k"] for r in lowest_n(df, "h", n, "k").collect())
        assert got == sorted(k for k, _ in sorted(vals, key=lambda kv: (kv[1], kv[0]))[:n])


def test_running_totals(spark):
    df = spark.createDataFrame([(float(v), 1) for v in [-3, -0.5, 0, 0.1, 2, 1e9]], "x double, one long")
    got = sorted((r["x"], r["cum_one"]) for r in running_totals(df, "x", ["one"]).collect())
    assert [c for _, c in got] == [1, 2, 3, 4, 5, 6]
    got = sorted((r["x"], r["cum_one"]) for r in running_totals(df, "x", ["one"], descending=True).collect())
    assert [c for _, c in got] == [6, 5, 4, 3, 2, 1]


def test_interpolated_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=500), np.zeros(50), [1e6]])
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    got = interpolated_quantiles(df, "v", [0.25, 0.5, 0.75], len(x))
    assert np.allclose(got, np.quantile(x, [0.25, 0.5, 0.75]), rtol=0, atol=1e-12)


def test_histogram_counts_lie_between_the_reported_edges(spark, sf001):
    import os

    from tripscope.operators.profile import histogram
    from tripscope.schema import SENSOR_COLUMNS
    from tripscope.sources.readers import load_readings

    r = load_readings(spark, os.path.join(os.path.dirname(sf001), "sf0.1")).cache()
    for column in SENSOR_COLUMNS:
        values = np.array([x[0] for x in r.select(column).where(f"`{column}` is not null").collect()])
        bins = sorted(histogram(r, column).collect(), key=lambda b: b.bin)
        for b in bins:
            last = b is bins[-1]
            assert b["count"] == ((values >= b.lower) & ((values <= b.upper) if last else (values < b.upper))).sum(), (column, b)
    r.unpersist()
