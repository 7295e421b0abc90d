import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripscope.models.features import enriched_for_models
from tripscope.models.forest import ForestModel
from tripscope.models.store import ModelKindError, load_model, write_meta
from tripscope.schema import TRIP18


def _synthetic_sequences(spark, n=48, maxlen=30):
    # Made-up sequences for the test: label 1 trips get a raised speed channel.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(n):
        label = i % 2
        x = rng.normal(scale=0.1, size=(maxlen, 16))
        x[:, 9] += 0.8 * label
        rows.append((i, x.ravel().tolist(), label))
    return spark.createDataFrame(rows, "bookingID long, values array<double>, label int")


def test_a_repeated_trip_fails_every_fit(spark, sf001):
    from tripscope.plans.models import _fit
    from tripscope.sources.readers import load_readings

    readings = load_readings(spark, sf001)
    trips = readings.select("bookingID").distinct().orderBy("bookingID").limit(8)
    enriched = enriched_for_models(readings.join(trips, "bookingID", "left_semi")).cache()
    twice = trips.union(trips.limit(1)).withColumn("label", F.lit(1))
    for kind in ("rf", "cnn", "cnn-rf-stack"):
        with pytest.raises(ValueError, match="repeats keys"):
            _fit(kind, enriched, twice)


def test_forest_save_load_and_kind_checks(spark):
    rng = np.random.default_rng(4)
    # Made-up trip features for the test, shifted by the label.
    rows = [(i, *[float(v) for v in rng.normal(size=18) + (i % 2)], i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, ["bookingID", *TRIP18, "label"])
    model = ForestModel.fit(table, trees=10, min_leaf=5)
    root = tempfile.mkdtemp(prefix="rf-")
    path = os.path.join(root, "m")
    model.save(path)
    loaded = load_model(spark, path, expected="rf")
    a = {r[0]: r[1] for r in model.score_features(table).collect()}
    assert a == {r[0]: r[1] for r in loaded.score_features(table).collect()}
    assert all(0 <= v <= 1 for v in a.values())
    with pytest.raises(ModelKindError):
        load_model(spark, path, expected="cnn")
    with pytest.raises(ModelKindError):
        load_model(spark, os.path.join(root, "missing"))
    bad = os.path.join(root, "bad")
    write_meta(spark, bad, {"kind": "nonsense"})
    with pytest.raises(ModelKindError):
        load_model(spark, bad)


def test_train_and_validate_counts_and_holdout_auc(spark, sf001):
    from tripscope.plans.models import train_and_validate

    row = train_and_validate(spark, sf001, "rf", min_leaf=5).collect()[0]
    assert row["holdout_trips"] == round(0.3 * row["sampled_trips"])
    assert row["train_trips"] + row["holdout_trips"] == row["sampled_trips"]
    assert row["labelled_train_trips"] <= row["train_trips"]
    assert row["holdout_auc"] is not None and 0.0 <= row["holdout_auc"] <= 1.0
    few = train_and_validate(spark, sf001, "rf", sample_size=12, val_ratio=None, min_leaf=5).collect()[0]
    assert few["sampled_trips"] == 12 and few["holdout_trips"] == 0 and few["holdout_auc"] is None


def test_compare_models_uses_one_split(spark, sf001):
    from tripscope.plans.models import compare_models_holdout
    from tripscope.operators.labels import labelled
    from tripscope.sources.readers import load_labels, load_readings

    trips = labelled(load_labels(spark, sf001)).join(
        load_readings(spark, sf001, late=True).select("bookingID").distinct(), "bookingID", "left_semi").count()
    rows = {r["model"]: r for r in compare_models_holdout(spark, sf001, min_leaf=5).collect()}
    assert set(rows) == {"random_baseline", "forest", "top_k_stack", "cnn", "cnn_rf_stack"}
    assert all(r["train_trips"] == int(0.7 * trips) and r["holdout_trips"] == trips - int(0.7 * trips)
               for r in rows.values())
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in rows.values())
