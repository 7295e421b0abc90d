import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.models.explain import explain_scores
from tripscope.models.forest import ForestModel
from tripscope.models.store import load_trip_model
from tripscope.operators.metrics import auc_of
from tripscope.plans import models
from tripscope.plans.validation import FEATURE_SETS, duration_bias, fold_models, score_folds, tune_forest
from tripscope.schema import TRIP18


@pytest.fixture(scope="module")
def table(spark):
    # Made-up trip features for the test: danger shows in the first one and in the trip's length; one never varies.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        values = dict(zip(TRIP18, map(float, rng.normal(size=18))))
        values |= {TRIP18[0]: values[TRIP18[0]] + i % 2, "second_max": float(rng.integers(1, 900) + 300 * (i % 2)), TRIP18[3]: 7.0}
        rows.append((i, *values.values(), i % 2, i // 2 % 3 + 1))
    odd = (600, *[None, float("inf"), float("nan")] * 6, 1, 1)
    return spark.createDataFrame([*rows, odd], ["bookingID", *TRIP18, "label", "fold"]).cache()


def test_contributions_add_up_to_the_score(table):
    model = ForestModel.fit(table, trees=20, min_leaf=10)
    score = {r.bookingID: r.prediction for r in model.score_features(table).collect()}
    rows = explain_scores(model, table.repartition(5)).collect()
    assert len(rows) == 18 * len(score) and {r.feature for r in rows} == set(TRIP18)
    total = dict.fromkeys(score, 0.0)
    for r in rows:
        total[r.bookingID] += r.contribution
        assert r.prediction == pytest.approx(score[r.bookingID]) and (r.feature != TRIP18[3] or r.contribution == 0)
    assert all(total[i] + rows[0].base == pytest.approx(score[i]) for i in score)
    assert {r.value for r in rows if r.bookingID == 600} == {0.0}
    danger = [r.contribution for r in rows if r.feature == TRIP18[0] and r.bookingID % 2]
    assert np.mean(danger) > 0.05
    assert explain_scores(model, table.where("false")).count() == 0


def test_trips_of_equal_length_are_compared(table):
    found = {r.features: r for r in duration_bias(table, 3).collect()}
    assert set(found) == set(FEATURE_SETS) and {r.trips for r in found.values()} == {601}
    for name, features in FEATURE_SETS.items():
        scored = score_folds(fold_models(table, 3, 0, features), table, ["label", "second_max"]).toPandas()
        length = np.ceil(scored.second_max.where(np.isfinite(scored.second_max)) / 120).to_numpy()
        bad, good = scored.label.to_numpy() == 1, scored.label.to_numpy() == 0
        p = scored.prediction.to_numpy()
        wins = (p[bad][:, None] > p[good]) + (p[bad][:, None] == p[good]) / 2
        same = length[bad][:, None] == length[good]
        assert found[name].auc == pytest.approx(wins.mean())
        assert (found[name].pairs, found[name].same_duration_auc) == (same.sum(), pytest.approx(wins[same].mean()))
    one = duration_bias(table.withColumn("label", F.lit(1)), 3).collect()
    assert [(r.auc, r.pairs, r.same_duration_auc) for r in one] == [(None, 0, None)] * 3


def test_best_settings_are_chosen_and_saved(spark, table, tmp_path):
    model, found = tune_forest(table, [(5, 10), (5, 290), (7, 290)], 3)
    rows = found.collect()
    assert rows[0].auc > 0.6 and rows[1].auc == rows[2].auc == 0.5  # leaves of over half the trips can't split
    assert [r.chosen for r in rows] == [True, False, False]
    assert [r.chosen for r in tune_forest(table, [(7, 280), (5, 280), (5, 290), (7, 290)], 3)[1].collect()] == [False, False, True, False]
    assert rows[0].auc == auc_of(score_folds(fold_models(table, 3, 0, trees=5, min_leaf=10), table, ["label"])).first()["auc"]
    model.save(str(tmp_path / "forest"))
    assert load_trip_model(spark, str(tmp_path / "forest")).forest.getNumTrees == 5
    with pytest.raises(ValueError):
        tune_forest(table.where("label = 1"), [(5, 10)], 3)


def test_every_trip_is_explained(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = models.explain_trip_scores(spark, folder)
    assert got.count() == 18 * spark.read.parquet(f"{folder}/readings.parquet", f"{folder}/late_readings.parquet").select("bookingID").distinct().count()
