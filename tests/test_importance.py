from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.models.forest import ForestModel
from tripscope.operators.metrics import auc_of, auc_per
from tripscope.plans.validation import feature_importance, fold_models, shuffled_partners
from tripscope.schema import TRIP18


@pytest.fixture(scope="module")
def table(spark):
    # Made-up trip features for the test: the first one follows the label, the second is the same on all trips.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(600):
        values = rng.normal(size=18)
        values[0] += 2 * (i % 2)
        values[1] = 7.0
        rows.append((i, *map(float, values), i % 2, i // 2 % 3 + 1))
    return spark.createDataFrame(rows, ["bookingID", *TRIP18, "label", "fold"]).cache()


def test_partners_are_permutations_inside_groups(table):
    rows = shuffled_partners(table, "fold", 3, 1).collect()
    fold = {r.bookingID: r.fold for r in table.collect()}
    for repeat in (1, 2, 3):
        own = {r.bookingID: r.partner for r in rows if r.repeat == repeat}
        assert sorted(own) == sorted(own.values()) == sorted(fold)
        assert all(fold[a] == fold[b] for a, b in own.items())
        assert sum(a == b for a, b in own.items()) < 15
    assert len({tuple(sorted((r.bookingID, r.partner) for r in rows if r.repeat == i)) for i in (1, 2, 3)}) == 3


def test_only_the_telling_feature_matters(table):
    models = fold_models(table, 3, 0)
    found = {r.feature: r for r in feature_importance(models, table, repeats=2).collect()}
    assert set(found) == set(TRIP18)
    assert found[TRIP18[1]].auc_drop == 0.0 and found[TRIP18[0]].auc_drop > 0.2
    assert max(abs(found[c].auc_drop) for c in TRIP18[1:]) < 0.1
    assert len({r.auc for r in found.values()}) == 1
    again = {r.feature: r for r in feature_importance(models, table.repartition(7), repeats=2).collect()}
    assert again == found


def test_grouped_auc_equals_single_ones(table):
    scored = table.withColumn("prediction", F.round(TRIP18[0], 1))
    got = {r.fold: r.auc for r in auc_per(scored.unionByName(scored.where("label = 1").withColumn("fold", F.lit(9))), ["fold"]).collect()}
    assert got.pop(9) is None
    assert got == {i: auc_of(scored.where(F.col("fold") == i)).first()["auc"] for i in (1, 2, 3)}


def test_folds_are_fitted_at_the_same_time(table, monkeypatch):
    together = Barrier(3, timeout=20)
    monkeypatch.setattr(ForestModel, "fit", lambda rows, **options: together.wait())
    assert sorted(fold_models(table, 3, 0)) == [0, 1, 2]


def test_forest_keeps_the_node_of_each_row(table):
    model = ForestModel.fit(table.limit(50), trees=2, min_leaf=5)
    assert model.forest.getOrDefault("cacheNodeIds")
