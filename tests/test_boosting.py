"""Boosted trees agree with MLlib's and do not depend on how rows are spread."""

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from tripscope.models.boosting import fit_boosted

COLUMNS = ["a", "b", "c"]


def made_up_rows(n=3000):
    rng = np.random.default_rng(5)
    x = np.stack([rng.normal(size=n), rng.integers(0, 9, n), rng.gamma(2.0, size=n)], axis=1).astype(np.float32).astype(float)
    y = rng.random(n) < 1 / (1 + np.exp(-2 * x[:, 0] * (x[:, 1] > 4) - x[:, 2] + 2))
    return [(i, *map(float, x[i]), int(y[i])) for i in range(n)]


def test_same_scores_as_mllib(spark):
    df = spark.createDataFrame(made_up_rows(), ["id", *COLUMNS, "label"])
    trees = fit_boosted(df, COLUMNS, ["id"], rounds=12, depth=4, rate=0.1, bins=32, min_leaf=20)
    data = VectorAssembler(inputCols=COLUMNS, outputCol="features").transform(df)
    gbt = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.1, maxBins=32, minInstancesPerNode=20).fit(data)
    rows = gbt.transform(data).select(*COLUMNS, vector_to_array("probability")[1].alias("p")).toPandas()
    got = trees.probability([rows[c].to_numpy() for c in COLUMNS])
    assert np.abs(got - rows["p"]).max() < 1e-4 and np.ptp(got) > 0.3


def test_fit_does_not_depend_on_tasks(spark):
    df = spark.createDataFrame(made_up_rows(), ["id", *COLUMNS, "label"])
    fits = [fit_boosted(df.repartition(n), COLUMNS, ["id"], rounds=3, depth=3, rate=0.1, bins=20, min_leaf=20) for n in (1, 70)]
    assert fits[0] == fits[1]


def test_rows_of_one_class_or_value(spark):
    df = spark.createDataFrame([(i, 1.0, 1) for i in range(10)], ["id", "a", "label"])
    trees = fit_boosted(df, ["a"], ["id"], rounds=2, depth=2, rate=0.1, bins=10, min_leaf=1)
    assert 0.5 < trees.probability([np.array([1.0])])[0] < 1
