"""The trip-feature random forest: 18 trip features to P(dangerous)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.models.features import assemble, class1_probability, training_frame, trip_feature_table
from tripscope.models.store import write_meta
from tripscope.schema import KEY, TRIP18


def fit_forest(
    table: DataFrame,
    features: Sequence[str],
    trees: int,
    min_leaf: int,
    seed: int = 0,
    max_depth: int = 30,
    max_bins: int = 128,
) -> RandomForestClassificationModel:
    """A forest on ``features`` (NULL and infinities as 0) against ``label``.

    Square-root feature sampling per split; depth 30 is MLlib's cap and
    stands for unlimited depth. Each row's node is kept between the levels of
    a tree: finding it anew from the root takes longer than all else.
    """
    data = training_frame(assemble(table, features).withColumn("label", F.col("label").cast("double")), [KEY])
    clf = RandomForestClassifier(
        numTrees=trees, minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt", maxDepth=max_depth,
        maxBins=max_bins, cacheNodeIds=True, seed=seed, featuresCol="features", labelCol="label",
    )
    return clf.fit(data)


def forest_scores(forest: RandomForestClassificationModel, table: DataFrame, features: Sequence[str], key: str = KEY) -> DataFrame:
    scored = forest.transform(assemble(table, features))
    return scored.select(key, class1_probability(scored).alias("prediction"))


class ForestModel:
    """Random forest over the 18 trip features, saved with its feature order."""

    kind = "rf"

    def __init__(self, forest: RandomForestClassificationModel, features: Sequence[str] = TRIP18):
        if forest is None:
            raise ValueError("the forest model is not fitted")
        self.forest = forest
        self.features = list(features)

    @classmethod
    def fit(cls, labelled_features: DataFrame, trees: int = 100, min_leaf: int = 75, seed: int = 0, features: Sequence[str] = TRIP18) -> ForestModel:
        """Fit on one row per trip: its ``features``, by default all 18, and ``label``."""
        return cls(fit_forest(labelled_features, features, trees, min_leaf, seed), features)

    def score_features(self, features: DataFrame) -> DataFrame:
        return forest_scores(self.forest, features, self.features)

    def score_enriched(self, enriched: DataFrame) -> DataFrame:
        return self.score_features(trip_feature_table(enriched=enriched))

    def predict(self, readings: DataFrame) -> DataFrame:
        """Raw readings to ``bookingID, prediction`` for every trip."""
        return self.score_features(trip_feature_table(readings))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.forest.write().overwrite().save(os.path.join(path, "forest"))
        write_meta(spark, path, {"kind": self.kind, "features": self.features})

    @classmethod
    def load(cls, spark: SparkSession, path: str, meta: dict) -> ForestModel:
        return cls(RandomForestClassificationModel.load(os.path.join(path, "forest")), meta["features"])
