"""Why a forest gives a trip its score: what each feature adds on the way down the trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.models.features import assemble
from tripscope.models.forest import ForestModel
from tripscope.schema import KEY
from tripscope.session import ship_package, temporary_path


class Trees:
    """The nodes of all trees in arrays; a leaf is its own child."""

    def __init__(self, nodes: pd.DataFrame) -> None:
        nodes = nodes.sort_values(["tree", "id"], ignore_index=True)
        self.roots = np.flatnonzero(nodes["id"] == 0)
        root = self.roots[np.searchsorted(self.roots, np.arange(len(nodes)), "right") - 1]
        self.leaf = nodes["left"].to_numpy() < 0
        self.left, self.right = (np.where(self.leaf, np.arange(len(nodes)), root + nodes[side].to_numpy()) for side in ("left", "right"))
        self.feature = np.where(self.leaf, 0, nodes["feature"].to_numpy())
        self.threshold = nodes["threshold"].fillna(0.0).to_numpy()
        self.share = nodes["share"].to_numpy()

    def credits(self, values: np.ndarray) -> np.ndarray:
        """For each row of feature values, the change in class 1's share at each feature's splits, over all trees."""
        found, rows = np.zeros(values.shape), np.arange(len(values))
        for root in self.roots:
            at = np.full(len(values), root)
            while not self.leaf[at].all():
                feature = self.feature[at]
                below = np.where(values[rows, feature] <= self.threshold[at], self.left[at], self.right[at])
                found[rows, feature] += self.share[below] - self.share[at]
                at = below
        return found / len(self.roots)


def read_trees(model: ForestModel, table: DataFrame) -> Trees:
    """The forest's nodes, read from its saved form; they are as many as the model that Spark's driver fitted."""
    spark = table.sparkSession
    path = temporary_path(spark, "forest-nodes")
    model.forest.save(path)
    node = F.col("nodeData")
    return Trees(spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node.id.alias("id"), node.leftChild.alias("left"), node.rightChild.alias("right"),
        node.split.featureIndex.alias("feature"), F.get(node.split.leftCategoriesOrThreshold, F.lit(0)).alias("threshold"),
        (node.impurityStats[1] / (node.impurityStats[0] + node.impurityStats[1])).alias("share"),
    ).toPandas())


def explain_scores(model: ForestModel, features: DataFrame, key: str = KEY) -> DataFrame:
    """For each trip and feature, its ``value`` and its ``contribution`` to the score.

    ``base``, the score before any split, and a trip's contributions add up to ``prediction``. A split credits its
    feature with the change it makes to the share of dangerous training trips.
    """
    spark = features.sparkSession
    ship_package(spark)
    trees = read_trees(model, features)
    base = float(trees.share[trees.roots].mean())
    shared = spark.sparkContext.broadcast(trees)

    def credit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(credits=list(shared.value.credits(np.stack(batch["seen"].to_numpy()))))

    seen = assemble(features, model.features, "_vector").select(key, vector_to_array("_vector").alias("seen"))
    found = seen.mapInPandas(credit, f"{key} {features.schema[key].dataType.simpleString()}, seen array<double>, credits array<double>")
    total = F.lit(base) + F.aggregate("credits", F.lit(0.0), lambda s, x: s + x)
    parts = F.arrays_zip(F.array(*map(F.lit, model.features)).alias("feature"), F.col("seen").alias("value"), F.col("credits").alias("contribution"))
    return found.select(key, F.lit(base).alias("base"), total.alias("prediction"), F.inline(parts).alias("feature", "value", "contribution")).select(
        key, "feature", "value", "contribution", "base", "prediction"
    )
