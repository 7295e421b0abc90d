"""Model inputs computed from raw readings, shared by training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.expr import finite_or_zero
from tripscope.operators.sensors import enrich
from tripscope.operators.sequences import trip_sequences
from tripscope.operators.summary import trip_features
from tripscope.schema import KEY
from tripscope.session import ensure_checkpoint_dir, stored


def enriched_for_models(readings: DataFrame) -> DataFrame:
    """Enriched readings without the per-reading spread columns (trip models need none)."""
    return enrich(readings, spreads=False)


def trip_feature_table(readings: DataFrame | None = None, enriched: DataFrame | None = None) -> DataFrame:
    """The 18 trip features per trip, from raw or already enriched readings."""
    return trip_features(enriched if enriched is not None else enriched_for_models(readings))


def sequence_table(readings: DataFrame | None = None, enriched: DataFrame | None = None, maxlen: int = 200) -> DataFrame:
    """The network's fixed-length sequence per trip."""
    return trip_sequences(enriched if enriched is not None else enriched_for_models(readings), maxlen)


def model_value(c: str) -> Column:
    """A column as a model sees it: NULL, NaN and infinities are 0.

    Values are rounded to single precision: sums that Spark adds up in another order still give the same value.
    """
    return finite_or_zero(F.col(c).cast("float").cast("double"))


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """The columns as one vector of model values, in order."""
    clean = df.withColumns({c: model_value(c) for c in features})
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(clean)


def training_partitions(rows: int) -> int:
    """Partitions for so many training rows: small ones while there are few, then a million rows each.

    MLlib draws each tree's rows per partition, so the number is part of a fit and depends on nothing but the data.
    """
    return max(1, min(64, -(-rows // 16384)), -(-rows // 1_000_000))


def training_frame(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Store a model's training rows (``features`` and ``label``) in an order that only their keys decide.

    The same rows and seed then give the same fit, whatever the cluster's size or settings. ``keys`` should
    tell rows apart; rows that share them are told apart by their hash.
    """
    ensure_checkpoint_dir(df.sparkSession)
    own = F.xxhash64(*keys, vector_to_array("features"), "label")
    placed = stored(df.select("features", "label", own.alias("_place")), "training-rows")
    return placed.repartition(training_partitions(placed.count()), "_place").sortWithinPartitions("_place").select("features", "label").checkpoint()


def class1_probability(df: DataFrame, column: str = "probability") -> F.Column:
    return vector_to_array(F.col(column))[1]


def with_labels(df: DataFrame, resolved_labels: DataFrame, key: str = KEY) -> DataFrame:
    """Inner join to non-NULL resolved labels, stored so that a hot trip's readings can be split."""
    return df.join(stored(resolved_labels.where(F.col("label").isNotNull()).select(key, "label"), "labels"), key)
