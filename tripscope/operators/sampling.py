"""Seeded, exact-size samples and splits of whole trips.

A trip's membership depends only on a seeded hash of its key, so results do
not depend on row order or partitioning, and sizes are exact (not the
approximate sizes of ``DataFrame.sample``). Sampling and splitting use
different salts so a split is not correlated with an earlier sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.expr import seeded_unit_hash
from tripscope.operators.ranking import lowest_n
from tripscope.schema import KEY


def trip_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct trip keys (an aggregate with a map-side partial step)."""
    return df.select(key).distinct()


def choose_trips(trips: DataFrame, n: int | None, seed: int, salt: str = "sample", key: str = KEY) -> DataFrame:
    """Exactly ``min(n, trips)`` of the distinct trips, uniformly, by seeded hash."""
    keys = trip_keys(trips, key)
    if n is None:
        return keys
    scored = keys.withColumn("_h", seeded_unit_hash(f"{salt}:{seed}", key))
    return lowest_n(scored, "_h", n, key).drop("_h")


def split_trips(trips: DataFrame, ratio: float, seed: int, key: str = KEY, holdout: int | None = None) -> DataFrame:
    """Every distinct trip with ``part`` = 'train' or 'holdout'.

    Exactly ``round(ratio * T)`` trips (half to even) are held out, unless
    ``holdout`` gives the count directly.
    """
    keys = trip_keys(trips, key).withColumn("_h", seeded_unit_hash(f"split:{seed}", key))
    if holdout is None:
        total = keys.count()
        holdout = round(ratio * total)
    held = lowest_n(keys, "_h", holdout, key).select(key).withColumn("_held", F.lit(True))
    out = keys.join(held, key, "left")
    return out.select(key, F.when(F.col("_held"), "holdout").otherwise("train").alias("part"))


def sample_per_label(resolved: DataFrame, n: int, seed: int, key: str = KEY) -> DataFrame:
    """``min(n, trips)`` seeded example trips of each resolved label value.

    ``row_number() <= n`` per label is planned as a group limit whose partial
    step runs before the shuffle, so each class sends at most ``n`` rows per
    partition even though a class holds a large share of all trips.
    """
    w = Window.partitionBy("label").orderBy(seeded_unit_hash(f"label:{seed}", key), key)
    picked = resolved.where(F.col("label").isNotNull()).withColumn("_r", F.row_number().over(w))
    return picked.where(F.col("_r") <= n).select(key, "label")


def sample_rows(df: DataFrame, n: int, seed: int, key: str = KEY) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of a table with a unique ``key``, by seeded hash."""
    scored = df.withColumn("_h", seeded_unit_hash(f"rows:{seed}", key))
    return lowest_n(scored, "_h", n, key).drop("_h")


def random_scores(trips: DataFrame, seed: int, key: str = KEY) -> DataFrame:
    """A seeded uniform score in [0, 1) per trip: the baseline every model must beat."""
    return trip_keys(trips, key).select(key, seeded_unit_hash(f"baseline:{seed}", key).alias("prediction"))
