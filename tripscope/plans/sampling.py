"""Jobs that choose trips: duration filters, exact samples, splits and examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import labels as L
from tripscope.operators import sampling as S
from tripscope.operators.reshape import signals_long
from tripscope.plans.common import labels, readings
from tripscope.plans.profiles import labelled_durations, trip_pca_projection
from tripscope.schema import KEY

FILTER_BOUNDS = {"second_max": (7200.0, 2400.0), "second_sequence_ratio": (40.0,)}


def filter_trips_by_duration(
    spark: SparkSession, data_dir: str, label: int = 1, column: str = "second_max", bound: float = 7200.0
) -> DataFrame:
    """Labelled trips of class ``label`` whose ``column`` is strictly below ``bound``."""
    if column not in FILTER_BOUNDS:
        raise ValueError(f"column must be one of {sorted(FILTER_BOUNDS)}")
    t = labelled_durations(spark, data_dir)
    return t.where((F.col("label") == label) & (F.col(column) < bound)).select(
        KEY, "label", "second_max", "second_sequence_ratio"
    )


def sample_trips(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly min(n, trips) whole trips with the reading and label rows each brings."""
    r, lab = readings(spark, data_dir), labels(spark, data_dir)
    chosen = S.choose_trips(r, n, seed)
    rc = L.keep_trips(r, chosen).groupBy(KEY).agg(F.count(F.lit(1)).alias("reading_rows"))
    lc = L.keep_trips(lab, chosen).groupBy(KEY).agg(F.count(F.lit(1)).alias("label_rows"))
    return chosen.join(rc, KEY).join(lc, KEY, "left").select(
        KEY, "reading_rows", F.coalesce("label_rows", F.lit(0)).cast("long").alias("label_rows")
    )


def split_trips(spark: SparkSession, data_dir: str, ratio: float = 0.3, seed: int = 0) -> DataFrame:
    """Every trip tagged 'train' or 'holdout'; exactly round(ratio x trips) held out."""
    return S.split_trips(readings(spark, data_dir), ratio, seed)


def sample_trips_per_label(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 0) -> DataFrame:
    """A few seeded example trips from each resolved label class."""
    return S.sample_per_label(L.resolve_labels(labels(spark, data_dir)), n, seed)


def random_baseline_scores(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A seeded uniform score per trip that depends only on the seed and the key."""
    return S.random_scores(readings(spark, data_dir), seed)


def sample_projected_trips(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 0) -> DataFrame:
    """A seeded sample of min(n, rows) trips of the principal-component view."""
    return S.sample_rows(trip_pca_projection(spark, data_dir), n, seed)


def example_trip_signals(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Long-format chart rows for a few sampled trips per label that have readings."""
    r = readings(spark, data_dir)
    picked = S.sample_per_label(L.resolve_labels(labels(spark, data_dir)).join(r.select(KEY).distinct(), KEY, "left_semi"), n, seed)
    rows = signals_long(L.keep_trips(r, picked))
    return rows.join(picked, KEY).select("label", KEY, "second", "panel", "signal", "value")
