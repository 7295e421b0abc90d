"""Trip labels and predictions: resolution to one row per trip, and keyed joins.

Label tables may repeat a trip, agree or conflict; every consumer first
collapses them with a maximum, so a dangerous label wins. Resolved labels are
stored before they are joined to readings: adaptive execution splits a hot
trip's join partition only if neither side is an aggregate on the trip key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.schema import KEY
from tripscope.session import stored


def resolve_labels(labels: DataFrame, key: str = KEY, with_conflicts: bool = False) -> DataFrame:
    """One row per trip: the largest label (NULLs skipped), optionally ``conflicting``."""
    aggs = [F.max("label").cast("int").alias("label")]
    if with_conflicts:
        aggs.append(
            (F.coalesce(F.max(F.when(F.col("label") == 0, True)), F.lit(False))
             & F.coalesce(F.max(F.when(F.col("label") == 1, True)), F.lit(False))).alias("conflicting")
        )
    return labels.groupBy(key).agg(*aggs)


def resolve_predictions(scores: DataFrame, key: str = KEY) -> DataFrame:
    """One row per trip: the highest prediction, NULLs skipped."""
    return scores.groupBy(key).agg(F.max("prediction").alias("prediction"))


def labelled(labels: DataFrame, key: str = KEY) -> DataFrame:
    """Resolved labels of trips whose label is not NULL."""
    return resolve_labels(labels, key).where(F.col("label").isNotNull())


def keep_trips(df: DataFrame, trips: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose trip occurs in ``trips`` (a semi join; repeats never multiply)."""
    return df.join(trips.select(key), key, "left_semi")


def drop_trips(df: DataFrame, trips: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose trip never occurs in ``trips`` (an anti join)."""
    return df.join(trips.select(key), key, "left_anti")


def label_rows(df: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Attach each trip's resolved, non-NULL label; unlabelled trips drop out."""
    return df.join(stored(labelled(labels, key), "labels"), key)


def predictions_with_labels(scores: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Resolved predictions left-joined to resolved labels (NULL label when absent)."""
    return resolve_predictions(scores, key).join(resolve_labels(labels, key), key, "left")


def repeated_keys(labels: DataFrame, key: str = KEY) -> DataFrame:
    """Trips that occur more than once, with their row count and distinct labels."""
    return (
        labels.groupBy(key)
        .agg(F.count(F.lit(1)).alias("label_rows"), F.count_distinct("label").alias("distinct_labels"))
        .where(F.col("label_rows") > 1)
    )


def require_unique(df: DataFrame, key: str = KEY, what: str = "table") -> None:
    """Fail before a one-to-one join if any key repeats."""
    bad = repeated_keys(df.withColumn("label", F.lit(0)), key).limit(5).collect()
    if bad:
        raise ValueError(f"{what} repeats keys, e.g. {[r[key] for r in bad]}; a one-to-one join would multiply rows")


def join_one_to_one(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Inner join of two tables that must each hold a key once; fails if any key repeats."""
    require_unique(left, key, "the left table")
    require_unique(right, key, "the right table")
    return left.join(right, key)


def class_balance(labels: DataFrame) -> DataFrame:
    """Raw label rows per label value, NULL as its own group."""
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("label_rows"))


def duplicate_label_trips(labels: DataFrame, key: str = KEY) -> DataFrame:
    """Trips with more than one label row, and those whose rows hold both 0 and 1."""
    per = resolve_labels(labels, key, with_conflicts=True).join(
        labels.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), key
    )
    return per.agg(
        F.count(F.when(F.col("_n") > 1, True)).cast("long").alias("trips_with_repeats"),
        F.count(F.when(F.col("conflicting"), True)).cast("long").alias("conflicting_trips"),
    )


def trip_counts(readings: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Reading rows, distinct trips, label rows, labelled trips and their overlap."""
    r = readings.groupBy(key).agg(F.count(F.lit(1)).alias("_rn"))
    lab = labels.groupBy(key).agg(F.count(F.lit(1)).alias("_ln"))
    both = r.join(lab, key, "full")
    return both.agg(
        F.coalesce(F.sum("_rn"), F.lit(0)).cast("long").alias("reading_rows"),
        F.count("_rn").cast("long").alias("trips"),
        F.coalesce(F.sum("_ln"), F.lit(0)).cast("long").alias("label_rows"),
        F.count("_ln").cast("long").alias("labelled_trips"),
        F.count(F.when(F.col("_rn").isNotNull() & F.col("_ln").isNotNull(), True)).cast("long").alias(
            "labelled_trips_with_readings"
        ),
    )


def select_features(df: DataFrame, pattern: str, key: str = KEY) -> DataFrame:
    """The key plus every column whose name matches the regular expression ``pattern``.

    Models use explicit, saved column lists; this is for exploration, where a
    pattern such as ``max|std`` picks a family of summary columns.
    """
    return df.select(key, df.colRegex(f"`^(?!{key}$).*({pattern}).*$`"))
