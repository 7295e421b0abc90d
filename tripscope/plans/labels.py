"""Jobs over trip labels and predictions, and the keyed joins between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import labels as L
from tripscope.operators.sensors import enrich
from tripscope.operators.summary import trip_features
from tripscope.plans.common import labels, readings, scores
from tripscope.schema import READING_COLUMNS, TRIP18


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per trip; the maximum, so a dangerous label wins a conflict."""
    return L.resolve_labels(labels(spark, data_dir))


def resolve_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One submitted score per trip: the highest."""
    return L.resolve_predictions(scores(spark, data_dir))


def trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading rows, trips, label rows, labelled trips and labelled trips with readings."""
    return L.trip_counts(readings(spark, data_dir), labels(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label rows per class before conflicts are resolved."""
    return L.class_balance(labels(spark, data_dir))


def duplicate_label_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips repeat a label row, and how many hold both 0 and 1."""
    return L.duplicate_label_trips(labels(spark, data_dir))


def check_label_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip key that repeats in the labels, with its rows and distinct labels."""
    return L.repeated_keys(labels(spark, data_dir))


def readings_of_listed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of trips that appear in the label table (a semi join)."""
    return L.keep_trips(readings(spark, data_dir, source=True), labels(spark, data_dir))


def readings_of_unlisted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of trips that never appear in the label table (an anti join)."""
    return L.drop_trips(readings(spark, data_dir, source=True), labels(spark, data_dir))


def label_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip features with the resolved label; unlabelled trips drop out."""
    feats = trip_features(enrich(readings(spark, data_dir), spreads=False))
    return L.label_rows(feats, labels(spark, data_dir)).select("bookingID", *TRIP18, "label")


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of a labelled trip with that trip's resolved label."""
    return L.label_rows(readings(spark, data_dir), labels(spark, data_dir)).select(*READING_COLUMNS, "label")


def join_predictions_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved predictions paired with resolved labels (NULL when a trip has none)."""
    return L.predictions_with_labels(scores(spark, data_dir), labels(spark, data_dir)).select(
        "bookingID", "prediction", F.col("label").cast("int")
    )
