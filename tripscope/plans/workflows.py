"""File-based workflows: a CSV dataset folder in, predictions or an AUC out.

A dataset folder holds ``features/*.csv`` (readings) and ``labels/*.csv``
(trip labels), each a set of headed CSV files whose column order may differ.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.metrics import trip_auc
from tripscope.schema import LABELS_SCHEMA, READINGS_SCHEMA
from tripscope.session import stored
from tripscope.sources.readers import clean_readings, count_deliveries, read_csv_folder
from tripscope.sources.sinks import read_predictions, write_predictions


def load_csv_dataset(spark: SparkSession, folder: str, file_limit: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Readings from ``features/*.csv`` and labels from ``labels/*.csv`` (None if absent)."""
    readings = clean_readings(read_csv_folder(spark, os.path.join(folder, "features", "*.csv"), READINGS_SCHEMA, file_limit))
    try:
        labels = read_csv_folder(spark, os.path.join(folder, "labels", "*.csv"), LABELS_SCHEMA)
    except FileNotFoundError:
        labels = None
    return readings, labels


def train_folder(spark: SparkSession, folder: str, kind: str = "cnn-rf-stack", model_path: str | None = None, **options) -> DataFrame:
    """Train, save and validate a model of ``kind`` from a CSV dataset folder.

    ``options`` are those of :func:`tripscope.plans.models.train_on`. One row: the model's kind, the delivered
    files and rows read, the trips trained on and held out, and the hold-out AUC. A folder without labels is an error.
    """
    from tripscope.plans.models import train_on

    readings, labels = load_csv_dataset(spark, folder)
    if labels is None:
        raise FileNotFoundError(f"no labels in {folder}")
    readings, labels = stored(readings, "csv-readings"), stored(labels, "csv-labels")
    fit = train_on(readings, labels, kind, model_path, **options).first()
    files = count_deliveries(spark, os.path.join(folder, "features", "*.csv"))
    return spark.createDataFrame(
        [(kind, files, readings.count(), labels.count(), fit.train_trips, fit.holdout_trips, fit.holdout_auc)],
        "model_type string, feature_files bigint, reading_rows bigint, label_rows bigint, train_trips bigint, holdout_trips bigint, holdout_auc double",
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """A labels CSV file or folder read with the fixed schema."""
    return read_csv_folder(spark, path, LABELS_SCHEMA)


def score_folder(spark: SparkSession, folder: str, model_path: str, out: str) -> DataFrame:
    """Score every trip of a CSV dataset folder with a saved model; write headed CSV."""
    from tripscope.plans.models import score_dataset

    readings, _ = load_csv_dataset(spark, folder)
    return score_dataset(spark, model_path, readings, out)


def evaluate_files(spark: SparkSession, predictions: str, labels: str) -> DataFrame:
    """Row counts of a predictions file and a labels file, and the exact AUC."""
    p = read_predictions(spark, predictions).withColumn("prediction", F.nanvl("prediction", F.lit(None).cast("double")))
    lab = read_labels(spark, labels)
    auc = trip_auc(p, lab).collect()[0]["auc"]
    return spark.createDataFrame(
        [(p.count(), lab.count(), float(auc))], "prediction_rows bigint, label_rows bigint, auc double"
    )
