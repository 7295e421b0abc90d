"""Evaluation jobs: exact AUC, ROC curves and file-level evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.expr import norm3
from tripscope.operators import labels as L
from tripscope.operators import metrics as M
from tripscope.plans.common import labels, readings, scores


def trip_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of submitted scores against labels, both resolved per trip."""
    return M.trip_auc(scores(spark, data_dir), labels(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of submitted scores: one per distinct score plus the origin."""
    return M.roc_curve(scores(spark, data_dir), labels(spark, data_dir))


def reading_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the raw acceleration norm over individual labelled readings."""
    r = L.label_rows(readings(spark, data_dir), labels(spark, data_dir))
    scored = r.select("label", norm3("acceleration_x", "acceleration_y", "acceleration_z").alias("score"))
    return M.reading_auc(scored, "score")


def evaluate_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts of both files, scored trips, and the exact AUC."""
    s, lab = scores(spark, data_dir), labels(spark, data_dir)
    auc = M.trip_auc(s, lab).collect()[0]["auc"]
    c = s.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("bookingID").alias("trips")).collect()[0]
    label_rows = lab.count()
    return spark.createDataFrame(
        [(int(c["rows"]), int(label_rows), int(c["trips"]), float(auc))],
        "prediction_rows bigint, label_rows bigint, scored_trips bigint, auc double",
    )
