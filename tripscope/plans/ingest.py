"""Ingestion jobs: deliveries in, one clean readings table and one label per trip out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import labels as L
from tripscope.plans.common import output_path, scores
from tripscope.schema import LABELS_SCHEMA, READING_COLUMNS
from tripscope.sources.readers import clean_readings, first_files, read_delivery, table_path, union_deliveries
from tripscope.sources.sinks import read_predictions, write_predictions, write_table

log = logging.getLogger(__name__)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reading deliveries, each read with the fixed schema, unioned by name, NaN as NULL."""
    frames = [read_delivery(spark, table_path(data_dir, t)) for t in ("readings", "late_readings")]
    return clean_readings(union_deliveries(frames)).select(*READING_COLUMNS, "source_file")


def ingest_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one readings table from every delivery; rows without a trip key are quarantined.

    Nothing is de-duplicated or repaired. Returns the written table.
    """
    out = out or output_path(spark, "readings")
    rows = deliveries(spark, data_dir)
    write_table(rows.where(F.col("bookingID").isNull()), out + "-quarantine")
    return write_table(rows.where(F.col("bookingID").isNotNull()), out)


def ingest_labels(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one label per trip (1 wins a conflict) with a ``conflicting`` flag."""
    out = out or output_path(spark, "labels")
    raw = read_delivery(spark, table_path(data_dir, "trip_labels"), LABELS_SCHEMA)
    repeats = L.repeated_keys(raw).count()
    log.info("%d trips had more than one label row", repeats)
    return write_table(L.resolve_labels(raw, with_conflicts=True), out)


def union_reading_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both deliveries, repeats kept, matched by column name."""
    return deliveries(spark, data_dir)


def read_first_files(spark: SparkSession, data_dir: str, file_limit: int | None = None) -> DataFrame:
    """Readings of the first ``file_limit`` delivered files in byte order (all by default)."""
    r = clean_readings(read_delivery(spark, table_path(data_dir, "readings"))).select(*READING_COLUMNS, "source_file")
    if r.select("source_file").limit(1).count() == 0:
        raise FileNotFoundError("the reading folder holds no file")
    return first_files(r, file_limit)


def write_predictions_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write submitted scores as a headed CSV folder (twice, to show overwrite) and read it back."""
    out = out or output_path(spark, "predictions")
    s = scores(spark, data_dir)
    write_predictions(s, out)
    write_predictions(s, out)
    return read_predictions(spark, out)


def reading_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report per delivered file of both deliveries.

    One row per ``source_file``: reading_rows, trips, null_cells (NULL sensor
    cells after NaN cleaning), null_second_rows, gps_loss_rows (Speed -1 with
    Bearing 0), duplicate_rows (rows beyond the first of a group identical
    in every reading column) and g_unit_rows (raw acceleration norm below
    3 m/s^2, typical of handsets that report in g). Duplicates are counted by
    one aggregate over all columns, combined map-side.
    """
    rows = deliveries(spark, data_dir)
    sensors = READING_COLUMNS[1:]
    nulls = sum((F.col(c).isNull().cast("int") for c in sensors), F.lit(0))
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in ("acceleration_x", "acceleration_y", "acceleration_z")), F.lit(0.0)))
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("reading_rows"),
        F.count_distinct("bookingID").alias("trips"),
        F.sum(nulls).cast("long").alias("null_cells"),
        F.count(F.when(F.col("second").isNull(), True)).alias("null_second_rows"),
        F.count(F.when((F.col("Speed") == -1) & (F.col("Bearing") == 0), True)).alias("gps_loss_rows"),
        F.count(F.when(norm < 3, True)).alias("g_unit_rows"),
    )
    dupes = (
        rows.groupBy("source_file", *READING_COLUMNS).count()
        .groupBy("source_file").agg(F.sum(F.col("count") - 1).cast("long").alias("duplicate_rows"))
    )
    return per_file.join(dupes, "source_file").select(
        "source_file", "reading_rows", F.col("trips").cast("long"), "null_cells", "null_second_rows",
        "gps_loss_rows", "duplicate_rows", "g_unit_rows",
    )
