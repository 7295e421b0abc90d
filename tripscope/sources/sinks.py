"""Writing predictions and tables, and reading predictions back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.schema import PREDICTIONS_SCHEMA


def write_predictions(df: DataFrame, path: str) -> None:
    """Headed CSV ``bookingID,prediction`` in a folder of parts, replacing earlier output.

    Doubles are written with Java's shortest round-trip form, so they read
    back equal; NULL is written as an empty field and reads back as NULL.
    """
    df.select("bookingID", "prediction").write.mode("overwrite").option("header", True).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """A predictions CSV folder read with the fixed schema."""
    return spark.read.schema(PREDICTIONS_SCHEMA).option("header", True).option("enforceSchema", False).csv(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
