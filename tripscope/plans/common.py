"""Shared inputs of the jobs: the reading set R, labels and scratch locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.sources.readers import load_labels, load_readings, load_scores
from tripscope.session import scratch_path


def readings(spark: SparkSession, data_dir: str, source: bool = False) -> DataFrame:
    """The ``readings`` table, NaN as NULL."""
    return load_readings(spark, data_dir, late=False, source=source)


def all_readings(spark: SparkSession, data_dir: str, source: bool = False) -> DataFrame:
    """R: ``readings`` stacked by name with ``late_readings`` (NULL Accuracy there)."""
    return load_readings(spark, data_dir, late=True, source=source)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labels(spark, data_dir)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scores(spark, data_dir)


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared folder for a job's output."""
    return scratch_path(spark, name)
