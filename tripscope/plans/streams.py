"""Incremental jobs over the project's tables: merging late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.plans.common import output_path
from tripscope.sources.readers import read_delivery, table_path
from tripscope.streaming.upserts import TripFeatureTable


def upsert_trip_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the trip-feature table from ``readings``, then merge ``late_readings`` into it.

    The late delivery is merged twice; the second merge finds every file in
    the ledger and changes nothing. Returns the current table.
    """
    table = TripFeatureTable(spark, root or output_path(spark, "trip-features"))
    table.merge(read_delivery(spark, table_path(data_dir, "readings")))
    late = read_delivery(spark, table_path(data_dir, "late_readings"))
    table.merge(late)
    table.merge(late)
    return table.current()
