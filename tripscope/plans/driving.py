"""Jobs over repaired readings: driving events, accelerations of the vehicle, evenly spaced readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators.driving import driving_events, vehicle_accelerations
from tripscope.operators.repair import repair
from tripscope.operators.resampling import SIGNALS, resample
from tripscope.plans.common import all_readings, output_path
from tripscope.schema import KEY


def detect_driving_events(spark: SparkSession, data_dir: str, limit: float = 2.0, max_gap: float = 5.0) -> DataFrame:
    """Every harsh acceleration, braking and turn of all trips, to remind drivers; stored."""
    path = output_path(spark, "driving-events")
    found = driving_events(repair(all_readings(spark, data_dir)), limit, max_gap)
    found.select(KEY, "kind", "start_second", "end_second", "peak").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def align_to_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's acceleration along the vehicle's own directions, so that trips compare."""
    return vehicle_accelerations(repair(all_readings(spark, data_dir)))


def resample_readings(spark: SparkSession, data_dir: str, step: float = 1.0, max_gap: float = 30.0) -> DataFrame:
    """Every trip as evenly spaced readings, so that windows and sequences cover equal times."""
    return resample(repair(all_readings(spark, data_dir)), step, max_gap).select(KEY, "second", *SIGNALS)
