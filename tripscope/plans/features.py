"""Jobs that derive per-reading signals, trip features and sequences.

Each job takes a data folder holding the project's tables and returns a
lazy DataFrame; callers write or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.operators.ordering import order_key
from tripscope.operators.reshape import signals_long
from tripscope.operators.sensors import (
    accelerometer_features as _accel,
    bearing_turns,
    calibrate_gyro as _gyro,
    enrich,
    enriched_columns,
    sequence_readings as _sequence,
    step_features as _steps,
)
from tripscope.operators.sequences import trip_sequences as _sequences
from tripscope.operators.summary import trip_features as _trip_features
from tripscope.plans.common import readings
from tripscope.schema import KEY, READING_COLUMNS


def sequence_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings numbered 1..k in trip order (time, then the sensor columns; NULL time last)."""
    return _sequence(readings(spark, data_dir))


def calibrate_gyro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the trip gyro bias removed, the calibrated norm and its trip spread."""
    return _gyro(readings(spark, data_dir))


def accelerometer_features(spark: SparkSession, data_dir: str, smoothing: int = 3) -> DataFrame:
    """Readings with gravity (centred rolling mean), linear acceleration, spreads and orientation angles."""
    return _accel(readings(spark, data_dir), smoothing=smoothing)


def step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with time, heading and speed steps, their rates and the accuracy sum."""
    return _steps(readings(spark, data_dir))


def bearing_turns_shortest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest signed heading change per reading and its rate per second."""
    return bearing_turns(readings(spark, data_dir))


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 28 calibrated per-reading signals on every reading (39 columns)."""
    return enriched_columns(enrich(readings(spark, data_dir)))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 trip features of every trip."""
    return _trip_features(enrich(readings(spark, data_dir), spreads=False))


def trip_sequences(spark: SparkSession, data_dir: str, maxlen: int = 200) -> DataFrame:
    """Each trip's last ``maxlen`` readings as 16 scaled channels, zero-padded in front."""
    return _sequences(enrich(readings(spark, data_dir), spreads=False), maxlen)


def first_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` readings by trip, then trip order, with their position 1..n.

    The sort is a top-n (each partition keeps its own first ``n`` rows), and
    positions are numbered over those ``n`` rows only.
    """
    keys = order_key()
    top = readings(spark, data_dir).orderBy(*keys).limit(n)
    return top.select(*READING_COLUMNS, F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"))


def trip_signals_long(spark: SparkSession, data_dir: str, trips: list[int] | None = None) -> DataFrame:
    """Nine rows per reading of the chosen trips (default all): panel, signal, value."""
    df = readings(spark, data_dir)
    if trips is not None:
        df = df.where(F.col(KEY).isin(list(trips)))
    return signals_long(df)


def trip_readings(spark: SparkSession, data_dir: str, trip: int | None = None) -> DataFrame:
    """One trip's readings with their sequence; the default trip is the smallest key."""
    df = readings(spark, data_dir)
    if trip is None:
        trip = df.agg(F.min(KEY)).collect()[0][0]
    one = df.where(F.col(KEY) == F.lit(trip))
    return _sequence(one)
