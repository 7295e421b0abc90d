"""Wide-to-long reshaping of readings for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.expr import norm3
from tripscope.schema import KEY

# Chart panels and the signals drawn in each, in drawing order.
PANELS = [
    ("acceleration", ["acceleration_x", "acceleration_y", "acceleration_z", "acceleration_magnitude"]),
    ("gyro", ["gyro_x", "gyro_y", "gyro_z"]),
    ("speed", ["Speed", "Accuracy"]),
]


def signals_long(readings: DataFrame, key: str = KEY) -> DataFrame:
    """Nine rows per reading: ``bookingID, second, panel, signal, value`` (NULL kept).

    A narrow ``explode`` of a fixed nine-element array; no shuffle.
    """
    wide = readings.withColumn("acceleration_magnitude", norm3("acceleration_x", "acceleration_y", "acceleration_z"))
    entries = [
        F.struct(F.lit(panel).alias("panel"), F.lit(sig).alias("signal"), F.col(sig).cast("double").alias("value"))
        for panel, sigs in PANELS
        for sig in sigs
    ]
    return wide.select(key, "second", F.explode(F.array(*entries)).alias("_e")).select(
        key, "second", "_e.panel", "_e.signal", "_e.value"
    )
