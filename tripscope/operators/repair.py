"""Repairs of delivered readings: repeated rows, lost GPS values and acceleration in units of g."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.expr import norm3
from tripscope.schema import KEY, READING_COLUMNS
from tripscope.session import stored

STANDARD_GRAVITY = 9.80665
#: A trip whose mean acceleration magnitude is below this reports in g: phones at rest measure 1 g or 9.8 m/s².
UNIT_LIMIT = 5.0
_AXES = ("acceleration_x", "acceleration_y", "acceleration_z")


def repair(readings: DataFrame, key: str = KEY) -> DataFrame:
    """One row per distinct reading, with ``deliveries`` (the rows it stands for) and ``in_g``.

    A Speed of -1 marks GPS loss and blanks Speed and Bearing. Rows equal in all but Accuracy are one reading,
    which keeps the largest Accuracy. Trips that report in g are brought to m/s². Repeats are counted where
    the rows are, before the exchange, and trip means are stored, so a long trip is split in the join.
    """
    lost = F.col("Speed") == -1
    blanked = readings.withColumns({c: F.when(~F.coalesce(lost, F.lit(False)), F.col(c)) for c in ("Bearing", "Speed")})
    same = [c for c in READING_COLUMNS if c != "Accuracy"]
    distinct = stored(blanked.groupBy(*same).agg(F.max("Accuracy").alias("Accuracy"), F.count("*").alias("deliveries")), "distinct-readings")
    units = distinct.groupBy(key).agg((F.coalesce(F.avg(norm3(*_AXES)), F.lit(UNIT_LIMIT)) < UNIT_LIMIT).alias("in_g"))
    joined = distinct.join(stored(units, "trip-units"), key)
    scaled = joined.withColumns({c: F.when(F.col("in_g"), F.col(c) * STANDARD_GRAVITY).otherwise(F.col(c)) for c in _AXES})
    return scaled.select(*READING_COLUMNS, "deliveries", "in_g")
