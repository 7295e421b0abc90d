"""Per-trip summaries of enriched readings: model features and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.expr import nan_to_null
from tripscope.schema import KEY, PROFILE18, TRIP18, TRIP_MAX_SOURCES, TRIP_STD_SOURCES


def trip_features(enriched: DataFrame, key: str = KEY) -> DataFrame:
    """The 18 trip features: 15 signed maxima, 2 sample spreads, mean step.

    One aggregate; its partial step runs where the readings are, so a long
    trip sends one small record per partition to the final step.
    ``second_sequence_ratio`` divides by the number of timed readings, not
    by n - 1. Maxima are signed, so hard braking does not raise
    ``Speed_dps_max``.
    """
    aggs = [F.max(c).alias(f"{c}_max") for c in TRIP_MAX_SOURCES] + [
        F.stddev_samp(c).alias(f"{c}_std") for c in TRIP_STD_SOURCES
    ]
    out = enriched.groupBy(key).agg(*aggs)
    out = out.withColumn("sequence_max", F.col("sequence_max").cast("long"))
    out = out.withColumn("second_sequence_ratio", F.col("second_max") / F.col("sequence_max"))
    return out.select(key, *TRIP18)


def trip_durations(readings: DataFrame, key: str = KEY) -> DataFrame:
    """The trip features that need no trip order: duration, timed readings and mean step.

    Equal to the same columns of :func:`trip_features`, from one aggregate of raw readings.
    """
    out = readings.groupBy(key).agg(F.max("second").alias("second_max"), F.nullif(F.count("second"), F.lit(0)).alias("sequence_max"))
    return out.withColumn("second_sequence_ratio", F.col("second_max") / F.col("sequence_max"))


def centred_mean(column: str) -> Column:
    """A signal's mean; exactly 0 for gyroscope axes less their own trip mean, not its rounding error."""
    if column in ("gyro_x_filtered", "gyro_y_filtered", "gyro_z_filtered"):
        return F.when(F.count(column) > 0, F.lit(0.0))
    return F.avg(column)


def trip_profile(enriched: DataFrame, stat: str, key: str = KEY) -> DataFrame:
    """Mean, max or sample std of the 18 profile signals per trip.

    NULLs are skipped; a NaN result (for example the mean of +inf and -inf)
    becomes NULL.
    """
    fn = {"mean": F.avg, "max": F.max, "std": F.stddev_samp}.get(stat)
    if fn is None:
        raise ValueError(f"stat must be mean, max or std, not {stat!r}")
    out = enriched.groupBy(key).agg(*[(centred_mean(c) if stat == "mean" else fn(c)).alias(c) for c in PROFILE18])
    return out.select(key, *[nan_to_null(c).alias(c) for c in PROFILE18])
