"""Per-reading sensor signals: gyro calibration, gravity, orientation and steps.

``enrich`` derives the 28 calibrated signals from the 11 raw columns. Its
plan is one range shuffle (trip order), one hash shuffle by block, and small
aggregates for trip statistics; no task ever holds a whole trip. The partial
operators (``calibrate_gyro``, ``accelerometer_features``, ``step_features``,
``bearing_turns``) select from the same computation, and Catalyst prunes the
windows and aggregates their columns do not need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.expr import doubled_degrees_atan, ieee_divide, norm3
from tripscope.operators.ordering import (
    HALO,
    IDX,
    PART,
    POS,
    TRIP_ROWS,
    block_window,
    ordered_blocks,
)
from tripscope.schema import (
    ACCEL_COLUMNS,
    ENRICHED_COLUMNS,
    GYRO_COLUMNS,
    KEY,
    READING_COLUMNS,
    STEP_COLUMNS,
    TIEBREAK_COLUMNS,
    TIME,
)
from tripscope.session import stored

AXES = ("x", "y", "z")
_SUPPLIED = tuple(f"gyro_{a}_filtered" for a in AXES)


def wrap_bearing(d, mode: str = "fold180"):
    """Heading change folded into a turn.

    ``fold180`` adds 180 below -180 and subtracts 180 above 180 (exactly
    +-180 stays), which is the project's historical rule. ``shortest`` gives
    the shortest signed turn in [-180, 180).
    """
    if mode == "shortest":
        return F.pmod(d + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    if mode != "fold180":
        raise ValueError(f"unknown bearing wrap {mode!r}")
    return F.when(d < -180, d + 180.0).when(d > 180, d - 180.0).otherwise(d)


def _gyro_stats(df: DataFrame, key: str) -> DataFrame:
    """Trip means of the raw gyro axes and spread of the raw acceleration norm.

    A plain aggregate: partial sums are combined map-side, so a hot trip
    costs one small record per partition in the shuffle.
    """
    aggs = []
    for a in AXES:
        if f"gyro_{a}_stable" not in df.columns:
            aggs.append(F.avg(f"gyro_{a}").alias(f"gyro_{a}_stable"))
    aggs.append(
        F.stddev_samp(norm3("acceleration_x", "acceleration_y", "acceleration_z")).alias("acceleration_std")
    )
    return df.groupBy(key).agg(*aggs)


def enrich(
    df: DataFrame,
    smoothing: int = 5,
    wrap: str = "fold180",
    spreads: bool = True,
    key: str = KEY,
    time: str = TIME,
    tiebreak: Sequence[str] = TIEBREAK_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 11 reading columns plus ``sequence`` and the 27 derived signals.

    ``smoothing`` is the width of the centred rolling mean that estimates
    gravity (even widths lean backwards). Supplied ``gyro_<a>_stable`` columns
    are kept as the bias, supplied ``gyro_<a>_filtered`` columns as the
    calibrated axes; these also break ties of trip order. ``spreads=False`` leaves out the two per-reading
    spread columns that need a second pass over the readings
    (``gyro_filtered_std``, ``acceleration_gravity_diff_std``); trip
    summaries aggregate the magnitudes directly and do not need them.
    ``keep`` names extra input columns to carry through.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    back, ahead = smoothing // 2, (smoothing - 1) // 2
    stats = _gyro_stats(df, key)
    supplied = [c for c in _SUPPLIED if c in df.columns]
    extra = list(keep) + [f"gyro_{a}_stable" for a in AXES if f"gyro_{a}_stable" in df.columns] + supplied
    tiebreak = [*tiebreak, *supplied]
    base = df.select(*READING_COLUMNS, *[c for c in extra if c not in READING_COLUMNS])
    rows, pairs = ordered_blocks(
        base, context=max(1, back, ahead), key=key, time=time, tiebreak=tiebreak, block_extra=stats
    )

    w = block_window(key)
    frame = w.rowsBetween(-back, ahead)
    prev = {c: F.lag(c, 1).over(w) for c in ("second", "Bearing", "Speed")}
    windowed = rows.select(
        "*",
        *[F.avg(f"acceleration_{a}").over(frame).alias(f"acceleration_{a}_gravity") for a in AXES],
        (F.col("second") - prev["second"]).alias("_sd"),
        wrap_bearing(F.col("Bearing") - prev["Bearing"], wrap).alias("_bd"),
        (F.col("Speed") - prev["Speed"]).alias("_vd"),
        F.sum("Accuracy").over(w.rowsBetween(-1, 0)).alias("Accuracy_sum"),
    ).where(~F.col(HALO))

    g = {a: F.col(f"acceleration_{a}_gravity") for a in AXES}
    out = windowed.select(
        *READING_COLUMNS,
        *[c for c in keep if c not in READING_COLUMNS],
        PART,
        F.when(F.col(time).isNotNull(), F.col(POS)).cast("long").alias("sequence"),
        F.col(POS).alias("_pos"),
        F.col(TRIP_ROWS),
        *[F.col(f"gyro_{a}_stable") for a in AXES],
        *[F.col(c) if c in supplied else (F.col(f"gyro_{a}") - F.col(f"gyro_{a}_stable")).alias(c) for a, c in zip(AXES, _SUPPLIED)],
        *[g[a].alias(f"acceleration_{a}_gravity") for a in AXES],
        norm3("acceleration_x", "acceleration_y", "acceleration_z").alias("acceleration_magnitude"),
        *[(F.col(f"acceleration_{a}") - g[a]).alias(f"acceleration_{a}_gravity_diff") for a in AXES],
        F.col("acceleration_std"),
        doubled_degrees_atan(g["x"], F.sqrt(g["y"] * g["y"] + g["z"] * g["z"])).alias("orientation_theta"),
        doubled_degrees_atan(g["y"], F.sqrt(g["x"] * g["x"] + g["z"] * g["z"])).alias("orientation_psi"),
        doubled_degrees_atan(F.sqrt(g["x"] * g["x"] + g["y"] * g["y"]), g["z"]).alias("orientation_phi"),
        F.coalesce(F.col("_sd"), F.lit(0.0)).alias("second_diff"),
        F.coalesce(F.col("_bd"), F.lit(0.0)).alias("Bearing_diff"),
        F.coalesce(F.col("_vd"), F.lit(0.0)).alias("Speed_diff"),
        F.coalesce(ieee_divide("_bd", "_sd"), F.lit(0.0)).alias("Bearing_dps"),
        F.coalesce(ieee_divide("_vd", "_sd"), F.lit(0.0)).alias("Speed_dps"),
        F.col("Accuracy_sum"),
    )
    out = out.withColumns({
        "gyro_filtered_magnitude": norm3("gyro_x_filtered", "gyro_y_filtered", "gyro_z_filtered"),
        "acceleration_gravity_diff_magnitude": norm3(
            "acceleration_x_gravity_diff", "acceleration_y_gravity_diff", "acceleration_z_gravity_diff"
        ),
    })
    if spreads:
        out = attach_block_stats(
            out,
            [
                F.stddev_samp("gyro_filtered_magnitude").alias("gyro_filtered_std"),
                F.stddev_samp("acceleration_gravity_diff_magnitude").alias("acceleration_gravity_diff_std"),
            ],
            key,
            pairs,
        )
    else:
        out = out.withColumns({
            "gyro_filtered_std": F.lit(None).cast("double"),
            "acceleration_gravity_diff_std": F.lit(None).cast("double"),
        })
    return out


def attach_block_stats(rows: DataFrame, aggs, key: str = KEY, pairs: DataFrame | None = None) -> DataFrame:
    """Join trip aggregates back onto readings that are partitioned by block.

    The trip table is first spread over the (trip, partition) pairs present,
    a table bounded by trips + partitions, and joined on both columns, so the
    readings keep their block partitioning and a hot trip is never gathered.
    ``pairs`` comes from the stored ranking when known, so the readings'
    windows are not evaluated again just to list their blocks.
    """
    stats = rows.groupBy(key).agg(*aggs)
    if pairs is None:
        pairs = rows.select(key, PART).distinct()
    return rows.join(pairs.join(stats, key), [key, PART])


def enriched_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Select the 39 enrichment columns (plus ``extra``) in their fixed order."""
    return df.select(*ENRICHED_COLUMNS, *extra)


def calibrate_gyro(df: DataFrame, key: str = KEY) -> DataFrame:
    """Raw readings plus the eight gyro columns (bias, calibrated axes, norm, spread).

    Needs no trip order: trip means and the spread of the calibrated norm
    are aggregates joined back on the trip key. They are stored first, so
    that adaptive execution can split a hot trip's join partition.
    """

    def calibrated(stats: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c not in stats.columns or c == key]
        rows = df.select(*cols).join(stats, key)
        rows = rows.withColumns({f"gyro_{a}_filtered": F.col(f"gyro_{a}") - F.col(f"gyro_{a}_stable") for a in AXES})
        return rows.withColumn("gyro_filtered_magnitude", norm3("gyro_x_filtered", "gyro_y_filtered", "gyro_z_filtered"))

    means = stored(_gyro_stats(df, key).drop("acceleration_std"), "gyro-means")
    spread = calibrated(means).groupBy(key).agg(F.stddev_samp("gyro_filtered_magnitude").alias("gyro_filtered_std"))
    return calibrated(stored(means.join(spread, key), "gyro-stats")).select(*READING_COLUMNS, *GYRO_COLUMNS)


def accelerometer_features(df: DataFrame, smoothing: int = 3, key: str = KEY) -> DataFrame:
    """Raw readings plus gravity, linear acceleration, norms, spreads and angles."""
    e = enrich(df, smoothing=smoothing, key=key)
    return e.select(*READING_COLUMNS, *ACCEL_COLUMNS)


def step_features(df: DataFrame, wrap: str = "fold180", key: str = KEY) -> DataFrame:
    """Raw readings plus time, heading and speed steps, their rates and the accuracy sum."""
    e = enrich(df, wrap=wrap, spreads=False, key=key)
    return e.select(*READING_COLUMNS, "orientation_phi", *STEP_COLUMNS)


def bearing_turns(df: DataFrame, key: str = KEY) -> DataFrame:
    """Shortest signed heading change since the previous reading, and its rate."""
    e = enrich(df, wrap="shortest", spreads=False, key=key)
    return e.select(key, "sequence", "second", "Bearing", "Bearing_diff", "Bearing_dps")


def sequence_readings(df: DataFrame, key: str = KEY) -> DataFrame:
    """Raw readings plus ``sequence``, the 1-based place in trip order (NULL time: NULL)."""
    e = enrich(df, spreads=False, key=key)
    return e.select(*READING_COLUMNS, "sequence")

