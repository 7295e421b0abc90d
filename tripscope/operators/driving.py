"""What the vehicle did: harsh events on the road, and accelerations in its own directions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.expr import finite, norm3, trip_place
from tripscope.operators.ordering import HALO, PART, POS, block_window, ordered_blocks
from tripscope.schema import KEY
from tripscope.session import stored

_AXES = ("acceleration_x", "acceleration_y", "acceleration_z")
#: A trip's direction shorter than this is undefined.
_SHORTEST = 1e-6


def driving_events(repaired: DataFrame, limit: float = 2.0, max_gap: float = 5.0, key: str = KEY) -> DataFrame:
    """Every harsh acceleration, braking and turn: ``kind``, ``start_second``, ``end_second`` and ``peak`` in m/s².

    Steps join a trip's consecutive GPS fixes, one a second, that are at most ``max_gap`` seconds apart. Speeding up
    or slowing down by ``limit`` or more, or that much acceleration to the side, makes a step harsh; steps of one kind
    without a break are one event. Runs are found per block of trip order; only those at the edge of a block, at most
    two for each kind, are compared with runs of other blocks.
    """
    if limit <= 0:
        raise ValueError("limit must be above 0")
    usable = repaired.where(finite("second") & finite("Speed") & finite("Bearing"))
    fixes = usable.groupBy(key, "second").agg(F.min_by(F.struct("Speed", "Bearing"), trip_place()).alias("fix")).select(key, "second", "fix.*")
    rows, _ = ordered_blocks(fixes, context=1, key=key, tiebreak=())
    w = block_window(key)
    before = {c: F.lag(c).over(w) for c in ("second", "Speed", "Bearing")}
    ahead = F.pmod(F.col("Bearing") - before["Bearing"], F.lit(360.0))
    steps = rows.select(
        key, PART, POS, HALO, "second", before["second"].alias("_from"),
        (F.col("second") - before["second"]).alias("_time"),
        (F.col("Speed") - before["Speed"]).alias("_faster"),
        ((F.col("Speed") + before["Speed"]) / 2 * F.radians(F.least(ahead, 360 - ahead))).alias("_aside"),
        (F.coalesce(F.lag(HALO).over(w), F.lit(True)) | F.coalesce(F.lead(HALO).over(w), F.lit(True))).alias("_edge"),
    ).where(~F.col(HALO) & (F.col("_time") <= max_gap))
    forward, aside = F.round(F.col("_faster") / F.col("_time"), 6), F.round(F.col("_aside") / F.col("_time"), 6)
    rates = F.array(*[F.struct(F.lit(kind).alias("kind"), rate.alias("rate")) for kind, rate in (("acceleration", forward), ("braking", -forward), ("turn", aside))])
    harsh = steps.select(key, PART, POS, "_from", "second", "_edge", F.inline(F.filter(rates, lambda r: r.rate >= limit)))
    harsh = harsh.withColumn("_run", F.col(POS) - F.row_number().over(Window.partitionBy(key, PART, "kind").orderBy(POS)))
    parts = stored(harsh.groupBy(key, PART, "kind", "_run").agg(
        F.min(POS).alias("_first"), F.max(POS).alias("_last"), F.max("_edge").alias("_edge"),
        F.min("_from").alias("start_second"), F.max("second").alias("end_second"), F.max("rate").alias("peak"),
    ), "event-parts")

    order = Window.partitionBy(key, "kind").orderBy("_first")
    begins = F.coalesce(F.col("_first") != F.lag("_last").over(order) + 1, F.lit(True)).cast("int")
    edges = parts.where("_edge").withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
    joined = edges.groupBy(key, "kind", "_run").agg(F.min("start_second").alias("start_second"), F.max("end_second").alias("end_second"), F.max("peak").alias("peak"))
    return joined.drop("_run").unionByName(parts.where("not _edge").select(key, "kind", "start_second", "end_second", "peak"))


def _dot(a: list[Column], b: list[Column]) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def vehicle_accelerations(repaired: DataFrame, key: str = KEY) -> DataFrame:
    """Each reading's acceleration without gravity, forward, to the left and up, however the phone was mounted.

    Gravity, the trip's mean acceleration, shows up; what the phone feels while GPS speed rises shows forward.
    Directions that a trip doesn't show, and readings without three finite axes, give NULL. A long trip's speeds
    are compared in blocks, its directions are sums, and both reach the readings through joins that can be split.
    """
    repaired = stored(repaired.select(key, "second", "Speed", *_AXES), "repaired")
    speeds = repaired.where(finite("second") & finite("Speed")).groupBy(key, "second").agg(F.avg("Speed").alias("_speed"))
    rows, _ = ordered_blocks(speeds, context=1, key=key, tiebreak=())
    w = block_window(key)
    rate = (F.col("_speed") - F.lag("_speed").over(w)) / (F.col("second") - F.lag("second").over(w))
    rates = rows.select(key, "second", HALO, F.coalesce(rate, F.lit(0.0)).alias("_rate")).where(~F.col(HALO)).drop(HALO)

    known = finite(_AXES[0]) & finite(_AXES[1]) & finite(_AXES[2])
    felt = repaired.where(known).join(rates, [key, "second"], "left").fillna(0.0, ["_rate"])
    sums = felt.groupBy(key).agg(
        *[F.avg(a).alias(f"_mean{i}") for i, a in enumerate(_AXES)],
        *[F.sum(F.col("_rate") * F.col(a)).alias(f"_push{i}") for i, a in enumerate(_AXES)],
        F.sum("_rate").alias("_rates"),
    )

    def directions(table: DataFrame, name: str, vector: list[Column]) -> DataFrame:
        """Add a vector and its direction, which is NULL if the vector is too short."""
        table = table.withColumns({f"_{name}{i}": v for i, v in enumerate(vector)})
        length = norm3(*[f"_{name}{i}" for i in range(3)])
        return table.withColumns({f"{name}{i}": F.when(length >= _SHORTEST, F.col(f"_{name}{i}") / length) for i in range(3)})

    def three(name: str) -> list[Column]:
        return [F.col(f"{name}{i}") for i in range(3)]

    trips = directions(sums, "up", three("_mean"))
    trips = trips.withColumns({f"_push{i}": F.col(f"_push{i}") - F.col("_rates") * F.col(f"_mean{i}") for i in range(3)})
    along = _dot(three("_push"), three("up"))
    trips = directions(trips, "forward", [p - along * u for p, u in zip(three("_push"), three("up"))])
    u, f = three("_up"), three("_forward")
    trips = directions(trips, "left", [u[1] * f[2] - u[2] * f[1], u[2] * f[0] - u[0] * f[2], u[0] * f[1] - u[1] * f[0]])
    names = ("forward", "left", "up")
    trips = stored(trips.select(key, *three("_mean"), *[c for n in names for c in three(n)]), "vehicle-directions")

    motion = [F.when(known, F.col(a) - m) for a, m in zip(_AXES, three("_mean"))]
    return repaired.join(trips, key, "left").select(key, "second", *[F.round(_dot(motion, three(n)), 9).alias(f"{n}_acceleration") for n in names])
