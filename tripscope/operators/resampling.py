"""Trips brought to evenly spaced readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.expr import finite, trip_place
from tripscope.schema import KEY, READING_COLUMNS

SIGNALS = [c for c in READING_COLUMNS if c not in (KEY, "second")]
#: Length of the stretches that trips are cut into, in multiples of the longest gap that is bridged.
_STRETCH = 20
#: Readings that one task brings to even spacing, about; with all their neighbouring values they take 1 to 2 KB each.
ROWS_PER_TASK = 250_000


def _turn(start: Column, end: Column) -> Column:
    """The signed way from one heading to another by the shorter arc, clockwise if both are equal."""
    ahead = F.pmod(end - start, F.lit(360.0))
    return F.when(F.round(ahead, 6) <= F.round(360 - ahead, 6), ahead).otherwise(ahead - 360)


def resample(repaired: DataFrame, step: float = 1.0, max_gap: float = 30.0, key: str = KEY) -> DataFrame:
    """One reading at each multiple of ``step`` seconds, each signal on a straight line between measured values.

    A signal is NULL where its neighbouring values are over ``max_gap`` seconds apart; times without any signal give
    no row. Headings turn by the shorter arc. Trips are cut into stretches of time that also hold the values up to
    ``max_gap`` before and after, so one shuffle suffices and no task needs a whole trip.
    There are more tasks the more readings there are, which bounds the memory of each.
    """
    if step <= 0 or max_gap <= 0:
        raise ValueError("step and max_gap must be above 0")
    width = _STRETCH * max_gap
    stretches = F.sequence(F.floor((F.col("second") - max_gap) / width), F.floor((F.col("second") + max_gap) / width))
    tasks = max(int(repaired.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-repaired.count() // ROWS_PER_TASK))
    cut = repaired.where(finite("second")).withColumn("_stretch", F.explode(stretches)).repartition(tasks, key, "_stretch")
    place = trip_place()
    one = cut.groupBy(key, "_stretch", "second").agg(*[F.min_by(c, F.when(finite(c), place)).alias(c) for c in SIGNALS])

    own = Window.partitionBy(key, "_stretch")
    measured = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("second").alias("at"), F.col(c).alias("value"))) for c in SIGNALS}
    so_far = own.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    later = own.orderBy(F.desc("second")).rowsBetween(Window.unboundedPreceding, -1)
    rows = one.select(
        key, "_stretch", "second", F.lead("second").over(own.orderBy("second")).alias("_next"),
        *[F.last(m, ignorenulls=True).over(so_far).alias(f"_from_{c}") for c, m in measured.items()],
        *[F.last(m, ignorenulls=True).over(later).alias(f"_to_{c}") for c, m in measured.items()],
    )
    first, end = F.ceil(F.col("second") / step), F.ceil(F.col("_next") / step)
    times = F.when((F.col("_next") - F.col("second") <= max_gap) & (first < end), F.sequence(first, end - 1)).when(first * step == F.col("second"), F.array(first))
    grid = rows.withColumn("_count", F.explode(times)).withColumn("_time", F.col("_count") * F.lit(float(step))).where(F.floor(F.col("_time") / width) == F.col("_stretch"))

    def at_time(c: str) -> Column:
        a, b = F.col(f"_from_{c}"), F.col(f"_to_{c}")
        way = _turn(a.value, b.value) if c == "Bearing" else b.value - a.value
        found = F.when(a["at"] == F.col("_time"), a.value).when(b["at"] - a["at"] <= max_gap, a.value + way * (F.col("_time") - a["at"]) / (b["at"] - a["at"]))
        return F.pmod(F.round(F.pmod(found, F.lit(360.0)), 9), F.lit(360.0)) if c == "Bearing" else F.round(found, 9)

    found = grid.select(key, F.col("_time").alias("second"), *[at_time(c).alias(c) for c in SIGNALS])
    return found.dropna("all", subset=SIGNALS)
