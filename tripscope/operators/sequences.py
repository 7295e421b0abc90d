"""Fixed-width per-trip inputs: reading sequences for the network and top-k scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.schema import KEY, SEQ16


def trip_sequences(enriched: DataFrame, maxlen: int = 200, key: str = KEY) -> DataFrame:
    """One row per trip: ``values``, ``maxlen`` x 16 scaled channels, reading after reading.

    ``enriched`` must carry ``_pos`` and ``_trip_rows`` (see ``enrich``): the
    trip's last ``maxlen`` rows in trip order are kept by a filter before
    any grouping, so each trip sends at most ``maxlen`` rows to the
    aggregate however long it is. Shorter trips get zero readings in front;
    NULL channel values become 0.
    """
    channels = F.array(*[
        F.coalesce(F.col(c) / F.lit(d) if d != 1.0 else F.col(c), F.lit(0.0)).cast("double") for c, d in SEQ16
    ])
    tail = enriched.where(F.col("_pos") > F.col("_trip_rows") - maxlen).select(
        key, F.struct(F.col("_pos").alias("p"), channels.alias("v")).alias("_r")
    )
    grouped = tail.groupBy(key).agg(F.array_sort(F.collect_list("_r")).alias("_rs"))
    width = len(SEQ16)
    flat = F.flatten(F.transform("_rs", lambda r: r["v"]))
    pad = F.array_repeat(F.lit(0.0), F.lit(maxlen * width) - F.size(flat))
    return grouped.select(key, F.concat(pad, flat).alias("values"))


def top_scores(df: DataFrame, score: str, k: int = 5, key: str = KEY, trips: DataFrame | None = None) -> DataFrame:
    """Each trip's ``k`` largest non-NULL ``score`` values, descending, as ``val_1..val_k``.

    Equal scores and repeated rows count separately; missing places are 0.
    ``row_number() <= k`` becomes a group limit with a partial step before the
    shuffle, so a long trip sends at most ``k`` rows per partition. Trips of
    ``trips`` (default: all trips of ``df``) without any score get zeros.
    """
    w = Window.partitionBy(key).orderBy(F.col(score).desc())
    ranked = df.where(F.col(score).isNotNull()).select(key, score).withColumn("_r", F.row_number().over(w))
    top = ranked.where(F.col("_r") <= k).groupBy(key).agg(
        *[F.max(F.when(F.col("_r") == i, F.col(score))).alias(f"val_{i}") for i in range(1, k + 1)]
    )
    base = (trips if trips is not None else df).select(key).distinct()
    out = base.join(top, key, "left")
    return out.select(key, *[F.coalesce(F.col(f"val_{i}"), F.lit(0.0)).cast("double").alias(f"val_{i}") for i in range(1, k + 1)])
