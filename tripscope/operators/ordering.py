"""Trip order without putting a whole trip into one task.

Every per-reading window of the project (position, previous reading, centred
rolling mean) follows *trip order*: readings of one trip by time, ties broken
by the other sensor columns, NULL times last. A plain
``Window.partitionBy(trip)`` would send each trip to a single task, and one
device that never closes its trip can hold a large share of all readings.

Instead the readings are range-partitioned on the full order key, so a long
trip spreads over many balanced partitions, and each partition's share of a
trip becomes a *block*. Positions come from a per-block count and a running
sum over the (small) block table. Windows then run per block; the few
readings a block needs from its neighbours (``context`` rows before and
after) are copied in from the partition edges, a set of at most
``2 * context`` rows per partition. No step holds more than one partition's
worth of readings, whatever the size of a trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.schema import KEY, TIEBREAK_COLUMNS, TIME
from tripscope.session import temporary_path

PART = "_part"
IDX = "_idx"
HALO = "_halo"
POS = "_pos"
TRIP_ROWS = "_trip_rows"


def order_key(key: str = KEY, time: str = TIME, tiebreak: Sequence[str] = TIEBREAK_COLUMNS) -> list[Column]:
    """Sort expressions of trip order: key, time, then tie-breaks, NULLs last."""
    return [F.col(key).asc_nulls_last(), F.col(time).asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in tiebreak
    ]


def rank_rows(
    df: DataFrame,
    key: str = KEY,
    time: str = TIME,
    tiebreak: Sequence[str] = TIEBREAK_COLUMNS,
    partitions: int | None = None,
) -> DataFrame:
    """Range-partition and sort by trip order; add the partition and a global index.

    ``_idx`` grows with trip order across the whole table: its high bits are
    the partition number and its low bits the row's place in the sorted
    partition. Rows equal in every order column are interchangeable, so a
    retried task that sorts them differently yields the same results.

    The partition count is explicit (default ``spark.sql.shuffle.partitions``)
    so adaptive execution keeps it as planned. Range bounds come from a
    sample whose seed Spark derives per plan branch, so callers that use the
    result more than once must first store it (see :func:`stored_ranking`).
    """
    keys = order_key(key, time, tiebreak)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(PART, F.spark_partition_id())
        .withColumn(IDX, F.monotonically_increasing_id())
    )


STORED: list[str] = []


def stored_ranking(ranked: DataFrame) -> DataFrame:
    """Write ranked rows once to the shared folder and read them back.

    Afterwards ``_part`` and ``_idx`` are stored values, identical for every
    branch that reads them and for every retried task, and lineage is cut.
    The folder is new for every call and recorded in ``STORED``.
    """
    path = temporary_path(ranked.sparkSession, "trip-order")
    ranked.write.mode("errorifexists").parquet(path)
    STORED.append(path)
    return ranked.sparkSession.read.parquet(path)


def release_stored(spark, since: int) -> None:
    """Delete the stored rankings this process made after ``len(STORED)`` was ``since``.

    Call it only once every result that reads them has been written.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while len(STORED) > since:
        path = jvm.org.apache.hadoop.fs.Path(STORED.pop())
        path.getFileSystem(conf).delete(path, True)


def block_table(ranked: DataFrame, key: str = KEY) -> DataFrame:
    """One row per (trip, partition) with the offset of the block inside its trip.

    Its size is bounded by trips + partitions, whatever the number of readings;
    the running sum runs per trip over at most one row per partition.
    """
    blocks = ranked.groupBy(key, PART).agg(F.min(IDX).alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(PART)
    return blocks.select(
        key,
        PART,
        (F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_first") + 1).alias("_base"),
        F.sum("_n").over(Window.partitionBy(key)).alias(TRIP_ROWS),
    )


def context_rows(ranked: DataFrame, context: int) -> DataFrame:
    """Copies of the readings that blocks need from neighbouring partitions.

    For each partition ``q``, the ``context`` rows just before its first row
    and just after its last row in trip order are copied with ``_part = q``
    and ``_halo = true``. They are found among the first and last ``context``
    rows of every partition (at most ``2 * context`` rows per partition), so
    the single ordered window over them stays small. A copy that lands in a
    partition without its trip meets no block and is discarded later.
    """
    bounds = ranked.groupBy(PART).agg(F.min(IDX).alias("_lo"), F.max(IDX).alias("_hi"))
    edges = ranked.join(F.broadcast(bounds), PART).where(
        (F.col(IDX) < F.col("_lo") + context) | (F.col(IDX) > F.col("_hi") - context)
    ).drop("_lo", "_hi")
    from tripscope.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(ranked.sparkSession)
    # At most 2 * context rows per partition: stored once so both directions reuse it.
    ranked_edges = edges.withColumn("_r", F.row_number().over(Window.orderBy(IDX))).checkpoint()
    firsts = ranked_edges.groupBy(PART).agg(F.min("_r").alias("_fr"), F.max("_r").alias("_lr"))
    offsets = F.sequence(F.lit(1), F.lit(context))
    spread = ranked_edges.withColumn("_d", F.explode(offsets))
    before = spread.join(
        firsts.select(F.col(PART).alias("_target"), "_fr"), F.col("_fr") == F.col("_r") + F.col("_d")
    )
    after = spread.join(
        firsts.select(F.col(PART).alias("_target"), "_lr"), F.col("_lr") == F.col("_r") - F.col("_d")
    )
    cols = [c for c in ranked.columns if c != PART]
    halo = before.select(*cols, F.col("_target").alias(PART)).unionByName(
        after.select(*cols, F.col("_target").alias(PART))
    )
    return halo.withColumn(HALO, F.lit(True))


def ordered_blocks(
    df: DataFrame,
    context: int = 2,
    key: str = KEY,
    time: str = TIME,
    tiebreak: Sequence[str] = TIEBREAK_COLUMNS,
    block_extra: DataFrame | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Readings with trip positions, ready for per-block windows, and the block keys.

    Adds ``_pos`` (1-based place in trip order among all the trip's rows),
    ``_trip_rows``, ``_part``, ``_idx`` and ``_halo`` (true for context
    copies, which callers drop after their windows). ``block_extra`` is an
    optional per-trip table joined onto the blocks, so trip statistics reach
    readings through the small block table rather than a join on the trip key.
    Windows should use :func:`block_window`. The second result lists the
    (trip, partition) pairs, for joining other trip statistics back later.
    """
    ranked = stored_ranking(rank_rows(df, key, time, tiebreak, partitions))
    blocks = block_table(ranked, key)
    pairs = blocks.select(key, PART)
    if block_extra is not None:
        blocks = blocks.join(block_extra, key, "left")
    rows = ranked.withColumn(HALO, F.lit(False)).unionByName(context_rows(ranked, context))
    joined = rows.join(blocks, [key, PART])
    return joined.withColumn(POS, F.col(IDX) + F.col("_base")).drop("_base"), pairs


def block_window(key: str = KEY) -> Window:
    """Window of one block ordered by trip order: use with row frames."""
    return Window.partitionBy(key, PART).orderBy(IDX)

