"""Exact global order without a single-partition sort.

Exact samples, splits, ROC curves and quantiles all need ranks over a whole
table. Values are first mapped to an order-preserving bucket (binade and
leading mantissa bits of the double), computed arithmetically per row. A
bucket histogram is a small aggregate; running sums over buckets run on that
small table, and exact work is done only inside the buckets that matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.expr import col_

BUCKET_BITS = 8
# Largest bucket whose distinct values are read on the driver.
READ_LIMIT = 4096
_OFFSET = 1100


def monotone_bucket(x, bits: int = BUCKET_BITS) -> Column:
    """A long that never decreases as the double ``x`` increases.

    It is the binary exponent and the leading ``bits`` mantissa bits of
    |x|, negated for negative values; 0 maps to 0 and +-infinity to the
    extremes. Rounding in ``log2`` at an exact power of two moves a value to
    the neighbouring bucket edge it shares, so order is kept.
    """
    x = col_(x)
    ax = F.abs(x)
    e = F.floor(F.log2(ax))
    frac = ax / F.pow(F.lit(2.0), e) - F.lit(1.0)
    mag = (e + F.lit(_OFFSET)) * F.lit(2 ** bits) + F.floor(frac * F.lit(2 ** bits))
    top = F.lit((2 * _OFFSET + 10) * 2 ** bits)
    return (
        F.when(x.isNull(), F.lit(None))
        .when(x == F.lit(float("inf")), top)
        .when(x == F.lit(float("-inf")), -top)
        .when(x > 0, mag)
        .when(x < 0, -mag)
        .otherwise(F.lit(0))
        .cast("long")
    )


def lowest_n(df: DataFrame, score: str, n: int, tiebreak: str | None = None, bits: int = 12) -> DataFrame:
    """The ``n`` rows with the smallest ``score`` (ties broken by ``tiebreak``), exactly.

    Rows in buckets wholly below the cut are kept by a filter; only the one
    bucket that straddles the cut is sorted. With ``bits`` = 12 a uniform
    score puts at most 1/8192 of the rows in one bucket, and the histogram
    read on the driver has at most 4096 rows per binade.
    """
    if n <= 0:
        return df.limit(0)
    b = "_bucket"
    tagged = df.withColumn(b, monotone_bucket(score, bits))
    counts = sorted(tagged.groupBy(b).count().collect(), key=lambda r: r[0])
    taken, cut, rest = 0, None, 0
    for bucket, c in counts:
        if taken + c >= n:
            cut, rest = bucket, n - taken
            break
        taken += c
    if cut is None:
        return df
    order = [F.col(score)] + ([F.col(tiebreak)] if tiebreak else [])
    below = tagged.where(F.col(b) < cut)
    edge = tagged.where(F.col(b) == cut).orderBy(*order).limit(rest)
    return below.unionByName(edge).drop(b)


def running_totals(
    df: DataFrame,
    order: str,
    sums: Sequence[str],
    descending: bool = False,
    inclusive: bool = True,
    bits: int = 16,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows ordered before (and at) each row, in each group ``by``.

    ``df`` must hold one row per distinct ``order`` value of a group (aggregate first).
    Offsets per bucket come from a window over the bucket table; the running
    sum inside a bucket is a window partitioned by bucket. With 16 mantissa
    bits a bucket spans 1/65536 of a binade, so even densely clustered
    scores spread over many window tasks.
    """
    b = "_bucket"
    sign = -1 if descending else 1
    tagged = df.withColumn(b, monotone_bucket(F.col(order), bits) * F.lit(sign))
    totals = tagged.groupBy(*by, b).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    wb = (Window.partitionBy(*by).orderBy(b) if by else Window.orderBy(b)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, b, *[F.coalesce(F.sum(f"_t_{c}").over(wb), F.lit(0)).alias(f"_o_{c}") for c in sums])
    key = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(*by, b).orderBy(key)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = tagged.join(offsets, [*by, b])
    return out.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(frame), F.lit(0))).alias(f"cum_{c}") for c in sums],
    )


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int]) -> list[float]:
    """Exact values at 0-based ``ranks`` among the non-NULL values of ``column``.

    The column is stored once; ranks are located by narrowing: a bucket
    histogram at 8 mantissa bits shared by all ranks, then, inside each
    chosen bucket only, at 24 and at 40 bits, stopping once a bucket holds at
    most ``READ_LIMIT`` values. A 40-bit bucket holds at most 4,096 distinct
    doubles, so every read of distinct values on the driver is bounded.
    """
    from tripscope.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull()).checkpoint()
    found: dict[int, float] = {}
    _narrow(values, {r: r for r in set(ranks)}, (8, 24, 40), found)
    return [found[r] for r in ranks]


def _narrow(scope: DataFrame, wanted: dict[int, int], levels: Sequence[int], found: dict[int, float]) -> None:
    """Resolve ``wanted`` (rank -> offset inside ``scope``) into ``found``."""
    if not levels:
        _read_values(scope, wanted, found)
        return
    tagged = scope.withColumn("_bucket", monotone_bucket("_v", levels[0]))
    counts = sorted(tagged.groupBy("_bucket").count().collect(), key=lambda r: r[0])
    total = sum(c for _, c in counts)
    per_bucket: dict[int, tuple[int, dict[int, int]]] = {}
    for rank, offset in wanted.items():
        if offset < 0 or offset >= total:
            raise IndexError(f"rank {rank} outside the {total} values")
        seen = 0
        for bucket, c in counts:
            if offset < seen + c:
                per_bucket.setdefault(bucket, (c, {}))[1][rank] = offset - seen
                break
            seen += c
    for bucket, (size, inner) in per_bucket.items():
        part = tagged.where(F.col("_bucket") == bucket).drop("_bucket")
        if size <= READ_LIMIT:
            _read_values(part, inner, found)
        else:
            _narrow(part, inner, levels[1:], found)


def _read_values(scope: DataFrame, wanted: dict[int, int], found: dict[int, float]) -> None:
    distinct = sorted(scope.groupBy("_v").count().collect(), key=lambda r: r[0])
    for rank, offset in wanted.items():
        seen = 0
        for v, c in distinct:
            if offset < seen + c:
                found[rank] = float(v)
                break
            seen += c


def interpolated_quantiles(df: DataFrame, column: str, probs: Sequence[float], n: int) -> list[float]:
    """Quantiles with linear interpolation between order statistics (numpy's default)."""
    import math

    ranks, plan = set(), []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        plan.append((pos, lo, hi))
        ranks.update([lo, hi])
    ranks = sorted(ranks)
    vals = dict(zip(ranks, order_statistics(df, column, ranks)))
    return [vals[lo] + (vals[hi] - vals[lo]) * (pos - lo) for pos, lo, hi in plan]
