"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division follows IEEE rules explicitly because ANSI mode
raises on a zero divisor even for doubles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.schema import TIEBREAK_COLUMNS

INF = float("inf")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, infinities included, passes."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ieee_divide(num, den) -> Column:
    """``num / den`` with x/0 = +-infinity by the sign of x and 0/0 = NULL."""
    num, den = col_(num), col_(den)
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num > 0, F.lit(INF))
        .when(num < 0, F.lit(-INF))
        .otherwise(F.lit(None).cast("double"))
    )


def norm3(x, y, z) -> Column:
    """Euclidean norm of three columns; NULL if any is NULL."""
    x, y, z = col_(x), col_(y), col_(z)
    return F.sqrt(x * x + y * y + z * z)


def doubled_degrees_atan(num, den) -> Column:
    """``atan(num / den) * 360 / pi``: nonzero/0 gives +-180 and 0/0 NULL."""
    return F.atan(ieee_divide(num, den)) * F.lit(360.0 / math.pi)


def finite_or_zero(c) -> Column:
    """NULL, NaN and +-infinity become 0, as model inputs require."""
    c = col_(c)
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(0.0)).otherwise(c.cast("double"))


def seeded_unit_hash(seed, key) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and ``key``.

    The first 13 hex digits of md5 give 52 uniform bits, so every value is a
    distinct double and the order of two keys never depends on partitioning.
    """
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), col_(key).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(2 ** 52))


def finite(c) -> Column:
    """Whether a value is neither NULL, NaN nor infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def trip_place(tiebreak=TIEBREAK_COLUMNS) -> Column:
    """A value that sorts readings of one trip and second in trip order, NULLs last."""
    return F.struct(*[part for i, c in enumerate(tiebreak) for part in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))])
