"""Profiling tables behind the exploratory charts: bins, histograms, densities,
correlations and the principal-component view.

Each is an aggregate over trips or readings. Only fixed-size results (bin
edges, a 17 x 17 covariance matrix, per-label moments) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.expr import INF, finite_or_zero
from tripscope.operators.ranking import interpolated_quantiles
from tripscope.schema import KEY
from tripscope.session import ship_package, stored

MAX_BINS = 50


def duration_bins(trips: DataFrame, key: str = KEY) -> DataFrame:
    """Trips under 40 minutes in right-closed two-minute bins named by lower edge."""
    d = F.col("second_max")
    carried = [c for c in ("label",) if c in trips.columns]
    return trips.where((d > 0) & (d < 2400)).select(
        key, "second_max", *carried, (F.lit(2) * (F.ceil(d / F.lit(120.0)) - F.lit(1))).cast("int").alias("duration_bin")
    )


def label_share_by_duration(labelled_trips: DataFrame, key: str = KEY) -> DataFrame:
    """Trip counts and shares of label 0 and 1 per duration bin."""
    binned = duration_bins(labelled_trips, key)
    counts = binned.groupBy("duration_bin").agg(
        F.count(F.when(F.col("label") == 0, True)).cast("long").alias("trips_0"),
        F.count(F.when(F.col("label") == 1, True)).cast("long").alias("trips_1"),
    ).where((F.col("trips_0") + F.col("trips_1")) > 0)
    total = F.col("trips_0") + F.col("trips_1")
    return counts.select(
        "duration_bin", "trips_0", "trips_1",
        (F.col("trips_0") / total).alias("share_0"), (F.col("trips_1") / total).alias("share_1"),
    )


def histogram_edges(values: DataFrame, column: str, by: str | None = None) -> dict:
    """Freedman-Diaconis bins (at most 50) per group: {group: (lo, hi, k, n)}.

    The count, range and exact interpolated quartiles are aggregates; the
    quartiles read only the value buckets holding the wanted ranks.
    """
    groups = [by] if by else []
    stats = values.where(F.col(column).isNotNull()).groupBy(*groups).agg(
        F.count(column).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")
    ).collect()
    out = {}
    for r in stats:
        g = r[by] if by else None
        n, lo, hi = int(r["n"]), float(r["lo"]), float(r["hi"])
        part = values.where(F.col(by) == g) if by else values
        if n < 2:
            k = 1
        else:
            q25, q75 = interpolated_quantiles(part, column, [0.25, 0.75], n)
            h = 2.0 * (q75 - q25) * n ** (-1.0 / 3.0)
            k = math.floor(math.sqrt(n)) if h == 0 else math.ceil((hi - lo) / h)
        k = max(1, min(MAX_BINS, k))
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        out[g] = (lo, hi, k, n)
    return out


def histogram(values: DataFrame, column: str, by: str | None = None, edges: dict | None = None) -> DataFrame:
    """Density histogram: ``bin, lower, upper, count, density`` (plus ``by``).

    Bins are equal-width from min to max, closed on the left, the last also
    on the right; density = count / (n * width), so densities integrate to 1.
    ``edges`` may give explicit ``{group: (lo, hi, k, n)}`` instead of the rule.
    """
    spark = values.sparkSession
    if edges is None:
        from tripscope.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
        # The rule reads the values several times; store the one or two columns once.
        values = values.select(column, *([by] if by else [])).checkpoint()
        edges = histogram_edges(values, column, by)
    rows = []
    for g, (lo, hi, k, n) in edges.items():
        width = (hi - lo) / k
        for i in range(1, k + 1):
            rows.append((g, i, lo + (i - 1) * width, lo + i * width if i < k else hi, k, lo, width, n))
    gtype = dict(values.dtypes).get(by, "string") if by else "string"
    grid = spark.createDataFrame(
        rows, f"_g {gtype}, bin int, lower double, upper double, _k int, _lo double, _w double, _n bigint"
    )
    params = grid.select("_g", "_k", "_lo", "_w").distinct()
    x = F.col(column)
    tagged = values.where(x.isNotNull()).select((F.col(by) if by else F.lit(None).cast(gtype)).alias("_g"), x.alias("_x"))
    tagged = tagged.join(F.broadcast(params), tagged["_g"].eqNullSafe(params["_g"])).drop(params["_g"])
    # Division may round a value across an edge: compare with the edges as they are reported.
    near = tagged.withColumn("_b", F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + 1)
    edge = lambda i: F.col("_lo") + i * F.col("_w")
    moved = F.when(F.col("_x") < edge(F.col("_b") - 1), F.col("_b") - 1).when(F.col("_x") >= edge(F.col("_b")), F.col("_b") + 1).otherwise(F.col("_b"))
    binned = near.select(
        "_g", F.least(F.greatest(moved, F.lit(1)), F.col("_k")).cast("int").alias("bin")
    ).groupBy("_g", "bin").agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(binned, (grid["_g"].eqNullSafe(binned["_g"])) & (grid["bin"] == binned["bin"]), "left")
    out = out.select(
        grid["_g"], grid["bin"], "lower", "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "_n", "_w",
    ).withColumn("density", F.col("count") / (F.col("_n") * F.col("_w")))
    cols = ([F.col("_g").alias(by)] if by else []) + ["bin", "lower", "upper", "count", "density"]
    return out.select(*cols)


def kernel_density(values: DataFrame, column: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on a 100-point grid per group, Scott bandwidth.

    h = s * n^(-1/5) with s the sample std; the grid spans min - 3h to
    max + 3h. Each distinct value adds its kernel, times its number of rows, to every grid point of its group;
    the sums are combined map-side, one row per group and point.
    """
    stats = values.where(F.col(column).isNotNull()).groupBy(by).agg(
        F.count(column).alias("_n"), F.stddev_samp(column).alias("_s"),
        F.min(column).alias("_lo"), F.max(column).alias("_hi"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("_a", F.col("_lo") - 3 * F.col("_h")).withColumn(
        "_step", ((F.col("_hi") + 3 * F.col("_h")) - F.col("_a")) / F.lit(float(points - 1))
    )
    distinct = values.where(F.col(column).isNotNull()).groupBy(by, F.col(column).alias("_x")).agg(F.count("*").alias("_w"))
    grid = distinct.join(F.broadcast(stats), by).select(by, "_x", "_w", "_h", "_n", "_a", "_step", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    gx = F.col("_a") + (F.col("point") - 1) * F.col("_step")
    z = (gx - F.col("_x")) / F.col("_h")
    contrib = grid.select(by, "point", gx.alias("x"), (F.col("_w") * F.exp(-z * z / 2)).alias("_k"), "_n", "_h")
    dens = contrib.groupBy(by, "point").agg(
        F.first("x").alias("x"), F.sum("_k").alias("_sum"), F.first("_n").alias("_n"), F.first("_h").alias("_h")
    )
    return dens.select(
        by, F.col("point").cast("int"), "x",
        (F.col("_sum") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def _cross_products(variables: Sequence[str], shifts: dict, by: str | None):
    """Per batch and group, moments of every ordered pair over the rows that have both values."""
    d = len(variables)

    def run(batches):
        for batch in batches:
            groups = batch.groupby(by, dropna=False) if by else [(None, batch)]
            for group, rows in groups:
                x = rows[list(variables)].to_numpy(dtype=float)
                have = np.isfinite(x)
                full = have.astype(float)
                centred = np.where(have, x - np.asarray(shifts[group]), 0.0)
                low = np.stack([np.where(have & have[:, [j]], x, np.inf).min(0, initial=np.inf) for j in range(d)], axis=1)
                high = np.stack([np.where(have & have[:, [j]], x, -np.inf).max(0, initial=-np.inf) for j in range(d)], axis=1)
                i, j = (k.ravel() for k in np.indices((d, d)))
                found = {
                    "a": i, "b": j, "n": (full.T @ full).ravel(), "x": (centred.T @ full).ravel(), "y": (full.T @ centred).ravel(),
                    "xx": ((centred**2).T @ full).ravel(), "yy": (full.T @ centred**2).ravel(), "xy": (centred.T @ centred).ravel(),
                    "low_x": low.ravel(), "high_x": high.ravel(), "low_y": low.T.ravel(), "high_y": high.T.ravel(),
                }
                out = pd.DataFrame(found)
                if by:
                    out.insert(0, by, group)
                yield out

    return run


def correlation_matrix(table: DataFrame, variables: Sequence[str], by: str | None = None) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair: ``[by,] a, b, r``.

    For each pair only rows where both values are present and finite count; r is NULL with fewer than two such
    rows or if either value is the same in all of them. Tasks reduce their rows to one small matrix per group,
    and the matrices are added up. Values are centred at their group's mean first, so that sums keep precision;
    the means, one row per group, are the only values on the driver. ``by`` should have few values.
    """
    keys = [by] if by else []
    values = [F.when(~F.isnan(F.col(c).cast("double")) & (F.abs(F.col(c)) != F.lit(INF)), F.col(c).cast("double")).alias(c) for c in variables]
    finite = stored(table.select(*keys, *values), "correlated")
    means = finite.groupBy(*keys).agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in variables]).collect()
    shifts = {row[by] if by else None: [row[c] for c in variables] for row in means}
    ship_package(table.sparkSession)
    sums = ["n", "x", "y", "xx", "yy", "xy"]
    kind = f"{by} {dict(finite.dtypes)[by]}, " if by else ""
    schema = kind + "a int, b int, " + ", ".join(f"{c} double" for c in [*sums, "low_x", "high_x", "low_y", "high_y"])
    parts = finite.mapInPandas(_cross_products(variables, shifts, by), schema)
    total = parts.groupBy(*keys, "a", "b").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.min(f"low_{c}").alias(f"low_{c}") for c in "xy"], *[F.max(f"high_{c}").alias(f"high_{c}") for c in "xy"]
    )
    spread = F.sqrt((F.col("xx") - F.col("x") * F.col("x") / F.col("n")) * (F.col("yy") - F.col("y") * F.col("y") / F.col("n")))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / spread))
    defined = (F.col("n") >= 2) & (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    names = F.array(*map(F.lit, variables))
    return total.select(*keys, F.get(names, "a").alias("a"), F.get(names, "b").alias("b"), F.when(defined, F.when(F.col("a") == F.col("b"), 1.0).otherwise(r)).alias("r"))


def standardize(trips: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """Z-scores with the population std; NULL and infinities first become 0; sd 0 gives 0.

    The means and deviations are one aggregate row, applied as literals.
    """
    clean = trips.select(key, *[finite_or_zero(c).alias(c) for c in columns])
    stats = clean.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).collect()[0]
    out = []
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or not s or math.isnan(s):
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(float(m))) / F.lit(float(s))).alias(c))
    return clean.select(key, *out)


def principal_components(z: DataFrame, columns: Sequence[str], k: int = 2) -> np.ndarray:
    """Top-``k`` unit eigenvectors of the covariance of centred columns (k x d).

    The d x d cross-product matrix is one aggregate; the eigen-decomposition
    of that small matrix runs on the driver. Each component's sign makes its
    largest-magnitude loading positive.
    """
    d = len(columns)
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(columns) for j, b in enumerate(columns) if j >= i]
    row = z.agg(F.count(F.lit(1)).alias("n"), *aggs).collect()[0]
    n = int(row["n"])
    m = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            m[i, j] = m[j, i] = (row[f"p{i}_{j}"] or 0.0) / max(n - 1, 1)
    w, v = np.linalg.eigh(m)
    order = np.argsort(w)[::-1][:k]
    comps = v[:, order].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    return comps


def project(z: DataFrame, columns: Sequence[str], comps: np.ndarray, key: str = KEY) -> DataFrame:
    """Dot products of each row with the components: ``pc1``, ``pc2``, ..."""
    outs = []
    for i, c in enumerate(comps):
        expr = sum((F.col(col) * F.lit(float(w)) for col, w in zip(columns, c)), F.lit(0.0))
        outs.append(expr.alias(f"pc{i + 1}"))
    return z.select(key, *outs)
