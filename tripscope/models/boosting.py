"""Gradient-boosted trees for two classes, fitted on rows that stay spread over the cluster.

Each feature is cut into at most 100 bins, so a row takes one byte per feature. Rows are packed into NumPy blocks;
for each level of a tree every task adds up its rows' residuals by node, feature and bin, and the driver, which sees
these sums only, picks the splits. Residuals are rounded to a fixed step: their sums are exact in any order, so a fit
depends on the rows alone and not on how tasks share them.

As in MLlib, the first tree predicts the class (-1 or 1) and later ones, scaled by the learning rate, the residual
of the logistic loss; a split has the largest gain in squared error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.session import ship_package, stored

#: Rows whose values decide where bins end, rows in a block, and rows that one task handles.
SAMPLE, BLOCK, ROWS_PER_TASK = 20_000, 32_768, 4_000_000
#: Partial sums that the driver adds up itself; more are first added up in tasks.
DIRECT = 64
#: Trees after which margins are computed anew from the stored rows, which keeps Spark's lineage short.
RENEW = 10
#: Residuals are whole multiples of 1 / STEPS. ONE stands for a row: one sum of a block then holds both its rows and their residuals.
STEPS, ONE = 2.0**16, 2.0**36
#: Bin after which a node that has no split sends its rows: none lies above it.
LAST = 255


@dataclass
class Trees:
    """Trees of equal depth; nodes are listed level by level, and rows in bins above a node's ``bins`` go right."""

    edges: list[list[float]]
    depth: int
    features: list[list[int]] = field(default_factory=list)
    bins: list[list[int]] = field(default_factory=list)
    values: list[list[float]] = field(default_factory=list)

    def since(self, first: int) -> Trees:
        return Trees(self.edges, self.depth, self.features[first:], self.bins[first:], self.values[first:])

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Summed values of all trees for binned rows, one column of ``x`` each."""
        total = np.zeros(x.shape[1])
        for features, bins, values in zip(self.features, self.bins, self.values):
            total += np.asarray(values)[nodes(x, features, bins, self.depth)]
        return total

    def probability(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Probability of class 1 from the features' values."""
        return 1.0 / (1.0 + np.exp(-2.0 * self.margins(binned(columns, self.edges))))


def binned(columns: Sequence[np.ndarray], edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.stack([np.searchsorted(e, c).astype(np.uint8) for c, e in zip(columns, edges)])


def nodes(x: np.ndarray, features: Sequence[int], bins: Sequence[int], depth: int) -> np.ndarray:
    """Each row's node among those of level ``depth``."""
    at = np.zeros(x.shape[1], np.uint8)
    for level in range(depth):
        right = np.zeros(x.shape[1], bool)
        for node in range(2**level):
            i = 2**level - 1 + node
            if bins[i] != LAST:
                right |= (at == node) & (x[features[i]] > bins[i])
        at = 2 * at + right
    return at


def bin_edges(values: np.ndarray, counts: np.ndarray, bins: int) -> list[float]:
    """Ends of at most ``bins`` bins with about equally many rows, halfway between neighbouring values."""
    values, place = np.unique(values, return_inverse=True)
    between = (values[:-1] + values[1:]) / 2
    if len(between) < bins:
        return between.tolist()
    below = np.cumsum(np.bincount(place, counts))
    edges, share = [], below[-1] / bins
    for i, edge in enumerate(between):
        target = share * (len(edges) + 1)
        if abs(below[i] - target) < abs(below[i + 1] - target):
            edges.append(float(edge))
    return edges[: bins - 1]


def _packed(edges: list[list[float]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block() -> pd.DataFrame:
            x, y = np.concatenate([b[0] for b in held], axis=1), np.concatenate([b[1] for b in held])
            return pd.DataFrame({"x": [x.tobytes()], "y": [y.tobytes()]})

        held, n = [], 0
        for frame in batches:
            for i in range(0, len(frame), BLOCK):
                part = frame.iloc[i : i + BLOCK]
                if n + len(part) > BLOCK:
                    yield block()
                    held, n = [], 0
                held.append((binned([part[c].to_numpy() for c in part.columns[:-1]], edges), part["label"].to_numpy(np.int8) * 2 - 1))
                n += len(part)
        if n:
            yield block()

    return run


def _unpacked(row) -> tuple:
    y = np.frombuffer(row.y, np.int8)
    return np.frombuffer(row.x, np.uint8).reshape(-1, len(y)), y, np.zeros(len(y)), None


def _with_residuals(trees: Trees):
    """Blocks with the margins of further trees added, and what the next tree has to predict."""

    def run(block: tuple) -> tuple:
        x, y, margin, _ = block
        margin = margin + trees.margins(x)
        residual = 4.0 * y / (1.0 + np.exp(2.0 * y * margin)) if trees.values else y
        return x, y, margin, np.rint(residual * STEPS).astype(np.int32)

    return run


def _sums(features: list[int], bins: list[int], level: int, width: int, smaller: np.ndarray | None):
    """Rows and their residuals by feature, node and bin, added up over a task's blocks.

    Below the root, only the ``smaller`` side (0 or 1) of each node of the level above is added up.
    """

    def run(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
        total = None
        for x, _, _, residual in blocks:
            at = nodes(x, features, bins, level)
            if smaller is not None:
                chosen = np.flatnonzero(at & 1 == smaller[at >> 1])
                x, at, residual = x.take(chosen, axis=1), at[chosen] >> 1, residual[chosen]
            size = width * (1 if smaller is None else len(smaller))
            start, weight = at * np.int64(width), residual + ONE
            both = np.stack([np.bincount(start + column, weight, size) for column in x])
            rows = np.rint(both / ONE)
            found = np.stack([rows, both - rows * ONE])
            total = found if total is None else total + found
        if total is not None:
            yield total

    return run


def best_splits(sums: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature and bin of each node's best split, the mean residual on its two sides, and which side has fewer rows.

    ``sums`` has rows and residuals by feature, node and bin. A node without a gain keeps its rows together, on the left.
    """
    n, s = np.cumsum(sums, axis=-1).transpose(0, 2, 1, 3)
    all_n, all_s = n[:, :1, -1:], s[:, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s**2 / n + (all_s - s) ** 2 / (all_n - n) - all_s**2 / all_n
        gain = np.where((n >= min_leaf) & (all_n - n >= min_leaf), gain, 0.0).reshape(len(n), -1)
        best, node = gain.argmax(axis=1), np.arange(len(n))
        feature, cut = np.divmod(best, n.shape[2])
        left_n, left_s, all_n, all_s = n[node, feature, cut], s[node, feature, cut], all_n[:, 0, 0], all_s[:, 0, 0]
        split = gain[node, best] > 0
        left = np.where(split, left_s / left_n, all_s / all_n)
        right = np.where(split, (all_s - left_s) / (all_n - left_n), left)
    values = np.nan_to_num(np.stack([left, right], axis=1)) / STEPS
    return feature, np.where(split, cut, LAST), values, np.where(split & (2 * left_n < all_n), 0, 1).astype(np.uint8)


def _grown(rows: RDD, edges: list[list[float]], depth: int, min_leaf: int) -> tuple[list[int], list[int], np.ndarray]:
    """One tree on the residuals of ``rows``: the features and bins of its splits and the values of its leaves."""
    features, bins, values = [], [], np.zeros(0)
    width = max(map(len, edges)) + 1
    sums = smaller = None
    for level in range(depth):
        parts = rows.mapPartitions(_sums(features, bins, level, width, smaller))
        found = parts.treeReduce(np.add) if rows.getNumPartitions() > DIRECT else parts.reduce(np.add)
        found = found.reshape(2, len(edges), -1, width)
        if sums is not None:  # the larger side has what the smaller one leaves of their common node
            first = (smaller == 0)[:, None]
            found = np.stack([np.where(first, found, sums - found), np.where(first, sums - found, found)], axis=3)
        sums = found.reshape(2, len(edges), 2**level, width)
        feature, cut, sides, smaller = best_splits(sums, min_leaf)
        features, bins, values = features + feature.tolist(), bins + cut.tolist(), sides.ravel()
    return features, bins, values


def fit_boosted(data: DataFrame, features: Sequence[str], keys: Sequence[str], rounds: int, depth: int, rate: float, bins: int, min_leaf: int) -> Trees:
    """Fit ``rounds`` trees on the columns ``features`` (numbers, never NULL) against ``label``, 0 or 1.

    ``keys`` should tell rows apart; they only help to choose the rows whose values decide where bins end.
    """
    if not 1 <= depth <= 7 or not 2 <= bins <= LAST:
        raise ValueError(f"depth must be 1 to 7 and bins 2 to {LAST}")
    spark = data.sparkSession
    ship_package(spark)
    own = F.xxhash64(*keys, *features).alias("_place")
    data = stored(data.select(*[F.col(c).cast("float") for c in features], F.col("label").cast("int"), own), "training-rows")
    n = data.count()
    if not n:
        raise ValueError("no labelled rows to fit")
    sample = data.where(F.pmod("_place", F.lit(n)) < SAMPLE).groupBy(*features).count().toPandas()
    edges = [bin_edges(sample[c].to_numpy(float), sample["count"].to_numpy(), bins) for c in features]
    blocks = stored(data.drop("_place").mapInPandas(_packed(edges), "x binary, y binary"), "binned-rows")
    tasks = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK))
    packed = blocks.repartition(tasks).rdd.map(_unpacked)
    trees, rows = Trees(edges, depth), None
    for done in range(rounds):
        renew = done % RENEW == 0
        before, rows = rows, (packed if renew else rows).map(_with_residuals(trees.since(0 if renew else done - 1))).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        split_features, split_bins, values = _grown(rows, edges, depth, min_leaf)
        if before is not None:
            before.unpersist()
        trees.features.append(split_features)
        trees.bins.append(split_bins)
        trees.values.append((values * (rate if done else 1.0)).tolist())
    if rows is not None:
        rows.unpersist()
    return trees
