"""A prefix trie of conversations: which openings conversations share, and how much text that makes redundant.

The trie is built in containers. A container holds the conversations below one head, an opening that they share;
while it is too large for one task it bursts into containers of longer heads. What remains is sorted and swept
into nodes, and the nodes of the heads themselves are summed up from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.session import ship_package, stored

#: Turns below a head from which its container bursts.
CONTAINER_TURNS = 200_000
#: Characters that stand for one turn in a path (120 bits of a hash of its role and text).
_STEP = 20


def _turn_id(role: Column, text: Column) -> Column:
    return F.base64(F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 30)))


def _opening(turns: Column | str) -> Column:
    """A key of a path's first turns."""
    return F.md5(F.expr(f"substring(path, 1, {_STEP} * {turns})"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as one string, and how many bytes of text each turn has."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv"), F.struct("turn", role.alias("role"), _turn_id(role, text).alias("id"), F.octet_length(text).alias("size")).alias("x"))
    ordered = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("x")).alias("x"))
    found = ordered.select("conv", F.array_join("x.id", "").alias("path"), F.col("x.size").alias("sizes"))
    if conversations is not None:
        found = stored(found, "told-conversations")
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv")).where("conv is not null").distinct()
        silent = ids.join(found.select("conv"), "conv", "left_anti")
        found = found.union(silent.select("conv", F.lit(""), F.array().cast("array<int>")))
    return stored(found, "conversation-paths")


def _distinct(paths: DataFrame) -> DataFrame:
    """One conversation of each path, the smallest, with the number of all of them and a checksum of their ids.

    A checksum needs its ids in one row, so a task reads through the ids of a path; it keeps none of them.
    """

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, conv, n, seen = None, None, 0, hashlib.sha256()
        out: list[tuple] = []
        pack = lambda: pa.RecordBatch.from_pydict(dict(zip(("conv", "n", "ends"), map(list, zip(*out)))))
        for batch in batches:
            for name, i in zip(batch.column("key").to_pylist(), batch.column("conv").to_pylist()):
                if name != key:
                    if n:
                        out.append((conv, n, seen.hexdigest()))
                    key, conv, n, seen = name, i, 0, hashlib.sha256()
                seen.update(b",%d" % i if n else b"%d" % i)
                n += 1
            if len(out) > 10_000:
                yield pack()
                out.clear()
        if n:
            out.append((conv, n, seen.hexdigest()))
            yield pack()

    keyed = paths.select(F.md5("path").alias("key"), "conv")
    summed = keyed.repartition("key").sortWithinPartitions("key", "conv").mapInArrow(sum_up, "conv long, n long, ends string")
    return stored(summed.join(paths, "conv").withColumn("turns", F.size("sizes")), "distinct-paths")


def _burst(found: DataFrame, limit: int) -> DataFrame:
    """Choose each path's head, ``top`` turns long, so that no container has over ``limit`` turns below its head.

    Each round lengthens the heads of oversized containers by twice as many next turns as the round before, so
    that a long common opening takes few rounds.
    """
    found, step = found.withColumn("top", F.least(F.lit(1), "turns")).withColumn("head", _opening("top")), 1
    while True:
        full = found.groupBy("head").agg(F.sum(F.col("turns") - F.col("top")).alias("below")).where(F.col("below") > limit).select("head", F.lit(step).alias("more"))
        full = stored(full, "full-containers")  # at most one in ``limit`` turns
        if full.isEmpty():
            return found
        found = found.join(full, "head", "left").withColumn("top", F.least("turns", F.col("top") + F.coalesce("more", F.lit(0))))
        found = found.withColumn("head", _opening("top")).drop("more")
        step *= 2


_NODE = "head string, conv long, depth long, parent long, n long, children long, leaves long, saved long, ends string, path string, sizes array<int>"


def _sweep(rows: list[dict]) -> Iterator[tuple]:
    """The nodes of one container, given its distinct paths in order; the head comes first, with what is below it."""
    top = rows[0]["top"]
    size, depth, parent, least, n, ends = [0], [top], [-1], [None], [0], [None]
    open_nodes, before = [0], rows[0]["path"][: top * _STEP]
    for row in rows:
        path, shared = row["path"], top
        while shared < len(open_nodes) - 1 + top and path.startswith(before[shared * _STEP : (shared + 1) * _STEP], shared * _STEP):
            shared += 1
        del open_nodes[shared - top + 1 :]
        for d in range(shared, row["turns"]):
            parent.append(open_nodes[-1])
            open_nodes.append(len(size))
            size.append(row["sizes"][d])
            depth.append(d + 1)
            least.append(None)
            n.append(0)
            ends.append(None)
        end = open_nodes[-1]
        least[end], n[end], ends[end] = row["conv"], row["n"], row["ends"]
        before = path
    children, leaves, saved = [0] * len(size), [0] * len(size), [0] * len(size)
    for i in range(len(size) - 1, 0, -1):  # nodes come after their parents
        leaves[i] = leaves[i] or 1
        saved[i] += (n[i] - 1) * size[i]
        up = parent[i]
        children[up] += 1
        n[up] += n[i]
        leaves[up] += leaves[i]
        saved[up] += saved[i]
        least[up] = least[i] if least[up] is None else min(least[up], least[i])
    first = rows[0]
    yield first["head"], least[0], top, None, n[0], children[0], leaves[0], saved[0], ends[0], first["path"][: top * _STEP], first["sizes"][:top]
    for i in range(1, len(size)):
        yield first["head"], least[i], depth[i], least[parent[i]] if parent[i] else None, n[i], children[i], leaves[i], saved[i], ends[i], None, None


def _sweep_all(found: DataFrame) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in _NODE.split(",")]
    kinds = [pa.string(), *[pa.int64()] * 7, pa.string(), pa.string(), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        out: list[tuple] = []
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
        for batch in batches:
            for row in batch.to_pylist():
                if rows and row["head"] != rows[0]["head"]:
                    out.extend(_sweep(rows))
                    rows = []
                    if len(out) > 20_000:
                        yield pack()
                        out.clear()
                rows.append(row)
        if rows:
            out.extend(_sweep(rows))
        if out:
            yield pack()

    laid = found.select("head", "top", "turns", "conv", "n", "ends", "path", "sizes").repartition("head").sortWithinPartitions("head", "path")
    return stored(laid.mapInArrow(run, _NODE), "container-nodes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The prefix trie of conversations, one row per node.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may list further ``conv_id`` that have no
    turns. A node stands for an opening (a sequence of roles and texts) that at least one conversation starts
    with, its members; the root, at depth 0, for the empty one. Returns ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (the parent's smallest member; null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of its subtree, itself included), ``saved_tokens`` (bytes of text that members
    repeat in its subtree: each node's members but one, times the bytes of its last text) and ``ends_sha256`` (of
    the ascending ids, comma-joined, of members that end at the node).

    Turns are ordered by ``turn``, null first; ties by role, then by a hash of the text. A null role or text counts
    as empty, and a row without ``conv_id`` as absent; repeated rows are turns of their own. No conversations give no
    nodes. Other columns are ignored. One conversation is the smallest unit of work: it takes some 100 bytes a turn.
    """
    ship_package(turns.sparkSession)
    swept = _sweep_all(_burst(_distinct(_paths(turns, conversations)), container_turns))
    heads = swept.where("path is not null")
    levels = heads.select("conv", "n", "children", "leaves", "saved", "ends", "path", "sizes", F.col("depth").alias("top"), F.explode(F.sequence(F.lit(0).cast("long"), "depth")).alias("depth"))
    here = lambda c: F.when(F.col("depth") == F.col("top"), F.col(c))
    levels = stored(levels.select(
        _opening("depth").alias("key"), F.when(F.col("depth") > 0, _opening("(depth - 1)")).alias("up"), "depth", "conv", "n", "leaves", "saved",
        here("children").alias("children"), here("ends").alias("ends"), F.when(F.col("depth") > 0, F.get("sizes", (F.col("depth") - 1).cast("int"))).alias("size"),
    ), "head-levels")
    nodes = levels.groupBy("key", "up", "depth").agg(
        F.min("conv").alias("conv"), F.sum("n").alias("n"), F.sum("children").alias("children"), F.max("ends").alias("ends"), F.first("size").alias("size")
    )
    below = nodes.where("up is not null").groupBy(F.col("up").alias("key")).agg(F.count("*").alias("heads"))
    nodes = nodes.join(below, "key", "left").withColumn("children", F.coalesce("children", F.lit(0)) + F.coalesce("heads", F.lit(0)))
    nodes = stored(nodes.drop("heads"), "head-nodes")
    # What a node adds to those above it is passed on by the container of its smallest member.
    own = nodes.select("key", "conv", (F.col("children") == 0).cast("long").alias("leaf"), ((F.col("n") - 1) * F.coalesce("size", F.lit(0))).alias("bytes"))
    upwards = Window.partitionBy("conv").orderBy(F.desc("depth"))
    passed = levels.join(own, ["key", "conv"], "left").select(
        "key",
        (F.col("leaves") + F.sum(F.coalesce("leaf", F.lit(0))).over(upwards)).alias("leaves"),
        (F.col("saved") + F.sum(F.coalesce("bytes", F.lit(0))).over(upwards)).alias("saved"),
    )
    nodes = nodes.join(passed.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "key")
    parents = nodes.select(F.col("key").alias("up"), F.col("conv").alias("parent"))
    columns = ["conv", "depth", "parent", "n", "children", "leaves", "saved", "ends"]
    upper = nodes.join(parents, "up", "left").select(columns)
    lower = swept.where("path is null").withColumnRenamed("parent", "inside").join(parents.withColumnRenamed("up", "head"), "head")
    found = upper.union(lower.withColumn("parent", F.coalesce("inside", "parent")).select(columns))
    found = found.withColumn("ends", F.coalesce("ends", F.sha2(F.lit(""), 256)))
    return found.toDF("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
