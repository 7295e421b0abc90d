"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint's bits are cut into bands, so that two close fingerprints differ by at most one bit in some band.
In each band the words of a Hamming code are the anchors: every value lies within one bit of an anchor, its
home. A fingerprint is sent to its home and to each anchor that can be home to a value one bit away; close
fingerprints therefore meet at an anchor, where their full distance is checked.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import texts
from tripscope.llm.components import components
from tripscope.session import ensure_checkpoint_dir, ship_package

BITS = 64
_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; zero for a text without words.

    Words are separated by ASCII white space, A-Z count as a-z. A shorter text is one shingle. A bit is set if
    over half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, joined, repeat(_SEED))
    n = len(words) - size + 1
    counts = np.zeros(BITS, np.int64)
    for low in range(0, n, _BLOCK):
        part = np.fromiter(hashes, np.uint64, min(_BLOCK, n - low))
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and signed 64-bit ``print`` of every row's whole text."""

    def work(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
        return {"id": batch.column("id"), "print": found.view(np.int64)}

    return texts.per_slice(texts.documents(frame, id_col, text_col), work, "id long, print long")


def _bands(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each band: so many that a pair at ``distance`` differs by one bit at most in one."""
    edges = np.linspace(0, BITS, distance // 2 + 2).astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]


def _anchors(values: np.ndarray, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The home anchor of each value of ``width`` bits, and all anchors that are home to a value one bit away."""
    checks = width.bit_length() - 1
    column = [i if i < 1 << checks else 0 for i in range(width)]
    syndrome = np.zeros(len(values), np.int64)
    for i, c in enumerate(column):
        syndrome ^= np.where(values >> np.uint64(i) & np.uint64(1), c, 0)
    corrected = lambda s: 1 << s if s else 0
    near = [sorted({corrected(s)} | {1 << i ^ corrected(s ^ c) for i, c in enumerate(column)}) for s in range(1 << checks)]
    home = values ^ np.array([corrected(s) for s in range(1 << checks)], np.uint64)[syndrome]
    moves = [np.array(x, np.uint64) for x in near]
    return home, [v ^ moves[s] for v, s in zip(values, syndrome)]


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct values of ``print`` that differ by at most ``distance`` bits."""

    def meet(batches):
        for batch in batches:
            values = batch.column("print").to_numpy().view(np.uint64)
            for band, (first, width) in enumerate(_bands(distance)):
                home, near = _anchors(values >> np.uint64(first) & np.uint64((1 << width) - 1), width)
                times = [len(x) for x in near]
                anchor = np.concatenate([np.zeros(0, np.uint64), *near])
                at = np.repeat(np.arange(len(values)), times)
                yield pa.RecordBatch.from_pydict({"band": np.full(len(at), band, np.int32), "anchor": anchor.view(np.int64), "print": values[at].view(np.int64), "home": anchor == home[at]})

    ship_package(prints.sparkSession)
    met = prints.select("print").mapInArrow(meet, "band int, anchor long, print long, home boolean")
    home = met.where("home").select("band", "anchor", F.col("print").alias("a"))
    other = met.select("band", "anchor", F.col("print").alias("b"))
    near = home.join(other, ["band", "anchor"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    return near.select("a", "b").distinct()


def near_duplicates(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each row's ``id``, ``print`` and ``component``: the smallest id reachable over close fingerprints.

    Equal fingerprints are merged before any comparison, so copies cost one comparison in all. Texts without
    words share fingerprint zero and are linked like others. Null ids name no component; a component that has
    none but null ids is null. Repeated rows each give a row; other columns are not carried.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    prints = fingerprints(frame, id_col, text_col, shingle).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("rows")).checkpoint()
    roots = components(close_pairs(distinct, distance), "a", "b").withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"), F.sum("rows").alias("members"))
    shared = rooted.join(smallest.where("members > 1"), "root").select("print", "component").checkpoint()
    return prints.join(shared, "print", "left").select("id", "print", F.coalesce("component", "id").alias("component"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to, named by its smallest id."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
