"""Removal of long byte strings that occur more than once in a corpus, by sorting suffixes in ranges.

Suffixes are dealt to ranges by their leading bytes, at splitters sampled from the corpus; each range is sorted,
and equal neighbours are repeats. A splitter never parts equal suffixes: those that share its leading bytes are
told apart by their fingerprint.

Sorting every suffix would take many times the corpus in space. A first round therefore sorts only the suffixes
at anchors, positions that every string of the sought length contains and that its content alone determines.
It settles stretches of text that recur as a whole. A second round sorts single suffixes where only part of such
a stretch may recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import blocks as b
from tripscope.session import ensure_checkpoint_dir

#: Blocks that give sampled splitters, and leading bytes taken from each.
_SAMPLED_BLOCKS, _SAMPLES = 64, 1000
_PLACE = np.uint64((1 << 31) - 1)  # more than the bytes of any text; equal hashes above them are told apart by place
_WHOLE, _ANCHOR, _SINGLE = 11, 12, 13


def _leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first eight bytes from each position as a number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    found = np.zeros(len(at), np.uint64)
    for i in range(8):
        found = found << np.uint64(8) | padded[at + i]
    return found


def _range_of(splitters: np.ndarray, leading: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low, high = np.searchsorted(splitters, leading, "left"), np.searchsorted(splitters, leading, "right")
    return low + (keys % (high - low + 1).astype(np.uint64)).astype(np.int64)


@dataclass
class _Stretches:
    """Runs of neighbouring strings of the sought length that share their anchor."""

    first: np.ndarray  # start of the first and of the last string
    last: np.ndarray
    whole: np.ndarray  # fingerprint of the text that the run's strings cover
    anchor: np.ndarray  # fingerprint of the text at the anchor
    place: np.ndarray  # the anchor
    hashes: b.Substrings


def _stretches(block: b.Block, length: int) -> _Stretches:
    gram = max(1, min(64, length // 3))
    n = len(block.data)
    hashes = b.Substrings(b.BYTE_VALUES[block.data])
    empty = np.zeros(0, np.int64)
    if n < length:
        return _Stretches(empty, empty, empty.astype(np.uint64), empty.astype(np.uint64), empty, hashes)
    found = hashes.windows(gram, _ANCHOR)
    least = found & ~_PLACE
    least |= np.arange(len(least), dtype=np.uint64)
    least = b.sliding_minimum(least, length - gram + 1)
    valid = b.covered(block.at[:-1], np.maximum(block.at[:-1], block.at[1:] - length + 1), len(least))  # inside one text
    new = np.append(True, (least[1:] != least[:-1]) | (valid[1:] != valid[:-1]))
    new[block.at[:-1][block.at[:-1] < len(new)]] = True
    cut = np.flatnonzero(new)
    first, last = cut, np.append(cut[1:], len(new)) - 1
    first, last = first[valid[cut]], last[valid[cut]]
    place = (least[first] & _PLACE).astype(np.int64)
    return _Stretches(first, last, hashes.hash(first, last + length, _WHOLE), found[place], place, hashes)


def _open(found: _Stretches, block: b.Block, reply: b.Reply, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which stretches recur whole, and the start and fingerprint of each single string still to compare.

    A recurring stretch takes part in the second round once, in the first block that has it, since its strings
    may recur in stretches that don't.
    """
    here, leads = b.repeated(found.whole)
    elsewhere, owner = reply.smallest(found.whole, block.number)
    recurs = here | elsewhere
    likely = b.repeated(found.anchor)[0] | reply.smallest(found.anchor, 0)[0]
    chosen = likely & (~recurs | leads & (owner == block.number))
    starts = b.ranges(found.first[chosen], found.last[chosen] + 1)
    return recurs, starts, found.hashes.hash(starts, starts + length, _SINGLE)


def remove_repeats(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Cut every byte that is in a string of ``length`` bytes which also starts anywhere else in the corpus.

    Returns ``id``, ``size`` (bytes of the text), ``spans`` (start and length of each maximal cut run, in bytes)
    and ``kept``, the other bytes. Strings never reach from one text into another, overlapping occurrences
    count, and all are judged on the input. A null text counts as empty; repeated rows repeat each other; null
    ids stay null; other columns are not carried. While a text is processed it takes about 60 times its size.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    packed = b.pack(frame, id_col, text_col)
    parts = b.parts_for(packed)
    sampled = [r.block for r in packed.select("block").orderBy(F.xxhash64("block")).limit(_SAMPLED_BLOCKS).collect()]

    def sample(block: b.Block) -> Iterator[dict]:
        if len(block.data):
            at = np.linspace(0, len(block.data) - 1, min(len(block.data), _SAMPLES)).astype(np.int64)
            yield {"leading": _leading(block.data, at).view(np.int64)}

    rows = b.map_blocks(packed.where(F.col("block").isin(sampled)), sample, "leading long").toPandas()
    leading = np.sort(rows["leading"].to_numpy(np.int64).view(np.uint64))
    splitters = leading[np.linspace(0, len(leading), parts + 1)[1:-1].astype(np.int64)] if len(leading) else leading

    def stretches(block: b.Block) -> Iterator[dict]:
        found = _stretches(block, length)
        keys = np.concatenate([found.whole, found.anchor])
        part = _range_of(splitters, np.tile(_leading(block.data, found.place), 2), keys)
        yield from b.deal(block, keys, np.full(len(keys), block.number), part)

    def singles(block: b.Block, reply: b.Reply) -> Iterator[dict]:
        _, starts, keys = _open(_stretches(block, length), block, reply, length)
        yield from b.deal(block, keys, np.full(len(keys), block.number), _range_of(splitters, _leading(block.data, starts), keys))

    def cut(block: b.Block, reply: b.Reply, second: b.Reply) -> Iterator[dict]:
        found = _stretches(block, length)
        recurs, starts, keys = _open(found, block, reply, length)
        again = starts[b.repeated(keys)[0] | second.smallest(keys, 0)[0]]
        ends = np.concatenate([found.last[recurs], again]) + length
        gone = b.covered(np.concatenate([found.first[recurs], again]), ends, len(block.data))
        edge = np.zeros(len(gone) + 1, bool)
        edge[block.at] = True
        begins = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
        ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
        kept = np.concatenate([[0], np.cumsum(~gone)])[block.at]
        spans = pa.StructArray.from_arrays([pa.array(begins - block.at[np.searchsorted(block.at, begins, "right") - 1]), pa.array(ends - begins)], ["start", "length"])
        yield {
            "id": block.column_of_ids(),
            "size": np.diff(block.at),
            "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, block.at), pa.int32()), spans),
            "kept": pa.Array.from_buffers(pa.binary(), len(block.ids), [None, pa.py_buffer(kept.astype(np.int32).tobytes()), pa.py_buffer(block.data[~gone].tobytes())]),
        }

    first = b.shared_keys(b.map_blocks(packed, stretches, b.KEYS), parts).checkpoint()
    second = b.shared_keys(b.map_blocks(packed, singles, b.KEYS, first), parts)
    return b.map_blocks(packed, cut, "id long, size long, spans array<struct<start: long, length: long>>, kept binary", first, second)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere, as counts and a checksum."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x.length).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
