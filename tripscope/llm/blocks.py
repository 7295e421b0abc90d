"""Corpora packed into blocks of whole texts, and a comparison of content keys between blocks.

Finding repeated passages means comparing a fingerprint of nearly every position of a corpus. Blocks keep that
cheap: a task handles the positions of a block as arrays, sends each distinct key once per block, and gets back
those of its keys that other blocks have too. However often a passage repeats, a comparing task therefore reads
one key per block at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm import texts
from tripscope.session import ship_package, temporary_path

#: Text bytes in a block, unless one text is longer, and text bytes whose keys one comparing task gets.
BLOCK_BYTES = 1 << 20
PART_BYTES = 8 << 20
#: Stands for a null id inside blocks; it counts as larger than any other id.
NO_ID = np.iinfo(np.int64).max
_FACTOR = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


class Block:
    """The texts of one block: ids, bytes, and the offsets of the texts in them."""

    def __init__(self, row: dict) -> None:
        self.number: int = row["block"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.at = np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], np.int64))])
        self.data = np.frombuffer(zstandard.decompress(row["packed"], max_output_size=int(self.at[-1]) + 1), np.uint8)

    def column_of_ids(self) -> pa.Array:
        return pa.array(self.ids, mask=self.ids == NO_ID)


def pack(frame: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Store all rows as blocks, laid out by block number so that later joins on it don't move the texts."""
    spark = frame.sparkSession
    ship_package(spark)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for part in texts.slices(batches, size=BLOCK_BYTES):
            data, at = texts.raw(part.column("text"))
            ids = part.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"block": [number], "size": [len(data)], "ids": [ids.tobytes()], "sizes": [np.diff(at).tobytes()], "packed": [squeeze(data.tobytes())]})
            number += 1

    name, n = f"blocks_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = texts.documents(frame, id_col, text_col).mapInArrow(make, "block long, size long, ids binary, sizes binary, packed binary")
    made.repartition(n, "block").write.bucketBy(n, "block").option("path", temporary_path(spark, "blocks")).saveAsTable(name)
    return spark.table(name)


def parts_for(blocks: DataFrame) -> int:
    """So many comparing tasks that each gets the keys of about ``PART_BYTES`` of text."""
    return max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // PART_BYTES))


def map_blocks(blocks: DataFrame, work: Callable[..., Iterator[dict]], schema: str, *replies: DataFrame) -> DataFrame:
    """Apply ``work(block, reply...)`` to each block and the keys and values that each reply holds for it."""
    for i, reply in enumerate(replies):
        gathered = reply.groupBy("block").agg(F.collect_list("keys").alias(f"keys{i}"), F.collect_list("values").alias(f"values{i}"))
        blocks = blocks.join(gathered, "block", "left")
    count = len(replies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
                given = [Reply(row[f"keys{j}"], row[f"values{j}"]) for j in range(count)]
                for made in work(Block(row), *given):
                    yield pa.RecordBatch.from_pydict(made)

    return blocks.mapInArrow(run, schema)


class Reply:
    """The keys of a block that other blocks have too, with the smallest value any block gave for each, if sent."""

    def __init__(self, keys: list[bytes] | None, values: list[bytes] | None) -> None:
        found, smallest = np.frombuffer(b"".join(keys or []), np.uint64), np.frombuffer(b"".join(values or []), np.int64)
        order = np.argsort(found)
        self.keys, self.values = found[order], smallest[order] if len(smallest) else np.zeros(len(found), np.int64)

    def smallest(self, keys: np.ndarray, otherwise: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Whether other blocks have each key, and its smallest value, or ``otherwise`` if they don't."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.broadcast_to(otherwise, len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, np.where(known, self.values[at], otherwise)


KEYS = "block long, part int, keys binary, values binary"


def deal(block: Block, keys: np.ndarray, values: np.ndarray, part: np.ndarray) -> Iterator[dict]:
    """A block's distinct keys with their smallest values, one row for each part; equal keys have equal parts."""
    order = np.lexsort((values, keys, part))
    keys, values, part = keys[order], values[order], part[order]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (part[1:] != part[:-1])
    keys, values, part = keys[first], values[first], part[first]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = [*cuts[1:], len(keys)]
    if len(cuts):
        yield {
            "block": np.full(len(cuts), block.number),
            "part": part[cuts].astype(np.int32),
            "keys": [keys[a:b].tobytes() for a, b in zip(cuts, ends)],
            "values": [values[a:b].tobytes() for a, b in zip(cuts, ends)],
        }


def shared_keys(dealt: DataFrame, parts: int, smaller: bool = False) -> DataFrame:
    """For each block, those of its keys that another block has too, and each one's smallest value.

    With ``smaller``, only the keys for which another block has a smaller value, without the values.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, values, sizes = [], [], [], []
        for batch in batches:
            block.append(batch.column("block").to_numpy())
            for key, value in zip(batch.column("keys"), batch.column("values")):
                keys.append(np.frombuffer(key.as_buffer(), np.uint64))
                values.append(np.frombuffer(value.as_buffer(), np.int64))
                sizes.append(len(keys[-1]))
        if not sizes:
            return
        owner, key, value = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(keys), np.concatenate(values)
        numbers = np.concatenate(block)
        keys.clear(), values.clear()
        order = np.argsort(key, kind="stable")
        key, value, owner = key[order], value[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(starts, len(key)))
        smallest = np.repeat(np.minimum.reduceat(value, starts), count)
        many = smallest < value if smaller else np.repeat(count > 1, count)
        key, smallest, owner = key[many], smallest[many], owner[many]
        order = np.argsort(owner, kind="stable")
        key, smallest, owner = key[order], smallest[order], owner[order]
        for i in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1):
            if len(i):
                yield pa.RecordBatch.from_pydict({"block": [int(numbers[owner[i[0]]])], "keys": [key[i].tobytes()], "values": [b"" if smaller else smallest[i].tobytes()]})

    return dealt.repartitionById(parts, "part").mapInArrow(compare, "block long, keys binary, values binary")


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values; another salt gives unrelated ones."""
    x = x ^ np.uint64(salt * _FACTOR % (1 << 64))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


class Substrings:
    """Hashes of any substrings of a sequence, from one pass over it."""

    def __init__(self, items: np.ndarray) -> None:
        self._sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * _powers(_FACTOR, len(items)), out=self._sums[1:])
        self._back = _powers(pow(_FACTOR, -1, 1 << 64), len(items) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts], salt)

    def windows(self, width: int, salt: int = 0) -> np.ndarray:
        """The hashes of all substrings of ``width`` items, from first to last."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._back[: len(self._sums) - width], salt)


#: A random odd number for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64), 1) | np.uint64(1)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all half-open ranges, one range after the other."""
    size = ends - starts
    return np.repeat(starts - (np.cumsum(size) - size), size) + np.arange(size.sum())


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the half-open ranges."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    found, span = values, 1
    while span * 2 <= width:
        found, span = np.minimum(found[:-span], found[span:]), span * 2
    return found if span == width else np.minimum(found[: span - width], found[width - span :])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs twice or more, and whether it is the first of its kind."""
    _, first, inverse, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(keys), bool)
    leads[first] = True
    return count[inverse] > 1, leads
