"""Removal of long word sequences that an earlier document has, found by recompression.

Rounds of recompression name pairs of neighbouring symbols, words at first, by what they stand for. Whether two
neighbours pair up depends on their names alone, so equal passages get equal symbols everywhere but near their
ends, in every task, without any exchange. Each passage of the sought length keeps some high-level symbols in
its middle; the one of lowest hash is its witness. Only passages whose witness another document shares are then
compared themselves, which verifies the repeat.

Runs of one word stay unpaired: a name for a whole run would differ between passages that cut the run at
different places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import blocks as b
from tripscope.session import ensure_checkpoint_dir

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_WITNESS, _PASSAGE = 21, 22
_NONE = np.uint64((1 << 64) - 1)


def _words(block: b.Block) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of each word, and the index of each text's first word with the total at the end."""
    inside = ~_SPACE[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.at] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return b.Substrings(b.BYTE_VALUES[block.data]).hash(starts, ends), np.searchsorted(starts, block.at)


def rounds_for(length: int) -> int:
    """As many rounds as leave two whole symbols in the middle of any passage.

    After r rounds a symbol has up to 2^r words and depends on up to 2^r - 1 words beside it.
    """
    return max(0, max(r for r in range(12) if r == 0 or 5 * 2**r - 3 <= length))


def recompress(names: np.ndarray, first: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols after some rounds of pairing, and the word at which each starts; texts never pair up."""
    start = np.arange(len(names))
    for r in range(rounds):
        left = b.mix(names, 100 + r) >> np.uint64(63) == 0
        opens = np.zeros(len(start) + 1, bool)
        opens[np.searchsorted(start, first)] = True
        pair = np.zeros(len(start), bool)
        pair[:-1] = left[:-1] & ~left[1:] & ~opens[1:-1]
        names = names.copy()
        at = np.flatnonzero(pair)
        names[at] = b.mix(names[at] * np.uint64(0xD6E8FEB86659FD93) + names[at + 1], 200 + r)
        keep = np.ones(len(start), bool)
        keep[at + 1] = False
        names, start = names[keep], start[keep]
    return names, start


def _passages(first: np.ndarray, length: int) -> np.ndarray:
    return b.ranges(first[:-1], np.maximum(first[:-1], first[1:] - length + 1))


def _witnesses(names: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each passage's first word and its witness: the pair of symbols of lowest hash in its middle.

    Pairs of symbols that stand for few words count as higher, since many unrelated texts have them.
    """
    rounds = rounds_for(length)
    margin, widest = 2**rounds - 1, 2**rounds
    symbols, start = recompress(names, first, rounds)
    starts = _passages(first, length)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    after = np.append(start[2:], [len(names)] * min(2, len(start)))
    found = np.full(len(names), _NONE)
    pairs = b.mix(symbols[:-1] * np.uint64(0xA0761D6478BD642F) + symbols[1:], _WITNESS) >> np.uint64(2)
    short = (after - start)[: len(pairs)] < 5
    found[start[:-1]] = pairs | short.astype(np.uint64) << np.uint64(62)
    width = length - 2 * margin - 2 * widest + 1
    least = b.sliding_minimum(found, width)
    return starts, least[starts + margin]


def remove_earlier_passages(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Cut every word that is in a passage of ``length`` words which also starts in a row of smaller id.

    Words are separated by ASCII white space and compared as they are. Returns ``id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by blanks. All passages are judged on the input. A null
    text has no words; rows of equal id don't affect each other; a null id counts as larger than all others;
    other columns are not carried.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    packed = b.pack(frame, id_col, text_col)
    parts = b.parts_for(packed)
    part_of = lambda keys: (b.mix(keys, 7) % np.uint64(parts)).astype(np.int64)

    def owners(block: b.Block, first: np.ndarray, at: np.ndarray) -> np.ndarray:
        return block.ids[np.searchsorted(first, at, "right") - 1]

    def witnesses(block: b.Block) -> Iterator[dict]:
        names, first = _words(block)
        _, keys = _witnesses(names, first, length)
        yield from b.deal(block, keys, np.full(len(keys), block.number), part_of(keys))

    def likely(block: b.Block, reply: b.Reply) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        names, first = _words(block)
        starts, keys = _witnesses(names, first, length)
        chosen = starts[reply.smallest(keys, 0)[0] | b.repeated(keys)[0]]
        return first, chosen, b.Substrings(names).hash(chosen, chosen + length, _PASSAGE), owners(block, first, chosen)

    def passages(block: b.Block, reply: b.Reply) -> Iterator[dict]:
        _, _, keys, ids = likely(block, reply)
        yield from b.deal(block, keys, ids, part_of(keys))

    def cut(block: b.Block, reply: b.Reply, second: b.Reply) -> Iterator[dict]:
        first, starts, keys, ids = likely(block, reply)
        order = np.lexsort((ids, keys))
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        smallest = np.empty_like(ids)
        smallest[order] = ids[order][new][np.cumsum(new) - 1] if len(keys) else ids
        later = starts[(smallest < ids) | second.smallest(keys, 0)[0]]
        kept = ~b.covered(later, later + length, int(first[-1]))
        words = (block.data[i:j].tobytes().split() for i, j in zip(block.at, block.at[1:]))
        yield {
            "id": block.column_of_ids(),
            "n_words": np.diff(first),
            "n_removed": np.diff(np.concatenate([[0], np.cumsum(~kept)])[first]),
            "kept": [b" ".join(compress(w, kept[i:j].tolist())).decode() for w, i, j in zip(words, first, first[1:])],
        }

    first = b.shared_keys(b.map_blocks(packed, witnesses, b.KEYS), parts).checkpoint()
    second = b.shared_keys(b.map_blocks(packed, passages, b.KEYS, first), parts, smaller=True)
    return b.map_blocks(packed, cut, "id long, n_words long, n_removed long, kept string", first, second)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier documents, as counts and a checksum."""
    found = remove_earlier_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
