"""How the tokens of two tokenizers line up: which of them overlap in a text, and where both end together.

All texts of a slice are aligned at once. One state vector holds, for every text, its current token of each
tokenizer; a step notes the overlap and moves on past whichever token ends first, and finished texts drop out.
No token of either tokenizer reaches over the start of a word, so each distinct word of a slice is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import blocks, texts
from tripscope.session import ship_package, stored

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Tokens after which a long text goes on as another entry of the state vector, at the next common end.
_LANE = 2048
#: More than the ids of a piece vocabulary, to write a pair of ids as one number.
_WIDTH = 1 << 20
#: A blank between words starts a token; one next to other white space may not.
_START = re.compile(r"(?<=\S) (?=\S)")
#: Text bytes that are aligned at once; this takes some 300 times their size in memory.
_SLICE_BYTES = 1 << 20
#: Distinct words that are encoded in one go.
_TOGETHER = 256


class _Tokens:
    """The bytes that each token id stands for."""

    def __init__(self, entries: list[bytes]) -> None:
        self.sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        self._data = np.frombuffer(b"".join(entries), np.uint8)
        self._at = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these tokens in a row."""
        return self._data[blocks.ranges(self._at[ids], self._at[ids] + self.sizes[ids])]


class Tokenizers:
    """A byte-level BPE vocabulary (``a``, a JSON file) and a piece vocabulary with byte fallback (``b``, a model file)."""

    def __init__(self, a: bytes, b: bytes) -> None:
        file = json.loads(a)
        model, special = file["model"], {t["content"] for t in file["added_tokens"]}
        letters = {c: i for i, c in enumerate(texts.byte_letters())}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        made = [bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        order = [ranks[m] for m in made]
        if order != sorted(order):
            raise ValueError("merges must be in the order of their tokens' ids")
        self._bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        entries = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in ranks.items():
            entries[i] = token
        self.a = _Tokens(entries)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=b)
        single = self._pieces.is_byte
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces must not reach over the start of a word")
        self.b = _Tokens([bytes([int(name[1:-1], 16)]) if single(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)])

    def encode(self, words: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """For each tokenizer, the ids of all words and where each word's start; and whether both spell the word.

        Every word is read with a blank in front.
        """
        plain = np.fromiter((w == w.strip() and "▁" not in w for w in words), bool, len(words))
        chosen = [w for w, p in zip(words, plain) if p]
        whole = self._encode_all([" ".join(chosen[i : i + _TOGETHER]) for i in range(0, len(chosen), _TOGETHER)])
        if whole is None:  # words can only be told apart in what they spell if all are spelled unchanged
            plain[:], chosen, whole = False, [], (np.zeros(0, np.int64),) * 2
        alone = [self._encode_all([words[i]]) for i in np.flatnonzero(~plain)]
        spelled = np.ones(len(words), bool)
        spelled[~plain] = [x is not None for x in alone]
        ends = np.cumsum(np.diff(texts.raw(pa.array(chosen, pa.large_string()))[1]) + 1)
        found = []
        for k, tokens in enumerate((self.a, self.b)):
            ids = whole[k]
            size = np.zeros(len(words), np.int64)
            size[plain] = np.diff(np.searchsorted(np.cumsum(tokens.sizes[ids]), ends, "right"), prepend=0)
            others = [x[k] if x else ids[:0] for x in alone]
            size[~plain] = list(map(len, others))
            start = np.zeros(len(words), np.int64)
            start[plain] = np.cumsum(size[plain]) - size[plain]
            start[~plain] = len(ids) + np.cumsum(size[~plain]) - size[~plain]
            found.append((np.concatenate([ids, *others]), np.stack([start, start + size])))
        return found, spelled

    def _encode_all(self, found: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids of all texts in a row, each after a blank, or None if they don't spell that."""
        lead = "".join(f" {t}" for t in found)
        a = self._bytes.encode_ordinary(lead)
        b = list(chain.from_iterable(self._pieces.encode(found, num_threads=1)))
        ids = np.array(a, np.int64), np.array(b, np.int64)
        same = all(tokens.spell(i).tobytes() == lead.encode() for tokens, i in zip((self.a, self.b), ids))
        return ids if same else None


@lru_cache(maxsize=1)
def _tokenizers(a: bytes, b: bytes) -> Tokenizers:
    return Tokenizers(a, b)


@dataclass
class Aligned:
    """Token ids of all texts of a slice, where each text's tokens start, overlaps and common ends."""

    a: np.ndarray
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    links: tuple[np.ndarray, np.ndarray]  # numbers of the A and B tokens that overlap
    cuts: tuple[np.ndarray, np.ndarray]  # numbers of the A and B tokens that end together


def _words(found: pa.Array) -> pa.ListArray:
    """Each text cut at the blanks where every tokenizer starts a token."""
    found = found.fill_null("")
    split = pc.split_pattern(found, " ")
    coded = split.flatten().dictionary_encode()
    edge = np.array([not w or w != w.strip() for w in coded.dictionary.to_pylist()], bool)
    word = np.flatnonzero(edge[coded.indices.to_numpy()])
    unsure = np.unique(np.searchsorted(split.offsets.to_numpy(), word, "right") - 1)  # texts with other white space at a blank
    if not len(unsure):
        return split
    again = [_START.split(t) if t else [] for t in found.take(pa.array(unsure)).to_pylist()]
    order = np.arange(len(split))
    order[unsure] = len(split) + np.arange(len(unsure))
    return pa.concat_arrays([split, pa.array(again, split.type)]).take(pa.array(order))


def align_texts(found: pa.Array, tokenizers: Tokenizers) -> Aligned:
    """Align the tokens of each text, read with a blank in front; a text that they don't spell has none."""
    split = _words(found)
    coded = split.flatten().dictionary_encode()
    word, text = coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
    encoded, spelled = tokenizers.encode(coded.dictionary.to_pylist())
    keep = np.ones(len(split), bool)
    keep[text[~spelled[word]]] = False
    word, text = word[keep[text]], text[keep[text]]
    (a, a_at), (b, b_at) = ((ids[blocks.ranges(*at[:, word])], np.concatenate([[0], np.cumsum(np.bincount(text, at[1][word] - at[0][word], len(split)))]).astype(np.int64)) for ids, at in encoded)
    return Aligned(a, b, a_at, b_at, *_lockstep(np.cumsum(tokenizers.a.sizes[a]), np.cumsum(tokenizers.b.sizes[b]), a_at, b_at))


def _lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> tuple[tuple, tuple]:
    """Overlapping and commonly ending tokens, given the bytes where tokens end and the first token of each text."""
    starts = [a_at[:-1][np.diff(a_at) > 0]]
    for first, end in zip(a_at[:-1][np.diff(a_at) > _LANE], a_at[1:][np.diff(a_at) > _LANE]):
        for tried in range(first + _LANE, end, _LANE):  # a long text must not hold up the others
            near = a_ends[tried : min(tried + _LANE // 2, end - 1)]
            common = np.flatnonzero(b_ends[np.searchsorted(b_ends, near)] == near)
            starts.append(tried + 1 + common[:1])
    a = np.sort(np.concatenate(starts))
    stop = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right") if len(a) else a
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        x, y = a_ends[a], b_ends[b]
        both = x == y
        cuts.append((a[both], b[both]))
        a, b = a + (x <= y), b + (y <= x)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return tuple(map(np.concatenate, zip(*links))), tuple(map(np.concatenate, zip(*cuts)))


def _checksums(found: Aligned) -> list[str]:
    """A checksum of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    a_last, b_last = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    a_last[found.cuts[0]], b_last[found.cuts[1]] = 1, 1
    a_cuts, b_cuts = np.flatnonzero(a_last), np.flatnonzero(b_last)
    row = np.zeros(len(found.a) + len(found.b), np.int64)  # a group's A tokens, then its B tokens
    row[np.arange(len(found.a)) + np.concatenate([[0], b_cuts + 1])[np.cumsum(a_last) - a_last]] = found.a * 3 + a_last
    row[np.arange(len(found.b)) + a_cuts[np.cumsum(b_last) - b_last] + 1] = found.b * 3 + 2 * b_last
    names = _names((int(row.max(initial=0)) // 3 | 4095) + 1)
    at = np.concatenate([[0], np.cumsum(names.sizes[row])])[found.a_at + found.b_at]
    line = memoryview(names.spell(row))
    return [hashlib.sha256(line[i : j - 1]).hexdigest() if i < j else "" for i, j in zip(at, at[1:])]


@lru_cache(maxsize=4)
def _names(n: int) -> _Tokens:
    return _Tokens([f"{i}{mark}".encode() for i in range(n) for mark in ",|;"])


def _broadcast(spark: SparkSession, *paths: str) -> list[Broadcast]:
    ship_package(spark)
    found = []
    for path in paths:
        with open(path, "rb") as file:
            found.append(spark.sparkContext.broadcast(file.read()))
    return found


def align(frame: DataFrame, a: str, b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``groups``: runs of A and B token ids of each text that cover the same bytes, as short as possible.

    ``a`` is a byte-level BPE file, ``b`` a piece model with byte fallback. Texts are read with a blank in front;
    special tokens' names in them are plain text. A null or empty text has no groups, nor has one that a
    tokenizer doesn't spell unchanged; repeated rows each give a row; other input columns are not carried.
    """
    files = _broadcast(frame.sparkSession, a, b)

    def work(batch: pa.RecordBatch) -> dict:
        found = align_texts(batch.column("text"), _tokenizers(*(f.value for f in files)))
        a_cuts, b_cuts = np.sort(found.cuts[0]), np.sort(found.cuts[1])
        cut = lambda ids, ends: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends + 1]), pa.int32()), pa.array(ids, pa.int32()))
        groups = pa.StructArray.from_arrays([cut(found.a, a_cuts), cut(found.b, b_cuts)], ["a", "b"])
        return {"id": batch.column("id"), "groups": pa.ListArray.from_arrays(pa.array(np.searchsorted(a_cuts, found.a_at), pa.int32()), groups)}

    return texts.per_slice(texts.documents(frame, id_col, text_col), work, "id long, groups array<struct<a: array<int>, b: array<int>>>", _SLICE_BYTES)


def _distinct_links(found: Aligned, width: int, pairs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, pair of token ids and number of each kind of link in a text, ordered by text and pair."""
    text = np.searchsorted(found.a_at, found.links[0], "right") - 1
    key = np.sort(text * pairs + found.a[found.links[0]] * width + found.b[found.links[1]])
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first] // pairs, key[first] % pairs, np.diff(np.append(first, len(key)))


_SLICE = (
    "block long, texts array<struct<id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>,"
    "pairs array<struct<pair: long, texts: long>>, links binary"
)


def link_counts(frame: DataFrame, a: str, b: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How firmly the corpus links the tokens of each text, and the corpus's pairs of tokens.

    The first table has a row for each text: ``id``, its numbers of tokens (``n_a``, ``n_b``), groups and links,
    a checksum of its groups, ``n_best`` (links to the B token that most texts link to the same A token, ties
    included) and ``count_sum`` (over its links, how many texts have that pair linked). The second has ``a``,
    ``b``, ``texts`` (how many link them) and ``best``. Odd texts are treated as in :func:`align`.
    """
    files = _broadcast(frame.sparkSession, a, b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = _tokenizers(*(f.value for f in files)), TaskContext.get().partitionId() << 32
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for part in texts.slices(batches, size=_SLICE_BYTES):
            found = align_texts(part.column("text"), tokenizers)
            text, pair, times = _distinct_links(found, _WIDTH, len(tokenizers.a.sizes) * _WIDTH)
            known, inverse, count = np.unique(pair, return_inverse=True, return_counts=True)
            per_text = lambda at: np.bincount(np.searchsorted(found.a_at, at, "right") - 1, minlength=part.num_rows)
            counted = [pa.array(x, pa.int64()) for x in (np.diff(found.a_at), np.diff(found.b_at), per_text(found.cuts[0]), per_text(found.links[0]))]
            rows = pa.StructArray.from_arrays([part.column("id"), *counted, pa.array(_checksums(found), pa.string())], ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            pairs = pa.StructArray.from_arrays([pa.array(known, pa.int64()), pa.array(count, pa.int64())], ["pair", "texts"])
            links = np.concatenate([np.diff(inverse, prepend=0), times, np.diff(text, prepend=0)]).astype(np.int32)  # steps squeeze well
            whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            yield pa.RecordBatch.from_arrays([pa.array([number]), whole(rows), whole(pairs), pa.array([squeeze(links.tobytes())], pa.binary())], ["block", "texts", "pairs", "links"])
            number += 1

    slices = stored(texts.documents(frame, id_col, text_col).mapInArrow(run, _SLICE), "aligned-slices")
    asked = slices.select("block", F.explode("pairs").alias("x")).select("block", "x.*")
    summed = asked.groupBy("pair").agg(F.sum("texts").alias("texts"))
    summed = stored(summed.select(F.expr(f"pair div {_WIDTH}").alias("a"), F.expr(f"pair % {_WIDTH}").alias("b"), "pair", "texts"), "token-pairs")
    most = summed.groupBy("a").agg(F.max("texts").alias("most"))
    pairs = stored(summed.join(most, "a").select("a", "b", "pair", "texts", (F.col("texts") == F.col("most")).alias("best")), "best-pairs")
    reply = asked.select("block", "pair").join(pairs, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", pairs.texts, "best")).alias("reply"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("texts")[i].values
                pair, count, best = (x.to_numpy(zero_copy_only=False) for x in batch.column("reply")[i].values.flatten()) if batch.column("reply")[i].is_valid else [np.zeros(0, np.int64)] * 3
                links = np.frombuffer(zstandard.decompress(batch.column("links")[i].as_py()), np.int32).astype(np.int64).reshape(3, -1)
                order = np.argsort(pair)[np.cumsum(links[0])]
                total = lambda values: pa.array(np.bincount(np.cumsum(links[2]), values * links[1], len(rows)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([*rows.flatten(), total(best[order]), total(count[order])], schema=_RATED)

    answered = slices.select("block", "texts", "links").join(reply, "block", "left").select("texts", "links", "reply")
    return answered.mapInArrow(rate, _RATED_COLUMNS), pairs.drop("pair")


_RATED_COLUMNS = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
_RATED = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _RATED_COLUMNS.split(", ")])


def document_token_links(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of a byte-level and a piece tokenizer line up and how usual their links are."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found, _ = link_counts(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return found.select(F.col("id").alias("doc_id"), *columns)
