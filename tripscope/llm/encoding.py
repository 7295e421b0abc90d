"""Byte-pair encoding of texts with a word-ending vocabulary, and decoding.

Frequent words come from a lexicon of finished encodings, compiled once and memory-mapped by every executor.
Other words are merged pair by pair, in the order of the vocabulary's merge list.
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import texts
from tripscope.llm.blocks import ranges
from tripscope.llm.lexicon import Lexicon, compile_lexicon
from tripscope.session import scratch_path, ship_package, stored

#: Words that the lexicon holds at most; it is tens of MB at this size.
LEXICON_WORDS = 200_000
_COUNTED_AT_ONCE = 400_000
_NONE = np.iinfo(np.int64).max  # the rank of a pair that is never joined
#: White space as the vocabulary's normaliser sees it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How normalised text falls into words.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_BLANK}\p{{L}}\p{{N}}]+")

#: White space for str.split() but not for the vocabulary.
_CONTROLS = regex.compile(r"[\x1c-\x1f]")


class Vocabulary:
    """Tokens, merge ranks and special tokens of a tokenizer file."""

    def __init__(self, content: str) -> None:
        found = json.loads(content)
        model = found["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._width = max(self.tokens) + 1
        pairs = np.array([ids[a] * self._width + ids[b] for a, b in merges], np.int64)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._joined = np.array([ids[a + b] for a, b in merges], np.int64)
        letters = texts.byte_letters()
        self._byte_ids = np.array([ids[c] for c in letters], np.int64)
        self._last_ids = np.array([ids[c + model["end_of_word_suffix"]] for c in letters], np.int64)
        self._cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def words(self, text: str) -> list[str]:
        """The normalised text in pieces between white space; a blank marks special tokens."""
        if self._cut is None or not self._cut.search(text):
            return self._plain(text)
        found, read = [], 0
        for m in self._cut.finditer(text):
            found += [*self._plain(text[read : m.start()]), f" {m[0]}"]
            read = m.end()
        return found + self._plain(text[read:])

    @staticmethod
    def _plain(text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() would end some words with ς
        text = text.lower()
        return WORDS.findall(text) if _CONTROLS.search(text) else text.split()

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the ids of all in a row; a piece may be several words, such as one with its comma."""
        split = [[] if p[0] == " " else WORDS.findall(p) for p in pieces]
        size, ids = self.merge([w for words in split for w in words])
        ends = np.concatenate([[0], np.cumsum(size)])
        at = ends[np.cumsum([0, *map(len, split)])]
        special = [i for i, p in enumerate(pieces) if p[0] == " "]
        size = np.diff(at)
        size[special] = 1
        return size, np.insert(ids, at[special], [self.special[pieces[i][1:]] for i in special])

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all words in a row.

        All words are merged at once: each step joins every word's pair of lowest rank, leftmost first, and words
        without a pair are done.
        """
        data, at = texts.raw(pa.array(words, pa.large_string()))
        ids, live = self._byte_ids[data], np.arange(len(words))
        ids[at[1:] - 1] = self._last_ids[data[at[1:] - 1]]
        sizes, done = np.zeros(len(words), np.int64), []
        rank = self._rank(ids[:-1], ids[1:], at[1:-1] - 1)
        while len(live):
            starts = at[:-1]
            least = np.minimum.reduceat(rank, starts)
            ready = least == _NONE
            if ready.any():
                gone = np.repeat(ready, np.diff(at))
                sizes[live[ready]] = np.diff(at)[ready]
                done.append((live[ready], ids[gone]))
                ids, rank, live, least, at = ids[~gone], rank[~gone], live[~ready], least[~ready], np.concatenate([[0], np.cumsum(np.diff(at)[~ready])])
                if not len(live):
                    break
            first = np.flatnonzero(rank == np.repeat(least, np.diff(at)))
            run = np.flatnonzero(np.diff(first, prepend=-2) != 1)  # in "aaa" the pairs overlap, so every other one is joined
            first = first[(np.arange(len(first)) - np.repeat(run, np.diff(np.append(run, len(first))))) % 2 == 0]
            ids[first] = self._joined[rank[first]]
            keep = np.ones(len(ids), bool)
            keep[first + 1] = False
            place = np.cumsum(keep) - 1
            at = np.append(place[at[:-1]], keep.sum())
            ids, rank, changed = ids[keep], rank[keep], place[first]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            ends = np.zeros(len(ids), bool)
            ends[at[1:] - 1] = True
            inside = changed[~ends[changed]]
            rank[changed] = _NONE
            rank[inside] = self._rank(ids[inside], ids[inside + 1])[: len(inside)]
        order = np.concatenate([w for w, _ in done]) if done else live
        flat = np.concatenate([i for _, i in done]) if done else ids
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return sizes, flat[ranges(starts, starts + sizes)]

    def _rank(self, left: np.ndarray, right: np.ndarray, apart: np.ndarray | None = None) -> np.ndarray:
        """The merge rank of each pair of ids, and one more entry for the last id, which has no pair."""
        key = left.astype(np.int64) * self._width + right
        place = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        found = np.append(np.where(self._pairs[place] == key, self._ranks[place], _NONE), _NONE)
        if apart is not None:
            found[apart] = _NONE
        return found


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name) if name else "")


def word_counts(frame: DataFrame, content: str) -> DataFrame:
    """How often each word occurs in the column ``text``; tasks count ahead of the exchange."""
    ship_package(frame.sparkSession)
    shared = frame.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = _vocabulary(shared.value).words, Counter()
        flush = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})
        for part in texts.slices(batches):
            for text in part.column("text").to_pylist():
                seen.update(split(text or ""))
            if len(seen) > _COUNTED_AT_ONCE:
                yield flush()
                seen.clear()
        yield flush()

    return frame.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ship_lexicon(frame: DataFrame, content: str, words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of ``text``, ``words`` at most, give every executor the file and return its name."""
    spark = frame.sparkSession
    counts = stored(word_counts(frame, content).where("n > 1"), "word-counts").withColumn("level", F.floor(F.log2("n") * 16))
    levels = counts.groupBy("level").agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()  # a few hundred at most
    total = np.cumsum([r["words"] for r in levels])
    fit = [r["level"] for r, t in zip(levels, total) if t <= words]
    frequent = [r.word for r in counts.where(F.col("level") >= min(fit)).select("word").toLocalIterator()] if fit else []
    size, ids = Vocabulary(content).encode(frequent)
    cut = np.cumsum([0, *size]).tolist()
    data = compile_lexicon({w.encode(): ids[i:j].tolist() for w, i, j in zip(frequent, cut, cut[1:])}) if frequent else b""
    if not data:
        return ""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_path(spark, 'lexicon')}/{name}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = system.create(path)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    spark.sparkContext.addFile(system.makeQualified(path).toString())
    return name


def encode(frame: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``id`` and ``tokens``, the token ids of each whole text under the tokenizer file ``tokenizer``.

    Strings of special tokens inside a text become those tokens; none are added. A null or empty text has no
    tokens. Repeated rows each give a row; other columns are not carried.
    """
    content = _content(tokenizer)
    rows = texts.documents(frame, id_col, text_col)
    name = ship_lexicon(rows, content, lexicon_words)
    shared = frame.sparkSession.sparkContext.broadcast(content)

    def work(batch: pa.RecordBatch) -> dict:
        vocabulary, lexicon = _vocabulary(shared.value), _lexicon(name)
        split = [vocabulary.words(t or "") for t in batch.column("text").to_pylist()]
        distinct = list({w for words in split for w in words})
        ranks = lexicon.ranks([w.encode() for w in distinct])
        order = np.argsort(ranks < 0, kind="stable")  # words of the lexicon first
        known = int((ranks >= 0).sum())
        distinct = [distinct[i] for i in order.tolist()]
        number = dict(zip(distinct, range(len(distinct))))
        size, flat = map(np.concatenate, zip(lexicon.encodings(ranks[order[:known]]), vocabulary.encode(distinct[known:])))
        flat = flat.astype(np.int32)
        first = np.cumsum(size) - size
        at = np.fromiter((number[w] for words in split for w in words), np.int64, sum(map(len, split)))
        ends = np.concatenate([[0], np.cumsum(size[at])])
        tokens = flat[np.repeat(first[at] - ends[:-1], size[at]) + np.arange(ends[-1])] if len(at) else flat
        rows = ends[np.concatenate([[0], np.cumsum([len(words) for words in split])])]
        return {"id": batch.column("id"), "tokens": pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(tokens, pa.int32()))}

    return texts.per_slice(rows, work, "id long, tokens array<int>")


def decode(frame: DataFrame, tokenizer: str, tokens_col: str = "tokens") -> DataFrame:
    """The input columns and ``decoded``: the tokens' strings, special ones too, joined by blanks.

    Null ids decode to an empty text, ids outside the vocabulary to nothing. An input column named ``decoded``
    is replaced.
    """
    names = Vocabulary(_content(tokenizer)).tokens
    table = F.split(F.lit("\t".join(names.get(i, "") for i in range(max(names) + 1))), "\t")  # one constant for the plan
    return frame.withColumn("decoded", F.coalesce(F.array_join(F.transform(tokens_col, lambda i: F.get(table, i)), " "), F.lit("")))


def _content(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's token count and checksums of its ids and of the text they decode to."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer), tokenizer)
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
