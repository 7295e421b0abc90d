"""Language identification with bitmask n-gram filters.

All languages share one Bloom filter whose cells are bit-sliced: a cell holds one bit per language, so the
AND of an n-gram's cells names every language that contains it at once. A text's language is the one with
most contained n-grams, after subtracting the hits its filter's density gives by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tripscope.llm import texts
from tripscope.session import stored

UNDETERMINED = "und"
#: Labelled documents per language, about, that the filters learn from, and n-grams that each language puts in them.
SAMPLE_PER_LANGUAGE = 2000
GRAMS_PER_LANGUAGE = 6000
CELLS = 1 << 18
_STEP = 1 << 19
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
#: A-Z in lower case, a-z and bytes of non-ASCII letters as they are, all else a blank.
_FOLD = np.array([i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i > 127 else 32 for i in range(256)], np.uint32)


@dataclass
class LanguageFilter:
    """``cells[c, w]`` holds bit l of word w if language 64 w + l set cell c."""

    languages: list[str]
    cells: np.ndarray

    @property
    def by_chance(self) -> np.ndarray:
        """Per language, the share of unseen n-grams that its bits let through."""
        return np.array([self.bits(self.cells, i).mean() ** len(_MULTIPLIERS) for i in range(len(self.languages))])

    @staticmethod
    def bits(cells: np.ndarray, language: int) -> np.ndarray:
        return (cells[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)


def _slots(grams: np.ndarray, cells: int) -> list[np.ndarray]:
    shift = np.uint64(64 - (cells.bit_length() - 1))
    wide = grams.astype(np.uint64)
    return [(wide * m) >> shift for m in _MULTIPLIERS]


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four-byte n-gram at each position, and whether its middle is inside a word."""
    x = _FOLD[data]
    n = max(0, len(x) - 3)
    return x[:n] | x[1 : n + 1] << 8 | x[2 : n + 2] << 16 | x[3 : n + 3] << 24, (x[1 : n + 1] != 32) & (x[2 : n + 2] != 32)


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_PER_LANGUAGE, grams: int = GRAMS_PER_LANGUAGE) -> LanguageFilter:
    """Fit the filters on about ``sample`` labelled texts per language, or all if there are fewer, by a hash of their id.

    Rows with a null text or language teach nothing. Only ``grams`` n-grams per language reach the driver.
    """
    rows = texts.documents(labelled, id_col, text_col, F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    shares = stored(rows.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("share")), "language-shares")
    chosen = rows.join(shares, "lang").where((F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)) & F.col("text").isNotNull())

    def count(batch: pa.RecordBatch) -> dict:
        langs = np.array(batch.column("lang").to_pylist(), object)
        data, at = texts.raw(batch.column("text"))
        found: dict = {"lang": [], "gram": [], "n": []}
        for lang in set(langs):
            parts = [data[at[i] : at[i + 1]] for i in np.flatnonzero(langs == lang)]
            gram, inside = _grams(np.concatenate([x for p in parts for x in (p, np.full(3, 32, np.uint8))]))
            values, n = np.unique(gram[inside], return_counts=True)
            found["lang"] += [lang] * len(values)
            found["gram"] += values.tolist()
            found["n"] += n.tolist()
        return found

    counts = texts.per_slice(chosen, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= grams).select("lang", "gram", "n").toPandas()
    languages = list(top.groupby("lang")["n"].sum().sort_values(ascending=False, kind="stable").index)
    cells = np.zeros((CELLS, max(1, -(-len(languages) // 64))), np.uint64)
    for i, lang in enumerate(languages):
        for slot in _slots(top["gram"][top["lang"] == lang].to_numpy(), CELLS):
            cells[slot, i // 64] |= np.uint64(1) << np.uint64(i % 64)
    return LanguageFilter(languages, cells)


def _popcounts(data: np.ndarray, at: np.ndarray, found: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the contained n-grams of each language and all its n-grams."""
    hits, total = np.zeros((len(at) - 1, len(found.languages))), np.zeros(len(at) - 1)
    starts, ends = at[:-1], np.maximum(at[1:] - 3, at[:-1])
    for low in range(0, len(data), _STEP):
        grams, inside = _grams(data[low : low + _STEP + 3])
        high = low + len(grams)
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")
        a, b = np.clip(starts[first:last], low, high) - low, np.clip(ends[first:last], low, high) - low
        within = lambda x: (c := np.concatenate([[0], np.cumsum(x, dtype=np.int64)]))[b] - c[a]
        one, two = _slots(grams, len(found.cells))
        masks = found.cells[one] & found.cells[two]
        total[first:last] += within(inside)
        for i in range(len(found.languages)):
            hits[first:last, i] += within(found.bits(masks, i).astype(bool) & inside)
    return hits, total


def identify(frame: DataFrame, learnt: LanguageFilter, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """The language of each whole text: ``id``, ``lang_pred``, ``score`` and, if asked to carry it, the input ``row``.

    The score is the share of the text's n-grams that fit the language.

    A text that is null or has no letter is undetermined (``und``, score 0). A text whose n-grams fit no
    language, or fit several equally, gets the one of them with most training text. Without learnt languages every text is
    undetermined. Repeated rows each give a row.
    """
    shared = frame.sparkSession.sparkContext.broadcast(learnt)
    chance = learnt.by_chance
    sent = ["id", "text", "rest"] if carry else ["id"]
    kept = lambda batch: {c: batch.column(c) for c in sent}

    def work(batch: pa.RecordBatch) -> dict:
        found = shared.value
        column = batch.column("text")
        data, at = texts.raw(column)
        letters = np.concatenate([[0], np.cumsum((_FOLD[data] != 32) & (data < 128))])
        known = (letters[at[1:]] - letters[at[:-1]]) > 0
        for i in np.flatnonzero(~known & (at[1:] > at[:-1])):
            known[i] = any(c.isalpha() for c in column[int(i)].as_py())
        if not found.languages:
            return kept(batch) | {"lang_pred": [UNDETERMINED] * batch.num_rows, "score": [0.0] * batch.num_rows}
        hits, total = _popcounts(data, at, found)
        fitting = np.clip((hits - total[:, None] * chance) / (1 - chance), 0, None)
        best = fitting.argmax(1)
        score = np.minimum(1, fitting[np.arange(len(best)), best] / np.maximum(total, 1))
        names = [found.languages[i] if ok else UNDETERMINED for i, ok in zip(best, known)]
        return kept(batch) | {"lang_pred": names, "score": np.where(known, score, 0.0)}

    others = [c for c in frame.columns if c != text_col]
    rest = [F.struct(F.lit(0).alias("none"), *others).alias("rest")] if carry else []
    rows = texts.documents(frame, id_col, text_col, *rest)
    schema = StructType([*(rows.schema[c] for c in sent), *StructType.fromDDL("lang_pred string, score double")])
    found = texts.per_slice(rows, work, schema)
    if not carry:
        return found
    row = F.struct(*((F.col("text") if c == text_col else F.col("rest")[c]).alias(c) for c in frame.columns))
    return found.select("id", "lang_pred", "score", row.alias("row"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the labelled documents.

    ``held_out`` marks the quarter, by a checksum of the id, that the filters never saw.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 4 == 2
    learnt = learn(docs.where(~held_out("doc_id")))
    found = identify(docs, learnt)
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")
