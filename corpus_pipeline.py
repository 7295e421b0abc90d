"""From raw documents to token ids: the stages of a training corpus, each over all that the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import contamination, encoding, language, lines, simhash
from tripscope.session import stored

#: A text gets a missing language only if at least this share of it fits one.
FITTING = 0.2


def _carried(docs: DataFrame) -> DataFrame:
    """Key, text and a row number beside the whole input row, so that no input column can clash with a stage's own."""
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), F.struct("*").alias("input"))


def _given_back(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    return found.select(*(changed.get(c, F.col("input")[c]).alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject texts without a language (null or without letters) and fill in missing languages where one fits.

    Texts in languages that no label names stay. Repeated rows each stay, an empty table stays empty.
    """
    found = language.identify(_carried(docs), language.learn(docs), carry=True).where(F.col("lang_pred") != language.UNDETERMINED)
    found = found.select(F.col("row")["input"].alias("input"), F.when(F.col("score") >= FITTING, F.col("lang_pred")).alias("found"))
    return _given_back(found, docs.columns, lang=F.coalesce(F.col("input")["lang"], "found"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of line runs; a document goes if no text is left of it. A null text stays null."""
    found = lines.remove_earlier_lines(_carried(docs)).where("n_removed = 0 or text rlike '\\\\S'")
    return _given_back(found, docs.columns, text=F.col("text"), n_chars=F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies, and one row if several have that id.

    Rows are told apart by a key of their own, as ids can be null or repeated; null counts as the largest id.
    """
    keyed = stored(_carried(docs), "keyed-documents")
    groups = simhash.near_duplicates(keyed, "row", shingle=3, distance=3).select(F.col("id").alias("row"), "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(keyed.select("row", "doc_id"), "row").groupBy("component").agg(F.min(order)["row"].alias("row"))
    copies = stored(groups.select("row").join(first.select("row"), "row", "left_anti"), "near-copies")  # few, so texts need no shuffle
    return _given_back(keyed.join(copies, "row", "left_anti"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; others of the same id stay.

    Items of fewer words than a shingle are common phrases, whose presence is no leak; they drop nothing.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    items = items.where(F.size(contamination.shingles("text")[0]) >= contamination.SHINGLE_WORDS)
    rows = _carried(docs)
    found = stored(contamination.find_items(rows, items).select("id", "content").distinct(), "leaks")
    kept = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("content")), "left_anti")
    return _given_back(kept, docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document and the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encoding.decode(encoding.encode(docs, tokenizer), tokenizer)
    return found.select(F.col("id").alias("doc_id"), "tokens", F.size("tokens").cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmarks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
