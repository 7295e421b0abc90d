"""Benchmark items inside documents, found by MinHash containment and verified by exact shingle containment.

An item is a small set of word shingles, a document often a huge one, so their similarity says little; what
counts is the share of the item's shingles that the document has. An item's sketch is its smallest shingle
hashes, so many, by the item's size, that no document can hold the required share of the item and miss the
whole sketch. Documents that hit a sketch are then compared with the item's full shingle set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def shingles(text_col: str, words: int = SHINGLE_WORDS) -> tuple[Column, Column]:
    """Two steps to a text's shingle hashes: of its words, to be named ``words``, and then of their shingles.

    Words are runs of letters and digits, in lower case. A text of fewer words is one shingle; one without words
    has none.
    """
    found = F.filter(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashes = F.transform(found, lambda w: F.xxhash64(w))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.greatest(F.size("words") - (words - 1), F.lit(1))))
    return hashes, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, words)))


def _exploded(frame: DataFrame, keys: list[Column], text_col: str, words: int, *shorter: int) -> DataFrame:
    hashes, joined = shingles(text_col, words)
    if shorter:
        joined = F.concat(joined, *(shingles(text_col, n)[1] for n in shorter))
    return frame.select(*keys, hashes.alias("words")).select("id", "content", F.explode(joined).alias("shingle"))


def find_items(frame: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", words: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a row and an item of which it has at least the share ``containment`` of distinct shingles.

    Returns ``id``, ``content`` (a hash of the text that tells rows of equal id apart), ``item_id``, ``shared``
    and ``containment``. Null texts and texts without words match nothing; null ids are kept as null; repeated
    rows and items give one pair. Other columns are not carried. An item of fewer than ``words`` words is one
    shingle of its own length, which is looked for anywhere in a text. The items' shingles are stored, so that the
    planner knows their size when it chooses between a broadcast and a shuffle.
    """
    keys = lambda i, t: [F.col(i).cast("long").alias("id"), F.xxhash64(t).alias("content")]
    sets = _exploded(items, keys(item_id_col, item_text_col), item_text_col, words).groupBy("id", "content").agg(F.array_sort(F.collect_set("shingle")).alias("all"))
    size = F.size("all")
    sketch = size - F.ceil(size * containment - 1e-9).cast("int") + 1
    sketched = sets.select(F.col("id").alias("item_id"), F.col("content").alias("item"), size.alias("n"), F.posexplode("all").alias("rank", "shingle"), sketch.alias("sketch"))
    known = stored(sketched, "item-shingles")

    lengths = items.select(shingles(item_text_col, words)[0].alias("words")).select(F.size("words").alias("n")).where(f"n between 1 and {words - 1}")
    shorter = sorted(r.n for r in lengths.distinct().collect())

    rows = frame.select(F.col(id_col).alias("given"), F.col(text_col).alias("body"))
    small = known.where("rank < sketch").select("shingle", "item_id", "item")
    hits = _exploded(rows, keys("given", "body"), "body", words, *shorter).join(small, "shingle")
    wanted = stored(hits.select(F.col("id").alias("i"), F.col("content").alias("c")).distinct(), "sketch-hits")
    checked = rows.join(wanted, F.col("given").cast("long").eqNullSafe(F.col("i")) & (F.xxhash64("body") == F.col("c")), "left_semi")
    had = _exploded(checked, keys("given", "body"), "body", words, *shorter).join(known.select("shingle", "item_id", "item", "n"), "shingle")
    counts = had.distinct().groupBy("id", "content", "item_id", "item", "n").agg(F.count("*").alias("shared"))
    return counts.where(F.col("shared") >= F.col("n") * containment - 1e-9).select("id", "content", "item_id", "shared", (F.col("shared") / F.col("n")).alias("containment"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item's shingles found."""
    found = find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "shared", "containment")
