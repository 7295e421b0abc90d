"""Quality rules for documents, with cutoffs that provably reject few good ones.

Each rule compares one measure of a text with a cutoff. Labelled documents show how many good texts a cutoff
would reject. A cutoff is used only if an exact binomial test rules out, at a small joint error level over all
rules and strata, that it rejects more than the allowed share of good texts in its stratum.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import texts
from tripscope.session import stored

#: Good texts that all rules together may reject in a stratum, and the joint chance that any bound is wrong.
FALSE_REJECTIONS = 0.02
ERROR_LEVEL = 0.05
#: Rules: a text is rejected if the measure, a share from 0 to 1, is above the stratum's cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
#: Cutoffs tried, from the most lenient down.
STEPS = 200
WINDOW = 8
_BLANKS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WINDOW)], np.uint64)
MEASURES = "id long, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight that the text has twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    names = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(names[i : i + n] * f for i, f in enumerate(_FACTORS))
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    _, inverse, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[inverse] > 1)
    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(change) > 0).sum())


def measure(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """Counts of each whole text that the rules use; a null text counts as empty.

    Words are separated by ASCII white space. ``n_lines`` are lines with a word, ``n_dup_lines`` those equal to
    an earlier one. Repeated rows each give a row; of other columns, only those named in ``more`` are carried.
    """

    def work(batch: pa.RecordBatch) -> dict:
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            words = text.encode().split()
            lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
            chars = len(text) - sum(map(text.count, _BLANKS))
            rows.append((len(words), chars, sum(map(text.count, _SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated_words(words)))
        names = [f.split(" ")[0] for f in MEASURES.split(", ")[1:]]
        found = dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T))
        return {"id": batch.column("id"), **found, **{c: batch.column(f"more_{c}") for c in more}}

    carried = [F.col(c).cast("string").alias(f"more_{c}") for c in more]
    return texts.per_slice(texts.documents(frame, id_col, text_col, *carried), work, ", ".join([MEASURES, *(f"{c} string" for c in more)]))


def at_most(k: int, n: int, share: float) -> float:
    """The chance of at most ``k`` hits in ``n`` trials of chance ``share``."""
    logs = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(share) + (n - i) * math.log1p(-share) for i in range(k + 1))
    return min(1.0, math.fsum(map(math.exp, logs)))


def cutoffs(measured: DataFrame, labels: DataFrame, stratum_col: str, rejections: float = FALSE_REJECTIONS, error: float = ERROR_LEVEL) -> DataFrame:
    """Per stratum and rule (columns ``stratum`` and one per rule), the strictest cutoff that passes its test.

    ``labels`` has ``id`` and ``good`` (boolean; null rows are ignored). Cutoffs are tried from the most lenient
    down, and the first that fails ends the search, so that no level is spent on the number tried. The error
    level is divided among strata and rules, the allowed share among rules. A rule without a passing cutoff
    gets 1, which rejects nothing.
    """
    good = measured.join(labels.where("good"), "id").select(F.coalesce(stratum_col, F.lit("")).alias("stratum"), *(F.expr(f"int(ceil(least({e}, 1) * {STEPS}))").alias(r) for r, e in RULES.items()))
    long = good.unpivot("stratum", list(RULES), "rule", "step").groupBy("stratum", "rule", "step").agg(F.count("*").alias("n"))
    counts = stored(long, "quality-counts")
    tests = max(1, counts.select("stratum").distinct().count()) * len(RULES)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        found = {"stratum": rows["stratum"].iloc[0]}
        for rule in RULES:
            own = rows[rows["rule"] == rule]
            total, best = int(own["n"].sum()), STEPS
            for step in range(STEPS - 1, -1, -1):
                rejected = int(own["n"][own["step"] > step].sum())
                if at_most(rejected, total, rejections / len(RULES)) > error / tests:
                    break
                best = step
            found[rule] = best / STEPS
        return pd.DataFrame([found])

    chosen = counts.groupBy("stratum").applyInPandas(choose, ", ".join(["stratum string", *(f"{r} double" for r in RULES)]))
    return stored(chosen, "quality-cutoffs")


def judge(measured: DataFrame, chosen: DataFrame, stratum_col: str) -> DataFrame:
    """The measured rows with ``passed``: no rule's measure is above the cutoff of the row's stratum.

    Rows of a stratum without labelled texts pass.
    """
    limits = chosen.select("stratum", F.struct(*RULES).alias("limits"))
    joined = measured.withColumn("stratum", F.coalesce(stratum_col, F.lit(""))).join(limits, "stratum", "left")
    above = [F.expr(e) > F.col("limits")[r] for r, e in RULES.items()]
    return joined.withColumn("passed", ~F.coalesce(F.greatest(*above), F.lit(False))).drop("stratum", "limits")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether it is kept; cutoffs are chosen per language.

    Texts of under 20 words, or with over 30 % of their words in repeated windows, fail whatever the cutoffs.
    """
    measured = stored(measure(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text", "lang"), "measures")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    judged = judge(measured, cutoffs(measured, labels, "lang"), "lang")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(F.col("id").alias("doc_id"), *counts, failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))
