"""Removal of runs of lines that occurred before in a corpus, by prefix doubling over line names.

Every line gets a name from its content. Doubling rounds turn the names of the 1, 2, 4, ... lines from each
position into one name, and two of these that overlap name a run of any length. The shortest runs with enough
characters that start or end at the lines of a longer repeated run cover it and repeat with it, so only they are
compared. The first run of a name stays; the same run is deleted at all later positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import ensure_checkpoint_dir

#: Runs shorter than this stay, so that headings and list marks don't count as copies.
MIN_CHARS = 40
#: Doubling rounds at most; a text can't have so many lines that it needs more.
ROUNDS = 30
_LAST = (1 << 63) - 1


def _power(r: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), r)


def _doubled(levels: Column, r: Column, min_chars: int) -> Column:
    """The levels and one more, with runs twice as long as those of level ``r``, if any of these is too short."""
    runs, step = F.get(levels, r), _power(r)

    def pair(run: Column, i: Column) -> Column:
        after = F.get(runs, i + step)
        return F.struct(F.xxhash64(run["name"], after["name"]).alias("name"), (run["size"] + after["size"]).alias("size"))

    longer = F.transform(F.slice(runs, F.lit(1), F.greatest(F.size(runs) - step, F.lit(0))), pair)
    return F.when(F.exists(runs, lambda run: run["size"] < min_chars), F.concat(levels, F.array(longer))).otherwise(levels)


def line_runs(frame: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """The shortest runs of lines with enough characters that start, and that end, at each line of each text.

    Columns: ``id`` and ``content``, which name the row, ``name``, ``at``, ``lines`` and ``again``, whether the same
    lines also start further up in the text.
    """
    names = F.transform(F.split(text_col, "\n"), lambda x: F.struct(F.xxhash64(x).alias("name"), F.length(x).cast("long").alias("size")))
    doubled = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.array(names), lambda levels, r: _doubled(levels, r, min_chars))
    found = frame.select(*_row_key(id_col, text_col), doubled.alias("levels"))
    run = lambda r, at: F.get(F.get("levels", r), at)

    def shortest(next_at: Callable[[Column, Column, Column], Column], first: Callable[[Column, Column], Column]) -> Column:
        """One run for each line: as many lines as are too short, longest steps first, and one more."""

        def longest_short(i: Column) -> Column:
            def add(short: Column, r: Column) -> Column:
                size = short["size"] + run(r, next_at(i, short["lines"], _power(r)))["size"]
                return F.when(size < min_chars, F.struct((short["lines"] + _power(r)).alias("lines"), size.alias("size"))).otherwise(short)

            start = F.struct(F.lit(0).alias("lines"), F.lit(0).cast("long").alias("size"))
            steps = F.sequence(F.size("levels") - 1, F.lit(0))
            lines = F.aggregate(steps, start, add, lambda short: short["lines"])
            return F.when(run(F.lit(0), i)["size"] >= min_chars, F.lit(0)).otherwise(lines)

        short = F.transform(F.get("levels", F.lit(0)), lambda _, i: F.struct(i.alias("line"), longest_short(i).alias("short")))
        return F.transform(short, lambda x: F.struct(first(x["line"], x["short"]).alias("at"), (x["short"] + 1).alias("lines")))

    def named(x: Column) -> Column:
        r = F.length(F.bin(x["lines"])) - 1
        name = F.xxhash64(x["lines"], run(r, x["at"])["name"], run(r, x["at"] + x["lines"] - _power(r))["name"])
        return F.struct(name.alias("name"), x["at"].alias("at"), x["lines"].alias("lines"))

    starting = shortest(lambda i, k, n: i + k, lambda i, k: i)
    ending = shortest(lambda i, k, n: i - k - n + 1, lambda i, k: i - k)
    inside = lambda x: (x["at"] >= 0) & (x["at"] + x["lines"] <= F.size(F.get("levels", F.lit(0))))
    both = F.array_sort(F.transform(F.filter(F.array_distinct(F.concat(starting, ending)), inside), named))
    again = lambda x, i: (i > 0) & (F.get("runs", i - 1)["name"] == x["name"])  # equal names are neighbours
    marked = F.transform("runs", lambda x, i: x.withField("again", F.coalesce(again(x, i), F.lit(False))))
    return found.select("id", "content", both.alias("runs")).select("id", "content", F.explode(marked).alias("run")).select("id", "content", "run.*")


def _row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"), F.xxhash64(text_col).alias("content")


def remove_earlier_lines(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The input with later copies of line runs cut from its texts, and ``n_lines`` and ``n_removed``.

    A run is later if the same lines also start in a row of smaller id, or further up in the same text. Lines
    end at newlines and are compared whole. A run of any number of lines counts if it has ``min_chars`` characters.
    A null text stays null and has no lines; rows of equal id don't affect each other; a null id counts as larger
    than all others. Input columns stay, but ones named ``n_lines`` or ``n_removed`` are replaced.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    runs = line_runs(frame, id_col, text_col, min_chars)
    firsts = runs.groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max("again").alias("twice"))
    firsts = firsts.where("first < last or twice").select("name", "first").checkpoint()
    later = runs.join(firsts, "name").where("id > first or again").select("id", "content", F.explode(F.sequence("at", F.expr("at + lines - 1"))).alias("line"))
    gone = later.groupBy("id", "content").agg(F.collect_set("line").alias("gone")).select(F.struct("id", "content").alias("row"), "gone")
    rows = frame.select(F.struct("*").alias("input"), F.struct(*_row_key(id_col, text_col)).alias("row"), F.split(text_col, "\n").alias("all"))
    joined = rows.join(gone, "row", "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("input")[text_col]).otherwise(F.array_join(F.transform(left, lambda i: F.get("all", i)), "\n"))
    names = [c for c in frame.columns if c not in ("n_lines", "n_removed")]
    return joined.select(
        *((text if c == text_col else F.col("input")[c]).alias(c) for c in names),
        F.when(F.col("all").isNull(), 0).otherwise(F.size("all")).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the runs of lines that an earlier document, or an earlier part of it, has."""
    found = remove_earlier_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "text", "n_lines", "n_removed")
