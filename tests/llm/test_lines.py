import random

import pytest

from tripscope.llm import lines


def brute_force(rows, min_chars):
    """Lines left of each (id, text), by comparing all runs of lines with enough characters as strings."""
    seen, gone = set(), set()
    for i, text in sorted(rows, key=lambda r: r[0]):
        split = [] if text is None else text.split("\n")
        for at in range(len(split)):
            runs = [tuple(split[at:end]) for end in range(at + 1, len(split) + 1) if sum(map(len, split[at:end])) >= min_chars]
            gone |= {(i, at + k) for k in range(max((len(run) for run in runs if run in seen), default=0))}
            seen.update(runs)
    return {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_left_lines_equal_brute_force(spark, seed):
    pick = random.Random(seed)
    known = ["".join(pick.choice("abc é") for _ in range(pick.choice([0, 1, 5, 12, 45]))) for _ in range(12)]
    line = lambda: pick.choice(known) if pick.random() < 0.7 else str(pick.random())
    texts = [None, "", "\n\n\n", "x" * 50, "\n".join(["x" * 50] * 5), "\n".join(["ab"] * 90)]
    texts += ["\n".join(line() for _ in range(pick.randrange(40))) for _ in range(40)]
    texts += texts[8:12]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], "doc_id long, text string, `at` string, n_lines int")
    got = lines.remove_earlier_lines(frame, min_chars=30).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows, 30)
    assert len(got) == len(rows) and all(r["at"] == "kept" for r in got)
    assert all(r.n_lines == (0 if t is None else t.count("\n") + 1) for r in got for i, t in rows if i == r.doc_id)


def test_runs_of_any_number_of_short_lines_go(spark):
    verse = "fifteen letters\nand as many now\nin three lines."
    sparse = "twenty characters :(" + "\n" * 300 + "and twenty more of it"
    texts = [f"a\n{verse}\nb\n{sparse}", f"c\n{verse}\nd", f"e\n{sparse}\nf", "in three lines.\nand as many now"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_earlier_lines(frame).collect()}
    assert got == {0: texts[0], 1: "c\nd", 2: "e\nf", 3: texts[3]}


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema, text = "doc_id long, text string", "a long line that is certainly a copy of another one"
    assert lines.remove_earlier_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, text), (4, text), (4, text), (4, f"{text}\nmore"), (5, f"more\n{text}\nx")]
    got = sorted((str(r.doc_id), r.text) for r in lines.remove_earlier_lines(spark.createDataFrame(rows, schema)).collect())
    assert got == [("4", text), ("4", text), ("4", f"{text}\nmore"), ("5", "more\nx"), ("None", "")]


@pytest.mark.parametrize("same", [4, None])
def test_rows_of_equal_id_keep_what_others_have(spark, same):
    text = "a long line that is certainly a copy of another one"
    rows = [(same, text), (same, f"head\n{text}\n{text}")]
    got = sorted(r.text for r in lines.remove_earlier_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [text, f"head\n{text}"]
