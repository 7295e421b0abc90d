import re
from collections import Counter

import pytest

from tripscope.llm import quality

BLANK = r"[\x20\x09-\x0D]"
TEXTS = [
    None, "", " \n\t", "one", "a b\n\na b\n a b\na b", "# $x & <y> |%*", "é\xa0é x\x0by\x1cz 漢字", "w " * 40,
    " ".join(map(str, range(30))) + " new " + " ".join(map(str, range(5, 14))), " ".join("abcdefgh" * 3), "x y\r\nx y\r\n \r\n",
]


def brute_measures(text):
    text = text or ""
    words = [w for w in re.split(BLANK + "+", text) if w]
    lines = [x for x in text.split("\n") if re.sub(BLANK, "", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return (len(words), sum(map(len, words)), symbols, len(lines), sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    got = {r.id: tuple(r)[1:] for r in quality.measure(frame).collect()}
    assert got == {i: brute_measures(t) for i, t in enumerate(TEXTS)}


def test_binomial_tail():
    assert quality.at_most(0, 10, 0.5) == pytest.approx(0.5**10)
    assert quality.at_most(3, 3, 0.2) == 1
    assert quality.at_most(1, 4, 0.25) == pytest.approx(0.75**4 + 4 * 0.25 * 0.75**3)


def measured(spark, rows):
    """Made-up measures: id, symbols among 100 characters, language."""
    return spark.createDataFrame([(i, 100, 100, s, 1, 0, 0, lang) for i, s, lang in rows], quality.MEASURES + ", lang string")


def test_cutoffs_reject_few_good_texts(spark):
    rows = [(i, i % 5, "en") for i in range(3000)] + [(i, 60, "en") for i in range(3000, 3300)] + [(i, 90, None) for i in range(4000, 4020)]
    frame = measured(spark, rows)
    labels = spark.createDataFrame([(i, i < 3000 or i >= 4000) for i, _, _ in rows] + [(1, None)], "id long, good boolean")
    chosen = quality.cutoffs(frame, labels, "lang")
    limits = {r.stratum: r for r in chosen.collect()}
    assert 0.03 <= limits["en"].symbols < 0.6 and limits[""].symbols == 1  # twenty texts prove nothing
    passed = {r.id: r.passed for r in quality.judge(frame, chosen, "lang").collect()}
    assert not any(passed[i] for i in range(3000, 3300)) and all(passed[i] for i in range(4000, 4020))
    assert sum(not passed[i] for i in range(3000)) <= 0.02 * 3000


def test_without_labels_all_pass(spark):
    frame = measured(spark, [(1, 50, "en"), (2, 0, None)])
    chosen = quality.cutoffs(frame, spark.createDataFrame([], "id long, good boolean"), "lang")
    assert [r.passed for r in quality.judge(frame, chosen, "lang").collect()] == [True, True]
