import random

import numpy as np
import pytest

from tripscope.llm import blocks, substrings, suffixes


def made_texts(seed, alphabet, pieces, gap=""):
    """Random texts that share passages, whole copies, copies with edits and periodic runs."""
    pick = random.Random(seed)
    unit = lambda n: [pick.choice(alphabet) for _ in range(n)]
    shared = [unit(pick.randrange(5, 90)) for _ in range(8)]
    texts = [None, "", " ", gap.join(["ab"] * 150), gap.join(["ab"] * 170), gap.join(["a"] * 400)]
    for _ in range(pieces):
        parts = [pick.choice(shared) if pick.random() < 0.4 else unit(pick.randrange(60)) for _ in range(pick.randrange(6))]
        texts.append(gap.join(x for p in parts for x in p))
        if pick.random() < 0.3:
            texts.append(texts[-1])
        if pick.random() < 0.3 and texts[-1]:
            i = pick.randrange(len(texts[-1]))
            texts.append(texts[-1][:i] + " é " + texts[-1][i:])
    pick.shuffle(texts)
    return texts


@pytest.fixture(params=[300, 1 << 20])
def small_blocks(request, monkeypatch):
    """Several blocks and comparing tasks even for small texts, or one of each."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", request.param)
    monkeypatch.setattr(blocks, "PART_BYTES", request.param * 8)


@pytest.mark.parametrize("seed,length", [(1, 12), (2, 40), (3, 3)])
def test_removed_bytes_equal_brute_force(spark, small_blocks, seed, length):
    texts = made_texts(seed, "abcdefgh é", 40)
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int").repartition(3)
    got = {r.id: r for r in suffixes.remove_repeats(frame, length=length).collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for j in range(len(d) - length + 1):
            if seen[d[j : j + length]] > 1:
                gone[j : j + length] = True
        assert bytes(got[i].kept) == bytes(np.frombuffer(d, np.uint8)[~gone]), i
        spans = np.zeros(len(d) + 1, bool)
        for s in got[i].spans:
            assert not spans[s.start] and not (s.start and spans[s.start - 1])
            spans[s.start : s.start + s.length] = True
        assert (spans[:-1] == gone).all() and got[i].size == len(d)


@pytest.mark.parametrize("seed,length", [(1, 5), (2, 12), (3, 50), (4, 23)])
def test_removed_words_equal_brute_force(spark, small_blocks, seed, length):
    texts = made_texts(seed, "the of and some other Words éa |".split(), 40, " ")
    words = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - length + 1):
            first.setdefault(tuple(w[j : j + length]), i)
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int").repartition(3)
    got = {r.id: r for r in substrings.remove_earlier_passages(frame, length=length).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        gone = [any(first[tuple(w[j : j + length])] < i for j in range(max(0, k - length + 1), min(k, len(w) - length) + 1)) for k in range(len(w))]
        assert got[i].kept == " ".join(x for x, g in zip(w, gone) if not g), i
        assert (got[i].n_words, got[i].n_removed) == (len(w), sum(gone))


def test_empty_tables_repeated_rows_and_null_ids(spark):
    schema, text = "doc_id long, text string", " ".join(map(str, range(100)))
    for remove in (suffixes.remove_repeats, substrings.remove_earlier_passages):
        assert remove(spark.createDataFrame([], schema)).count() == 0
    frame = spark.createDataFrame([(None, text), (4, text), (4, text), (9, "x")], schema)
    got = sorted((str(r.id), r.n_removed) for r in substrings.remove_earlier_passages(frame).collect())
    assert got == [("4", 0), ("4", 0), ("9", 0), ("None", 100)]
    assert sorted((str(r.id), len(r.kept)) for r in suffixes.remove_repeats(frame).collect()) == [("4", 0), ("4", 0), ("9", 1), ("None", 0)]
