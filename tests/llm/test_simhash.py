import random

import pytest
import xxhash

from tripscope.llm import simhash
from tripscope.llm.components import components


def brute_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance=3):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if bin(prints[i] ^ prints[j]).count("1") <= distance:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in prints}


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_groups_equal_brute_force(spark, distance):
    pick = random.Random(distance)
    base = " ".join(pick.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(pick.randrange(40)) for _ in range(300))
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "one"), (4, "One"), (5, "one two"), (6, "É a b c"), (7, "x " * 5000)]
    for i in range(60):  # near copies: some words of one text replaced
        words = base.split()
        for _ in range(i % 12):
            words[pick.randrange(300)] = f"new{pick.randrange(9)}"
        rows.append((100 + i, " ".join(words)))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = {r.id: r for r in simhash.near_duplicates(frame, distance=distance).collect()}
    prints = {i: brute_print(t) for i, t in rows}
    assert {i: r.print % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component for i, r in got.items()} == brute_components(prints, distance)


def test_every_close_pair_meets(spark):
    pick = random.Random(5)
    values = [pick.getrandbits(64) for _ in range(40)]
    for v in values[:40]:
        for n in (1, 2, 3, 4):
            values.append(v ^ sum(1 << b for b in pick.sample(range(64), n)))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    got = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "print long")).collect()}
    want = {(a, b) for a in values for b in values if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 3}
    assert got == want


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "something else entirely here now")]
    got = sorted(map(tuple, simhash.near_duplicates(spark.createDataFrame(rows, schema)).select("id", "component").collect()), key=str)
    assert got == [(3, 3), (3, 3), (None, 3), (None, None)]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, 1000 + i) for i in range(1, 80)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(51)}, **{1000 + i: 1000 for i in range(80)}}
