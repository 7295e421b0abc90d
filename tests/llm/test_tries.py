import hashlib
import random
from collections import defaultdict

import pytest

from tripscope.llm import tries

SCHEMA = "conv_id long, turn int, role string, text string"


def brute(turns, further=()):
    """All nodes from dictionaries of whole openings."""
    told = defaultdict(list)
    for conv, turn, role, text in turns:
        told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(told[c])) for c in {*told, *further}}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    inside = lambda top: [p for p in members if p[: len(top)] == top]
    childless = {p for p in members if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)}
    out = set()
    for top, who in members.items():
        below = inside(top)
        ends = ",".join(map(str, sorted(c for c in who if paths[c] == top)))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(members[top[:-1]]) if top else None
        out.add((min(who), len(top), parent, len(who), sum(len(p) == len(top) + 1 for p in below), sum(p in childless for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("limit,seed", [(200_000, 1), (5, 2), (1, 3)])
def test_nodes_equal_brute_force(spark, limit, seed):
    pick = random.Random(seed)  # made-up chat turns
    rows = []
    for conv in range(120):
        start = [(f"r{pick.randrange(2)}", pick.choice("aé🙂")) for _ in range(pick.randrange(7))]
        told = pick.choice([start, [("user", "hello")] * pick.randrange(9), [("user", "the same opening")] * 3 + start, []])
        rows += [(conv - 3, t, r, x) for t, (r, x) in enumerate(told)]
    rows += [(500, None, None, None), (500, 3, "user", "late"), (500, None, "user", "hello"), (501, None, "", ""), (502, 0, "user", "b" * 300000), (503, 0, "use", "rb")]
    pick.shuffle(rows)
    ids = [(i,) for i in range(-3, 121)] + [(5,), (None,)]
    made = spark.createDataFrame(rows + [(None, 1, "user", "lost")], SCHEMA).selectExpr("*", "'x' as path", "1 as depth", "2 as conv")
    got = tries.prefix_trie(made, spark.createDataFrame(ids, "conv_id long"), limit).collect()
    want = brute(rows, [i for i, in ids if i is not None])
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_long_common_openings_burst_in_few_rounds(spark):
    rows = [(c, t, "user", f"{t}" if t < 60 else f"{c}") for c in range(40) for t in range(64)]
    got = tries.prefix_trie(spark.createDataFrame(rows, SCHEMA), container_turns=50).collect()
    assert set(map(tuple, got)) == brute(rows) and len(got) == len(brute(rows))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert tries.prefix_trie(none).count() == 0
    alone = tries.prefix_trie(none, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == list(brute([], [7, 3]))
