import random
import re

from tripscope.llm import contamination


def shingle_set(text, n=5):
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_pairs_equal_brute_force(spark):
    pick = random.Random(3)
    words = lambda n: " ".join(f"w{pick.randrange(3000)}" for _ in range(n))
    items = [(i, words(pick.randrange(1, 60))) for i in range(30)] + [(40, None), (41, ""), (42, "Yes!"), (43, words(5)), (0, "a repeated id, with other words than before")]
    docs = [(0, None), (1, " ... "), (2, "yes"), (3, "yes and more")]
    for i in range(120):
        item = pick.choice(items)[1] or "x"
        part = item.split()
        for _ in range(pick.choice([0, 0, 1, 2, 5])):
            part[pick.randrange(len(part))] = "changed"
        docs.append((10 + i, f"{words(pick.choice([0, 50, 4000]))}; {' '.join(part).upper()}, {words(20)}"))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    got = contamination.find_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {}
    for d, text in docs:
        for i, item in items:
            asked = shingle_set(item)
            has = shingle_set(text, min(5, len(next(iter(asked), "."))))
            if asked and len(has & asked) >= 0.8 * len(asked) - 1e-9:
                want[d, i, len(has & asked)] = len(has & asked) / len(asked)
    assert {(r.id, r.item_id, r.shared): r.containment for r in got} == want
    assert len(got) == len(want) > 30


def test_short_items_are_found_inside_longer_texts(spark):
    docs = spark.createDataFrame([(1, "They said: yes, we can do it today."), (2, "we can not"), (3, "We can")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "We can!"), (8, "can do it today")], "item_id long, text string")
    assert sorted((r.id, r.item_id) for r in contamination.find_items(docs, items).collect()) == [(1, 7), (1, 8), (2, 7), (3, 7)]


def test_empty_tables_and_repeated_rows(spark):
    schema, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "one two three four five six")] * 2 + [(None, "one two three four five six")], schema)
    none = spark.createDataFrame([], items)
    assert contamination.find_items(some, none).count() == 0
    item = spark.createDataFrame([(7, "One two three, four five SIX")] * 2, items)
    assert contamination.find_items(spark.createDataFrame([], schema), item).count() == 0
    assert sorted(str(r.id) for r in contamination.find_items(some, item).collect()) == ["1", "None"]
