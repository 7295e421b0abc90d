import hashlib
import os
import random
import re

import pytest

from tripscope.llm import personal

# All numbers, names and addresses here are made up for the tests; the account number is the usual example of its format.
ODD = [
    None, "", "a@b.c_d@e.f", "@b.c@d.e", "x@y", "a@b..c @ @@", "1.2.3.4.5.6.7.8", "256.1.1.1 0001.2.3.255", "4111 1111-1111 1111", "4111  1111 1111 1111",
    "+49 (030) 1234-567 x", "+1 )))))", "+12345678901234567890", "call +1 (017) 555-7713.", "é🙂 me@example.com 🙂 10.0.0.1", "1" * 20000, "a" * 300000 + "@", "1.2.3.\n4",
    "7" * 5000 + ".1.1.1", "+1 2" * 3000, "4111111111111111@example.com",
]


def brute(text):
    """Each kind's pattern as stated, matches that fail their check dropped."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(s))]
        return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_stated_kinds_equal_brute_force(spark):
    pick = random.Random(3)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "1", "23", "255", "4111111111111111", "@ex.am", "é", "_", "%", "1.2.3.4", "\n"]
    rows = [t for t in ODD if len(t or "") < 20001] + ["".join(pick.choice(pieces) for _ in range(pick.randrange(40))) for _ in range(3000)]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "'x' as found", "1 as id")
    got = {r.id: [(s.kind, s.start, s.end) for s in r.found if s.kind in personal.STATED] for r in personal.find_personal_data(frame).collect()}
    for i, text in enumerate(rows):
        assert got[i] == brute(text), repr(text)[:300]


def test_long_runs_take_linear_time():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "a." * 1_000_000 + "@", "1." * 2 + "1" * 2_000_000, "+1" + " " * 2_000_000):
        assert list(personal._spans(text)) == []


@pytest.mark.parametrize("text,want", [
    ("pay to DE89 3704 0044 0532 0130 00 AND wait", "DE89 3704 0044 0532 0130 00"), ("DE89370400440532013000", "DE89370400440532013000"), ("DE88370400440532013000", None),
    ("DE89370400440532013000X", None), ("SSN: 123-45-6789", "123-45-6789"), ("part 123-45-6789", None), ("SSN 000-45-6789", None), ("she was born on 3.4.1987 in", "3.4.1987"), ("on 3.4.1987 in", None),
])
def test_further_kinds_need_a_checksum_or_a_word_nearby(spark, text, want):
    found = personal.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().found
    assert [text[s.start : s.end] for s in found if s.kind in personal.FURTHER] == ([want] if want else [])


def test_words_nearby_raise_the_score(spark):
    rows = [(1, "card 4111111111111111"), (2, "4111111111111111")]
    got = {r.id: r.found[0].score for r in personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] > got[2]


def test_document_report_equals_brute_force(spark, tmp_path, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    docs.union(spark.createDataFrame([(-1 - i, t, None, None, None) for i, t in enumerate(ODD[:16])], docs.schema)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r.text for r in spark.read.parquet(str(tmp_path / "documents.parquet")).collect()}
    got = personal.document_personal_data(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(rows)
    for r in got:
        want = brute(rows[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in want) for kind in personal.STATED]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans.startswith(joined)


def test_empty_table(spark):
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
