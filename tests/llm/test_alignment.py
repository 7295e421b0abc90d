import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from tripscope.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [
    None, "", " ", "\n", "Hello  World! it's 123 éa", "<|endoftext|> x<s>y</s> <0x41> <unk>", "a▁b", "▁", "漢字かな 🙂👩‍👩‍👧", "\x00\x1c\x85 　a", "x" * 9000, "same text", "same text",
    " lead and trail ", "\t\ttabs\r\n", "ﬁ ² ½ é", "word " * 9000,
]


def brute(rows):
    """Every row's report from the libraries' own tokens and the byte range of each token."""
    a_lib, b_lib = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_lib.encode_special_tokens = True
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    out, count = [], Counter()
    for text in rows:
        a = a_lib.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        a_bytes = [bytes(letter[c] for c in a_lib.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            out.append(([], [], [], []))
            continue
        groups, links, i, j, x, y = [([], [])], [], 0, 0, 0, 0
        owner = [k for k, t in enumerate(b_bytes) for _ in t]
        for k, t in enumerate(a_bytes):
            links += [(a[k], b[m]) for m in sorted(set(owner[x : x + len(t)]))]
            x += len(t)
        x = 0
        while i < len(a) or j < len(b):
            if x <= y:
                groups[-1][0].append(a[i])
                x, i = x + len(a_bytes[i]), i + 1
            else:
                groups[-1][1].append(b[j])
                y, j = y + len(b_bytes[j]), j + 1
            if x == y:
                groups.append(([], []))
        out.append((a, b, groups[:-1], links))
        count.update(set(links))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    reports = []
    for a, b, groups, links in out:
        joined = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        digest = hashlib.sha256(joined.encode()).hexdigest() if a else ""
        reports.append((len(a), len(b), len(groups), len(links), sum(count[x] == most[x[0]] for x in links), sum(count[x] for x in links), digest))
    return reports, [groups for _, _, groups, _ in out], {k: (n, n == most[k[0]]) for k, n in count.items()}


def made_texts(n):
    pick = random.Random(5)
    letters = [chr(c) for c in [*range(32, 127), 10, 0xE9, 0x2581, 0x4E00, 0x1F600, 0xA0]]
    return ["".join(pick.choice(letters) for _ in range(pick.randrange(80))) for _ in range(n)]


def test_groups_equal_brute_force(spark):
    rows = ODD + made_texts(300)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, groups string")
    got = {r.id: [(list(g.a), list(g.b)) for g in r.groups] for r in alignment.align(frame, A, B).collect()}
    _, want, _ = brute(rows)
    for i, groups in enumerate(want):
        assert got[i] == groups, repr(rows[i])[:200]


def test_document_report_equals_brute_force(spark, tmp_path, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    made = [(-1 - i, t, None, None, None) for i, t in enumerate(ODD + made_texts(100))]
    docs.union(spark.createDataFrame(made, docs.schema)).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet")).collect()
    want = dict(zip([r.doc_id for r in rows], brute([r.text for r in rows])[0]))
    got = alignment.document_token_links(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == want[r.doc_id]


def test_pairs_count_texts(spark):
    rows = ["some words here", "some words there", "some words here", None]
    frame = spark.createDataFrame([(None, t) for t in rows], "doc_id long, text string")
    found, pairs = alignment.link_counts(frame, A, B)
    assert {(r.a, r.b): (r.texts, r.best) for r in pairs.collect()} == brute(rows)[2]
    assert found.count() == 4


def test_empty_table(spark):
    found, pairs = alignment.link_counts(spark.createDataFrame([], "doc_id long, text string"), A, B)
    assert found.count() == 0 and pairs.count() == 0
