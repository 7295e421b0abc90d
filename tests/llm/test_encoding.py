import os
import random

import pytest
from tokenizers import Tokenizer

from tripscope.llm import encoding
from tripscope.llm.lexicon import Lexicon, compile_lexicon

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " ", "Hello  World! it's 123 éa", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "İstanbul ΣΑΣ ß ñ é \x00\x1c\x85​　a",
    "can't I'LL we'Re '''s", "a\n\n\tb\r\x0bc", "漢字かな 一二三 ²½Ⅷ ٣", "🙂🙂 👩‍👩‍👧 ́x", "x" * 3000, "$$$ ### ^^ __a_b", "ǅ ﬁ K",
]


def test_tokens_and_text_equal_the_library(spark, sf001):
    library = Tokenizer.from_file(TOKENIZER)
    pick = random.Random(1)
    letters = [chr(c) for c in [*range(32, 127), 0xA0, 0xE9, 0xDF, 0x130, 0x3A3, 0x301, 0x4E00, 0x1F600, 0x2028, 0xB2]]
    made = ["".join(pick.choice(letters) for _ in range(pick.randrange(60))) for _ in range(400)]
    stored = [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").collect()]
    rows = list(enumerate(ODD + made + stored))
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, tokens string")
    got = {r.id: r for r in encoding.decode(encoding.encode(frame, TOKENIZER, lexicon_words=3000), TOKENIZER).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].tokens == want, repr(text)[:200]
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)


def test_empty_table(spark):
    assert encoding.encode(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_lexicon_holds_exactly_its_words(tmp_path, seed):
    pick = random.Random(seed)
    word = lambda: bytes(pick.choice(b"ab\xff\x00") for _ in range(pick.randrange(7)))
    entries = {word(): [pick.randrange(9) for _ in range(pick.randrange(1, 4))] for _ in range(pick.randrange(1, 400))}
    path = tmp_path / "lexicon"
    path.write_bytes(compile_lexicon(entries))
    found = Lexicon(str(path))
    asked = [*entries, *(word() for _ in range(300))]
    ranks = found.ranks(asked)
    assert [r >= 0 for r in ranks] == [w in entries for w in asked]
    sizes, ids = found.encodings(ranks[ranks >= 0])
    known = [entries[w] for w in asked if w in entries]
    assert sizes.tolist() == list(map(len, known)) and ids.tolist() == [i for x in known for i in x]
