import os

import numpy as np
from pyspark.sql import functions as F

from tripscope.llm import language


def test_held_out_documents_get_their_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    long = found.where("held_out and length(text) > 60").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert long[1] > 2000 and long[0] > 0.995
    assert found.where("score < 0 or score > 1 or (text is null) != (lang_pred = 'und')").count() == 0


def test_odd_texts(spark):
    # Made-up languages and texts
    train = [(i, f"katu maro pilu {i} " * 9, "aa") for i in range(30)] + [(50 + i, f"schring blucht zwerf {i} " * 9, "bb") for i in range(30)]
    frame = spark.createDataFrame(train + [(90, None, "aa"), (91, "unlabelled", None)], "doc_id long, text string, lang string")
    learnt = language.learn(frame)
    assert sorted(learnt.languages) == ["aa", "bb"]
    texts = {1: None, 2: "", 3: "12 $$\n", 4: "Katu MARO", 5: "zwerf " * 400_000, 6: "漢字", 7: "z", 8: "é" * 9}
    asked = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "blucht schring", "x")], "doc_id long, text string, score string")
    got = {r.id: r for r in language.identify(asked, learnt, carry=True).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, None)] == ["und", "und", "und", "aa", "bb", "bb"]
    assert all(got[i].lang_pred in ("aa", "bb") for i in (6, 7, 8)) and got[4].row.score == "x"
    none = language.learn(spark.createDataFrame([], frame.schema))
    assert {r.lang_pred for r in language.identify(asked, none).collect()} == {"und"}


def test_counts_do_not_depend_on_steps(monkeypatch):
    pick = np.random.default_rng(1)
    data = pick.choice(np.frombuffer(b"abcd ef.", np.uint8), 5000)
    at = np.array([0, 0, 1, 3, 7, 900, 901, 4000, 5000])
    cells = pick.integers(0, 8, (language.CELLS, 1)).astype(np.uint64)
    found = language.LanguageFilter(["a", "b", "c"], cells)
    want = language._popcounts(data, at, found)
    monkeypatch.setattr(language, "_STEP", 97)
    got = language._popcounts(data, at, found)
    assert (want[0] == got[0]).all() and (want[1] == got[1]).all() and want[1].sum() > 1000
