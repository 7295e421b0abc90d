import os

import corpus_pipeline as pipeline


def test_stages_keep_clean_documents_and_drop_others(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    item = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).first().text
    words = " ".join(f"{a}{b}ing" for a in "bdfgklmnprst" for b in ("ar", "en", "or", "ith"))
    made = [
        (-9, words, "en"), (-8, words + " end", None), (-7, None, "en"), (-6, "12 34 $$", "en"), (-5, f"Clean words before. {item} And after.", "en"),
        (-4, "Short one here", "en"), (-3, "A quite long line that stands in two documents\nown text of this document", "en"), (-2, "A quite long line that stands in two documents\nother text that is found here", "en"),
    ]
    rows = spark.createDataFrame([(i, t, lang, "made", 1) for i, t, lang in made], docs.schema)
    docs, counts, seen = docs.union(rows), [], {}
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, sf001).cache()
        counts.append(docs.count())
        seen[name] = {r.doc_id: r for r in docs.where("doc_id < 0").collect()}
    assert {-7, -6}.isdisjoint(seen["language"]) and len(seen["language"]) == 6 and seen["language"][-8].lang == "en"
    assert seen["lines"][-2].text == "other text that is found here" and seen["lines"][-3].n_chars > 60
    assert -9 in seen["near copies"] and -4 in seen["near copies"]
    assert -5 in seen["near copies"] and -5 not in seen["benchmarks"]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 600
    assert all(r.n_tokens == len(r.tokens) > 0 for r in seen["tokens"].values())


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, sf001):
    item = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).first().text
    copied, other = (" ".join(f"{a}{b}{end}" for a in "bdfgklmnprst" for b in ("ar", "en", "or")) for end in ("ing", "usk"))
    rows = [(1, copied), (1, copied), (None, copied), (2, copied), (2, other), (None, item), (3, item), (3, "clean words of the same id")]
    docs = spark.createDataFrame([(i, t, "en", "made", 1) for i, t in rows], spark.read.parquet(os.path.join(sf001, "documents.parquet")).schema)
    left = lambda found: sorted((str(r.doc_id), r.text) for r in found.collect())
    assert left(pipeline.keep_one_of_near_copies(spark, docs.where("doc_id is null or doc_id < 3").where(docs.text != item), sf001)) == [("1", copied), ("2", other)]
    assert left(pipeline.drop_benchmark_leaks(spark, docs, sf001)) == sorted((str(i), t) for i, t in rows if t != item)


def test_run_applies_all_stages(spark, sf001):
    found = pipeline.run(spark, sf001)
    assert found.columns == ["doc_id", "tokens", "n_tokens", "decoded"] and found.count() > 600


def test_input_columns_of_any_name_and_other_languages_stay(spark, sf001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(60)
    foreign, long = "日本語の文章はそのまま残ります。" * 6, " ".join(f"word{i} of{i % 977}" for i in range(200_000))
    docs = docs.union(spark.createDataFrame([(-1, foreign, None, "made", 1), (-2, long, "en", "made", 1), (-3, "the", "en", "made", 1)], docs.schema))
    spark.createDataFrame([(1, "the"), (2, "five words that leak here")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    extra = ["lang_pred", "id", "content", "row", "n_lines", "n_removed", "input", "score", "component", "rest", "found"]
    docs = docs.selectExpr("*", *(f"concat('{c}', doc_id) as {c}" for c in extra))
    empty = docs.limit(0)
    for name, stage in pipeline.STAGES[:-1]:
        docs, empty = stage(spark, docs, str(tmp_path)).cache(), stage(spark, empty, str(tmp_path))
        assert empty.count() == 0 and empty.columns == docs.columns
        rows = {r.doc_id: r for r in docs.collect()}
        assert {-1, -2, -3} <= set(rows), name
        assert all(r[c] == f"{c}{i}" for i, r in rows.items() for c in extra), name
    assert rows[-1].text == foreign and rows[-1].lang is None and rows[-2].text == long
    assert pipeline.STAGES[-1][1](spark, empty, str(tmp_path)).count() == 0
