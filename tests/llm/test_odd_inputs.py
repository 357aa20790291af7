"""Inputs that lack what a stage learns from or goes by."""

import corpus_pipeline
from mentionlens.llm.compressed_language import identify_languages, language_dictionaries
from mentionlens.llm.jaccard_join import near_duplicate_groups
from mentionlens.llm.toxicity import fit_toxicity, score_toxicity


def test_without_toxic_labels_no_text_is_toxic(spark, documents):
    rows = documents([(1, "a friendly text"), (2, None), (3, "")])
    for labels in ([], [(1, 0), (3, 0)]):
        model = fit_toxicity(rows, spark.createDataFrame(labels, "doc_id long, toxic int"))
        found = score_toxicity(rows, model).collect()
        assert len(found) == 3 and all(r.predicted == 0 and 0 < r.score < 0.01 for r in found)


def test_languages_of_short_and_long_texts_are_learned(spark):
    words = {"aa": "amo lumo timo ramo", "bb": "grix brux strix plox", "cc": "ehe uhu oho ihi"}
    rows = [(f"{lang}{i}", (text + " ") * (3000 if lang == "cc" else 2), lang) for lang, text in words.items() for i in range(5)]
    table = spark.createDataFrame([*rows, ("x", None, "aa"), ("y", "no language", None)], "doc_id string, text string, lang string")
    dictionaries = language_dictionaries(table)
    assert set(dictionaries) == set(words)
    found = {r.doc_id: r.lang_pred for r in identify_languages(table, dictionaries).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found["x"] == "und"


def test_without_known_languages_nothing_is_rejected(spark):
    table = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_dictionaries(table) == {}
    assert [tuple(r) for r in identify_languages(table, {}).collect()] == [(1, "und", 0.0, False)]
    assert identify_languages(table.limit(0), {}).collect() == []


def test_rows_without_an_id_belong_to_no_group(documents):
    found = near_duplicate_groups(documents([(2, "one two three four"), (None, "one two three four"), (1, "One two three four")]))
    assert sorted(map(str, found.collect())) == sorted(
        f"Row(doc_id={i}, n_shingles={n}, component_id={c})" for i, n, c in ((1, 1, 1), (2, 1, 1), (None, None, None)))


def test_pipeline_keeps_clean_documents_of_a_table_without_labels(spark, tmp_path):
    texts = ["A clean text about rivers and their sources", "A clean text about rivers and their sources", "Quite another one about hills"]
    table = spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "What is the sum of 3 and 4 if all else is equal?")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 2]
