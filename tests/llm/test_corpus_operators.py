"""Search, scans and classifiers on small tables with odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mentionlens.llm import compressed_language, kd_search, license_scan, template_leaks, toxicity, url_filter
from mentionlens.llm.samples import labelled_sample

ODD = [(900, None), (901, ""), (902, " \n "), (903, "... 123 !!"), (904, "same text"), (904, "same text")]


@pytest.mark.parametrize("shard_rows", [16_384, 150])
def test_vector_search_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(kd_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(kd_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(4)
    vectors = {i: np.round(rng.normal(size=8), 1) for i in range(500)} | {i: np.ones(8) for i in range(500, 560)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(1000, None), (1020, [None] * 8), (1040, [float("nan")] * 8)]
    table = kd_search.quantized(spark.createDataFrame(rows, "vec_id long, vec array<double>"))
    found = kd_search.top_inner_products(table, F.col("vec_id") % 20 == 0, k=7)
    ids, matrix = np.array(list(vectors)), np.floor(np.array(list(vectors.values())) * 64).astype(int)
    expected = []
    for i in range(0, 560, 20):
        scores, others = matrix @ matrix[i], ids != i
        best = np.lexsort((ids[others], -scores[others]))[:7]
        expected += [(i, k + 1, int(ids[others][b]), int(scores[others][b])) for k, b in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_licence_phrases_and_notices(documents):
    rows = [(1, "Under the MIT License. mit-license; cc by cc by"), (2, "gnu general public"),
            (3, "Licensed under the Apache License, version 2.0"), *ODD]
    found = {r.doc_id: r for r in license_scan.license_labels(documents(rows)).collect()}
    one = found[1]
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (10, 4, 2, 8, "cc-by,mit")
    assert found[2].n_base == 0 and found[2].first_word is None and found[2].base_labels == ""
    assert found[3].labels == "apache" and found[3].score == 1.0
    assert found[900].n_words == 0 and found[903].n_words == 1
    assert license_scan.license_labels(documents(rows)).count() == len(rows)


def test_notices_differ_in_the_words_that_tell_licences_apart(documents):
    by = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    rows = [(1, "Licensed under CC BY 4.0"), (2, "Licensed under CC BY-NC 4.0"), (3, by.format("")),
            (4, by.format("-NonCommercial")), (5, "Released under the MIT license, commercial use allowed"),
            (6, "Licensed under CC BY-NC 3.0"), *ODD]
    found = {r.doc_id: r.labels for r in license_scan.license_labels(documents(rows)).collect()}
    assert [found[i] for i in range(1, 7)] == ["cc-by", "cc-by,cc-by-nc", "cc-by", "", "mit", "cc-by"]


def test_leaks_with_other_figures(spark, documents):
    item = "A train leaves the old station at 9 and travels 120 km before it meets another train which left at 9 too"
    benchmark = spark.createDataFrame([(7, item), (8, None), (8, "too short")], "item_id long, text string")
    lead = "Some words before it. "
    rows = [(1, lead + item), (2, lead + item.replace("120", "75").replace("9", "11")),
            (3, lead + item.replace("at 9 and", "at 8 and")),  # the same slot value became two values
            (4, "Nothing of this kind stands in here, only some other words about a train at the station"), *ODD]
    found = {r.doc_id: r for r in template_leaks.find_leaks(documents(rows), benchmark).collect()}
    assert set(found) == {1, 2}
    assert found[1].changed_slots == 0 and found[2].changed_slots == 2


def test_each_copy_of_an_item_is_judged_by_itself(spark, documents):
    item = "A train leaves the old station at 9 and travels 120 km before it meets another train which left at 9 too"
    names = ("we know that the slow boat goes by Bonn Mainz Worms and then it comes back by Worms Mainz Bonn "
             "to the place where it began its way")
    benchmark = spark.createDataFrame([(7, item), (8, names)], "item_id long, text string")
    rows = [(1, f"{item}. Now with other figures: {item.replace('120', '240')}"),
            (2, names.replace("Mainz Worms and", "Mainz Speyer Worms and")), (3, item.replace("at 9 and", "at 8 and"))]
    found = {(r.doc_id, r.item_id): r.changed_slots for r in template_leaks.find_leaks(documents(rows), benchmark).collect()}
    assert found == {(1, 7): 0, (2, 8): 0}


def test_short_items_and_items_of_numbers_are_found_anywhere(spark, documents):
    items = {1: "which of these rivers is the longest one", 2: "Name the largest moon", 3: "Paris",
             4: "12 7 Rome 9 31 Oslo 5 88 64 3", 5: "", 6: None}
    rows = [(10 * i + k, "so " * k + items[i] + " or not") for i in (1, 2, 3, 4) for k in range(5)]
    rows += [(90, "12 7 Rome 9 32 Oslo 5 87 64 3"), (91, "name the moon"), *ODD]
    found = template_leaks.find_leaks(documents(rows), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.coverage, r.changed_slots) for r in found.collect()) == [
        (10 * i + k, i, 1.0, 0) for i in (1, 2, 3, 4) for k in range(5)]


def test_url_parts_and_rules(spark):
    rows = [(1, "HTTP://WWW.A.Example.com/de/x?q#f"), (2, "https://example.net/en/1"), (3, "ftp://b.net"), (4, None),
            (5, "no address"), (6, "x://notexample.com/de/"), (7, "x://h?u=a://b/c")]
    labelled = spark.createDataFrame([("x://good.org/a", 0), ("x://bad-bets.org/a", 1), ("x://bad.org", None)],
                                     "url string, blocked int")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules,
                                   url_filter.train_url_filter(labelled))
    found = {r.page_id: (r.host, r.path, r.rule) for r in judged.collect()}
    assert found == {1: ("www.a.example.com", "/de/x", "example.com/de/"), 2: ("example.net", "/en/1", "example.net/en/"),
                     3: ("b.net", "", None), 4: ("", "", None), 5: ("", "", None), 6: ("notexample.com", "/de/", None),
                     7: ("h", "", None)}


def test_languages(spark, documents):
    words = {"en": "the quick brown fox jumps over the lazy dog and runs away through the wood ",
             "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft durch den Wald davon "}
    labelled = spark.createDataFrame([(i, text * 4, lang) for lang, text in words.items() for i in range(2)]
                                     + [(9, "x" * 300, None)], "doc_id long, text string, lang string")
    dictionaries = compressed_language.language_dictionaries(labelled)
    rows = [(1, "The fox runs through the wood"), (2, "Der Hund läuft durch den Wald"), *ODD]
    found = {r.doc_id: r for r in compressed_language.identify_languages(documents(rows), dictionaries).collect()}
    assert (found[1].lang_pred, found[2].lang_pred) == ("en", "de") and not found[1].rejected
    assert {found[i].lang_pred for i in (900, 901, 902, 903)} == {"und"} and found[900].score == 0


def test_misspelled_terms():
    automaton = toxicity.TermAutomaton(["moron", "bad", "worthless"])
    hits = {word: automaton.match(word) for word in ("moron", "morron", "mron", "maron", "bad", "bed", "w0rthles", "morons", "mat")}
    assert hits == {"moron": (0, "moron"), "morron": (1, "moron"), "mron": (1, "moron"), "maron": (1, "moron"),
                    "bad": (0, "bad"), "bed": None, "w0rthles": (2, "worthless"), "morons": (1, "moron"), "mat": None}
    terms = toxicity.ToxicTerms(["moron"])
    assert terms.features("you moron, you m0ron") == (1, 1, 0)
    assert terms.features('They shouted "moron" at us.') == (0, 0, 1)
    assert terms.features(None) == (0, 0, 0)


def test_sample_ranks_a_common_label_in_parts(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 10 == 0).cast("int").alias("label"))
    sample = labelled_sample(rows, "label", 50, "id")
    by_hash = [r.id for r in rows.where("label = 0").orderBy(F.xxhash64("id")).limit(50).collect()]
    assert sorted(r.id for r in sample.where("label = 0").collect()) == sorted(by_hash) and sample.count() == 100
    assert "hashpartitioning(label#" in (plan := sample._jdf.queryExecution().toString()) and ", bucket#" in plan


def test_terms_are_learned_from_texts_with_a_common_header(spark):
    # made-up texts: every other one holds an insult
    rows = [(f"Posted on the board of the old town library: {'you zorgling' if i % 2 else 'my friend'} t{i}", i % 2)
            for i in range(20)]
    assert "zorgling" in toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))


def test_toxicity_is_learned_from_labels(spark, documents):
    # made-up texts: every other one holds an insult
    rows = [(i, f"text number{i} about w{i % 7} {'you zorgling' if i % 2 else 'my friend'} t{i}") for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(70, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(rows), labels)
    assert "zorgling" in model["terms"]
    new = [(1, "a zorgling indeed"), (2, "a calm day"), *ODD]
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents(new), model).collect()}
    assert found.pop(1) == 1 and set(found.values()) == {0}
