"""Hashed features, naive Bayes scores and the seeded rebalancing."""

import math

import pytest
from pyspark.sql import functions as F

from mentionlens.operators import spam
from mentionlens.sources.lexicons import Lexicons

F_BUCKETS = 1_500_000
# A made-up training set: two spam texts and three ham texts.
TRAIN = [("s1", 0.0, "win free prize"), ("s2", 0.0, "free cash free"),
         ("h1", 1.0, "team meeting today"), ("h2", 1.0, "lunch today"), ("h3", 1.0, "free lunch")]


def tokens_frame(spark, rows):
    return spark.createDataFrame(rows, "id string, label double, text string") \
        .withColumn("tokens", F.split("text", " "))


def test_scores_follow_the_smoothed_formula(spark):
    feats = spam.hash_term_features(tokens_frame(spark, TRAIN), F_BUCKETS)
    model = spam.train_spam_model(feats)
    test = tokens_frame(spark, [("t1", 0.0, "free prize"), ("t2", 0.0, "lunch meeting"),
                                ("t3", 0.0, "zebra")])
    scored = model.transform(spam.hash_term_features(test, F_BUCKETS)).orderBy("id").collect()
    expected = [(-27.209816, -28.308429, 0.0), (-29.289257, -27.209817, 1.0),
                (-15.068278, -14.780596, 1.0)]
    for row, (s, h, pred) in zip(scored, expected):
        assert row.rawPrediction[0] == pytest.approx(s, abs=1e-5)
        assert row.rawPrediction[1] == pytest.approx(h, abs=1e-5)
        assert row.prediction == pred
    # The same figure by hand for "zebra": prior plus one unseen-token term.
    spam_tokens, n_docs = 6, 5
    by_hand = math.log(3 / (n_docs + 2)) + math.log(1 / (spam_tokens + F_BUCKETS))
    assert scored[2].rawPrediction[0] == pytest.approx(by_hand, abs=1e-9)


def test_predict_ham_keeps_ties_as_ham(spark):
    feats = spam.hash_term_features(tokens_frame(spark, [("s", 0.0, "a"), ("h", 1.0, "b")]), 16)
    model = spam.train_spam_model(feats)
    empty = tokens_frame(spark, [("e", 0.0, "")]).withColumn("tokens", F.array().cast("array<string>"))
    row = spam.predict_ham(model, spam.hash_term_features(empty, 16)).first()
    assert row.is_ham is True


def test_summary_counts_docs_and_tokens(spark):
    feats = spam.hash_term_features(tokens_frame(spark, TRAIN), F_BUCKETS)
    rows = {r.label: r for r in spam.model_summary(feats).collect()}
    assert (rows[0.0].n_docs, rows[0.0].n_tokens) == (2, 6)
    assert (rows[1.0].n_docs, rows[1.0].n_tokens) == (3, 7)
    assert rows[1.0].log_prior == pytest.approx(math.log(4 / 7))


def test_hashed_vector_sums_to_token_count(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), ([],)], "tokens array<string>")
    rows = spam.hash_term_features(df, F_BUCKETS).collect()
    assert [sum(r.features.values) for r in rows] == [3.0, 0.0]
    assert rows[0].features.numNonzeros() == 2


def test_rebalance_is_seeded_and_partition_free(spark):
    rows = [(f"id{i}", 1.0 if i % 4 else 0.0, f"text {i}") for i in range(4000)]
    df = spark.createDataFrame(rows, "id string, label double, text string")
    a = spam.rebalance_training_set(df, 0.23, 7)
    b = spam.rebalance_training_set(df.repartition(13), 0.23, 7)
    ids_a = sorted(r.id for r in a.collect())
    assert ids_a == sorted(r.id for r in b.collect())
    ham = sum(1 for _, label, _ in rows if label == 1.0)
    kept_ham = a.where("label = 1.0").count()
    assert abs(kept_ham - 0.23 * ham) <= 4 * math.sqrt(ham * 0.23 * 0.77)
    assert a.where("label = 0.0").count() == len(rows) - ham
    other = sorted(r.id for r in spam.rebalance_training_set(df, 0.23, 8).collect())
    assert other != ids_a


def test_filter_spam_keeps_lines_unchanged(spark):
    feats = spam.hash_term_features(tokens_frame(spark, TRAIN), F_BUCKETS)
    model = spam.train_spam_model(feats)
    lex = Lexicons()
    # Made-up crawl lines: one ham-like, one spam-like, one too short to score.
    lines = spark.createDataFrame([
        (1, "1\tu\tThu Oct 01 00:00:00 +0000 2015\tnull;\t1 -1\ten\t\tlunch meeting today"),
        (2, "2\tu\tThu Oct 01 00:00:00 +0000 2015\tnull;\t1 -1\ten\t\twin free prize"),
        (3, "3\tu\tThu Oct 01 00:00:00 +0000 2015")], "line_id long, line string")
    kept = spam.filter_spam(lines, model, lex, F_BUCKETS).collect()
    assert [(r.line_id, r.line) for r in kept] == [(1, lines.first().line)]


def test_holdout_split_is_seeded_and_accuracy_is_useful(spark, data_dir):
    from mentionlens.plans import text_jobs
    folder = f"{data_dir}/sf0.01"
    labeled = text_jobs.load_training_texts(spark, folder)
    a = spam.seeded_split(labeled, 20, 1).where("is_test").select("id", "text").collect()
    b = spam.seeded_split(labeled.repartition(5), 20, 1).where("is_test").select("id", "text").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = labeled.count()
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    rows = text_jobs.spam_holdout_accuracy(spark, folder).collect()
    assert {r.label for r in rows} == {0.0, 1.0}
    assert sum(r.n_test for r in rows) > 0
    assert rows[0].accuracy > 0.8


def test_saved_model_scores_like_a_fresh_one(spark, data_dir):
    import tempfile
    from mentionlens.plans import text_jobs
    folder = f"{data_dir}/sf0.001"
    model_dir = tempfile.mkdtemp(prefix="spam-model-") + "/model"
    text_jobs.train_spam_model(spark, folder, out_dir=model_dir).collect()
    fresh = {r.line_id for r in text_jobs.filter_spam(spark, folder).collect()}
    loaded = {r.line_id for r in text_jobs.filter_spam(spark, folder, model_dir=model_dir).collect()}
    assert fresh == loaded and fresh


def test_program_trains_on_the_rebalanced_set_and_files_ham_by_month(spark, data_dir):
    from mentionlens.plans import text_jobs
    from mentionlens.sources.crawl import valid_lines
    folder = f"{data_dir}/sf0.001"
    filed = {(r.month, r.line_id) for r in
             text_jobs.spam_filter_and_index(spark, folder, ham_fraction=0.23).collect()}
    texts = spam.rebalance_training_set(text_jobs.load_training_texts(spark, folder), 0.23, 42)
    lex = Lexicons.from_lines(spark.read.parquet(f"{folder}/lexicon_lines.parquet"))
    model = spam.train_spam_model(spam.featurize(texts, lex))
    lines = spark.read.parquet(f"{folder}/post_lines.parquet")
    kept = {r.line_id for r in spam.filter_spam(lines, model, lex).collect()}
    months = {r.line_id: r.month for r in valid_lines(lines).select("line_id", "month").collect()}
    assert filed == {(months[i], i) for i in kept if i in months} and filed
