"""Runnable corpus-cleaning and spam jobs over a tables folder.

Texts come from ``labeled_texts`` (training texts) or ``post_lines`` (the
crawl, text in tab field 7); lexicons from ``lexicon_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.operators import corpus, spam
from mentionlens.plans import defaults as D
from mentionlens.plans.archive import index_lines
from mentionlens.session import fresh_folder, use_utc
from mentionlens.sources.crawl import valid_lines
from mentionlens.sources.lexicons import (Lexicons, lexicon_entries, load_labeled_texts,
                                          load_watchlist)
from mentionlens.sources.tables import read_table


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over the cluster before CPU-heavy text work.

    Text normalisation costs far more per row than reading it, so an input
    with fewer splits than the cluster has cores is repartitioned first.  A
    large input already has many splits and is left where it is (no shuffle).
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local context (Spark Connect) keep the input as is.
        return df
    return df.repartition(parallelism) if partitions < parallelism else df


def _lexicons(spark: SparkSession, tables_dir: str) -> Lexicons:
    return Lexicons.from_lines(read_table(spark, tables_dir, "lexicon_lines"))


def _texts(spark, tables_dir) -> DataFrame:
    return spread(read_table(spark, tables_dir, "labeled_texts").select("sample_id", "text"))


def load_lexicons(spark, tables_dir) -> DataFrame:
    """The four dictionaries as ``lexicon, term, value`` rows."""
    return lexicon_entries(read_table(spark, tables_dir, "lexicon_lines"))


def load_watchlists(spark, tables_dir) -> DataFrame:
    """Distinct ``list_name, entity_id`` pairs as stored."""
    return load_watchlist(read_table(spark, tables_dir, "watchlist_entries"))


def load_training_texts(spark, tables_dir) -> DataFrame:
    """Training texts with a numeric label (exactly ``ham`` is 1.0)."""
    return load_labeled_texts(read_table(spark, tables_dir, "labeled_texts"))


def expand_slang(spark, tables_dir) -> DataFrame:
    """Slang tokens of each training text replaced by their expansions."""
    return corpus.expand_slang(_texts(spark, tables_dir), _lexicons(spark, tables_dir).slang)


def clean_social_text(spark, tables_dir) -> DataFrame:
    """Training texts without links, ``#``, punctuation, handles and elongations."""
    return corpus.clean_social_text(_texts(spark, tables_dir))


def tag_negated_verbs(spark, tables_dir) -> DataFrame:
    """Training texts with negated verbs tagged ``NOT_verb``."""
    return corpus.tag_negated_verbs(_texts(spark, tables_dir), _lexicons(spark, tables_dir).verbs)


def resolve_negated_adjectives(spark, tables_dir) -> DataFrame:
    """Training texts with negated words replaced by antonyms."""
    return corpus.resolve_negated_adjectives(_texts(spark, tables_dir),
                                             _lexicons(spark, tables_dir).antonyms)


def keep_content_words(spark, tables_dir) -> DataFrame:
    """Training texts reduced to ASCII content words."""
    return corpus.keep_content_words(_texts(spark, tables_dir),
                                     _lexicons(spark, tables_dir).stopwords)


def normalize_corpus(spark, tables_dir) -> DataFrame:
    """Token arrays of the training texts after the whole chain."""
    return corpus.normalize_corpus(_texts(spark, tables_dir), _lexicons(spark, tables_dir)) \
        .select("sample_id", "tokens")


def hash_term_features(spark, tables_dir, num_features=D.NUM_FEATURES) -> DataFrame:
    """Hashed raw term counts of the normalised training texts."""
    df = spam.featurize(_texts(spark, tables_dir), _lexicons(spark, tables_dir), "text",
                        num_features)
    return df.select("sample_id", F.size("tokens").cast("long").alias("n_tokens"), "features")


def rebalance_training_set(spark, tables_dir, ham_fraction=D.HAM_FRACTION, seed=D.SEED):
    """All spam rows and a seeded ~23% sample of ham rows."""
    return spam.rebalance_training_set(load_training_texts(spark, tables_dir), ham_fraction, seed)


def _training_features(spark, tables_dir, num_features, lex=None,
                       ham_fraction: float | None = None) -> DataFrame:
    """Features of all training texts, or of all spam and a share of ham.

    The training set is not spread: every training task holds dense per-label
    sums over all buckets, so fewer tasks use less memory.
    """
    lex = lex or _lexicons(spark, tables_dir)
    texts = load_training_texts(spark, tables_dir)
    if ham_fraction is not None:
        texts = spam.rebalance_training_set(texts, ham_fraction, D.SEED)
    return spam.featurize(texts, lex, "text", num_features)


def fit_spam_model(spark, tables_dir, num_features=D.NUM_FEATURES, model_dir: str | None = None,
                   ham_fraction: float | None = None):
    """The spam model and the lexicons its texts are normalised with.

    With ``model_dir`` the model saved there by :func:`train_spam_model` is
    loaded; otherwise it is fitted on all training texts, or with
    ``ham_fraction`` on all spam and that share of ham.
    """
    from pyspark.ml.classification import NaiveBayesModel
    lex = _lexicons(spark, tables_dir)
    if model_dir:
        return NaiveBayesModel.load(model_dir), lex
    return spam.train_spam_model(_training_features(spark, tables_dir, num_features, lex, ham_fraction)), lex


def train_spam_model(spark, tables_dir, out_dir: str | None = None,
                     num_features=D.NUM_FEATURES) -> DataFrame:
    """Fit and save the spam model; returns documents, tokens and log prior per label."""
    feats = _training_features(spark, tables_dir, num_features)
    model = spam.train_spam_model(feats)
    model.write().overwrite().save(out_dir or fresh_folder(spark, "spam-model"))
    return spam.model_summary(feats)


def filter_spam(spark, tables_dir, num_features=D.NUM_FEATURES,
                model_dir: str | None = None) -> DataFrame:
    """Crawl lines (8+ fields) predicted as ham, unchanged."""
    model, lex = fit_spam_model(spark, tables_dir, num_features, model_dir)
    lines = spread(read_table(spark, tables_dir, "post_lines").select("line_id", "line"))
    return spam.filter_spam(lines, model, lex, num_features)


def predicted_spam_counts(spark, tables_dir, num_features=D.NUM_FEATURES,
                          model_dir: str | None = None) -> DataFrame:
    """Per UTC month of the valid crawl lines: lines, predicted ham, predicted spam."""
    use_utc(spark)
    model, lex = fit_spam_model(spark, tables_dir, num_features, model_dir)
    lines = valid_lines(spread(read_table(spark, tables_dir, "post_lines"))) \
        .select("month", "line", "text")
    scored = spam.predict_ham(model, spam.featurize(lines, lex, "text", num_features))
    return scored.groupBy("month").agg(F.count(F.lit(1)).alias("n_lines"),
                                       F.count_if("is_ham").alias("n_ham"),
                                       F.count_if(~F.col("is_ham")).alias("n_spam"))


def spam_filter_and_index(spark, tables_dir, out_dir: str | None = None,
                          num_features=D.NUM_FEATURES, first=D.INDEX_MONTHS[0],
                          last=D.INDEX_MONTHS[1], model_dir: str | None = None,
                          ham_fraction: float | None = None) -> DataFrame:
    """Train (or load), keep the crawl lines predicted as ham and file them by month.

    ``ham_fraction`` trains on a rebalanced set (see :func:`fit_spam_model`).
    Returns ``month, line_id`` of the filed lines, read back from the folders.
    """
    use_utc(spark)
    model, lex = fit_spam_model(spark, tables_dir, num_features, model_dir, ham_fraction)
    lines = spread(read_table(spark, tables_dir, "post_lines"))
    ham = spam.filter_spam(lines, model, lex, num_features)
    out = out_dir or fresh_folder(spark, "ham-by-month")
    index_lines(ham, out, "month", first, last)
    return spark.read.parquet(out).select(F.col("month").cast("string"), "line_id")


def spam_holdout_accuracy(spark, tables_dir, test_percent=20, seed=D.SEED,
                          num_features=D.NUM_FEATURES) -> DataFrame:
    """Held-out recall per label and accuracy of the spam model (seeded split)."""
    lex = _lexicons(spark, tables_dir)
    split = spam.seeded_split(load_training_texts(spark, tables_dir), test_percent, seed)
    return spam.holdout_evaluation(spam.featurize(split, lex, "text", num_features))
