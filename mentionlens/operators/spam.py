"""Spam filtering with hashed term counts and multinomial naive Bayes.

Texts go through :func:`mentionlens.operators.corpus.normalize_corpus`, are
hashed into raw term counts (no inverse document weighting) and scored by a
multinomial naive Bayes model with Laplace smoothing.  Training is one
aggregation per label inside Spark ML; scoring is a narrow map over the posts
with the model broadcast, so the posts are never collected.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.scores import ratio
from mentionlens.operators.corpus import normalize_corpus
from mentionlens.sources.lexicons import Lexicons

NUM_FEATURES = 1_500_000
HAM, SPAM = 1.0, 0.0


def hash_term_features(texts: DataFrame, num_features: int = NUM_FEATURES,
                       tokens_col: str = "tokens", features_col: str = "features") -> DataFrame:
    """Add a sparse vector of raw term counts over ``num_features`` buckets."""
    tf = HashingTF(numFeatures=num_features, inputCol=tokens_col, outputCol=features_col)
    return tf.transform(texts)


def featurize(texts: DataFrame, lexicons: Lexicons, text_col: str = "text",
              num_features: int = NUM_FEATURES) -> DataFrame:
    """Normalise and hash: adds ``tokens`` and ``features``."""
    return hash_term_features(normalize_corpus(texts, lexicons, text_col), num_features)


def rebalance_training_set(labeled: DataFrame, ham_fraction: float = 0.23,
                           seed: int = 42) -> DataFrame:
    """All spam rows and a seeded sample of about ``ham_fraction`` of ham rows.

    The keep decision is a hash of the seed and the row's own values, so it
    does not depend on partitioning or order, and the same seed keeps the
    same rows.
    """
    scale = 1_000_000_007
    u = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in labeled.columns]),
               F.lit(scale)) / F.lit(float(scale))
    return labeled.where((F.col("label") != F.lit(HAM)) | (u < F.lit(float(ham_fraction))))


def sample_ham_by_id(labeled: DataFrame, ham_fraction: float = 0.23) -> DataFrame:
    """All spam rows and those ham rows whose id has a small enough MD5.

    The choice depends on the id alone, so other programs can repeat it.
    """
    place = F.conv(F.substring(F.md5(F.col("id").cast("binary")), 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)
    return labeled.where((F.col("label") != F.lit(HAM)) | (place < F.lit(float(ham_fraction))))


def train_spam_model(features: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit multinomial naive Bayes on ``label`` (1.0 ham, 0.0 spam) and ``features``."""
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial",
                    featuresCol="features", labelCol="label")
    return nb.fit(features)


def model_summary(features: DataFrame) -> DataFrame:
    """Per label: documents, tokens and the smoothed log prior the model uses."""
    per = features.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"),
                                        F.sum(F.size("tokens")).cast("long").alias("n_tokens"))
    total = features.agg(F.count(F.lit(1))).scalar()
    n_labels = features.select("label").distinct().agg(F.count(F.lit(1))).scalar()
    return per.select("label", "n_docs", "n_tokens",
                      F.log((F.col("n_docs") + 1) / (total + n_labels)).alias("log_prior"))


def predict_ham(model: NaiveBayesModel, features: DataFrame) -> DataFrame:
    """Add ``is_ham``: the ham score is at least the spam score (ties are ham)."""
    if model.numClasses != 2:
        raise ValueError("the spam model must have the two labels 0.0 and 1.0")
    scored = model.transform(features)
    # rawPrediction is [spam score, ham score]; folding it as x - acc gives
    # ham - spam while reading the vector once.
    margin = F.aggregate(vector_to_array(F.col("rawPrediction")), F.lit(0.0),
                         lambda acc, x: x - acc)
    return scored.withColumn("is_ham", margin >= F.lit(0.0)) \
        .drop("rawPrediction", "probability", "prediction")


def line_texts(lines: DataFrame) -> DataFrame:
    """Crawl lines with at least 8 tab fields, with their text (field 7)."""
    f = F.split("line", "\t", -1)
    return lines.where(F.size(f) >= 8).withColumn("text", F.get(f, 7))


def keep_flagged(df: DataFrame, flag: str, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``flag`` is true, projected to ``cols``.

    Written as a generator (one row for a true flag, none otherwise) instead
    of a filter: the optimizer pushes a filter down through repartitions and
    would evaluate the whole scoring chain before them, undoing any spreading
    of the work; a generator stays where it is.
    """
    row = F.struct(*[F.col(c) for c in cols])
    # A NULL array explodes to no rows.
    kept = df.select(F.explode(F.when(F.col(flag), F.array(row))).alias("_kept"))
    return kept.select("_kept.*")


def filter_spam(lines: DataFrame, model: NaiveBayesModel, lexicons: Lexicons,
                num_features: int = NUM_FEATURES) -> DataFrame:
    """The crawl lines predicted as ham, unchanged (all input columns kept)."""
    cols = lines.columns
    scored = predict_ham(model, featurize(line_texts(lines), lexicons, "text", num_features))
    return keep_flagged(scored, "is_ham", cols)


def seeded_split(labeled: DataFrame, test_percent: int = 20, seed: int = 42) -> DataFrame:
    """Add ``is_test``: a fixed hash of the seed and the row puts about
    ``test_percent`` percent of the rows in the held-out part; copies of a row
    always land on the same side."""
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in labeled.columns]),
                    F.lit(100))
    return labeled.withColumn("is_test", bucket < F.lit(int(test_percent)))


def holdout_evaluation(features: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit on the rows with ``is_test`` false and score the others.

    One row per true label: held-out rows, correct predictions and recall,
    with the overall held-out accuracy on every row.
    """
    model = train_spam_model(features.where(~F.col("is_test")), smoothing)
    scored = predict_ham(model, features.where(F.col("is_test")))
    correct = F.col("is_ham") == (F.col("label") == F.lit(HAM))
    per = scored.groupBy("label").agg(F.count(F.lit(1)).alias("n_test"),
                                      F.count_if(correct).alias("n_correct"))
    accuracy = scored.agg(ratio(F.count_if(correct), F.count(F.lit(1)))).scalar()
    return per.select("label", "n_test", "n_correct", ratio("n_correct", "n_test").alias("recall"),
                      accuracy.alias("accuracy"))
