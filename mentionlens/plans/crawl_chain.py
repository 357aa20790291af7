"""From the raw crawl to monthly measures, through everything that is kept on the way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions.scores import MEASURE_COLUMNS
from mentionlens.functions.time import months_between_days
from mentionlens.operators import monthly, spam
from mentionlens.plans import defaults as D
from mentionlens.plans.archive import index_lines, write_published
from mentionlens.session import fresh_folder, path_exists, use_utc
from mentionlens.sources.crawl import valid_lines
from mentionlens.sources.lexicons import Lexicons, load_labeled_texts, watchlist
from mentionlens.sources.tables import read_table
from mentionlens.sources.text_files import read_tsv_archive


def once(spark: SparkSession, path: str, write: Callable[[str], None], mark: str = "_SUCCESS") -> str:
    """Write a folder unless an earlier run has completed it; returns its path."""
    if not path_exists(spark, f"{path}/{mark}"):
        write(path)
    return path


def crawl_to_monthly_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None, list_name=D.WATCHLIST,
                              start: str = "2013-01-01", end: str = "2017-01-31", delta=D.DELTA,
                              ham_fraction=D.HAM_FRACTION, num_features=D.NUM_FEATURES) -> DataFrame:
    """Filter spam from the crawl, file it by month, publish it, and measure listed entities in what was published.

    ``out_dir`` then holds the spam model (``model``), the lines that are no
    spam (``ham``) and the gzip text archive (``published``).  A run with the
    same folder skips what an earlier one has completed.  Returns, for every
    listed entity and month, the measures with the month's valid crawl lines
    (``n_lines``), published posts and those that mention the entity.
    """
    use_utc(spark)
    out = out_dir or fresh_folder(spark, "crawl-chain")
    months = months_between_days(start, end)
    lines, lexicon = read_table(spark, tables_dir, "post_lines"), read_table(spark, tables_dir, "lexicon_lines")
    lexicons = Lexicons.from_lines(lexicon)

    def train(path: str) -> None:
        texts = spam.sample_ham_by_id(load_labeled_texts(read_table(spark, tables_dir, "labeled_texts")), ham_fraction)
        spam.train_spam_model(spam.featurize(texts, lexicons, "text", num_features)).write().overwrite().save(path)

    model = once(spark, f"{out}/model", train, "data/_SUCCESS")

    def file_ham(path: str) -> None:
        ham = spam.filter_spam(lines, NaiveBayesModel.load(model), lexicons, num_features)
        index_lines(ham, path, "month", months[0], months[-1])

    ham = once(spark, f"{out}/ham", file_ham)
    published = once(spark, f"{out}/published", lambda path: write_published(spark.read.parquet(ham).drop("month"), path))

    crawled = valid_lines(lines).groupBy("month").agg(F.count("*").alias("n_lines"))
    profiles = monthly.monthly_entity_counts(
        read_tsv_archive(spark, published, start, end), watchlist(read_table(spark, tables_dir, "watchlist_entries"), list_name),
        start, end, delta, end_bound="day")
    return (profiles.join(crawled, "month", "left").fillna(0, ["n_lines"])
            .select("entity_id", "month", "n_lines", "n_posts", "n_entity_posts", *MEASURE_COLUMNS))
