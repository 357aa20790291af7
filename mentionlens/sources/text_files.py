"""Readers for archives kept as text files.

Published archives are tab-separated lines (id, user, date, entities,
sentiment), plain or gzip-compressed, often in one bare folder per month
(``2015-10/``); raw crawls carry three more fields, the last being the text;
training texts are ``id,label,text`` lines.  Hadoop's codecs decompress gzip
files transparently, and each file or split is read by its own task.

A malformed line fails the job (``on_malformed='fail'``, the historical
behaviour) or is left out (``'drop'``); :func:`mentionlens.sources.crawl.quarantine_lines`
lists such lines with the reason instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions.time import months_between_days
from mentionlens.session import path_exists
from mentionlens.sources.crawl import classify_lines
from mentionlens.sources.tables import POST_COLUMNS

ON_MALFORMED = ("fail", "drop")
POSTS_SCHEMA = ("post_id string, user_id string, posted_at timestamp, entities_raw string, "
                "mentions array<struct<surface:string,entity_id:string,confidence:double>>, "
                "pos int, neg int")


def _lines(spark: SparkSession, paths) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def _checked(classified: DataFrame, on_malformed: str) -> DataFrame:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    if on_malformed == "drop":
        return classified.where(F.col("reason").isNull())
    fail = F.raise_error(F.concat(F.lit("malformed archive line ("), F.col("reason"),
                                  F.lit("): "), F.col("line")))
    return classified.withColumn("reason", F.when(F.col("reason").isNotNull(), fail)) \
        .where(F.col("reason").isNull())


def read_post_tsv(spark: SparkSession, paths, on_malformed: str = "fail") -> DataFrame:
    """Published archive lines as the typed ``posts`` table."""
    classified = classify_lines(_lines(spark, paths), min_fields=5)
    return _checked(classified, on_malformed) \
        .withColumnRenamed("user_handle", "user_id").select(*POST_COLUMNS)


def read_raw_post_tsv(spark: SparkSession, paths, on_malformed: str = "fail") -> DataFrame:
    """Raw crawl lines as posts plus ``text`` (field 7) and the whole ``raw_line``."""
    classified = classify_lines(_lines(spark, paths), min_fields=8)
    return (_checked(classified, on_malformed).withColumnRenamed("user_handle", "user_id")
            .select(*POST_COLUMNS, "text", F.col("line").alias("raw_line")))


def month_folders(spark: SparkSession, root: str, start, end) -> list[str]:
    """The existing ``yyyy-MM`` and ``month=yyyy-MM`` folders under ``root`` for the span's months."""
    folders = [f"{root.rstrip('/')}/{name}" for m in months_between_days(start, end) for name in (m, f"month={m}")]
    return [folder for folder in folders if path_exists(spark, folder)]


def read_tsv_archive(spark: SparkSession, root: str, start, end,
                     on_malformed: str = "fail") -> DataFrame:
    """Posts of the month folders a span touches; other months are never listed.

    A month without a folder contributes nothing.
    """
    folders = month_folders(spark, root, start, end)
    if not folders:
        return spark.createDataFrame([], POSTS_SCHEMA)
    return read_post_tsv(spark, folders, on_malformed)


def read_labeled_text_file(spark: SparkSession, paths) -> DataFrame:
    """``id,label,text`` lines: exactly ``ham`` is 1.0, anything else 0.0; the
    text is everything after the second comma, commas included."""
    parts = F.split(F.col("line"), ",", 3)
    return _lines(spark, paths).where(F.size(parts) >= 2).select(
        F.get(parts, 0).alias("id"),
        F.when(F.get(parts, 1) == F.lit("ham"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("text"))
