"""Row selection over the archive: spans, exact and substring entity matches,
flattened mentions and co-mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.mentions import mentions_entity, raw_contains
from mentionlens.functions.time import in_span


def posts_between(posts: DataFrame, start, end, end_bound: str = "midnight",
                  ts_column: str = "posted_at") -> DataFrame:
    """Rows posted in the span; see :func:`mentionlens.functions.time.in_span`.

    The default end bound keeps ``start 00:00 <= ts <= end 00:00``, so the
    end day counts only at midnight; pass ``end_bound='day'`` for whole days.
    """
    return posts.where(in_span(ts_column, start, end, end_bound))


def posts_mentioning(posts: DataFrame, entity: str) -> DataFrame:
    """Rows with a mention whose id equals ``entity`` exactly; each row once."""
    return posts.where(mentions_entity(entity))


def posts_mentioning_any(posts: DataFrame, entities: list[str]) -> DataFrame:
    """Rows mentioning at least one of ``entities`` exactly; each row once."""
    return posts.where(F.arrays_overlap(F.col("mentions.entity_id"),
                                        F.array(*[F.lit(e) for e in entities])))


def posts_matching(posts: DataFrame, needle: str) -> DataFrame:
    """Rows whose raw entity text contains ``needle`` (surface forms, longer ids too)."""
    return posts.where(raw_contains(needle))


def entity_mentions(posts: DataFrame) -> DataFrame:
    """One row per mention, repeats kept; posts without mentions give none."""
    return posts.select(
        "post_id", "user_id", "posted_at",
        F.posexplode("mentions").alias("position", "mention"),
    ).select("post_id", "user_id", "posted_at", F.col("position").cast("int"),
             "mention.surface", "mention.entity_id", "mention.confidence")


def drop_stopwords(df: DataFrame, column: str, stopwords) -> DataFrame:
    """Drop rows whose ``lower(column)`` is a stop word.

    ``stopwords`` is a list or a one-column DataFrame; either is joined, so a
    list of any length works.
    """
    if stopwords is None:
        return df
    if not isinstance(stopwords, DataFrame):
        stopwords = df.sparkSession.createDataFrame([(w,) for w in sorted(set(stopwords))], "w string")
    words = stopwords.select(F.col(stopwords.columns[0]).alias("_sw")).distinct()
    return df.where(F.col(column).isNotNull()).join(words, F.lower(F.col(column)) == F.col("_sw"), "left_anti")


def co_mentions(posts: DataFrame, entity: str, stopwords=None) -> DataFrame:
    """Mentions alongside ``entity`` in the posts that mention it exactly.

    One row per mention of such a post whose id is not ``entity`` and whose
    lower-case form is not a stop word; repeats within a post and repeated
    posts are kept.  ``posts`` should already be cut to a span.
    """
    ce = posts_mentioning(posts, entity)
    rows = ce.select(
        F.lit(entity).alias("entity_id"), "post_id", "user_id", "posted_at",
        F.explode("mentions.entity_id").alias("other_id"),
    ).where(F.col("other_id") != F.lit(entity))
    return drop_stopwords(rows, "other_id", stopwords)
