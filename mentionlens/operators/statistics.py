"""Archive statistics and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.time import utc_month

NO_ENTITIES = "null;"


def monthly_archive_statistics(posts: DataFrame) -> DataFrame:
    """Per UTC month: posts, mentions (repeats kept), distinct ids, posts with ``null;``.

    One pass: ``posexplode_outer`` gives one row per mention and one row for
    a post without mentions; a post is counted at its first position.
    """
    rows = posts.select(utc_month("posted_at").alias("month"),
                        (F.col("entities_raw") == F.lit(NO_ENTITIES)).alias("empty"),
                        F.posexplode_outer("mentions.entity_id").alias("pos_", "entity_id"))
    first = F.col("pos_").isNull() | (F.col("pos_") == 0)
    return rows.groupBy("month").agg(
        F.count_if(first).alias("n_posts"),
        F.count("pos_").alias("n_mentions"),
        F.count_distinct("entity_id").alias("n_entities"),
        F.count_if(first & F.col("empty")).alias("n_posts_without_entities"))


def duplicate_id_audit(posts: DataFrame) -> DataFrame:
    """Rows and distinct ``post_id`` strings ('0123' and '123' differ)."""
    return posts.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct("post_id").alias("n_distinct_ids"))
