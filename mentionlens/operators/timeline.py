"""Entity timelines and top periods.

A span is cut into ``days``-long periods from its start (the last may be
short).  One scan assigns each post its period number arithmetically, one
grouped aggregate scores every period, and the period list (generated from
the span, so its size is known up front) is joined on to keep empty periods.
The top-period jobs rank that series; nothing is rescanned per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.mentions import attitude, matches
from mentionlens.functions.scores import controversiality, ratio
from mentionlens.functions.time import (check_span, in_period, in_span, period_count,
                                        period_end_day, period_index, period_start_day)
from mentionlens.operators.measures import entity_counts
from mentionlens.operators.networks import substring_matches

TIMELINE_COLUMNS = ["period_start", "period_end", "n_posts", "n_users", "n_entity_posts",
                    "n_entity_users", "popularity", "sum_pos", "sum_neg", "n_positive",
                    "n_negative", "controversiality"]


def _with_period(posts: DataFrame, start, end, days: int, end_bound: str) -> DataFrame:
    s, e = check_span(start, end)
    n = period_count(s, e, days)
    # Rows outside the whole span are dropped first (pushed to the scan), then
    # the rows in the gap after each period's end bound.
    c = posts.where(in_span("posted_at", s, e, "day"))
    c = c.withColumn("period", period_index("posted_at", s, days))
    return c.where((F.col("period") >= 0) & (F.col("period") < n)
                   & in_period("posted_at", F.col("period"), s, e, days, end_bound))


def periods(spark, start, end, days: int) -> DataFrame:
    """The period list of a span: ``period, period_start, period_end``."""
    s, e = check_span(start, end)
    n = period_count(s, e, days)
    idx = F.col("id")
    return spark.range(n).select(
        idx.alias("period"),
        period_start_day(idx, s, days).alias("period_start"),
        period_end_day(idx, s, e, days).alias("period_end"))


def _score_columns() -> list[Column]:
    return [
        (ratio("n_entity_posts", "n_posts") * ratio("n_entity_users", "n_users")).alias("popularity"),
        controversiality("n_positive", "n_negative", "n_entity_posts").alias("controversiality"),
        ratio("sum_attitude", "n_entity_posts").alias("attitude"),
    ]


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0, subset=cols)


def entity_timeline(posts: DataFrame, entity: str, start, end, days: int, delta: float = 2.0,
                    end_bound: str = "midnight", match: str = "substring") -> DataFrame:
    """Counts and scores of one entity in every period of a span, empty ones included.

    Defaults follow the archive's historical rules: each period keeps its
    last day only at midnight, and the entity is found by substring in the
    raw entity text.  ``popularity`` is NULL for a period without posts and 0
    for one with posts but no match.
    """
    c = _with_period(posts, start, end, days, end_bound)
    counts = entity_counts(c, ["period"], matches(entity, match), delta)
    spark = posts.sparkSession
    count_cols = ["n_posts", "n_users", "n_entity_posts", "n_entity_users", "sum_pos",
                  "sum_neg", "n_positive", "n_negative", "sum_attitude", "sum_sentimentality"]
    out = _fill(periods(spark, start, end, days).join(counts, "period", "left"), count_cols)
    return out.select("period", *[c for c in TIMELINE_COLUMNS if c not in
                                  ("popularity", "controversiality")],
                      "sum_attitude", *_score_columns())


SCORES = {
    "popularity": lambda: F.col("popularity"),
    "controversiality": lambda: F.col("controversiality"),
    "sum_pos": lambda: F.col("sum_pos").cast("double"),
    "neg_sum_neg": lambda: (-F.col("sum_neg")).cast("double"),
    "attitude": lambda: F.col("attitude"),
}


def rank_periods(timeline: DataFrame, score: Column, n: int, highest: bool) -> DataFrame:
    """The n best periods by ``score``; NULL scores last, ties by start day.

    The timeline has one row per period, so the ranking runs on a list whose
    size is fixed by the span and ``days``.
    """
    scored = timeline.select("period_start", "period_end", score.alias("score"))
    order = [F.col("score").desc_nulls_last() if highest else F.col("score").asc_nulls_last(),
             F.col("period_start").asc()]
    top = scored.orderBy(*order).limit(int(n))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def high_popularity_periods(posts, entity, n, start, end, days, end_bound="midnight",
                            match="substring") -> DataFrame:
    """The n periods in which the entity was most popular (each with its own totals)."""
    t = entity_timeline(posts, entity, start, end, days, 2.0, end_bound, match)
    return rank_periods(t, SCORES["popularity"](), n, True)


def low_popularity_periods(posts, entity, n, start, end, days, end_bound="midnight",
                           match="substring") -> DataFrame:
    """The n periods in which the entity was least popular; a period with posts
    but no match scores 0, an empty period NULL (ranked last)."""
    t = entity_timeline(posts, entity, start, end, days, 2.0, end_bound, match)
    return rank_periods(t, SCORES["popularity"](), n, False)


def high_attitude_periods(posts, entity, n, start, end, days, end_bound="midnight",
                          match="substring", score: str = "sum") -> DataFrame:
    """The n periods with the largest total ``pos`` over the entity's posts.

    The summed score follows volume; ``score='mean'`` ranks by mean attitude.
    """
    t = entity_timeline(posts, entity, start, end, days, 2.0, end_bound, match)
    col = SCORES["attitude"]() if score == "mean" else SCORES["sum_pos"]()
    return rank_periods(t, col, n, True)


def low_attitude_periods(posts, entity, n, start, end, days, end_bound="midnight",
                         match="substring", score: str = "sum") -> DataFrame:
    """The n periods with the largest total negative strength ``-sum(neg)``.

    This is not the reverse of :func:`high_attitude_periods`: one period can
    top both.  ``score='mean'`` ranks by lowest mean attitude instead.
    """
    t = entity_timeline(posts, entity, start, end, days, 2.0, end_bound, match)
    if score == "mean":
        return rank_periods(t, SCORES["attitude"](), n, False)
    return rank_periods(t, SCORES["neg_sum_neg"](), n, True)


def mean_attitude_periods(posts, entity, n, start, end, days, end_bound="midnight",
                          match="substring") -> DataFrame:
    """The n periods with the highest mean ``pos + neg`` (NULL for no posts)."""
    return high_attitude_periods(posts, entity, n, start, end, days, end_bound, match, "mean")


def high_controversiality_periods(posts, entity, n, start, end, days, delta=2.0,
                                  end_bound="midnight", match="substring") -> DataFrame:
    """The n periods in which opinion on the entity was most divided."""
    t = entity_timeline(posts, entity, start, end, days, delta, end_bound, match)
    return rank_periods(t, SCORES["controversiality"](), n, True)


def low_controversiality_periods(posts, entity, n, start, end, days, delta=2.0,
                                 end_bound="midnight", match="substring") -> DataFrame:
    """The n periods in which opinion on the entity was least divided."""
    t = entity_timeline(posts, entity, start, end, days, delta, end_bound, match)
    return rank_periods(t, SCORES["controversiality"](), n, False)


def entity_list_timelines(posts: DataFrame, entities: DataFrame, start, end, days: int,
                          delta: float = 2.0, end_bound: str = "midnight") -> DataFrame:
    """The period series of every listed entity in one job (substring matching).

    Distinct texts are matched to the list once, then joined to the posts.
    Per-period totals are aggregated once and joined on the period number.
    The entity × period grid is generated from the list, so empty periods
    and entities without posts still get rows.
    """
    ids = entities.select("entity_id").distinct()
    c = _with_period(posts, start, end, days, end_bound)
    totals = (c.groupBy("period", "user_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("period").agg(F.sum("n").alias("n_posts"),
                                      F.count("user_id").alias("n_users")))
    hits = substring_matches(c.select("period", "user_id", "pos", "neg", "entities_raw"), ids, "entity_id")
    a = attitude()
    per_user = hits.groupBy("entity_id", "period", "user_id").agg(
        F.count(F.lit(1)).alias("n_entity_posts"),
        F.sum("pos").alias("sum_pos"), F.sum("neg").alias("sum_neg"),
        F.count_if(a >= F.lit(delta)).alias("n_positive"),
        F.count_if(a <= F.lit(-delta)).alias("n_negative"))
    per = per_user.groupBy("entity_id", "period").agg(
        F.sum("n_entity_posts").alias("n_entity_posts"),
        F.count("user_id").alias("n_entity_users"),
        F.sum("sum_pos").alias("sum_pos"), F.sum("sum_neg").alias("sum_neg"),
        F.sum("n_positive").alias("n_positive"), F.sum("n_negative").alias("n_negative"))
    n = period_count(start, end, days)
    grid = ids.select("entity_id", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.lit(n - 1).cast("long"))).alias("period"))
    spark = posts.sparkSession
    out = (grid.join(per, ["entity_id", "period"], "left")
               .join(totals, "period", "left")
               .join(periods(spark, start, end, days), "period"))
    out = out.fillna(0, subset=["n_posts", "n_users", "n_entity_posts", "n_entity_users",
                                "sum_pos", "sum_neg", "n_positive", "n_negative"])
    return out.select(
        "entity_id", "period_start", "period_end",
        (ratio("n_entity_posts", "n_posts") * ratio("n_entity_users", "n_users")).alias("popularity"),
        "sum_pos", "sum_neg",
        controversiality("n_positive", "n_negative", "n_entity_posts").alias("controversiality"))


__all__ = ["entity_timeline", "rank_periods", "high_popularity_periods", "low_popularity_periods",
           "high_attitude_periods", "low_attitude_periods", "mean_attitude_periods",
           "high_controversiality_periods", "low_controversiality_periods",
           "entity_list_timelines", "periods"]
