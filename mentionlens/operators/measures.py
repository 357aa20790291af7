"""Entity measures: popularity, attitude, sentimentality, controversiality.

All of them are arithmetic on the same counts taken per grouping key:

* ``n_posts``, ``n_users`` over all posts C of the key,
* ``n_entity_posts``, ``n_entity_users``, ``sum_pos``, ``sum_neg``,
  ``n_positive``, ``n_negative`` over the matching posts Ce.

:func:`entity_counts` takes them in one scan.  Distinct users are counted
with a two-level aggregate, first by ``(key, user)`` then by key, so there is
one shuffle per level and no ``Expand`` for two distinct counts; the map-side
partial aggregate collapses a prolific author before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.mentions import attitude, distinct_ids, matches
from mentionlens.functions.scores import MEASURE_COLUMNS, measure_columns, ratio
from mentionlens.functions.time import utc_day, utc_month
from mentionlens.operators.selection import posts_between

COUNT_COLUMNS = ["n_posts", "n_users", "n_entity_posts", "n_entity_users", "sum_pos",
                 "sum_neg", "sum_attitude", "sum_sentimentality", "n_positive", "n_negative"]


def entity_counts(posts: DataFrame, keys: list[str], hit: Column, delta: float = 2.0) -> DataFrame:
    """The standard counts per ``keys`` for the posts flagged by ``hit``.

    With no keys the result is one row, also for an empty input.
    """
    a = attitude()
    per_user = posts.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(hit).alias("n_entity_posts"),
        F.sum(F.when(hit, F.col("pos"))).alias("sum_pos"),
        F.sum(F.when(hit, F.col("neg"))).alias("sum_neg"),
        F.count_if(hit & (a >= F.lit(delta))).alias("n_positive"),
        F.count_if(hit & (a <= F.lit(-delta))).alias("n_negative"),
    )
    return finish_counts(per_user, keys)


def finish_counts(per_user: DataFrame, keys: list[str]) -> DataFrame:
    """Second level of :func:`entity_counts`: per-user partials to per-key counts."""
    z = F.lit(0).cast("long")
    out = per_user.groupBy(*keys).agg(
        F.coalesce(F.sum("n_posts"), z).alias("n_posts"),
        F.count("user_id").alias("n_users"),
        F.coalesce(F.sum("n_entity_posts"), z).alias("n_entity_posts"),
        F.count_if((F.col("n_entity_posts") > 0) & F.col("user_id").isNotNull())
         .alias("n_entity_users"),
        F.coalesce(F.sum("sum_pos"), z).alias("sum_pos"),
        F.coalesce(F.sum("sum_neg"), z).alias("sum_neg"),
        F.coalesce(F.sum("n_positive"), z).alias("n_positive"),
        F.coalesce(F.sum("n_negative"), z).alias("n_negative"),
    )
    return with_sums(out)


def with_sums(df: DataFrame) -> DataFrame:
    """Add ``sum_attitude`` and ``sum_sentimentality`` from ``sum_pos``/``sum_neg``."""
    return (df.withColumn("sum_attitude", F.col("sum_pos") + F.col("sum_neg"))
              .withColumn("sum_sentimentality",
                          F.col("sum_pos") - F.col("sum_neg") - F.lit(2) * F.col("n_entity_posts")))


def entity_profile_counts(posts: DataFrame, entity: str, start, end, delta: float = 2.0,
                          end_bound: str = "midnight", match: str = "exact") -> DataFrame:
    """One row of counts and the six measures for one entity over a span."""
    c = posts_between(posts, start, end, end_bound)
    counts = entity_counts(c, [], matches(entity, match), delta)
    return counts.select(*COUNT_COLUMNS, *measure_columns())


def entity_profile(posts: DataFrame, entity: str, start, end, delta: float = 2.0,
                   end_bound: str = "midnight", match: str = "exact") -> DataFrame:
    """The six measures of one entity over a span, in one row.

    Defaults follow the archive's historical rules: the end day counts only
    at midnight and the entity is matched by exact id.  ``end_bound='day'``
    keeps the whole end day; ``match='substring'`` searches the raw text.
    """
    return entity_profile_counts(posts, entity, start, end, delta, end_bound, match) \
        .select(*MEASURE_COLUMNS)


def popularity(posts: DataFrame, entity: str, start, end, end_bound: str = "midnight",
               match: str = "exact") -> DataFrame:
    """Share of posts, share of users and their product (NULL shares when C is empty)."""
    return entity_profile_counts(posts, entity, start, end, 2.0, end_bound, match).select(
        "n_posts", "n_entity_posts", "n_users", "n_entity_users",
        "post_share", "user_share", "popularity")


def attitude_of(posts: DataFrame, entity: str, start, end, end_bound: str = "midnight",
                match: str = "exact") -> DataFrame:
    """Mean ``pos + neg`` over the entity's posts (NULL when it has none)."""
    return entity_profile_counts(posts, entity, start, end, 2.0, end_bound, match) \
        .select("n_entity_posts", "attitude")


def sentimentality_of(posts: DataFrame, entity: str, start, end, end_bound: str = "midnight",
                      match: str = "exact") -> DataFrame:
    """Mean ``pos - neg - 2`` over the entity's posts (NULL when it has none)."""
    return entity_profile_counts(posts, entity, start, end, 2.0, end_bound, match) \
        .select("n_entity_posts", "sentimentality")


def controversiality_of(posts: DataFrame, entity: str, start, end, delta: float = 2.0,
                        end_bound: str = "midnight", match: str = "exact") -> DataFrame:
    """Balance of clearly positive and clearly negative posts, weighted by their share.

    At ``delta = 0`` a neutral post counts on both sides, so the value can
    reach 2.
    """
    return entity_profile_counts(posts, entity, start, end, delta, end_bound, match) \
        .select("n_entity_posts", "n_positive", "n_negative", "controversiality")


def exploded_entities(posts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per post and distinct entity id: ``keys, entity_id, user_id, pos, neg``."""
    return posts.select(*keys, "user_id", "pos", "neg",
                        F.explode(distinct_ids()).alias("entity_id"))


def span_totals(posts: DataFrame) -> Column:
    """``struct(n_posts, n_users)`` of all posts, as a scalar subquery."""
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(F.struct(
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n_posts"),
        F.count("user_id").alias("n_users"))).scalar()


def all_entity_profiles(posts: DataFrame, start, end, delta: float = 2.0,
                        end_bound: str = "midnight") -> DataFrame:
    """The six measures of every entity mentioned in the span, in one job.

    Per-entity counts come from one exploded aggregate; the span totals are a
    scalar subquery, evaluated once.
    """
    c = posts_between(posts, start, end, end_bound)
    totals = span_totals(c)
    per = grouped_counts(exploded_entities(c, []), ["entity_id"], delta)
    out = (per.withColumnRenamed("n_posts", "n_entity_posts")
              .withColumnRenamed("n_users", "n_entity_users")
              .withColumn("n_posts", totals.getField("n_posts"))
              .withColumn("n_users", totals.getField("n_users")))
    return out.select("entity_id", "n_entity_posts", *measure_columns())


def grouped_counts(rows: DataFrame, keys: list[str], delta: float = 2.0) -> DataFrame:
    """Counts over rows that all match: ``n_posts, n_users, sum_pos, sum_neg,
    n_positive, n_negative, sum_attitude, sum_sentimentality`` per key."""
    a = attitude()
    per_user = rows.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("pos").alias("sum_pos"),
        F.sum("neg").alias("sum_neg"),
        F.count_if(a >= F.lit(delta)).alias("n_positive"),
        F.count_if(a <= F.lit(-delta)).alias("n_negative"),
    )
    out = per_user.groupBy(*keys).agg(
        F.sum("n_posts").alias("n_posts"),
        F.count("user_id").alias("n_users"),
        F.sum("sum_pos").alias("sum_pos"),
        F.sum("sum_neg").alias("sum_neg"),
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
    )
    return (out.withColumn("sum_attitude", F.col("sum_pos") + F.col("sum_neg"))
               .withColumn("sum_sentimentality",
                           F.col("sum_pos") - F.col("sum_neg") - F.lit(2) * F.col("n_posts")))


def entity_daily_activity(posts: DataFrame, delta: float = 2.0) -> DataFrame:
    """Per entity and UTC day: the counts every day-aligned measure is built from.

    Summing these rows over any set of whole days gives that span's entity
    counts (distinct users excepted, which do not add up across days).
    """
    rows = exploded_entities(posts.withColumn("day", utc_day("posted_at")), ["day"])
    return grouped_counts(rows, ["entity_id", "day"], delta).select(
        "entity_id", "day", "n_posts", "n_users", "sum_pos", "sum_neg",
        "n_positive", "n_negative")


#: Registers of a distinct-count sketch, as a power of two.
SKETCH_BITS = 14


def approx_entity_user_reach(posts: DataFrame) -> DataFrame:
    """Per entity and UTC month: exact posts and approximate distinct users.

    The HyperLogLog sketch keeps small groups exactly and is within about 1% for
    large ones.
    """
    rows = exploded_entities(posts.withColumn("month", utc_month("posted_at")), ["month"])
    return rows.groupBy("entity_id", "month").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))).cast("double").alias("approx_users"))


def approx_monthly_distinct_entities(posts: DataFrame) -> DataFrame:
    """Per UTC month: exact posts and approximate distinct entity ids, in one pass."""
    rows = posts.select(utc_month("posted_at").alias("month"),
                        F.posexplode_outer("mentions.entity_id").alias("pos_", "entity_id"))
    first = F.col("pos_").isNull() | (F.col("pos_") == 0)
    return rows.groupBy("month").agg(
        F.count_if(first).alias("n_posts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", F.lit(SKETCH_BITS))).cast("double").alias("approx_entities"))


def monthly_top_entities(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month, the k entities in the most posts, with their post share."""
    from pyspark.sql import Window
    with_m = posts.withColumn("month", utc_month("posted_at"))
    month_posts = with_m.groupBy("month").agg(F.count(F.lit(1)).alias("n_month_posts"))
    per = (exploded_entities(with_m, ["month"]).groupBy("month", "entity_id")
           .agg(F.count(F.lit(1)).alias("n_posts")))
    w = Window.partitionBy("month").orderBy(F.col("n_posts").desc(), F.col("entity_id"))
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(month_posts, "month")
               .select("month", "entity_id", "n_posts",
                       ratio("n_posts", "n_month_posts").alias("post_share"),
                       F.col("rank").cast("int")))


def entity_burst_days(posts: DataFrame, trailing_days: int = 30, factor: float = 3.0,
                      min_posts: int = 3) -> DataFrame:
    """Days on which an entity had a burst of posts.

    A day is a burst when the entity's posts that day number at least
    ``min_posts`` and at least ``factor`` times its mean daily posts over the
    ``trailing_days`` calendar days before (days without posts count as 0).
    The window runs over the per-entity daily counts, so each window
    partition holds at most one row per calendar day, however many posts a
    popular entity has.
    """
    from pyspark.sql import Window
    daily = entity_daily_activity(posts).select("entity_id", "day", "n_posts")
    w = (Window.partitionBy("entity_id").orderBy(F.unix_date("day"))
         .rangeBetween(-int(trailing_days), -1))
    trailing = F.coalesce(F.sum("n_posts").over(w), F.lit(0)) / F.lit(float(trailing_days))
    scored = daily.withColumn("trailing_mean", trailing)
    return scored.where((F.col("n_posts") >= F.lit(min_posts))
                        & (F.col("n_posts") >= F.lit(factor) * F.col("trailing_mean")))


def entity_author_concentration(posts: DataFrame) -> DataFrame:
    """Per entity and UTC month: posts, authors, and the share of the posts
    written by the most active author (ties to the smaller user id).

    Two aggregates, by ``(month, entity, user)`` then by ``(month, entity)``;
    a prolific author is collapsed map-side in the first.
    """
    rows = exploded_entities(posts.withColumn("month", utc_month("posted_at")), ["month"])
    per_user = rows.groupBy("entity_id", "month", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per = per_user.groupBy("entity_id", "month").agg(
        F.sum("n").alias("n_posts"), F.count("user_id").alias("n_users"),
        F.min_by(F.struct((-F.col("n")).alias("neg_n"), F.col("user_id")),
                 F.struct((-F.col("n")).alias("neg_n"), F.col("user_id"))).alias("top"))
    return per.select("entity_id", "month", "n_posts", "n_users",
                      F.col("top.user_id").alias("top_user_id"),
                      ratio(-F.col("top.neg_n"), "n_posts").alias("top_user_share"))


def entity_sentiment_shift(posts: DataFrame, threshold: float = 1.0,
                           min_posts: int = 5) -> DataFrame:
    """Months in which an entity's mean attitude moved sharply.

    Per entity and UTC month with at least ``min_posts`` posts: the mean
    ``pos + neg``, the mean of the entity's previous such month, and the
    change; months whose change is at least ``threshold`` in size are kept.
    The window runs over monthly aggregates, one row per month.
    """
    from pyspark.sql import Window
    rows = exploded_entities(posts.withColumn("month", utc_month("posted_at")), ["month"])
    monthly = (rows.groupBy("entity_id", "month")
               .agg(F.count(F.lit(1)).alias("n_posts"),
                    F.avg(attitude()).alias("attitude"))
               .where(F.col("n_posts") >= F.lit(min_posts)))
    w = Window.partitionBy("entity_id").orderBy("month")
    with_prev = (monthly.withColumn("previous_month", F.lag("month").over(w))
                        .withColumn("previous_attitude", F.lag("attitude").over(w)))
    shift = F.col("attitude") - F.col("previous_attitude")
    return (with_prev.withColumn("shift", shift)
            .where(F.abs(F.col("shift")) >= F.lit(threshold))
            .select("entity_id", "month", "n_posts", "attitude", "previous_month",
                    "previous_attitude", "shift"))
