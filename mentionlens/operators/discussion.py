"""Who discusses what with whom: topics, shared audiences, popularity peaks and names.

Each job is one pass over the posts, aggregated before anything is joined, so
a popular entity or a prolific author is a few rows by the time they matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.mentions import attitude, distinct_ids
from mentionlens.functions.scores import measure_columns, popularity, ratio
from mentionlens.functions.time import utc_month
from mentionlens.operators.measures import exploded_entities, finish_counts, with_sums
from mentionlens.operators.networks import top_k
from mentionlens.operators.selection import drop_stopwords


def _month_totals(posts: DataFrame) -> DataFrame:
    """Posts and distinct users of every month that has posts; ``posts`` has a month column."""
    return (posts.groupBy("month", "user_id").agg(F.count("*").alias("n"))
            .groupBy("month").agg(F.sum("n").alias("n_posts"), F.count("user_id").alias("n_users")))


def topic_monthly_profiles(posts: DataFrame, entries: DataFrame, delta: float = 2.0) -> DataFrame:
    """The six measures of whole lists of entities, for every month that has posts.

    ``entries`` holds (list_name, entity_id); each list is a topic.  A post
    belongs to a topic if it mentions a member exactly, and counts once however
    many members it mentions.  Posts that agree in author, sentiment and ids are
    added up first and then matched as one, which also tells repeated posts
    from repeated mentions.
    """
    dated = posts.select(utc_month("posted_at").alias("month"), "user_id", "pos", "neg",
                         F.array_sort(distinct_ids()).alias("ids"))
    totals = _month_totals(dated)
    kinds = dated.groupBy("month", "user_id", "pos", "neg", "ids").agg(F.count("*").alias("n"))
    members = entries.select(F.col("list_name").alias("topic"), "entity_id").distinct()
    hits = kinds.select("*", F.explode("ids").alias("entity_id")).join(members, "entity_id")
    n_members = (hits.select("topic", "month", "entity_id").distinct()
                 .groupBy("topic", "month").agg(F.count("*").alias("n_members")))
    a, n = attitude(), F.col("n")
    per_user = hits.drop("entity_id").distinct().groupBy("topic", "month", "user_id").agg(
        F.sum("n").alias("n_posts"), F.sum("n").alias("n_entity_posts"),
        F.sum(n * F.col("pos")).alias("sum_pos"), F.sum(n * F.col("neg")).alias("sum_neg"),
        F.sum(F.when(a >= delta, n).otherwise(0)).alias("n_positive"),
        F.sum(F.when(a <= -delta, n).otherwise(0)).alias("n_negative"))
    counts = finish_counts(per_user, ["topic", "month"]).drop("n_posts", "n_users", "sum_attitude", "sum_sentimentality")
    months = totals.agg(F.collect_list("month")).scalar()  # an archive has a bounded number of months
    grid = members.select("topic").distinct().select("topic", F.explode(months).alias("month"))
    both = ["topic", "month"]
    out = (grid.join(totals, "month").join(counts, both, "left").join(n_members, both, "left")
           .fillna(0, ["n_entity_posts", "n_entity_users", "n_members"]))
    return with_sums(out).select("topic", "month", F.col("n_entity_posts").alias("n_posts"), "n_members", *measure_columns())


def audience_overlap(posts: DataFrame, entities: DataFrame) -> DataFrame:
    """For every two listed entities with a common author: their audiences and what they share.

    An author counts once per entity.  Authors who discuss the same listed
    entities are added up before pairs are formed, so that a pair costs one row
    for each set of entities and not one for each author.
    """
    listed = entities.select("entity_id").distinct()
    audience = (posts.where("user_id is not null").select("user_id", F.explode(distinct_ids()).alias("entity_id"))
                .join(listed, "entity_id", "left_semi").distinct())
    sets = (audience.groupBy("user_id").agg(F.array_sort(F.collect_list("entity_id")).alias("ids"))  # listed ids only
            .groupBy("ids").agg(F.count("*").alias("n")))
    per = sets.select(F.explode("ids").alias("e"), "n").groupBy("e").agg(F.sum("n").alias("n_users"))
    shared = (sets.select("n", "ids", F.posexplode("ids").alias("i", "e1"))
              .select("n", "e1", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("e2"))
              .groupBy("e1", "e2").agg(F.sum("n").alias("n_shared")))
    for i in "12":
        shared = shared.join(per.select(F.col("e").alias(f"e{i}"), F.col("n_users").alias(f"n_users_{i}")), f"e{i}")
    either = F.col("n_users_1") + F.col("n_users_2") - F.col("n_shared")
    return shared.select("e1", "e2", "n_users_1", "n_users_2", "n_shared", ratio("n_shared", either).alias("overlap"))


def popularity_peaks(posts: DataFrame, entities: DataFrame) -> DataFrame:
    """(entity_id, peak_month, popularity): each listed entity's most popular month, the earlier of equal ones."""
    dated = posts.withColumn("month", utc_month("posted_at"))
    per = (exploded_entities(dated, ["month"]).join(entities.select("entity_id").distinct(), "entity_id", "left_semi")
           .groupBy("entity_id", "month", "user_id").agg(F.count("*").alias("n"))
           .groupBy("entity_id", "month").agg(F.sum("n").alias("n"), F.count("user_id").alias("users")))
    scored = per.join(_month_totals(dated), "month").withColumn(
        "popularity", popularity(ratio("n", "n_posts"), ratio("users", "n_users")))
    first = Window.partitionBy("entity_id").orderBy(F.desc("popularity"), "month")
    return (scored.withColumn("place", F.row_number().over(first)).where("place = 1")
            .select("entity_id", F.col("month").alias("peak_month"), "popularity"))


def explain_popularity_peaks(posts: DataFrame, entities: DataFrame, stopwords=None, k: int = 10) -> DataFrame:
    """The ``k`` co-mentioned ids whose share rose most in each listed entity's peak month.

    A share is taken of all mentions beside the entity, stop words left out; the
    usual share is that over all other months together, 0 if they have none.
    """
    dated = posts.withColumn("month", utc_month("posted_at"))
    beside = (dated.select("month", "mentions", F.explode(distinct_ids()).alias("entity_id"))
              .join(entities.select("entity_id").distinct(), "entity_id", "left_semi")
              .select("month", "entity_id", F.explode("mentions.entity_id").alias("other_id"))
              .where("other_id <> entity_id")
              .groupBy("entity_id", "month", "other_id").agg(F.count("*").alias("n")))
    counts = drop_stopwords(beside, "other_id", stopwords).join(popularity_peaks(posts, entities), "entity_id")
    at_peak = F.col("month") == F.col("peak_month")
    sums = [F.sum(F.when(at_peak, F.col("n")).otherwise(0)).alias("peak"),
            F.sum(F.when(at_peak, 0).otherwise(F.col("n"))).alias("usual")]
    peak = ["entity_id", "peak_month", "popularity"]
    others = counts.groupBy(*peak, "other_id").agg(*sums)
    totals = others.groupBy("entity_id").agg(F.sum("peak").alias("all_peak"), F.sum("usual").alias("all_usual"))
    shares = others.join(totals, "entity_id").select(
        *peak, "other_id", ratio("peak", "all_peak").alias("peak_share"),
        F.coalesce(ratio("usual", "all_usual"), F.lit(0.0)).alias("usual_share"))
    rises = shares.withColumn("rise", F.col("peak_share") - F.col("usual_share")).where("rise > 0")
    return top_k(rises, k, "rise", by=["entity_id"]).select(
        *peak, "other_id", "peak_share", "usual_share", "rise", "rank")


def surface_form_links(posts: DataFrame) -> DataFrame:
    """The ids that every name was linked to, most frequent first.

    A name's form is its lower case with single spaces inside and none outside;
    accents stay.  Names without a form or id are left out, and confidences that
    are not numbers do not count towards the mean.
    """
    form = F.btrim(F.regexp_replace(F.lower("m.surface"), " +", " "))
    links = (posts.select(F.explode("mentions").alias("m"))
             .select(form.alias("form"), "m.entity_id", F.nanvl("m.confidence", F.lit(None)).alias("confidence"))
             .where("form <> '' and entity_id is not null")
             .groupBy("form", "entity_id").agg(F.count("*").alias("n_mentions"), F.avg("confidence").alias("mean_confidence")))
    per_form = Window.partitionBy("form")
    return links.select(
        "form", "entity_id", "n_mentions", ratio("n_mentions", F.sum("n_mentions").over(per_form)).alias("share"),
        "mean_confidence", F.count("*").over(per_form).alias("n_entities"),
        F.row_number().over(per_form.orderBy(F.desc("n_mentions"), "entity_id")).alias("rank"))
