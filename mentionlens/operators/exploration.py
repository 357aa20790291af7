"""Where to start in an unknown archive: central entities, camps of authors, and authors who stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.mentions import attitude, distinct_ids
from mentionlens.functions.scores import ratio
from mentionlens.functions.time import utc_day
from mentionlens.operators.networks import top_k
from mentionlens.operators.selection import drop_stopwords
from mentionlens.session import stored


def shared_posts(posts: DataFrame, stopwords=None) -> DataFrame:
    """(x, y, w) both ways for every two different ids: ``w`` different posts mention both."""
    ids = posts.distinct().select(F.array_sort(F.array_compact(distinct_ids())).alias("ids"))
    pairs = (ids.select("ids", F.posexplode("ids").alias("i", "x"))
             .select("x", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("y"))
             .groupBy("x", "y").agg(F.count("*").alias("w")))
    pairs = drop_stopwords(drop_stopwords(pairs, "x", stopwords), "y", stopwords)
    return pairs.unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y"), "w"))


def central_entities(posts: DataFrame, stopwords=None, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """How central every id is that shares a post with another: its share of a reader's visits.

    The reader moves from an id to one that it shares posts with, more often to
    the more frequent ones, and starts anew anywhere with a chance of
    ``1 - damping``.  As ties run both ways, each step can correct the last two
    (Chebyshev iteration), which takes some 15 steps where plain repetition
    takes 50.  Steps end once no value is off by more than about ``tolerance``
    of itself; each is a join and an aggregate over the stored ties.
    """
    ties = stored(shared_posts(posts, stopwords), "ties")
    ids = ties.groupBy("x").agg(F.count("*").alias("n_neighbours"), F.sum("w").alias("weight"))
    total, n = ids.agg(F.sum("weight"), F.count("*")).first()
    state = ids.select("x", "n_neighbours", "weight", (F.col("weight") / F.lit(total or 1)).alias("c"), F.lit(0.0).alias("last"))
    omega, change = 1.0, 1.0
    while n and change > tolerance * (1 - damping):
        passed_on = (ties.join(state.select(F.col("x").alias("y"), (F.col("c") / F.col("weight")).alias("each")), "y")
                     .groupBy("x").agg(F.sum(F.col("each") * F.col("w")).alias("found")))
        plain = F.lit((1 - damping) / n) + F.lit(damping) * F.col("found")
        state = stored(state.join(passed_on, "x").select(
            "x", "n_neighbours", "weight", (F.lit(omega) * (plain - F.col("last")) + F.col("last")).alias("new"), "c"), "visits")
        change = state.agg(F.max(F.abs(F.col("new") - F.col("c")) / F.abs("new"))).first()[0]
        state = state.select("x", "n_neighbours", "weight", F.col("new").alias("c"), F.col("c").alias("last"))
        omega = 1 / (1 - damping ** 2 / 2) if omega == 1.0 else 1 / (1 - damping ** 2 * omega / 4)
    return state.select(F.col("x").alias("entity_id"), "n_neighbours", F.col("c").alias("centrality"))


def entity_camps(posts: DataFrame, entities: DataFrame, stopwords=None, delta: float = 2.0, min_camp: int = 5,
                 k: int = 10) -> DataFrame:
    """The ``k`` ids that divide the supporters and the opponents of each listed entity most.

    Supporters have more clearly positive than clearly negative posts about the
    entity, opponents more negative ones.  An id's gap is the share of
    supporters who ever mention it less that of opponents.  Entities with fewer
    than ``min_camp`` authors in either camp are left out.
    """
    mentioned = posts.select("user_id", F.explode(distinct_ids()).alias("id"),
                             F.when(attitude() >= delta, 1).when(attitude() <= -delta, -1).otherwise(0).alias("side"))
    # one row for each author and id serves both as opinion and as interest
    interests = stored(mentioned.where("id is not null").groupBy("user_id", "id").agg(F.sum("side").alias("side")), "interests")
    supporters, opponents = F.count_if(F.col("side") > 0), F.count_if(F.col("side") < 0)
    listed = entities.select(F.col("entity_id").alias("id")).distinct()
    members = interests.where("side <> 0").join(listed, "id", "left_semi").withColumnRenamed("id", "entity_id")
    camps = (members.groupBy("entity_id").agg(supporters.alias("n_supporters"), opponents.alias("n_opponents"))
             .where((F.col("n_supporters") >= min_camp) & (F.col("n_opponents") >= min_camp)))
    others = (members.join(interests.select("user_id", F.col("id").alias("other_id")), "user_id").where("other_id <> entity_id")
              .groupBy("entity_id", "other_id").agg(supporters.alias("s"), opponents.alias("o")))
    shares = drop_stopwords(others, "other_id", stopwords).join(camps, "entity_id").select(
        "entity_id", "other_id", "n_supporters", "n_opponents", ratio("s", "n_supporters").alias("supporter_share"),
        ratio("o", "n_opponents").alias("opponent_share"))
    gaps = (shares.withColumn("gap", F.col("supporter_share") - F.col("opponent_share"))
            .withColumn("width", F.round(F.abs("gap"), 9)).where("width > 0"))
    return top_k(gaps, k, "width", by=["entity_id"]).select(
        "entity_id", "rank", "other_id", "n_supporters", "n_opponents", "supporter_share", "opponent_share", "gap")


def identifiable_authors(posts: DataFrame) -> DataFrame:
    """Authors who alone mentioned some entity on some day, and whom that fact therefore gives away.

    ``n_posts`` is what a reader who knows the fact learns about the author:
    all posts under the same pseudonym.
    """
    facts = (posts.select("user_id", utc_day("posted_at").alias("day"), F.explode(distinct_ids()).alias("id"))
             .where("id is not null").distinct())
    telling = facts.groupBy("id", "day").agg(F.min("user_id").alias("user_id"), F.count("*").alias("n")).where("n = 1")
    parts = [table.groupBy("user_id").agg(F.count("*").alias(name))
             for table, name in ((posts, "n_posts"), (facts, "n_facts"), (telling, "n_telling"))]
    return parts[0].join(parts[1], "user_id").join(parts[2], "user_id")
