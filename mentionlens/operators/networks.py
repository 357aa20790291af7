"""Co-occurrence networks and connectedness.

Three units of counting meet here: the k-network counts *mentions*, pair
attitude counts *posts*, and its share score divides posts by mentions.  All
of them start from the posts Ce of an entity and their mentions.

Pair attitude matches a co-mentioned id x against the raw entity text by
substring.  Ids are first matched to the distinct parts of the texts, by
equality with the parts' substrings, so posts are never compared with ids one
by one and no list has to fit in a task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.mentions import (attitude, distinct_ids, matches,
                                            mentions_entity, raw_contains)
from mentionlens.functions.scores import ratio
from mentionlens.operators.selection import co_mentions

def top_k(df: DataFrame, k: int, count_col: str, id_col: str = "other_id",
          by: list[str] | None = None) -> DataFrame:
    """Keep the k rows with the largest ``count_col`` (ties by ``id_col``), ranked from 1.

    Without ``by`` this is a global top-k (``TakeOrderedAndProject``); with
    ``by`` it is per group (``WindowGroupLimit`` before the shuffle).
    """
    order = [F.col(count_col).desc(), F.col(id_col).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def k_network(posts: DataFrame, entity: str, k: int = 10, stopwords=None) -> DataFrame:
    """The k entities most often mentioned alongside ``entity`` (exact match).

    score = mentions of x / all co-mentions T; uncut scores sum to 1.
    ``posts`` should already be cut to a span.
    """
    f = co_mentions(posts, entity, stopwords)
    t = f.agg(F.count(F.lit(1))).scalar()
    counts = f.groupBy("other_id").agg(F.count(F.lit(1)).alias("n_mentions"))
    ranked = top_k(counts, k, "n_mentions")
    return ranked.select("other_id", ratio("n_mentions", t).alias("score"), "rank")


def _ce_groups(ce: DataFrame, keys: list[str]) -> DataFrame:
    """Ce rows grouped by identical raw text: ``keys, entities_raw, n, sum_a``."""
    return ce.groupBy(*keys, "entities_raw").agg(
        F.count(F.lit(1)).alias("n"), F.sum(attitude()).alias("sum_a"))


#: Lengths of the beginnings by which ids are looked up in texts; an id goes by the longest that it has.
KEY_LENGTHS = (16, 8, 4, 2, 1, 0)


def substring_matches(rows: DataFrame, ids: DataFrame, id_col: str = "other_id") -> DataFrame:
    """``rows`` with each id of ``ids`` that their ``entities_raw`` contains.

    The longest piece of an id without ``:`` or ``;`` lies inside one part of
    the text between such signs.  The beginnings of pieces are joined to equally
    long stretches of the distinct parts, which come in a few lengths, so the
    work grows with the length of a part and not with its square.  What meets is
    then compared in full.  An empty id is in every text.
    """
    pieces = F.split(id_col, "[:;]")
    longest = F.array_max(F.transform(pieces, lambda x: F.struct(F.length(x).alias("n"), x.alias("piece"))))
    n = longest["n"]
    size = F.coalesce(*(F.when(n >= k, k) for k in KEY_LENGTHS))
    wanted = ids.select(id_col).distinct().select(id_col, longest["piece"].alias("piece"),
                                                  F.substring(longest["piece"], F.lit(1), size).alias("key"))
    texts = rows.select("entities_raw").distinct()
    parts = texts.select("entities_raw", F.explode(F.array_distinct(F.split("entities_raw", "[:;]"))).alias("part"))

    def stretches(k: int) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size("signs") - k + 1, F.lit(1)))
        return F.transform(begins, lambda i: F.array_join(F.slice("signs", i, F.lit(k)), ""))

    keys = F.flatten(F.array(F.array(F.lit("")), *(stretches(k) for k in KEY_LENGTHS if k)))
    found = (parts.select("part").distinct().withColumn("signs", F.split("part", ""))
             .select("part", F.explode(F.array_distinct(keys)).alias("key"))
             .join(wanted.select("key", "piece").distinct(), "key").where(F.contains("part", "piece")))
    hits = (parts.join(found, "part").select("entities_raw", "piece").distinct().join(wanted, "piece")
            .where(raw_contains(F.col(id_col))).select("entities_raw", id_col))
    return rows.join(hits, "entities_raw")


def pair_attitude(posts: DataFrame, entity: str, stopwords=None, match: str = "substring") -> DataFrame:
    """For each id x co-mentioned with ``entity``: shared posts, doubled mean
    attitude and share score.

    Ce is matched exactly; F its co-mentions (stop words dropped) and T = |F|.
    With ``match='substring'`` (the archive's rule) Px is the posts of Ce whose
    raw entity text contains x; with ``'exact'`` those with a mention equal to
    x.  pair_attitude = 2 * mean(pos+neg) over Px; score = |Px| / T.
    """
    ce = posts.where(mentions_entity(entity))
    f = co_mentions(posts, entity, stopwords)
    t = f.agg(F.count(F.lit(1))).scalar()
    cands = f.select("other_id").distinct()
    if match == "exact":
        per = (ce.select(attitude().alias("a"), F.explode(distinct_ids()).alias("other_id"))
                 .join(cands, "other_id", "left_semi")
                 .groupBy("other_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                          F.sum("a").alias("sum_a")))
    else:
        hits = substring_matches(_ce_groups(ce, []), cands)
        per = hits.groupBy("other_id").agg(F.sum("n").alias("n_posts"),
                                           F.sum("sum_a").alias("sum_a"))
    return (cands.join(per, "other_id", "left")
                 .select("other_id", F.coalesce("n_posts", F.lit(0).cast("long")).alias("n_posts"),
                         (F.lit(2.0) * ratio("sum_a", "n_posts")).alias("pair_attitude"),
                         ratio(F.coalesce("n_posts", F.lit(0)), t).alias("score")))


def signed_from_pairs(pa: DataFrame, delta: float, k: int, positive: bool) -> DataFrame:
    """Top-k by share score of a pair-attitude table, kept by sign."""
    cond = (F.col("pair_attitude") >= F.lit(delta)) if positive \
        else (F.col("pair_attitude") <= F.lit(-delta))
    return top_k(pa.where(cond), k, "n_posts").select("other_id", "score", "rank")


def signed_network(posts: DataFrame, entity: str, delta: float, k: int, positive: bool,
                   stopwords=None, match: str = "substring") -> DataFrame:
    """Top-k by share score of the pairs with ``pair_attitude >= delta`` (or
    ``<= -delta``).  T is taken before the threshold; at ``delta = 0`` a
    neutral pair is in both networks."""
    return signed_from_pairs(pair_attitude(posts, entity, stopwords, match), delta, k, positive)


def positive_network(posts, entity, delta=2.0, k=10, stopwords=None, match="substring"):
    """The k co-mentioned ids whose shared posts are clearly positive."""
    return signed_network(posts, entity, delta, k, True, stopwords, match)


def negative_network(posts, entity, delta=2.0, k=10, stopwords=None, match="substring"):
    """The k co-mentioned ids whose shared posts are clearly negative (ranked by
    share score, not by how negative)."""
    return signed_network(posts, entity, delta, k, False, stopwords, match)


def _connectedness_ids(posts: DataFrame, e1: str, e2: str, match: str) -> DataFrame:
    """Per distinct id of the posts of e1 or e2: mentions in Ce1 and side flags."""
    h1, h2 = matches(e1, match), matches(e2, match)
    rows = (posts.select(h1.alias("in1"), h2.alias("in2"), "mentions")
                 .where(F.col("in1") | F.col("in2"))
                 .select("in1", "in2", F.explode("mentions.entity_id").alias("entity_id")))
    return rows.groupBy("entity_id").agg(
        F.count_if("in1").alias("m1"),
        F.max("in1").alias("in1"),
        F.max("in2").alias("in2"))


def connectedness(posts: DataFrame, e1: str, e2: str, match: str = "substring") -> DataFrame:
    """Direct, indirect and total connectedness of ``e1`` to ``e2``, with their counts.

    direct = mentions equal to e2 / all mentions over Ce1 rows (0 when none
    equals e2, even if Ce1 is empty).  indirect = I / (|V(e1)| - I), V(e) the
    distinct ids of Ce, I = |V(e1) ∩ V(e2)|; NULL when the difference is 0.
    Neither is symmetric, and indirect may exceed 1.  One shuffle by id.
    """
    ids = _connectedness_ids(posts, e1, e2, match)
    z = F.lit(0).cast("long")
    agg = ids.agg(
        F.coalesce(F.sum("m1"), z).alias("n_mentions"),
        F.coalesce(F.sum(F.when(F.col("entity_id") == F.lit(e2), F.col("m1"))), z)
         .alias("n_e2_mentions"),
        F.count_if("in1").alias("n_ids_e1"),
        F.count_if(F.col("in1") & F.col("in2")).alias("n_shared"))
    direct = F.when(F.col("n_e2_mentions") == 0, F.lit(0.0)) \
        .otherwise(ratio("n_e2_mentions", "n_mentions"))
    indirect = ratio("n_shared", F.col("n_ids_e1") - F.col("n_shared"))
    return agg.select("*", direct.alias("direct"), indirect.alias("indirect")) \
        .withColumn("total", (F.col("direct") + F.col("indirect")) / F.lit(2.0))


def direct_connectedness(posts, e1, e2, match="substring") -> DataFrame:
    return connectedness(posts, e1, e2, match).select("n_mentions", "n_e2_mentions", "direct")


def indirect_connectedness(posts, e1, e2, match="substring") -> DataFrame:
    return connectedness(posts, e1, e2, match).select("n_ids_e1", "n_shared", "indirect")


def ordered_pairs(ids: DataFrame) -> DataFrame:
    """(e1, e2) for every two different ids of a list, formed in as many tasks as there are blocks of ids."""
    blocks = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = ids.select(F.col("entity_id").alias("e1"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    second = ids.select(F.col("entity_id").alias("e2"), F.pmod(F.hash("entity_id"), F.lit(blocks)).alias("block"))
    return first.join(second, "block").where("e1 <> e2").select("e1", "e2")


def connectedness_matrix(posts: DataFrame, entities: DataFrame, match: str = "substring") -> DataFrame:
    """Direct, indirect and total connectedness for every ordered pair of listed ids.

    Each post is matched to the listed ids it contains, which gives the
    membership table ``(e, id, mentions)``.  Shared-id counts are the sparse
    product of that table with itself on ``id``: per id at most |list|² pairs,
    a bound set by the list, not by the data.
    """
    lst = entities.select("entity_id").distinct()
    if match == "exact":
        hits = (posts.select(F.explode(distinct_ids()).alias("entity_id"), "mentions")
                     .join(lst, "entity_id"))
    else:
        hits = substring_matches(posts.select("entities_raw", "mentions"), lst, "entity_id")
    member = (hits.select(F.col("entity_id").alias("e"),
                          F.explode("mentions.entity_id").alias("id"))
                  .groupBy("e", "id").agg(F.count(F.lit(1)).alias("m")))
    per_e = member.groupBy("e").agg(F.sum("m").alias("n_mentions"),
                                    F.count(F.lit(1)).alias("n_ids"))
    a, b = member.alias("a"), member.alias("b")
    shared = (a.join(b, F.col("a.id") == F.col("b.id"))
               .where(F.col("a.e") != F.col("b.e"))
               .groupBy(F.col("a.e").alias("e1"), F.col("b.e").alias("e2"))
               .agg(F.count(F.lit(1)).alias("n_shared")))
    e2_mentions = member.select(F.col("e").alias("e1"), F.col("id").alias("e2"),
                                F.col("m").alias("n_e2"))
    grid = ordered_pairs(lst)
    out = (grid.join(e2_mentions, ["e1", "e2"], "left")
               .join(shared, ["e1", "e2"], "left")
               .join(per_e.withColumnRenamed("e", "e1"), "e1", "left")
               .fillna(0, subset=["n_e2", "n_shared", "n_mentions", "n_ids"]))
    direct = F.when(F.col("n_e2") == 0, F.lit(0.0)).otherwise(ratio("n_e2", "n_mentions"))
    indirect = ratio("n_shared", F.col("n_ids") - F.col("n_shared"))
    return out.select("e1", "e2", direct.alias("direct"), indirect.alias("indirect"),
                      ((direct + indirect) / F.lit(2.0)).alias("total"))


def cooccurrence_edges(posts: DataFrame) -> DataFrame:
    """The directed co-occurrence graph: per ordered pair (e, x), x != e, with
    some post mentioning both: co-mentions of x, shared posts and summed
    attitude.  No stop-word filter.

    Pairs are formed inside each post (bounded by its mentions), counted per
    post first, then aggregated with a map-side partial aggregate.
    """
    ids = F.col("mentions.entity_id")
    per_post = posts.select(
        attitude().alias("a"),
        F.array_distinct(ids).alias("d"),
        ids.alias("ids"))
    with_counts = per_post.select(
        "a", "d",
        F.transform("d", lambda x: F.struct(
            x.alias("other_id"),
            F.size(F.filter("ids", lambda y: y == x)).alias("c"))).alias("xs"))
    pairs = (with_counts.select("a", F.explode("d").alias("entity_id"), "xs")
             .select("a", "entity_id", F.explode("xs").alias("x"))
             .where(F.col("x.other_id") != F.col("entity_id")))
    return pairs.groupBy("entity_id", F.col("x.other_id").alias("other_id")).agg(
        F.sum("x.c").cast("long").alias("n_mentions"),
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("a").cast("long").alias("sum_attitude"))


__all__ = ["k_network", "pair_attitude", "positive_network", "negative_network",
           "connectedness", "direct_connectedness", "indirect_connectedness",
           "connectedness_matrix", "cooccurrence_edges", "substring_matches", "top_k",
           "signed_from_pairs"]
