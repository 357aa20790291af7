"""Groups of entities that are mostly discussed together.

Entities that share enough of their posts are tied, and ties are followed to
connected components.  Every step is an aggregate or a join over a table of
links, so neither a popular entity nor a long chain of ties has to fit anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.mentions import distinct_ids
from mentionlens.operators.selection import drop_stopwords
from mentionlens.session import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie the neighbours of each node to the smallest node among them.

    ``links`` holds (node, other) with other < node.  Larger neighbours move
    first, then smaller ones, so a chain is about halved.
    """
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    nearest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    larger = (both.where("other > node").join(nearest, "node")
              .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
    roots = larger.groupBy("node").agg(F.min("other").alias("root"))
    smaller = larger.join(roots, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return smaller.unionByName(roots.select("node", F.col("root").alias("other"))).where("node <> other").distinct()


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node with a link to another; root is the smallest node of its group.

    Ids may be of any type that has an order.  Links may repeat and run either
    way; those with a null end are left out.  The number of steps grows with
    the logarithm of the longest chain.
    """
    state = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    # two hashes of every link, added up: they change in any step that changes a link
    measure = [F.count("*"), *(F.sum(F.xxhash64(F.lit(seed), "node", "other").cast("decimal(38,0)")) for seed in (1, 2))]
    before, now = None, state.agg(*measure).first()
    while now != before:
        state = stored(_towards_smallest(state), "links")
        before, now = now, state.agg(*measure).first()
    roots = state.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return state.select("node", F.col("other").alias("root")).unionByName(roots)


def entity_ties(posts: DataFrame, stopwords=None, min_posts: int = 2, min_share: float = 0.1) -> DataFrame:
    """(a, b, n_posts) for ids that at least ``min_posts`` posts and ``min_share`` of either's posts mention together.

    Posts that are equal in every column count once, and so does an id that a
    post repeats.  Pairs are formed within posts and added up before the
    shuffle; ids that are stop words are then dropped.  a < b.
    """
    ids = posts.distinct().select(F.array_sort(F.array_compact(distinct_ids())).alias("ids"))
    sizes = stored(ids.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("n")), "entity-posts")
    pairs = (ids.select("ids", F.posexplode("ids").alias("i", "a"))
             .select("a", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("n_posts")).where(F.col("n_posts") >= min_posts))
    sized = pairs
    for end in "ab":
        known = drop_stopwords(sizes, "id", stopwords).select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"))
        sized = sized.join(known, end)
    either = F.col("n_a") + F.col("n_b") - F.col("n_posts")
    return sized.where(F.col("n_posts") >= F.lit(min_share) * either).select("a", "b", "n_posts")


def entity_groups(posts: DataFrame, stopwords=None, min_posts: int = 2, min_share: float = 0.1) -> DataFrame:
    """The group of every tied entity: its smallest id, its size, and the entity's own ties."""
    ties = stored(entity_ties(posts, stopwords, min_posts, min_share), "ties")
    groups = stored(linked_groups(ties), "groups")
    n_members = groups.groupBy("root").agg(F.count("*").alias("n_members"))
    ends = ties.select(F.explode(F.array("a", "b")).alias("node"))
    n_ties = ends.groupBy("node").agg(F.count("*").alias("n_ties"))
    return (groups.join(n_members, "root").join(n_ties, "node")
            .select(F.col("root").alias("group_id"), F.col("node").alias("entity_id"), "n_members", "n_ties"))
