"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.session import stored

#: Rows of a few numbers that may be sent to every task: some 50 MB there.
SENT_ROWS = 2_000_000


def sent_if_small(keys: DataFrame) -> DataFrame:
    """Store a table of keys and mark it to be sent to all tasks, if it has SENT_ROWS rows at most.

    Joined to texts, a short list then leaves them where they are; a longer one
    is joined by shuffling both sides.
    """
    keys = stored(keys, "keys")
    return F.broadcast(keys) if keys.count() <= SENT_ROWS else keys


def _towards_minimum(links: DataFrame) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them (one star step).

    ``links`` holds (node, other) with other < node.  First all larger
    neighbours of a node move to its smallest neighbour, then all smaller ones.
    The minimum is a plain aggregate, so a node with many links is summed up
    before the shuffle.
    """
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    large = (both.where("other > node").join(least, "node")
             .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
    root = large.groupBy("node").agg(F.min("other").alias("root"))
    small = large.join(root, "node")
    return (small.select(F.col("other").alias("node"), F.col("root").alias("other"))
            .unionByName(root.select("node", F.col("root").alias("other")))
            .where("node <> other").distinct())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    Links may repeat, run either way or join a node to itself; null ends are
    left out.  The number of steps grows with the logarithm of the longest
    chain, and each step's table is stored in the shared checkpoint folder.
    """
    state = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    # the sums of both columns change in every step that changes anything
    measure = [F.count("*"), F.sum(F.col("node").cast("decimal(38,0)")), F.sum(F.col("other").cast("decimal(38,0)"))]
    before = state.agg(*measure).first()
    while before[0]:
        state = stored(_towards_minimum(state), "links")
        now = state.agg(*measure).first()
        if now == before:
            break
        before = now
    return (state.select("node", F.col("other").alias("component"))
            .unionByName(state.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
