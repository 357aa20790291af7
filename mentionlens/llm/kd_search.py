"""Exact top-k search by inner product with a KD-tree for each shard of vectors.

Trees split at the median of the widest dimension and keep a tight bounding
box for every node.  No vector in a box scores more than the box's best corner,
so nodes are opened best first until that bound falls below the k-th score.
Each query first searches its own shard; the k-th score found there goes with
it to the other shards, where it closes most of the trees at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.components import stored

#: Vectors of a tree, queries that meet a tree in one task, and vectors of a leaf.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 16_384, 8_192, 128
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class KDTree:
    """Integer vectors as rows of float64; products must stay below 2**53."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.arange(len(ids))
        self.low, self.high, self.span, self.children = [], [], [], []
        self._split(rows, order, 0, len(ids))
        self.ids, self.rows = ids[order], rows[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, rows: np.ndarray, order: np.ndarray, begin: int, end: int) -> int:
        node, mine = len(self.span), rows[order[begin:end]]
        self.low.append(mine.min(axis=0))
        self.high.append(mine.max(axis=0))
        self.span.append((begin, end))
        self.children.append(())
        if end - begin > LEAF_ROWS:  # equal values may fall on both sides, so halves stay even
            widest = int(np.argmax(self.high[node] - self.low[node]))
            half = (end - begin) // 2
            order[begin:end] = order[begin:end][np.argpartition(mine[:, widest], half)]
            self.children[node] = (self._split(rows, order, begin, begin + half), self._split(rows, order, begin + half, end))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> Iterator[tuple]:
        """(query, ids, scores) of each query's best k that reach its floor; ties go to smaller ids."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for query_id, query, bound, floor in zip(query_ids.tolist(), queries, bounds, floors.tolist(), strict=True):
            ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
            queue = [(-bound[0], 0)]
            while queue and -queue[0][0] >= floor:
                node = heapq.heappop(queue)[1]
                for child in self.children[node]:
                    if bound[child] >= floor:
                        heapq.heappush(queue, (-bound[child], child))
                if self.children[node]:
                    continue
                begin, end = self.span[node]
                found = self.rows[begin:end] @ query
                keep = (found >= floor) & (self.ids[begin:end] != query_id)
                ids, scores = np.concatenate([ids, self.ids[begin:end][keep]]), np.concatenate([scores, found[keep]])
                if len(ids) >= k:
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    floor = max(floor, scores[-1])
            yield query_id, ids, scores


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def _answers(tree: KDTree, ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> pa.Table:
    found = [(np.full(len(i), q), i, s.astype(np.int64)) for q, i, s in tree.search(ids, queries, k, floors)]
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], schema=_FOUND) if found else _FOUND.empty_table()


def top_inner_products(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors other than itself.

    ``vectors`` holds (vec_id long, vec array<long>), all of one length, without
    nulls; ``is_query`` is a condition on its rows.  A query gets all others if
    they are fewer than k.  Rows that repeat an id are searched as they are, but
    never answer that id.
    """
    vectors = vectors.select("vec_id", "vec", is_query.alias("asks"))
    n, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-asking // BLOCK_ROWS) or 1
    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def at_home(group: pa.Table) -> pa.Table:
        ids, rows = group["vec_id"].to_numpy(), _matrix(group, "vec")
        asks = group["asks"].to_numpy()
        if not asks.any():
            return _FOUND.empty_table()
        return _answers(KDTree(ids, rows), ids[asks], rows[asks], k, np.full(int(asks.sum()), -np.inf))

    schema = "query_id long, vec_id long, score long"
    home = stored(sharded.groupBy("shard").applyInArrow(at_home, schema), "home-answers")
    if shards == 1:
        return _ranked(home, k)

    def abroad(trees: pa.Table, queries: pa.Table) -> pa.Table:
        if not trees.num_rows or not queries.num_rows:
            return _FOUND.empty_table()
        return _answers(KDTree(trees["vec_id"].to_numpy(), _matrix(trees, "vec")), queries["query_id"].to_numpy(),
                        _matrix(queries, "query"), k, queries["floor"].to_numpy())

    floors = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("shard"))
    asked = sharded.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vec").alias("query"), "shard")
    queries = (asked.join(floors, "query_id", "left")
               .select("query_id", "query", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("floor"),
                       F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int").alias("to_block"),
                       F.explode(others).alias("to_shard")))
    trees = sharded.select("vec_id", "vec", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    away = trees.groupBy("shard", "block").cogroup(queries.groupBy("to_shard", "to_block")).applyInArrow(abroad, schema)
    return _ranked(home.unionByName(away), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantized(embeddings: DataFrame, scale: int = 64, id_col: str = "vec_id", vec_col: str = "vec") -> DataFrame:
    """(vec_id, vec) with each component as floor(scale * x); unusable vectors are left out.

    Those are null or hold a null, NaN or infinite component.
    """
    x = F.transform(vec_col, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return (embeddings.where(F.col(vec_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vec")))
