"""How quality filters overlap: what each removes in every order they could run in.

A document is reduced to a mask with one bit for each filter it fails, and all
documents of a part with the same mask to one cell of counts.  Each cell is
then folded over all orders of the filters, and the cells of a part are added
up element by element.  The work on texts is one pass; the rest depends on the
number of parts and filters only.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.components import stored
from mentionlens.llm.words import distinct, hashed_words, slices, text_buffer

#: What is counted for each step of an order.
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
#: Bytes that are capitals, that begin a character, and that only markup and tables need.
CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
FIRST_BYTES = np.arange(256) & 0xC0 != 0x80
SIGNS = np.isin(np.arange(256), list(b"#$%&*|"))
_STEP = f"struct<{','.join(f'{c}:bigint' for c in COUNTS)}>"


def text_failures(texts: pa.Array) -> np.ndarray:
    """A mask for every text, with a bit for each of A to D that it fails; null counts as empty."""
    data, at = text_buffer(texts)

    def among(wanted: np.ndarray) -> np.ndarray:
        """How many bytes of each text are wanted."""
        return np.diff(np.concatenate([[0], np.cumsum(wanted[data])])[at])

    words = hashed_words(texts, lower=False)
    failures = (words.counts < 200,
                100 * distinct(words).counts < 50 * words.counts,
                100 * among(CAPITALS) > 2 * among(FIRST_BYTES),
                among(SIGNS) > 0)
    return sum(failed.astype(np.int32) << i for i, failed in enumerate(failures))


def _masked(documents: DataFrame) -> DataFrame:
    """(doc_id, part, mask, digest) of every document, the digest being equal for equal texts only."""
    names = ["doc_id", "part", "mask", "digest"]

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                digests = [sha256(text.as_buffer() if text.is_valid else b"").digest() for text in rows["text"].cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["part"], pa.array(text_failures(rows["text"])), pa.array(digests, pa.binary())], names)

    source = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(masked, f"doc_id {kind}, part string, mask int, digest binary")


def _cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents by the filters they fail, E being the last bit.

    Of equal texts all but the one with the smallest id fail E.  So every text
    counts as a repeat, and the first one of each kind is taken back.
    """
    tags = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = _masked(documents).join(tags, "doc_id", "left").fillna(0, ["good", "toxic"])
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "part", "mask", "good", "toxic"))
    kinds = stored(rows.groupBy("digest", "part", "mask").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), first.alias("first")), "texts")
    firsts = kinds.groupBy("digest").agg(F.min("first").alias("first")).select("first.*")
    repeat = 1 << 4

    def counted(df: DataFrame, mask: Column, times: int, n: Column) -> DataFrame:
        return df.select("part", mask.alias("mask"), (times * n).alias("n"), (times * F.col("good")).alias("good"),
                         (times * F.col("toxic")).alias("toxic"))

    as_repeat = F.col("mask") + repeat
    return (counted(kinds, as_repeat, 1, F.col("n"))
            .unionByName(counted(firsts, as_repeat, -1, F.lit(1))).unionByName(counted(firsts, F.col("mask"), 1, F.lit(1)))
            .groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))).where("n > 0"))


def _along(order: Column, cell: Column) -> Column:
    """What happens to a cell's documents at each step of one order of filters."""
    mask, n, zero = cell["mask"], cell["n"], F.lit(0).cast("long")

    def counts(kept=zero, removed=zero, redundant=zero, alone=zero, good=zero, toxic=zero) -> Column:
        return F.struct(*(x.alias(c) for c, x in zip(COUNTS, (kept, removed, redundant, alone, good, toxic), strict=True)))

    def step(done: Column, bit: Column) -> Column:
        fails, failed = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(done["seen"]) != 0
        happens = (F.when(~fails & ~failed, counts(kept=n)).when(~fails, counts())
                   .when(failed, counts(redundant=n))
                   .when(mask == bit, counts(removed=n, alone=n, good=cell["good"], toxic=cell["toxic"]))
                   .otherwise(counts(removed=n, good=cell["good"], toxic=cell["toxic"])))
        return F.struct(done["seen"].bitwiseOR(bit).alias("seen"), F.array_append(done["steps"], happens).alias("steps"))

    start = F.struct(F.lit(0).alias("seen"), F.array().cast(f"array<{_STEP}>").alias("steps"))
    return F.aggregate(order, start, step, lambda done: done["steps"])


def filter_orders(cells: DataFrame, filters: str) -> DataFrame:
    """(part, filter_order, step, counts, shapley) for every order of ``filters`` and every step.

    ``cells`` holds (part, mask, n, good, toxic); bit i of a mask stands for
    filter i.  ``shapley`` adds up what the step's filter removes in all orders.
    """
    orders = ["".join(p) for p in permutations(filters)]
    bits = F.array(*(F.array(*(F.lit(1 << filters.index(f)) for f in order)) for order in orders))
    names = F.array(*(F.struct(F.lit(o).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(f).alias("filter"))
                      for o in orders for i, f in enumerate(o)))
    zeros = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(c) for c in COUNTS)), factorial(len(filters)) * len(filters))

    def add(sums: Column, cell: Column) -> Column:
        steps = F.flatten(F.transform(F.col("orders"), lambda order: _along(order, cell)))
        return F.zip_with(sums, steps, lambda x, y: F.struct(*((x[c] + y[c]).alias(c) for c in COUNTS)))

    # a part has no more cells than there are masks
    parts = (cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
             .withColumn("orders", bits).select("part", F.aggregate("cells", zeros, add).alias("counts")))
    steps = (parts.select("part", F.explode(F.arrays_zip(names.alias("at"), "counts")).alias("x"))
             .select("part", "x.at.*", "x.counts.*"))
    return (steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
            .select("part", "filter_order", "step", *COUNTS, "shapley"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters on (doc_id, text, source) rows, part by part (the sources).

    A document fails A with under 200 words, B if under half of its words
    differ, C if over 2% of its characters are capitals A-Z, D with any of
    ``#$%&*|`` and E if its text repeats that of a smaller id.  Null texts are
    empty, null sources the part ''; a row without an id counts as the last of
    its copies.  ``labels`` may repeat an id: one good or toxic mark counts.
    An empty table gives no rows; other columns are not read.
    """
    return filter_orders(_cells(documents, labels), "ABCDE")
