"""Groups of near-duplicate texts by an exact Jaccard join on word shingles.

Two texts are linked when their sets of distinct shingles have a Jaccard
similarity of at least a given percentage.  Sets are sorted in one global
order, rare shingles first, and only a prefix of each is indexed.  A set with
enough rare shingles is indexed by single ones.  A set made of frequent
shingles would meet thousands of others that way, so its prefix is extended
and indexed by pairs of shingles of one class: each class may then share one
shingle without a match, which the longer prefix makes up for.  Every linked
pair meets in some index entry, and every candidate is verified on whole sets.

Exact copies count as one set, and frequent sets that are known to be
connected are not compared again, so a group of n copies costs about n
comparisons and not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.components import connected_components, sent_if_small, stored
from mentionlens.llm.words import Words, distinct, hashed_words, mix, ngrams, pack_by_bucket, slices
from mentionlens.llm.worker_memory import release

#: A shingle in so many texts or more is frequent.
FREQUENT_TEXTS = 16
#: Bits of the table of frequent shingles that every task gets: 16 MB at any input size.
TABLE_BITS = 27
#: At most so many shingles are marked in it, the most frequent ones; others are
#: indexed as rare ones, which costs time but loses no pair.
MARKED_SHINGLES = 4_000_000
#: Sets of a bucket that all its others are compared with before the second look.
PIVOTS = 3
#: How far apart the texts of an entry stand that are compared in each round of the second look.
ROUNDS = ((1, 3), (4, 40), (41, None))
SKETCH = [f"sketch_{i}" for i in range(16)]


def shingle_sets(texts: pa.Array, shingle_words: int) -> Words:
    """Distinct shingles of every text; a text with fewer words is one shingle."""
    words = hashed_words(texts)
    grams = ngrams(words, shingle_words)
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for j, i in enumerate(short.tolist()):
            for h in words.hashes[words.first[i]:words.first[i + 1]]:
                whole[j] = mix(whole[j:j + 1] + h)[0]
        grams = Words(np.insert(grams.hashes, grams.first[short], whole),
                      grams.first + np.concatenate([[0], np.cumsum(np.isin(np.arange(len(texts)), short))]))
    return distinct(grams)


def spare(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that a set of n may lack in any set similar to it."""
    return n - (percent * n + 99) // 100


def _frequent_table(texts: DataFrame, shingle_words: int, n_buckets: int) -> np.ndarray:
    """A bit for every shingle hash prefix that many texts hold, counted over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            once = counts == 1
            for part, n in ((values[once], None), (values[~once], counts[~once].astype(np.uint32))):
                rows = list(pack_by_bucket(part % n_buckets, n_buckets, part, *([] if n is None else [n])))
                yield pa.RecordBatch.from_pylist(
                    [{"bucket": r[0], "shingles": r[1], "counts": r[2] if n is not None else None} for r in rows],
                    schema=pa.schema([("bucket", pa.int32()), ("shingles", pa.binary()), ("counts", pa.binary())]))

        for batch in batches:
            for part in slices(batch):
                held.append((shingle_sets(part["text"], shingle_words).hashes >> np.uint64(32)).astype(np.uint32))
                if sum(map(len, held)) > 4_000_000:
                    yield from flush()
        if held:
            yield from flush()
        release()

    most = max(1, MARKED_SHINGLES // n_buckets)

    def frequent(group: pa.Table) -> pa.Table:
        values, counts = [], []
        for shingles, n in zip(group["shingles"].to_pylist(), group["counts"].to_pylist(), strict=True):
            values.append(np.frombuffer(shingles, dtype=np.uint32))
            counts.append(np.frombuffer(n, dtype=np.uint32) if n else np.ones(len(values[-1]), dtype=np.uint32))
        values, at = np.concatenate(values), None
        order = np.argsort(values)
        values = values[order]
        at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        texts_with = np.add.reduceat(np.concatenate(counts)[order].astype(np.int64), at)
        values = values[at]
        often = np.flatnonzero(texts_with >= FREQUENT_TEXTS)
        if len(often) > most:
            often = often[np.argpartition(-texts_with[often], most)[:most]]
        cells = np.unique(values[often] >> np.uint32(32 - TABLE_BITS))
        return pa.table({"cells": pa.array([cells.tobytes()], pa.binary())})

    found = (texts.select("text")
             .mapInArrow(counted, "bucket int, shingles binary, counts binary")
             .groupBy("bucket").applyInArrow(frequent, "cells binary"))
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    for row in stored(found, "frequent-shingles").toLocalIterator():
        table[np.frombuffer(bytes(row.cells), dtype=np.uint32)] = True
    return np.packbits(table)


def classes_of(n: int, percent: int) -> int:
    """Number of classes that frequent shingles of a set of n are dealt into."""
    return 1 << max(0, (int(spare(n, percent)) // 2).bit_length() - 1)


def pair_signatures(rare: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of frequent shingles that index a set with too few rare ones.

    The prefix grows until its rare shingles, and all but one of each class,
    outnumber what a similar set may lack.  Similar sets may differ in size
    and so in their number of classes; the set is indexed for each of them.
    """
    n = len(rare) + len(frequent)
    need = int(spare(n, percent)) + 1 - len(rare)
    out = []
    for n_classes in {classes_of(m, percent) for m in (-(-percent * n // 100), n, 100 * n // percent)}:
        kinds = (frequent & np.uint64(n_classes - 1)).astype(np.int64)
        order = np.argsort(kinds, kind="stable")
        again = np.ones(len(kinds), dtype=bool)  # false for the first shingle of each class
        again[order[np.concatenate([[True], np.diff(kinds[order]) > 0])]] = False
        length = int(np.searchsorted(np.cumsum(again), need)) + 1
        taken, kinds = frequent[:length], kinds[:length]
        order = np.argsort(kinds, kind="stable")
        taken, kinds = taken[order], kinds[order]
        for lag in range(1, len(taken)):
            same = kinds[lag:] == kinds[:-lag]
            if not same.any():
                break
            a, b = taken[:-lag][same], taken[lag:][same]
            out.append(mix(np.minimum(a, b) + mix(np.maximum(a, b) + np.uint64(n_classes))))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, dtype=np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """1024 bits: whether an odd number of shingles falls on each.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    words = (shingles >> np.uint64(20)) & np.uint64(len(SKETCH) - 1)
    bits = np.uint64(1) << ((shingles >> np.uint64(24)) & np.uint64(63))
    return np.array([np.bitwise_xor.reduce(bits[words == w]) for w in range(len(SKETCH))], dtype=np.uint64)


def _signed(texts: DataFrame, shingle_words: int, percent: int, table) -> DataFrame:
    """Each text's set size, a key equal for equal sets, and its index entries."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key", pa.int64()),
                        ("singles", pa.list_(pa.int64())), ("pairs", pa.list_(pa.int64())),
                        *((name, pa.int64()) for name in SKETCH)])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part["text"], shingle_words)
                cell = sets.hashes >> np.uint64(64 - TABLE_BITS)
                often = (bits[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1
                keys = np.zeros(part.num_rows, dtype=np.uint64)
                full = sets.counts > 0
                keys[full] = np.add.reduceat(mix(sets.hashes), sets.first[:-1][full])
                singles, pairs, sketches = [], [], np.zeros((len(SKETCH), part.num_rows), dtype=np.uint64)
                for i, n in enumerate(sets.counts.tolist()):
                    mine, common = sets.hashes[sets.first[i]:][:n], often[sets.first[i]:][:n]
                    rare = mine[~common][:spare(n, percent) + 1]
                    singles.append(rare.view(np.int64))
                    pairs.append(None)
                    if n and len(rare) <= spare(n, percent):
                        pairs[-1] = pair_signatures(rare, mine[common], percent).view(np.int64)
                        sketches[:, i] = sketch(mine)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(sets.counts), pa.array(keys.view(np.int64), mask=~full),
                     pa.array(singles, pa.list_(pa.int64())), pa.array(pairs, pa.list_(pa.int64())),
                     *map(pa.array, sketches.view(np.int64))], schema=schema)
        release()

    return texts.mapInArrow(signed, "doc_id long, n_shingles long, key long, singles array<long>, pairs array<long>, "
                            + ", ".join(f"{name} long" for name in SKETCH))


def _packed(entries: DataFrame, n_buckets: int) -> DataFrame:
    """Index entries as a few rows of bytes for each bucket of entries.

    The first column holds lists of entries, the second ids.  Further ones hold
    numbers that describe a text; a bucket gets them once for each text, in rows
    without entries.
    """
    names = ["entries", "docs", *entries.columns[2:]]
    schema = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in names)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        texts: list[tuple[np.ndarray, ...]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            for rows, columns in ((held, names[:2]), (texts, names[1:])):
                if rows:
                    buckets, *values = (np.concatenate(x) for x in zip(*rows, strict=True))
                    rows.clear()
                    yield pa.RecordBatch.from_pylist([dict(zip(["bucket", *columns], r, strict=True))
                                                      for r in pack_by_bucket(buckets, n_buckets, *values)], schema=schema)

        for batch in batches:
            lists, numbers = batch.column(0), [batch.column(k).to_numpy() for k in range(1, len(names))]
            values = lists.flatten().to_numpy().view(np.uint64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            buckets = (values % np.uint64(n_buckets)).astype(np.int64)
            held.append((buckets, values, numbers[0][row]))
            if len(numbers) > 1:
                once = np.unique(buckets * batch.num_rows + row)
                texts.append((once // batch.num_rows, *(x[once % batch.num_rows] for x in numbers)))
            if sum(len(x[0]) for x in held) > 2_000_000:
                yield from flush()
        yield from flush()
        release()

    return entries.mapInArrow(pack, "bucket int, " + ", ".join(f"{name} binary" for name in names))


def _unpacked(group: pa.Table, scattered: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Entries and their texts, sorted by entry, then by text or in a scattered order that all entries share."""
    rows = [(np.frombuffer(e, dtype=np.uint64), np.frombuffer(d, dtype=np.int64))
            for e, d in zip(group["entries"].to_pylist(), group["docs"].to_pylist(), strict=True) if e is not None]
    if not rows:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    values, docs = (np.concatenate(x) for x in zip(*rows, strict=True))
    order = np.lexsort((mix(docs.view(np.uint64)) if scattered else docs, values))
    return values[order], docs[order]


_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shared", pa.int64())])


def _pair_table(a: list[np.ndarray], b: list[np.ndarray]) -> pa.Table:
    """Each pair once, with the number of entries it shares."""
    if not a:
        return _PAIRS.empty_table()
    a, b = np.concatenate(a), np.concatenate(b)
    a, b = np.minimum(a, b), np.maximum(a, b)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    at = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)])
    return pa.table([a[at], b[at], np.diff(np.append(at, len(a)))], schema=_PAIRS)


def _rare_pairs(group: pa.Table) -> pa.Table:
    """All pairs of texts that share a rare shingle, which only a few texts do."""
    values, docs = _unpacked(group)
    a, b = [], []
    for lag in range(1, len(values)):
        same = values[lag:] == values[:-lag]
        if not same.any():
            break
        a.append(docs[:-lag][same])
        b.append(docs[lag:][same])
    return _pair_table(a, b)


class _Close:
    """Tells which of the sets in a bucket may be similar, by their sizes and sketches."""

    def __init__(self, group: pa.Table, docs: np.ndarray, percent: int):
        self.group = group.filter(pa.compute.is_null(group["entries"]))
        known = self.numbers("docs")
        order = np.argsort(known)
        self.at = order[np.searchsorted(known[order], docs)] if len(docs) else np.zeros(0, dtype=np.int64)
        self.sizes = self.numbers("n_shingles")
        self.sketches = [self.numbers(name).view(np.uint64) for name in SKETCH]
        self.percent = percent

    def numbers(self, column: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x, dtype=np.int64) for x in self.group[column].to_pylist())])

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.at[a], self.at[b]
        apart = np.zeros(len(a), dtype=np.int64)
        for word in self.sketches:
            apart += np.bitwise_count(word[a] ^ word[b])
        apart = np.maximum(apart, np.abs(self.sizes[a] - self.sizes[b]))
        return (100 + self.percent) * apart <= (100 - self.percent) * (self.sizes[a] + self.sizes[b])


def _pivot_pairs(percent: int):
    """Each entry's texts with the first few of them, in an order that all entries share."""
    def pairs(group: pa.Table) -> pa.Table:
        values, docs = _unpacked(group, scattered=True)
        close = _Close(group, docs, percent)
        begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        sizes = np.diff(np.append(begins, len(values)))
        first, place = np.repeat(begins, sizes), np.arange(len(values)) - np.repeat(begins, sizes)
        a, b = [], []
        for k in range(PIVOTS):
            later = np.flatnonzero(place > k)
            later = later[close(first[later] + k, later)]
            a.append(docs[first[later] + k])
            b.append(docs[later])
        return _pair_table(a, b)
    return pairs


def _apart(percent: int, nearest: int, farthest: int | None):
    """Pairs that share an index entry and may be similar, but belong to different components so far.

    An entry's texts stand in an order that all entries share.  Only pairs so
    many places apart are looked at, from the nearest to the farthest.
    """
    def pairs(group: pa.Table) -> pa.Table:
        values, docs = _unpacked(group, scattered=True)
        close = _Close(group, docs, percent)
        labels = close.numbers("component")[close.at]
        a, b, at, lag = [], [], np.arange(len(values)), nearest
        while farthest is None or lag <= farthest:
            at = at[:np.searchsorted(at, len(values) - lag)]
            at = at[values[at] == values[at + lag]]
            if not len(at):
                break
            one = at[labels[at] != labels[at + lag]]
            one = one[close(one, one + lag)]
            a.append(docs[one])
            b.append(docs[one + lag])
            lag += 1
        return _pair_table(a, b)
    return pairs


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    ends = [sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"]
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b").join(ends[1], "b").join(ends[0], "a")
            .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null and blank texts have no shingles and no links.  Ids are
    integers; rows that repeat an id count as copies of one document, and rows
    without one belong to no group.  Other columns are not read, whatever their
    names.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    unnamed = texts.where("doc_id is null").select("doc_id", *(F.lit(None).cast("long").alias(c) for c in ("n_shingles", "component_id")))
    texts = texts.where("doc_id is not null")
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.sparkContext.broadcast(_frequent_table(texts, shingle_words, n_buckets))
    signed = stored(_signed(texts, shingle_words, percent, table), "shingle-index")

    # Copies of one set are told apart only here and at the end; the smallest id speaks for them.
    copies = stored(signed.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first_id")), "copies")
    first = (signed.select("doc_id", "n_shingles", (F.col("n_shingles") - F.size("singles")).alias("room"), "key")
             .join(copies, "key").drop("key").dropDuplicates(["doc_id"]))
    common = stored(signed.where("pairs is not null").select("doc_id", "pairs", "n_shingles", *SKETCH)
                    .join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "common-sets")

    # Sets with rare shingles: what two prefixes share bounds what the sets can share.
    a, b = (first.select(*(F.col(c).alias(f"{x}_{c}") for c in first.columns)) for x in "ab")
    most = F.least(F.col("shared") + F.greatest("a_room", "b_room"), "a_n_shingles", "b_n_shingles")
    met = (_packed(signed.select("singles", "doc_id"), n_buckets)
           .groupBy("bucket").applyInArrow(_rare_pairs, "a long, b long, shared long")
           .groupBy("a", "b").agg(F.sum("shared").alias("shared"))
           .join(a, F.col("a") == F.col("a_doc_id")).join(b, F.col("b") == F.col("b_doc_id"))
           .where((100 + percent) * most >= percent * (F.col("a_n_shingles") + F.col("b_n_shingles")))
           .select(F.least("a_first_id", "b_first_id").alias("a"), F.greatest("a_first_id", "b_first_id").alias("b"))
           .where("a < b"))
    # Sets of frequent shingles: every set against a few of those it meets.
    pivots = (_packed(common.select("pairs", "doc_id", "n_shingles", *SKETCH), n_buckets)
              .groupBy("bucket").applyInArrow(_pivot_pairs(percent), "a long, b long, shared long").select("a", "b"))
    candidates = stored(met.unionByName(pivots).distinct(), "candidates")

    wanted = (candidates.select(F.col("a").alias("doc_id")).unionByName(candidates.select(F.col("b").alias("doc_id")))
              .unionByName(common.select("doc_id")).distinct())
    sets = stored(texts.join(sent_if_small(wanted), "doc_id", "left_semi")
                  .mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")
    links = stored(_similar(candidates, sets, percent), "similar")
    groups = connected_components(links)

    # The rest of them: pairs that meet in the index but are not connected so far.  Near neighbours
    # come first, since what they connect need not be compared again.
    for nearest, farthest in ROUNDS:
        labelled = common.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "pairs", "doc_id", F.coalesce("component", "doc_id").alias("component"), "n_shingles", *SKETCH)
        apart = (_packed(labelled, n_buckets).groupBy("bucket")
                 .applyInArrow(_apart(percent, nearest, farthest), "a long, b long, shared long").select("a", "b").distinct())
        late = stored(_similar(apart, sets, percent), "similar")
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.unionByName(late))

    members = copies.join(groups, copies.first_id == groups.node, "left").select(
        "key", F.coalesce("component", "first_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "key").join(members, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).unionByName(unnamed))


def _sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = shingle_sets(part["text"], shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(found.hashes.view(np.int64)))],
                    names=["doc_id", "shingles"])
        release()
    return sets
