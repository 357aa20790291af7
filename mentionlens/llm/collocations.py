"""Frequent phrases of each language, scored by how firmly their parts belong together.

Phrases are far too many to count them all.  A first pass deals the hashes of
all phrases to partitions and keeps a Misra-Gries summary of each: with more
counters than the partition's occurrences divided by the wanted count, no
phrase that reaches the count can drop out.  A second pass counts exactly, and
only what survived.  Scores then need no other counts, since the parts of a
frequent phrase are at least as frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.components import stored
from mentionlens.llm.words import (WHITE_SPACE, Words, hashed_words, mix, pack_by_bucket, slices, text_buffer,
                                   word_spans)

LONGEST = 4
#: Bytes of text whose phrases make up one hash partition; it then holds some 16 million hashes at most.
PARTITION_BYTES = 8_000_000
#: Phrase hashes that a task adds up before it hands them on.
HELD_HASHES = 3_000_000
#: Bits of the table of survivors that every task gets: 16 MB at any input size.
#: A fuller table lets more phrases into the exact count, and never fewer.
TABLE_BITS = 27
#: Parts that the phrases of a language are ranked in before its first ones are ranked together.
RANKING_PARTS = 64

BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
ENDS_WORD = WHITE_SPACE | BREAKS
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def pieces(rows: pa.RecordBatch) -> Words:
    """The words of all texts, cut where a text or a piece of one ends; equal words of two languages differ."""
    data, at = text_buffer(rows["text"])
    words = hashed_words(rows["text"], ENDS_WORD)
    start = word_spans(data, at, ENDS_WORD)[0]
    place = np.cumsum(BREAKS[data])[start] if len(start) else start
    begins = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, words.first])
    languages = mix(rows["language"].to_numpy().view(np.uint64))
    return Words(mix(words.hashes + languages[words.texts]), np.unique(begins[begins <= len(start)]))


def phrases(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n, first words, hashes) of all phrases of n words, for n from 1 to the longest."""
    piece, hashes = words.texts, words.hashes
    for n in range(1, LONGEST + 1):
        if n > 1:
            hashes = mix(hashes[:-1] * np.uint64(3) + words.hashes[n - 1:])
        whole = np.flatnonzero(piece[:len(hashes)] == piece[n - 1:])
        yield n, whole, hashes[whole]
        if len(hashes) < 2:
            return


def merged(summaries: Iterator[tuple[np.ndarray, np.ndarray]], counters: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of many: (values, counts, what was taken off each count).

    With more values than counters, the largest count that has none is taken
    off all.  Each unit taken off costs more than ``counters`` occurrences.
    """
    values, counts, taken = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for more, n in summaries:
        values, at = np.unique(np.concatenate([values, more]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
        if len(values) > counters:
            cut = int(np.partition(counts, -counters - 1)[-counters - 1])
            left = counts > cut
            values, counts, taken = values[left], counts[left] - cut, taken + cut
    return values, counts, taken


def _survivors(texts: DataFrame, at_least: int, n_partitions: int) -> np.ndarray:
    """A bit for every hash prefix that a phrase with the wanted count may have."""

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            prefixes = (values >> np.uint64(32)).astype(np.uint32)
            rows = pack_by_bucket((values % np.uint64(n_partitions)).astype(np.int64), n_partitions, prefixes,
                                  np.minimum(counts, 255).astype(np.uint8), counts)
            # most counts are small: a byte each, and the few large ones in full
            out = []
            for partition, found, small, full in rows:
                full = np.frombuffer(full, dtype=np.int64)
                out.append({"partition": partition, "phrases": found, "counts": small, "large": full[full >= 255].tobytes()})
            return pa.RecordBatch.from_pylist(out, pa.schema([("partition", pa.int32()), ("phrases", pa.binary()),
                                                              ("counts", pa.binary()), ("large", pa.binary())]))

        for batch in batches:
            for rows in slices(batch):
                held.extend(hashes for _, _, hashes in phrases(pieces(rows)))
                if sum(map(len, held)) > HELD_HASHES:
                    yield flush()
        if sum(map(len, held)):
            yield flush()

    def frequent(group: pa.Table) -> pa.Table:
        rows = [group[c].to_pylist() for c in ("phrases", "counts", "large")]

        def summaries() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for found, small, large in zip(*rows, strict=True):
                counts = np.frombuffer(small, dtype=np.uint8).astype(np.int64)
                counts[counts == 255] = np.frombuffer(large, dtype=np.int64)
                yield np.frombuffer(found, dtype=np.uint32), counts

        occurrences = sum(int(counts.sum()) for _, counts in summaries())
        values, counts, taken = merged(summaries(), occurrences // at_least + 1)
        cells = np.unique(values[counts + taken >= at_least] >> np.uint32(32 - TABLE_BITS))
        return pa.table({"cells": pa.array([cells.tobytes()], pa.binary())})

    found = (texts.mapInArrow(summarised, "partition int, phrases binary, counts binary, large binary")
             .groupBy("partition").applyInArrow(frequent, "cells binary"))
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    for row in stored(found, "survivors").toLocalIterator():
        table[np.frombuffer(bytes(row.cells), dtype=np.uint32)] = True
    return np.packbits(table)


def _counted(texts: DataFrame, table) -> DataFrame:
    """(lang, phrase, n): occurrences of the phrases in the table; a null phrase stands for all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value

        def listed(hashes: np.ndarray) -> np.ndarray:
            cell = hashes >> np.uint64(64 - TABLE_BITS)
            return (bits[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1

        for batch in batches:
            for rows in slices(batch):
                words = pieces(rows)
                data, at = text_buffer(rows["text"])
                start, end, first = word_spans(data, at, ENDS_WORD)
                # all words with one space after each, so that a phrase is one stretch of bytes
                spaced = np.concatenate([[0], np.cumsum(end - start + 1)])
                plain = np.full(spaced[-1], 0x20, dtype=np.uint8)
                ends_word = ENDS_WORD[data]
                plain[np.arange(len(data))[~ends_word] - np.repeat(start - spaced[:-1], end - start)] = data[~ends_word]
                plain = plain.tobytes().translate(_LOWER)
                text_of = np.searchsorted(first, np.arange(len(start)), side="right") - 1
                lang, n_words = rows["lang"].dictionary_encode(), np.diff(first)
                out = [(np.bincount(lang.indices.to_numpy(), n_words).astype(np.int64), np.arange(len(lang.dictionary)),
                        [None] * len(lang.dictionary))]
                held = np.ones(len(start), dtype=bool)  # words at which a phrase begins whose parts are all listed
                for n, begin, hashes in phrases(words):
                    ok = listed(hashes) & held[begin] & held[begin + (n > 1)]
                    held = np.zeros(len(start), dtype=bool)
                    held[begin[ok]] = True
                    _, one, times = np.unique(hashes[ok], return_index=True, return_counts=True)
                    one = begin[ok][one]
                    out.append((times, lang.indices.to_numpy()[text_of[one]],
                                [plain[a:b] for a, b in zip(spaced[one].tolist(), (spaced[one + n] - 1).tolist(), strict=True)]))
                times, langs, names = (np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out]),
                                       [name for x in out for name in x[2]])
                yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(langs)),
                                                  pa.array(names, pa.binary()).cast(pa.string()), pa.array(times)],
                                                 names=["lang", "phrase", "n"])

    return (texts.mapInArrow(counted, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(documents: DataFrame, at_least: int = 30, partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """(lang, phrase, n) for all phrases of one to four words with ``at_least`` occurrences.

    One more row for each language, with a null phrase, counts all its words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    texts = texts.select("lang", F.xxhash64("lang").alias("language"), "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    table = spark.sparkContext.broadcast(_survivors(texts, at_least, 1 + size // partition_bytes))
    return stored(_counted(texts, table).where(F.isnull("phrase") | (F.col("n") >= at_least)), "phrases")


def collocations(documents: DataFrame, at_least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, with their counts and score.

    Words are what stands between blanks, within pieces of text between
    ``.,;:!?`` and line ends, with A-Z in lower case.  A phrase of ``a``
    occurrences that is cut into parts of ``l`` and ``r`` scores
    floor(2000000 a / (l + r)); its worst cut counts.  A phrase is left out if
    a longer one around it has four fifths of its occurrences.  Null texts
    count for nothing, null languages as ``und``, repeated rows every time.
    Equal scores are ranked by ``a``, then by the phrase.
    """
    counts = frequent_phrases(documents, at_least)
    known = counts.where("phrase is not null")
    words = F.split("phrase", " ", -1)
    candidates = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    k, size = F.col("k"), F.size("words")
    cuts = (candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, size - k).alias("right"))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.*"))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: part(i, n))))
    around = (candidates.where(size > 2).select("lang", "a", F.explode(F.array_distinct(inside)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where("longer is null or cast(longer as decimal(20, 0)) * 5 < cast(a as decimal(20, 0)) * 4"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = kept.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    some = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order)))
            .where(F.col("rank") <= top))
    ranked = (some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .where(F.col("rank") <= top))
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
