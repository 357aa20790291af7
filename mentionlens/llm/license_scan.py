"""Licence texts and notices found by voting on diagonals.

Every run of K words in a document is looked up among the runs of the
templates.  A hit votes for a diagonal: where the template would begin in the
document.  Hits of one passage share a diagonal, or lie on neighbouring ones if
words were added or left out; merged diagonals with enough votes are spans of
the template in the document.  A span is then verified: words that tell licences
apart, such as "nc" or a version number, must be the same in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.words import PUNCTUATION, Words, hashed_words, ngrams, slices

K = 2
#: Diagonals so far apart belong to one span; share of a template's runs that a span must hold.
DRIFT = 3
COVERAGE = 0.6
#: Phrases that name a licence: each place where all words stand consecutively counts.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Usual notices, matched with small changes.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "licensed under the apache license version 2 0": "apache",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "all rights reserved": "proprietary",
}
#: Words that make another licence of one when they are added; numbers of a notice must stand in the text too.
QUALIFIERS = ["nc", "nd", "sa", "noncommercial", "commercial", "noderivatives", "noderivs", "sharealike", "lesser", "affero"]

#: Stands before every text's runs, so that texts without a hit keep a row.
_TEXT = 0


def _runs(texts: pa.Array) -> tuple[Words, Words]:
    words = hashed_words(texts, PUNCTUATION)
    return words, ngrams(words, K)


def _template_rows(templates: dict[str, str], exact: bool, telling: list[str]) -> list[tuple]:
    """(run, template, place, n_runs, label, exact, told) for every run of every template."""
    names = list(templates)
    _, runs = _runs(pa.array(names))
    sizes = runs.counts.tolist()
    told = [sum(1 << i for i, word in enumerate(telling) if word in name.split()) for name in names]
    return [(h, names[t], i - int(runs.first[t]), sizes[t], templates[names[t]], exact, told[t])
            for i, (h, t) in enumerate(zip(runs.hashes.view(np.int64).tolist(), runs.texts.tolist(), strict=True))]


def _told(words: Words, runs: Words, telling: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each run, a bit for every telling word in it or among those added after it.

    Added words are those before the next wanted run, DRIFT at most.
    """
    bits = np.zeros(len(words.hashes) + K + DRIFT, dtype=np.int64)
    for i, word in enumerate(telling):
        bits[np.flatnonzero(words.hashes == word)] = 1 << i
    at = np.arange(len(runs.hashes)) + np.repeat(words.first[:-1] - runs.first[:-1], runs.counts)
    end = np.repeat(words.first[1:], runs.counts)
    told = np.bitwise_or.reduce([bits[at + k] for k in range(K)])
    known = np.append(np.isin(runs.hashes, wanted), np.zeros(DRIFT, dtype=bool))
    added = known[:len(at)].copy()
    for k in range(DRIFT):
        added &= ~known[np.minimum(np.arange(len(at)) + k + 1, len(known) - 1)] & (at + K + k < end)
        told[added] |= bits[at[added] + K + k]
    return told


def license_spans(documents: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row_id, doc_id, n_words, template, label, exact, begin, coverage) for every span found.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case.  A phrase needs all its words in a row; a notice needs COVERAGE
    of its runs on neighbouring diagonals, all its numbers and the same
    QUALIFIERS.  ``begin`` is the word at which the
    template begins.  Every row of ``documents`` also has one row without a
    template; null and empty texts have only that.
    """
    spark = documents.sparkSession
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    telling = QUALIFIERS + sorted({word for notice in notices for word in notice.split() if word.isdigit()})
    rows_of_templates = [*_template_rows(phrases, True, telling), *_template_rows(notices, False, telling)]
    telling_hashes = hashed_words(pa.array(telling), PUNCTUATION).hashes
    wanted = np.array([row[0] for row in rows_of_templates if not row[5]], dtype=np.int64).view(np.uint64)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, runs = _runs(part["text"])
                values = np.insert(runs.hashes, runs.first[:-1], np.uint64(_TEXT)).view(np.int64)
                told = np.insert(_told(words, runs, telling_hashes, wanted), runs.first[:-1], 0)
                first = runs.first + np.arange(len(runs.first))
                yield pa.RecordBatch.from_arrays(
                    [part["row_id"], part["doc_id"], pa.array(words.counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
                         [pa.array(values), pa.array(told)], names=["run", "seen"]))],
                    names=["row_id", "doc_id", "n_words", "runs"])

    source = documents.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                              F.col(text_col).alias("text"))
    rows = source.mapInArrow(hashed, f"row_id long, doc_id {source.schema[1].dataType.simpleString()}, "
                                     "n_words long, runs array<struct<run: long, seen: long>>")
    templates = F.broadcast(spark.createDataFrame(  # one row for each word of the templates
        [(_TEXT, None, 0, 1, None, True, 0), *rows_of_templates],
        "run long, template string, place int, n_runs int, label string, exact boolean, told long"))
    span = ["row_id", "doc_id", "n_words", "template", "label", "exact", "n_runs", "told"]
    diagonals = (rows.select("row_id", "doc_id", "n_words", F.posexplode("runs").alias("at", "found"))
                 .select("row_id", "doc_id", "n_words", "at", "found.*")
                 .join(templates, "run")
                 .groupBy(*span, (F.col("at") - 1 - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places"),
                      F.bit_or(F.when(F.col("place") < F.col("n_runs") - 1, F.col("seen"))
                               .otherwise(F.col("seen").bitwiseAND(F.col("told")))).alias("seen")))
    along = Window.partitionBy("row_id", "template").orderBy("diagonal")
    before = F.lag("diagonal").over(along)
    begins = F.col("exact") | before.isNull() | (F.col("diagonal") - before > DRIFT)
    merged = (diagonals.withColumn("begins", begins.cast("int"))
              .withColumn("number", F.sum("begins").over(along))
              .groupBy(*span, "number")
              .agg(F.min("diagonal").alias("begin"), F.bit_or("seen").alias("seen"),
                   (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("n_runs")).alias("coverage")))
    added = F.col("seen").bitwiseAND(F.lit((1 << len(QUALIFIERS)) - 1)).bitwiseAND(F.bitwise_not("told"))
    same = (F.col("seen").bitwiseAND(F.col("told")) == F.col("told")) & (added == 0)
    return (merged.where(F.when(F.col("exact"), F.col("coverage") >= 1.0).otherwise((F.col("coverage") >= COVERAGE) & same))
            .select("row_id", "doc_id", "n_words", "template", "label", "exact", "begin", "coverage"))


def license_labels(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licences, as named by phrases and by phrases or notices.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (where the first and the last of them begin, else null),
    base_labels, labels (distinct, sorted, joined by commas) and score (the
    best coverage of any template, 0 without one).
    """
    def joined(only):
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(only, F.col("label")))))

    phrase = F.col("exact") & F.col("template").isNotNull()
    return (license_spans(documents, id_col=id_col, text_col=text_col)
            .groupBy("row_id", "doc_id", "n_words")
            .agg(F.count_if(phrase).alias("n_base"),
                 F.min(F.when(phrase, F.col("begin"))).cast("long").alias("first_word"),
                 F.max(F.when(phrase, F.col("begin"))).cast("long").alias("last_word"),
                 joined(phrase).alias("base_labels"), joined(F.col("template").isNotNull()).alias("labels"),
                 F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("coverage"))), F.lit(0.0)).alias("score"))
            .drop("row_id"))
