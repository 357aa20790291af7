"""Clean a documents table for training, stage by stage.

Each stage is a function of (spark, docs, tables_dir) that works on all its
predecessor kept.  All but the last return the columns of ``documents``; the
last one encodes what is left.  :func:`run` writes every stage's rows to the
shared checkpoint folder and reads them back, so that a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import jobs
from mentionlens.llm.components import sent_if_small, stored
from mentionlens.llm.jaccard_join import near_duplicate_groups
from mentionlens.llm.piece_encoding import encode_documents
from mentionlens.sources.tables import read_table


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose id is not in ``unwanted``; rows without an id stay."""
    return docs.join(sent_if_small(unwanted.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those that no language explains better than another."""
    return without(docs, jobs.document_languages(spark, tables_dir, docs).where("rejected"))


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not."""
    return without(docs, jobs.document_toxicity(spark, tables_dir, docs).where("predicted = 1"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts are linked if they share four fifths of their runs of five words.
    """
    return without(docs, near_duplicate_groups(docs, shingle_words=5, percent=80).where("doc_id <> component_id"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, jobs.benchmark_leaks(spark, tables_dir, docs))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document that is left."""
    encoded = encode_documents(docs, jobs.tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each_group),
    ("benchmark leaks", no_benchmark_items),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
