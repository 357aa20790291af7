"""Corpus jobs over a folder of Parquet tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import (collocations, compressed_language, cross_entropy, filter_audit, jaccard_join, kd_search,
                             license_scan, piece_encoding, template_leaks, token_files, toxicity, warc_archive)
from mentionlens.llm.components import sent_if_small
from mentionlens.llm.samples import in_training
from mentionlens.session import fresh_folder
from mentionlens.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles those labelled as good, by two language models."""
    documents = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    return cross_entropy.cross_entropy_difference(documents, documents.join(sent_if_small(good), "doc_id", "left_semi"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best others for every 20th vector, by integer inner product."""
    vectors = kd_search.quantized(read_table(spark, tables_dir, "embeddings"), vec_col="embedding")
    return kd_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    known = read_table(spark, tables_dir, "documents")
    dictionaries = compressed_language.language_dictionaries(known.where(in_training("doc_id")))
    found = compressed_language.identify_languages(known if documents is None else documents, dictionaries)
    return found.select("doc_id", (~in_training("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, tables_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Documents that hold an item of the benchmark, re-parameterised or not."""
    documents = read_table(spark, tables_dir, "documents") if documents is None else documents
    return template_leaks.find_leaks(documents, read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str, documents: DataFrame | None = None) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    known = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(in_training("doc_id")).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(known.select("doc_id", "text"), labels)
    found = toxicity.score_toxicity(known if documents is None else documents, model)
    return found.select("doc_id", (~in_training("doc_id")).alias("held_out"), "score", "predicted",
                        "exact", "misspelled", "quoted")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return piece_encoding.encoding_digests(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def token_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and give each one's place and checksum."""
    path = out_dir or fresh_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"),
                                  end_id=2)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return license_scan.license_labels(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of every language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def filter_audit_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in every order they could run in."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def page_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages as web archives, read them back and give each record's payload and kind."""
    index = warc_archive.write_archives(read_table(spark, tables_dir, "pages"), out_dir or fresh_folder(spark, "web-archive"))
    records = warc_archive.read_archives(index, payloads=False)
    damaged = F.raise_error(F.concat(F.lit("damaged record: "), "problem"))
    return records.where(F.when(F.isnotnull("problem"), damaged).otherwise(True)).select(
        warc_archive.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc_archive.page_number("refers_to").alias("refers_to"))
