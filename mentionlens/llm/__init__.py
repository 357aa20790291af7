"""Preparation of text corpora for training language models.

Each module holds one operation on a documents, pages or embeddings table;
:mod:`mentionlens.llm.jobs` applies them to a folder of Parquet tables.
"""
