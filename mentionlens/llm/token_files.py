"""Token ids of a corpus as Parquet files for selective reads.

Documents are laid out in id order over files that each hold a range of ids.
Ids are a list column with dictionary encoding; row groups and pages are small
enough that their statistics let a reader fetch the ids, or only the counts, of
a few documents without the rest of a file.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentionlens.llm.words import slices, text_buffer
from mentionlens.llm.worker_memory import kept

#: Bytes of a row group, and of a page within a column.
ROW_GROUP_BYTES, PAGE_BYTES = 16 << 20, 256 << 10
#: Words whose ids one worker remembers.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 64
#: Bytes of text encoded at once; the more, the fewer words are looked up twice.
ENCODED_BYTES = 4 << 20
#: New words handed to the tokenizer at once: what it returns for a word takes some 1000 bytes.
NEW_WORDS = 5_000
#: A byte-level vocabulary never joins white space to what stands before it, and letters, digits and signs to each
#: other, but for an apostrophe and the letters after it.  Texts are cut there; between other bytes they are whole.
OTHER, LETTER, DIGIT, SIGN, APOSTROPHE, WHITE = range(6)
KIND = np.full(256, OTHER, dtype=np.uint8)
KIND[0x21:0x7F] = SIGN
KIND[0x30:0x3A] = DIGIT
KIND[0x41:0x5B] = KIND[0x61:0x7B] = LETTER
KIND[0x27] = APOSTROPHE
KIND[[*range(0x09, 0x0E), 0x20]] = WHITE
#: First bytes of characters of two bytes that are all letters (Latin, Cyrillic), but for the signs × and ÷.
LETTER_LEAD = np.zeros(256, dtype=bool)
LETTER_LEAD[[*range(0xC3, 0xCB), 0xD0, 0xD1]] = True
CUT = np.zeros((6, 6), dtype=bool)
CUT[LETTER:WHITE, WHITE] = True
CUT[LETTER, [DIGIT, SIGN, APOSTROPHE]] = CUT[DIGIT, [LETTER, SIGN, APOSTROPHE]] = CUT[SIGN, [LETTER, DIGIT]] = True


class WordTokens:
    """Encodes whole texts with a byte-level tokenizer, each different word once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        self.whole = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Where a word may begin; words of the vocabulary that texts spell out, such as end marks, stay whole."""
        kind = KIND[data]
        lead = np.flatnonzero(LETTER_LEAD[data[:-1]])
        lead = lead[(data[lead] != 0xC3) | ((data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7))]
        kind[lead] = kind[lead + 1] = LETTER
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = CUT.ravel()[kind[:-1] * np.uint8(6) + kind[1:]]
        text = data.tobytes()
        for word in self.whole:
            at = text.find(word)
            while at >= 0:
                cuts[at + 1:at + len(word)] = False
                at = text.find(word, at + 1)
        return cuts

    def _ids_of(self, words: list[str]) -> list[bytes]:
        ids = list(map(self.known.get, words))
        new = [w for w, i in zip(words, ids, strict=True) if i is None]
        if len(new) + len(self.known) > REMEMBERED_WORDS:
            self.known, new = {}, words
        for begin in range(0, len(new), NEW_WORDS):
            some = new[begin:begin + NEW_WORDS]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((w, array("I", f.ids).tobytes()) for w, f in zip(some, found, strict=True))
        ids = [i if i is not None else self.known[w] for w, i in zip(words, ids, strict=True)]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return ids

    def encode(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end`` after each, and where each text's ids begin; null counts as empty."""
        data, at = text_buffer(texts)
        begins = self._cuts(data)
        begins[at[:-1][np.diff(at) > 0]] = True
        begins = np.flatnonzero(begins)
        bounds = pa.py_buffer(np.append(begins, len(data)).astype(np.int64))
        words = pa.LargeStringArray.from_buffers(len(begins), bounds, pa.py_buffer(data)).dictionary_encode()
        ids = [*self._ids_of(words.dictionary.to_pylist()), end]
        first = np.searchsorted(begins, at)
        which = np.insert(words.indices.to_numpy(), first[1:], len(ids) - 1)
        first += np.arange(len(at))
        sizes = np.array([len(i) // 4 for i in ids])
        stored_at = np.cumsum(sizes) - sizes
        counts = sizes[which]
        placed = np.concatenate([[0], np.cumsum(counts)])
        taken = np.arange(placed[-1]) + np.repeat(stored_at[which] - placed[:-1], counts)
        return np.frombuffer(b"".join(ids), dtype=np.int32)[taken], placed[first]


def _encoder(model: str) -> WordTokens:
    """One encoder per worker process, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return kept(model, lambda: WordTokens(Tokenizer.from_str(model)))


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                      n_files: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write (doc_id, n_tokens, before, part, tokens) in id order.

    ``before`` counts the ids of earlier documents in the same part; parts are
    numbered in id order.  ``end_id`` is put after each document.  Null counts
    as an empty text; rows that repeat an id stay, in any order.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, part_id = _encoder(model.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, size=ENCODED_BYTES):
                ids, at = words.encode(part["text"], end)
                tokens = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(at)), pa.array(at[:-1] + before),
                     pa.array(np.full(part.num_rows, part_id, dtype=np.int32)), tokens],
                    names=["doc_id", "n_tokens", "before", "part", "tokens"])
                before += int(at[-1])

    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    n_files = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (source.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encoded, f"doc_id {source.schema[0].dataType.simpleString()}, n_tokens long, before long, part int, "
                          "tokens array<int>")
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES).parquet(path))


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, part) of all documents; the ids themselves are not read.

    ``start`` is the number of ids of all documents before this one.
    """
    rows = spark.read.parquet(path).select("doc_id", "n_tokens", "before", "part")
    return _with_start(rows, rows).select("doc_id", "start", "n_tokens", "part")


def read_tokens(spark: SparkSession, path: str, first_id=None, last_id=None) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of documents from ``first_id`` to ``last_id``.

    The bounds reach the files as filters: row groups and pages outside are skipped.
    """
    rows = spark.read.parquet(path)
    chosen = rows
    if first_id is not None:
        chosen = chosen.where(F.col("doc_id") >= first_id)
    if last_id is not None:
        chosen = chosen.where(F.col("doc_id") <= last_id)
    return _with_start(chosen, rows).select("doc_id", "start", "n_tokens", "tokens")


def _with_start(rows: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Add to each row's place in its part the ids of all parts before; there is one sum per file."""
    sizes = all_rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("before"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows from :func:`read_tokens`."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(summed, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
