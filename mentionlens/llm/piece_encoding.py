"""Exact encoding and decoding with a merge-type (BPE) SentencePiece vocabulary.

Merging pieces step by step needs a priority queue over the whole text.  Here
the same result is found from left to right: a sequence of pieces is what
merging would give exactly if every two neighbours, merged again on their own,
stay as they are.  So at each position the longest piece is tried that fits the
piece before it, then shorter ones, then one step back; a bitfield marks
positions that led nowhere, so none is entered twice.

No piece goes on past a blank but for runs of blanks, so words with the blanks
before them are encoded on their own, and common ones only once in a while per
worker.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.words import slices
from mentionlens.llm.worker_memory import kept

BLANK = "▁"
#: A word with all blanks before it; only runs of blanks have pieces with a blank further on.
WORD = re.compile(f"{BLANK}+[^{BLANK}]*")
#: Words, and pairs of neighbouring pieces, remembered by one worker; these bound its memory.
REMEMBERED_WORDS = 600_000
REMEMBERED_LENGTH = 64
REMEMBERED_PAIRS = 300_000
#: The same for ids alone: fewer, as other stages of a document pipeline need most of an executor's memory.
REMEMBERED_IDS = 100_000


class PieceCodec:
    """Encodes and decodes texts with the pieces of one model file."""

    def __init__(self, model_file: str | None = None, model_proto: bytes | None = None):
        model = (sentencepiece.SentencePieceProcessor(model_proto=model_proto) if model_proto
                 else sentencepiece.SentencePieceProcessor(model_file=model_file))
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no piece for every byte")
        if any("\0" in piece for piece in self.pieces):
            raise ValueError("the model has a piece with a zero character")
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.ids = {self.pieces[i]: i for i in ids if i not in self.special and i not in self.byte_of}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        # Pieces that can come out of merging, and for each the longest other one that it begins with.
        whole = {piece for piece in self.ids if self.merged(piece) == [piece]}
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in whole), None)
                        for piece in whole}
        self.automaton = ahocorasick.Automaton()
        for piece in whole:
            if len(piece) > 1:
                self.automaton.add_word(piece, (piece, len(piece) - 1))
        self.automaton.make_automaton()
        if not all(WORD.fullmatch(BLANK + piece.lstrip(BLANK)) for piece in self.ids):
            raise ValueError("the model has a piece that reaches over two words")
        self.fits: dict[tuple[str, str], bool] = {}
        self.word_ids: dict[str, bytes] = {}
        self.id_texts: dict[str, str] = {}
        self.decoded: dict[str, str] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text, the best piece first, then the leftmost."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (piece := parts[i] + parts[j]) in self.score:
                heapq.heappush(queue, (-self.score[piece], i, j, piece))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, piece = heapq.heappop(queue)
            if parts[i] is None or parts[j] is None or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j], after[i] = piece, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their characters are merged again."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == [left, right]
        return known

    def split(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each word; characters outside the vocabulary stand alone.

        A word without a blank gets one.
One pass of the automaton finds the pieces of all words, with a
        character between them that no piece holds.
        """
        words = [word if word[:1] == BLANK else BLANK + word for word in words]
        row = "\0".join(words)
        longest = list(row)  # for each position, the longest piece that begins there
        for end, (piece, length) in self.automaton.iter(row):
            longest[end - length] = piece  # ends only grow
        begin = 0
        for word in words:
            yield self._backtrack(longest[begin:begin + len(word)])
            begin += len(word) + 1

    def _backtrack(self, longest: list[str]) -> list[str]:
        """The one sequence of pieces in which all neighbours fit."""
        failed = None  # a bit for each position that led nowhere
        taken: list[str] = []
        last, at, end, fits, shorter = None, 0, len(longest), self.fits, self.shorter
        piece = longest[0]
        while True:
            while piece is not None:
                after = at + len(piece)
                if not (failed and failed[after >> 3] >> (after & 7) & 1) and (
                        last is None or (fits[last, piece] if (last, piece) in fits else self.fit(last, piece))):
                    break
                piece = shorter.get(piece)
            if piece is None:  # nothing fits here: go one piece back
                failed = failed or bytearray(end // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = taken.pop()
                at -= len(piece)
                last = taken[-1] if taken else None
                piece = shorter.get(piece)
                continue
            taken.append(piece)
            if after == end:
                return taken
            last, at, piece = piece, after, longest[after]

    def ids_of(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character outside the vocabulary becomes its bytes."""
        ids = list(map(self.ids.get, pieces))
        if None in ids:
            ids = list(chain.from_iterable([i] if i is not None else [self.bytes[b] for b in piece.encode()]
                                           for piece, i in zip(pieces, ids, strict=True)))
        return ids

    @staticmethod
    def words_of(text: str) -> list[str]:
        """The words that are encoded on their own; one blank is put before the text."""
        if not text:
            return []
        if "  " in text or BLANK in text or text[0] == " " or text[-1] == " ":
            return WORD.findall(BLANK + text.replace(" ", BLANK))
        return text.split(" ")  # each stands for the word with one blank before it

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end ids."""
        return list(chain.from_iterable(map(self.ids_of, self.split(self.words_of(text)))))

    def id_array(self, text: str) -> np.ndarray:
        """Ids of a whole text, put together from those of its words."""
        words = self.words_of(text)
        new = set(words).difference(self.word_ids)
        if len(new) + len(self.word_ids) > REMEMBERED_IDS:
            self.word_ids, new = {}, set(words)
        new = list(new)
        for word, pieces in zip(new, self.split(new), strict=True):
            self.word_ids[word] = array("i", self.ids_of(pieces)).tobytes()
        ids = np.frombuffer(b"".join(map(self.word_ids.__getitem__, words)), dtype=np.int32)
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.word_ids[word]
        return ids

    def text_of(self, ids: list[int]) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 become U+FFFD."""
        out = bytearray()
        for i in ids:
            if i in self.byte_of:
                out.append(self.byte_of[i])
            elif i not in self.special:
                out += self.pieces[i].encode()
        return out.decode("utf-8", "replace").replace(BLANK, " ")

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the blank that encoding puts before it."""
        return self.text_of(ids).removeprefix(" ")

    def text_parts(self, text: str) -> tuple[int, str, str]:
        """Number of ids of a whole text, ids joined by commas, and decoded text.

        Both strings are put together from those of its words.
        """
        words = self.words_of(text)
        new = set(words).difference(self.id_texts)
        if len(new) + len(self.id_texts) > REMEMBERED_WORDS:
            self.id_texts, self.decoded = {}, {}
            new = set(words)
        new = list(new)
        for word, pieces in zip(new, self.split(new), strict=True):
            ids = self.ids_of(pieces)
            self.id_texts[word] = "," + ",".join(map(str, ids))
            self.decoded[word] = self.text_of(ids)
        ids = "".join(map(self.id_texts.__getitem__, words))
        decoded = "".join(map(self.decoded.__getitem__, words))
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.id_texts[word], self.decoded[word]
        return ids.count(","), ids[1:], decoded[1:]


def _codec(model: bytes) -> PieceCodec:
    """One codec per worker process, kept from task to task."""
    return kept(model, lambda: PieceCodec(model_proto=model))


def encode_documents(documents: DataFrame, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row: piece ids of the whole text.

    Null counts as an empty text, which has no ids.  Rows that repeat stay.
    The blank sign U+2581 in a text reads as a space, as the format has it.
    """
    model = documents.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for part in slices(batch):
                ids = [codec.id_array(text or "") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))],
                                                 names=["doc_id", "ids"])

    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(encoded, f"doc_id {source.schema[0].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    source = encoded.select("doc_id", "ids")
    return source.mapInArrow(decoded, f"doc_id {source.schema[0].dataType.simpleString()}, text string")


def encoding_digests(documents: DataFrame, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``documents``.

    The digests are of the ids in decimal, joined by commas, and of the decoded
    text.  Both come word by word from the same codec as :func:`encode_documents`,
    so that neither ids nor texts leave the task.
    """
    model = documents.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for part in slices(batch):
                rows: tuple[list, list, list] = ([], [], [])
                for text in part["text"].to_pylist():
                    n, ids, decoded = codec.text_parts(text or "")
                    rows[0].append(n)
                    rows[1].append(digest(ids))
                    rows[2].append(digest(decoded))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(rows[0], pa.int64()), pa.array(rows[1]), pa.array(rows[2])],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(digested, f"doc_id {source.schema[0].dataType.simpleString()}, n_tokens long, "
                                       "ids_sha256 string, decoded_sha256 string")
