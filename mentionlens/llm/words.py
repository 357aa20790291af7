"""Words and word n-grams of whole Arrow columns, hashed with NumPy.

A column of texts is one run of UTF-8 bytes, so words can be found and hashed
for thousands of texts at once: a word's hash is the difference of two prefix
sums over that run.  Hashes are equal in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporary arrays take some 60 times as much.
SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that end a word: white space only, or all ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:0x80] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


@dataclass
class Words:
    """Hashes of the words of some texts; those of text i are first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the step or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        row = np.full(max(n, SLICE_BYTES + 1), _STEP if kind == "up" else _STEP_INVERSE)
        row[0] = 1
        _powers[kind] = np.multiply.accumulate(row)
    return _powers[kind][:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    at = text_buffer(batch.column(column))[1]
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(at, at[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def word_spans(data: np.ndarray, at: np.ndarray, ends_word: np.ndarray):
    """Begin and end of every word, and the number of the first word of each text."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(at), dtype=np.int64)
    inside = ~ends_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, at)


def hashed_words(texts: pa.Array, ends_word: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Words in their order, with A-Z in lower case unless ``lower`` is false."""
    data, at = text_buffer(texts)
    start, end, first = word_spans(data, at, ends_word)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[_LOWER[data] if lower else data] * _power("up", len(data)), out=sums[1:])
    return Words(mix((sums[end] - sums[start]) * _power("down", len(data) + 1)[start]), first)


def ngrams(words: Words, n: int) -> Words:
    """Hashes of all runs of n words that lie within one text."""
    counts = np.maximum(words.counts - n + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        out = mix(out + words.hashes[at + k] + np.uint64(k + 1))
    return Words(out, first)


def distinct(grams: Words) -> Words:
    """Each text's hashes once, in ascending order."""
    hashes = grams.hashes.copy()
    for begin, end in zip(grams.first[:-1].tolist(), grams.first[1:].tolist(), strict=True):
        hashes[begin:end].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    begins = grams.first[:-1]
    keep[begins[begins < len(hashes)]] = True
    return Words(hashes[keep], np.concatenate([[0], np.cumsum(keep)])[grams.first])


def pack_by_bucket(buckets: np.ndarray, n_buckets: int, *columns: np.ndarray) -> Iterator[tuple]:
    """(bucket, bytes of each column's values in it) for every bucket that has values."""
    order = np.argsort(buckets, kind="stable")
    at = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    columns = [c[order] for c in columns]
    for b in np.flatnonzero(np.diff(at)).tolist():
        yield b, *(c[at[b]:at[b + 1]].tobytes() for c in columns)
