"""Piece encoding and token files against the libraries that define the formats."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from mentionlens.llm.piece_encoding import PieceCodec, decode_documents, encode_documents, encoding_digests
from mentionlens.llm.token_files import WordTokens, read_token_counts, read_tokens, token_checksums, write_token_files
from mentionlens.session import fresh_folder

PARTS = ["a", "th", "e", " ", "  ", "the", " the", "▁", "\n", "\x00", "é", "ß", "😀", "1", "9", ".", "　", "한", "<s>", " \n", "x" * 70]


def texts(n, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 24))) for _ in range(n)]


def test_codec_equals_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    codec, library = PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in [*texts(5000), "a" * 5000, " " * 999, "ab" * 3000]:
        ids = library.encode(text)
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids)
        assert codec.text_parts(text) == (len(ids), ",".join(map(str, ids)), library.decode(ids))


def test_ids_are_remembered_without_their_text(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    codec, library = PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in texts(500):
        assert codec.id_array(text).tolist() == library.encode(text)
    assert codec.word_ids and not codec.id_texts and not codec.decoded


def test_remembered_ids_leave_memory_to_other_stages(tokenizer_dir):
    codec = PieceCodec(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    for begin in range(0, 150_000, 1000):  # numbers stand for 150,000 different words
        codec.id_array(" ".join(map(str, range(begin, begin + 1000))))
        assert len(codec.word_ids) <= 100_000


def test_documents_survive_the_round_trip(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = [(i, t.replace("▁", "")) for i, t in enumerate(texts(60))] + [(900, None), (900, None)]
    encoded = encode_documents(documents(rows), path)
    back = sorted((r.doc_id, r.text) for r in decode_documents(encoded, path).collect())
    assert back == sorted((i, t or "") for i, t in rows)
    assert encoding_digests(documents(rows), path).count() == len(rows)


def test_words_that_end_in_accented_letters_are_encoded_on_their_own(tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    words, rng = WordTokens(tokenizer), random.Random(3)
    parts = ["été", "à", "ß", "ж", "я", "ѿ", "×", "÷", "ʿ", "\xa0", "½", "\u0301", "a", "7", "'s", "'", "!", " ", "  ", "\n"]
    rows = ["été à Köß été", *("".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(3000)), "é"]
    ids, at = words.encode(pa.array(rows[:1]))
    assert set(words.known) == {"été", " à", " Köß", " été"}
    ids, at = words.encode(pa.array(rows))
    for i, row in enumerate(rows):
        assert ids[at[i]:at[i + 1]].tolist() == tokenizer.encode(row, add_special_tokens=False).ids


def test_token_files_hold_every_id_in_order(spark, documents, tokenizer_dir):
    path, out = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), fresh_folder(spark, "test-tokens")
    rows = [(i * 3, t) for i, t in enumerate(texts(80))] + [(-5, None)]
    write_token_files(documents(rows), out, path, end_id=2, n_files=4)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_checksums(read_tokens(spark, out)).collect())) == expected
    some = read_tokens(spark, out, 30, 60)
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in some.collect()) == [e[:3] for e in expected if 30 <= e[0] <= 60]
    assert "tokens" not in read_token_counts(spark, out).columns
