"""Language of a text by compression: the language whose text helps most to compress it.

Each language has a Zstandard compressor primed with raw text of that language.
The smallest result names the language; a narrow margin to the second smallest
marks a text that no language explains clearly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.samples import labelled_sample
from mentionlens.llm.worker_memory import release

#: Texts of each language, and characters of all of them, that a dictionary is made of.
SAMPLE_TEXTS = 400
DICTIONARY_BYTES = 200_000
LONG_TEXT = 10_000
LEVEL = 3
LETTERS = re.compile(r"[^\W\d_]+")
#: The smallest share of the second best size that the best must save.
NARROW = 0.004


def language_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          lang_col: str = "lang") -> dict[str, bytes]:
    """Raw text of each language, from at most SAMPLE_TEXTS texts of each.

    Texts of 200 to 10,000 characters are used, whole.  A language without any is
    learned from its other texts, long ones from their beginning.  Null languages
    are left out.
    """
    texts: dict[str, list[str]] = {}
    usable = F.length(text_col).between(200, LONG_TEXT)
    for rows in (lambda: labelled.where(usable), lambda: labelled.where(~F.col(lang_col).isin(list(texts)) & ~usable)):
        chosen = rows().select(id_col, F.substring(text_col, 1, LONG_TEXT).alias(text_col), lang_col)
        for row in labelled_sample(chosen, lang_col, SAMPLE_TEXTS, id_col).orderBy(F.xxhash64(id_col)).collect():
            texts.setdefault(row[lang_col], []).append(spelled(row[text_col]))
    return {lang: "\n".join(dict.fromkeys(found)).encode()[:DICTIONARY_BYTES] for lang, found in sorted(texts.items())}


def spelled(text: str) -> str:
    """The distinct words of a text in lower case: signs, figures and repeats tell no language."""
    return " ".join(dict.fromkeys(LETTERS.findall(text.lower())))


class LanguageSizes:
    """Compressed sizes of a text with the dictionary of each language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = list(dictionaries)
        self.compressors = []
        for raw in dictionaries.values():
            words = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False,
                                                             write_dict_id=False))

    def sizes(self, text: str) -> np.ndarray:
        data = f" {spelled(text)} ".encode()
        return np.array([len(c.compress(data)) for c in self.compressors], dtype=float)

    def word_sizes(self, text: str) -> np.ndarray:
        """Sizes of the words compressed one by one: slower, but finer for short texts."""
        words = [f" {word} ".encode() for word in spelled(text).split(" ")]
        return np.array([sum(len(c.compress(word)) for word in words) for c in self.compressors], dtype=float)

    @staticmethod
    def margin(sizes: np.ndarray) -> float:
        """Share of the second smallest size that the smallest saves."""
        best, second = np.sort(sizes)[:2] if len(sizes) > 1 else (0.0, 1.0)
        return (second - best) / second

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is too narrow to tell."""
        if not text or not any(map(str.isalpha, text)):
            return "und", 0.0, True
        sizes = self.sizes(text)
        if self.margin(sizes) < NARROW:
            sizes = sizes + self.word_sizes(text)
        best = int(sizes.argmin())  # ties go to the first language by name
        score = float(1 / np.exp2((sizes[best] - sizes) / 2).sum())
        return self.languages[best], score, bool(self.margin(sizes) < NARROW)


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row, from its whole text alone.

    ``und`` stands for null texts and texts without a letter, which are
    rejected with score 0.  Where no language is known, every text is ``und``
    and none is rejected.  Repeated rows stay; other columns are not read.
    """
    if not dictionaries:
        return documents.select(F.col(id_col).alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(False).alias("rejected"))
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        model = LanguageSizes(shared.value)
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch["text"]]
            langs, scores, rejected = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(identified, f"doc_id {source.schema[0].dataType.simpleString()}, lang_pred string, "
                                         "score double, rejected boolean")
