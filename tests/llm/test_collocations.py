"""Phrases against a plain count of all of them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from mentionlens.llm.collocations import collocations, frequent_phrases, merged


def all_counts(rows):
    counts, words_of = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts, words_of


def brute_force(rows, at_least, top):
    counts, words_of = all_counts(rows)
    found = {}
    candidates = {x: a for x, a in counts.items() if a >= at_least and len(x[1]) > 1}
    for (lang, words), a in candidates.items():
        around = [b for (other, longer), b in candidates.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 80 * a for b in around):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, phrase.decode(), -a, left, right, words_of[lang], -score) for lang, rows in found.items()
            for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top])}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["New", "york", "city", "été", "a", "b", "c", "Σ", "the", "of", "日本", "x\x00y"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "; "]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += ["the city of new york"] * 9 + ["The  City\tof a", "", None, " . ,", "b " * 3000]
    return [(text, rng.choice(["en", "fr", None])) for text in texts] + [(None, "empty")]


def documents(spark, rows):
    return spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string")


@pytest.mark.parametrize(("at_least", "top"), [(5, 40), (9, 1000)])
def test_equals_plain_count(spark, rows, at_least, top):
    found = {tuple(r) for r in collocations(documents(spark, rows), at_least, top).collect()}
    assert found == brute_force(rows, at_least, top) and len(found) > 50


def test_many_small_partitions_lose_no_frequent_phrase(spark, rows):
    counts, words_of = all_counts(rows)
    found = {(r.lang, r.phrase): r.n for r in frequent_phrases(documents(spark, rows), 7, partition_bytes=500).collect()}
    wanted = {(lang, " ".join(words)): n for (lang, words), n in counts.items() if n >= 7}
    assert {k: n for k, n in found.items() if k[1] is not None} == wanted
    assert {lang: n for (lang, phrase), n in found.items() if phrase is None and n} == {k: n for k, n in words_of.items() if n}


def test_merged_summaries_keep_what_the_counters_promise():
    rng = np.random.default_rng(3)
    values = np.concatenate([np.repeat(np.arange(12), 50), rng.integers(100, 3000, 2400)]).astype(np.uint32)
    rng.shuffle(values)
    counters = len(values) // 50 + 1
    parts = (np.unique(part, return_counts=True) for part in np.array_split(values, 20))
    kept, counts, taken = merged(parts, counters)
    assert len(kept) <= counters and taken > 0
    assert {v for v, n in zip(kept.tolist(), counts.tolist(), strict=True) if n + taken >= 50} >= set(range(12))


def test_empty_table(spark):
    assert collocations(documents(spark, [])).collect() == []
