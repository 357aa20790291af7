"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mentionlens.llm.components import connected_components
from mentionlens.llm.jaccard_join import near_duplicate_groups


def brute_force(rows, shingle_words=4, percent=85):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + shingle_words]) for k in range(max(len(words) - shingle_words + 1, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, share):
    return " ".join(rng.choice(["q", "r", "s"]) + str(rng.random()) if rng.random() < share else w for w in words)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(documents, seed):
    rng = random.Random(seed)
    base = [f"w{rng.randrange(900)}" for _ in range(160)]
    rows = [(k, edited(rng, base, 0.018)) for k in range(0, 120, 2)]  # many near copies, some barely too different
    rows += [(200 + k, " ".join(f"u{rng.randrange(10**6)}" for _ in range(9)) + " " + " ".join(base[:60])) for k in range(25)]
    rows += [(300 + k, rng.choice(["one two three four five six seven", "One two THREE four five six seven eight", "a b c"]))
             for k in range(40)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "word"), (404, "word"), (405, "x " * 30_000), (406, "x " * 30_001)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(rows)).collect()}
    assert found == brute_force(rows)


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.unionByName(links.limit(5))).collect()
    assert sorted(r.node for r in found) == list(range(201)) and {r.component for r in found} == {0}


def test_corpus_keeps_one_of_two_slightly_edited_texts(spark, documents):
    words = [f"w{i}" for i in range(100)]
    changed = ["other" if i in (30, 70) else w for i, w in enumerate(words)]
    longer = [f"v{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(longer)),
            (4, " ".join(longer + [f"u{i}" for i in range(22)])), (5, "a text of its own"), (6, None)]
    kept = corpus_pipeline.one_of_each_group(spark, documents(rows), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 5, 6]
