"""The filter audit against documents followed one by one through every order."""

import random
from itertools import permutations

import pytest

from mentionlens.llm.filter_audit import audit_filters


def failures(rows):
    """(part, failed filters, good, toxic) of each row, straight from the rules."""
    out = []
    for i, text, source, good, toxic in rows:
        text = text or ""
        words = [w for w in text.translate(dict.fromkeys([*range(9, 14)], " ")).split(" ") if w]
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                  "E": any(j < i and (other or "") == text for j, other, *_ in rows)}
        out.append((source or "", {f for f in failed if failed[f]}, good, toxic))
    return out


def brute_force(rows):
    found = {}
    followed = failures(rows)
    for part in {p for p, *_ in followed}:
        mine = [x[1:] for x in followed if x[0] == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order):
                gone, kept = [x for x in left if f in x[0]], [x for x in left if f not in x[0]]
                removed_by[f] += len(gone)
                found[part, "".join(order), step + 1] = [
                    len(kept), len(gone), sum(f in x[0] for x in mine) - len(gone), sum(x[0] == {f} for x in mine),
                    sum(x[1] == 1 for x in gone), sum(x[2] == 1 for x in gone)]
                left = kept
        for key in found:
            if key[0] == part:
                found[key].append(removed_by[key[1][key[2] - 1]])
    return {(*key, *counts) for key, counts in found.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [" ".join(rng.choice(["été", "Word", "日本"]) + str(rng.randrange(99 + 900 * (k % 2))) for _ in range(150 + 20 * k))
             + rng.choice(["", " #", " |x", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3]) for k in range(12)]
    texts += [None, "", " \t\n", "one\x0btwo", "x " * 50_000]
    return [(i, rng.choice(texts), rng.choice(["a", "b", "", None]), rng.choice([0, 1, None]), rng.choice([0, 1]))
            for i in rng.sample(range(1000), 150)]


def test_equals_every_order_followed(spark, rows):
    documents = spark.createDataFrame([(i, t, s, 3) for i, t, s, *_ in rows], "doc_id long, text string, source string, good int")
    labels = spark.createDataFrame([(i, good, toxic) for i, _, _, good, toxic in rows] + [(5000, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in audit_filters(documents, labels.unionByName(labels.limit(20))).collect()]
    assert len(found) == 3 * 600 and set(found) == brute_force(rows)


def test_no_documents_and_no_labels(spark):
    schema = "doc_id long, quality int, toxic int"
    documents = spark.createDataFrame([(1, "some words", "a")], "doc_id long, text string, source string")
    assert audit_filters(documents.limit(0), spark.createDataFrame([], schema)).collect() == []
    assert {(r.good_lost, r.toxic_lost) for r in audit_filters(documents, spark.createDataFrame([], schema)).collect()} == {(0, 0)}
