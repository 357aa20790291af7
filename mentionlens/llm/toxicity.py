"""Toxicity of whole texts: misspelled terms of a learned lexicon, judged in their context.

The lexicon is a trie.  All words within a few edits of a term are found by
walking the trie and a Levenshtein automaton together; the combined states are
built when a word first needs them, so that most words end after a few
characters.  A hit inside quotation marks counts apart from one that stands in
the text itself, and the weights of both are learned.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.components import sent_if_small, stored
from mentionlens.llm.samples import labelled_sample

WORD = re.compile(r"\w[\w@$*]*")
QUOTES = re.compile(r"\"[^\"\n]{1,300}\"|“[^”\n]{1,300}”|„[^“”\n]{1,300}[“”]|«[^»\n]{1,300}»|‘[^’\n]{1,300}’")
#: Characters around a hit in which a word of reporting speech makes it a quotation.
WINDOW = 40
REPORTED = re.compile(r"\b(?:said|says|wrote|quoted?|called|word|insult|dijo|palabra|sagte|wort|dit|mot)\b")
#: Labelled rows of each class that the lexicon and its weights are learned from.
SAMPLE_ROWS = 10_000
#: Texts of the sample that a term must explain, and the largest share of them that may be harmless.
TERM_TEXTS, HARMLESS = 4, 0.05
EXPLAINED = 3
#: Words remembered as harmless by one worker.
REMEMBERED_WORDS = 300_000
#: Log odds of a toxic label where none is known.
UNKNOWN = -9.0


def edits_allowed(term: str) -> int:
    """Short terms must match exactly; one edit from five letters on, two from nine."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class TermAutomaton:
    """Recognises words within the allowed edits of any term."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.most = [0]  # edits allowed to the most tolerant term below a node
        for term in terms:
            node = 0
            self.most[0] = max(self.most[0], edits_allowed(term))
            for ch in term:
                if ch not in self.children[node]:
                    self.children[node][ch] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.most.append(0)
                node = self.children[node][ch]
                self.most[node] = max(self.most[node], edits_allowed(term))
            self.term[node] = term
        self.letters = {ch for child in self.children for ch in child}
        self.numbers: dict[frozenset, int] = {frozenset(): 0}
        self.sets: list[frozenset] = [frozenset()]
        self.steps: list[dict[str, int]] = [{}]
        self.found: list[tuple[int, str] | None] = [None]
        self.begin = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """Number of the state with these trie nodes and the edits spent to reach them."""
        queue = list(edits)
        for node in queue:  # a letter of the term may be missing in the word
            for child in self.children[node].values():
                spent = edits[node] + 1
                if spent <= self.most[child] and spent < edits.get(child, 99):
                    edits[child] = spent
                    queue.append(child)
        key = frozenset(edits.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.found.append(min(((spent, self.term[node]) for node, spent in key
                                   if self.term[node] and spent <= edits_allowed(self.term[node])), default=None))
        return self.numbers[key]

    def _step(self, state: int, ch: str) -> int:
        edits: dict[int, int] = {}
        for node, spent in self.sets[state]:
            for letter, child in self.children[node].items():
                cost = spent + (letter != ch)
                if cost <= self.most[child]:
                    edits[child] = min(cost, edits.get(child, 99))
            if spent < self.most[node]:  # an extra letter in the word
                edits[node] = min(spent + 1, edits.get(node, 99))
        return self._state(edits)

    def match(self, word: str) -> tuple[int, str] | None:
        """Edits to the nearest term and that term, or None."""
        state, steps = self.begin, self.steps
        for ch in word:
            ch = ch if ch in self.letters else ""
            after = steps[state].get(ch)
            if after is None:
                after = steps[state][ch] = self._step(state, ch)
            if not after:
                return None
            state = after
        return self.found[state]


class ToxicTerms:
    """Counts hits of the lexicon in a text by how exact they are and whether they are quoted."""

    def __init__(self, terms: list[str]):
        self.automaton = TermAutomaton(terms)
        self.harmless: set[str] = set()
        self.hits: dict[str, int] = {}

    def features(self, text: str | None) -> tuple[int, int, int]:
        """Exact hits, misspelled hits, and quoted hits of either kind."""
        text = (text or "").lower()
        words = set(WORD.findall(text))
        for word in words.difference(self.harmless):
            if word not in self.hits:
                match = self.automaton.match(word)
                if match is None:
                    self.harmless.add(word)
                else:
                    self.hits[word] = match[0]
        if len(self.harmless) > REMEMBERED_WORDS:
            self.harmless.clear()
        hits = words & self.hits.keys()
        if len(self.hits) > REMEMBERED_WORDS:
            self.hits = {word: self.hits[word] for word in hits}
        if not hits:
            return 0, 0, 0
        quoted = [m.span() for m in QUOTES.finditer(text)]
        counts = [0, 0, 0]
        for m in WORD.finditer(text):
            if m[0] in hits:
                begin, end = m.span()
                told = any(a < begin and end < b for a, b in quoted) or (
                    REPORTED.search(text, max(0, begin - WINDOW), begin) is not None)
                counts[2 if told else min(self.hits[m[0]], 1)] += 1
        return tuple(counts)


def _weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on a few columns, with classes weighted as they come."""
    x = np.column_stack([np.ones(len(features)), np.log1p(features)])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - labels) + 0.01 * w)
    return w


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Terms that together explain the toxic texts of a bounded sample (text, toxic).

    Copies of a text count once.  Terms are taken by how many
    toxic texts they add that fewer than EXPLAINED terms explain so far, so that
    a word which merely stands beside known terms adds nothing.
    """
    words = sample.select("toxic", F.xxhash64("text").alias("text_id"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_][\p{L}\p{N}_@$*]*)")))).alias("word"))
    rows = (words.where(F.length("word") > 2).groupBy("word")
            .agg(F.collect_set(F.when(F.col("toxic") == 1, F.col("text_id"))).alias("texts"),
                 F.count_if(F.col("toxic") == 0).alias("harmless"))
            .where((F.size("texts") >= TERM_TEXTS) & (F.col("harmless") <= HARMLESS * F.size("texts"))).collect())
    texts = {r.word: set(r.texts) for r in rows}
    seen: dict[int, int] = defaultdict(int)
    terms = []
    for word in sorted(texts, key=lambda w: (-len(texts[w]), w)):
        new = sum(seen[t] < EXPLAINED for t in texts[word])
        if new >= max(TERM_TEXTS, 0.3 * len(texts[word])):
            terms.append(word)
            for t in texts[word]:
                seen[t] += 1
    return terms


def _features(rows: DataFrame, terms: list[str], *keep: str) -> DataFrame:
    """Hit counts of each text next to the kept columns."""
    shared = rows.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicTerms(shared.value)
        for batch in batches:
            found = np.array([model.features(t.as_py()) for t in batch["text"]], dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keep), *(pa.array(found[:, k]) for k in range(3))],
                                             names=[*keep, "exact", "misspelled", "quoted"])

    kept = "".join(f"{k} {rows.schema[k].dataType.simpleString()}, " for k in keep)
    return rows.select(*keep, "text").mapInArrow(counted, f"{kept}exact long, misspelled long, quoted long")


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> dict:
    """Lexicon and weights from (doc_id, text) and (doc_id, toxic); null texts and labels are left out.

    At most SAMPLE_ROWS rows of each label are used; texts are joined to the
    picked labels only.  Without a toxic one, no text is toxic.
    """
    sample = (documents.select("doc_id", "text").where(F.col("text").isNotNull())
              .join(sent_if_small(labelled_sample(labels, "toxic", SAMPLE_ROWS, "doc_id")), "doc_id").select("text", "toxic"))
    sample = stored(sample, "toxicity-sample")
    terms = learn_lexicon(sample)
    rows = np.array(_features(sample, terms, "toxic").collect(), dtype=float).reshape(-1, 4)
    weights = _weights(rows[:, 1:], rows[:, 0]).tolist() if rows[:, 0].any() else [UNKNOWN, 0.0, 0.0, 0.0]
    return {"terms": terms, "weights": weights}


def score_toxicity(documents: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted, exact, misspelled, quoted) for every row.

    The score is the probability of a toxic label; null and empty texts get
    that of a text without hits.  Repeated rows stay; other columns are not read.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    bias, *weights = model["weights"]
    total = F.lit(bias)
    for name, weight in zip(("exact", "misspelled", "quoted"), weights, strict=True):
        total = total + F.log1p(name) * weight
    scored = _features(rows, model["terms"], "doc_id").withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "exact", "misspelled", "quoted")
