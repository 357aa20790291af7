"""Lexicons, entity watchlists and labelled training texts.

Lexicons are stored one row per file line (``lexicon, line_no, line``).  The
loading rules: stop words and verbs are kept exactly as stored; antonyms map
both ways with the later line winning; slang maps ``term-expansion`` with
double spaces deleted from the expansion, the later line winning.

Text jobs apply a lexicon in the form that the caller chooses: as literals
inside JVM expressions, which suits word lists kept by hand, or as a
``(term, value)`` DataFrame that tokens are joined to, which suits any size
(see :mod:`mentionlens.operators.corpus`).  Both give the same texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lexicon names as stored, and the fields of Lexicons that hold them.
FIELDS = {"stopwords": "stopwords", "verbs": "verbs", "opposites": "antonyms", "slang": "slang"}


def lexicon_entries(lexicon_lines: DataFrame) -> DataFrame:
    """All four dictionaries as ``(lexicon, term, value)`` rows.

    ``stopwords`` and ``verbs``: one row per distinct line, value NULL.
    ``opposites``: ``a,b[,...]`` maps a to b and b to a, later lines win,
    lines with fewer than two fields are skipped.  ``slang``: ``term-rest``
    maps term (as stored) to the second ``-`` field with each pair of
    consecutive spaces deleted, later lines win, lines without ``-`` are
    skipped.
    """
    lines = lexicon_lines.dropDuplicates(["lexicon", "line_no"])
    words = (lines.where(F.col("lexicon").isin("stopwords", "verbs"))
             .select("lexicon", F.col("line").alias("term"),
                     F.lit(None).cast("string").alias("value"))
             .distinct())
    opp_parts = F.split("line", ",", -1)
    opp = (lines.where((F.col("lexicon") == "opposites") & (F.size(opp_parts) >= 2))
           .select("lexicon", "line_no", F.get(opp_parts, 0).alias("a"),
                   F.get(opp_parts, 1).alias("b")))
    opp_pairs = (opp.select("lexicon", "line_no", F.lit(0).alias("step"),
                            F.col("a").alias("term"), F.col("b").alias("value"))
                 .unionByName(opp.select("lexicon", "line_no", F.lit(1).alias("step"),
                                         F.col("b").alias("term"), F.col("a").alias("value"))))
    slang_parts = F.split("line", "-", -1)
    slang = (lines.where((F.col("lexicon") == "slang") & (F.size(slang_parts) >= 2))
             .select("lexicon", "line_no", F.lit(0).alias("step"),
                     F.get(slang_parts, 0).alias("term"),
                     F.replace(F.get(slang_parts, 1), F.lit("  "), F.lit("")).alias("value")))
    mapped = opp_pairs.unionByName(slang)
    last = (mapped.groupBy("lexicon", "term")
            .agg(F.max_by("value", F.struct("line_no", "step")).alias("value")))
    return words.unionByName(last)


def stopword_frame(lexicon_lines: DataFrame) -> DataFrame:
    """Stop words as a one-column ``word`` DataFrame, for join-based filters."""
    return (lexicon_lines.where(F.col("lexicon") == "stopwords")
            .select(F.col("line").alias("word")).distinct())


@dataclass
class Lexicons:
    """The four text lexicons.

    Each is a Python collection, applied as a literal, or a ``(term, value)``
    DataFrame that is joined (for word lists, value = term).
    """

    stopwords: list[str] | DataFrame = field(default_factory=list)
    verbs: list[str] | DataFrame = field(default_factory=list)
    antonyms: dict[str, str] | DataFrame = field(default_factory=dict)
    slang: dict[str, str] | DataFrame = field(default_factory=dict)

    @classmethod
    def from_lines(cls, lexicon_lines: DataFrame, joined: bool = False) -> "Lexicons":
        """Load the dictionaries, as literals or, with ``joined``, as DataFrames.

        Literals are read once, through Spark's driver, and looked up for each
        token; choose ``joined`` for dictionaries of many thousand entries.
        """
        entries = lexicon_entries(lexicon_lines).where(F.col("term").isNotNull())
        if joined:
            return cls(**{name: entries.where(F.col("lexicon") == lexicon)
                          .select("term", F.coalesce("value", "term").alias("value"))
                          for lexicon, name in FIELDS.items()})
        found: dict[str, dict] = {lexicon: {} for lexicon in FIELDS}
        for r in entries.where(F.col("lexicon").isin(*FIELDS)).collect():
            found[r.lexicon][r.term] = r.value
        return cls(sorted(found["stopwords"]), sorted(found["verbs"]), found["opposites"], found["slang"])


def load_labeled_texts(labeled_texts: DataFrame) -> DataFrame:
    """Training texts as ``id, label, text``: exactly ``ham`` is 1.0, anything else 0.0."""
    return labeled_texts.select(
        F.col("sample_id").alias("id"),
        F.when(F.col("label") == F.lit("ham"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        F.col("text"),
    )


def load_watchlist(entries: DataFrame) -> DataFrame:
    """Distinct ``(list_name, entity_id)`` pairs exactly as stored (no trimming)."""
    return entries.select("list_name", "entity_id").distinct()


def watchlist(entries: DataFrame, list_name: str) -> DataFrame:
    """The distinct entity ids of one list, as a one-column DataFrame."""
    return (entries.where(F.col("list_name") == F.lit(list_name))
            .select("entity_id").distinct())
