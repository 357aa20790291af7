"""Expressions over a post's mentions.

A post carries ``mentions`` (an array of ``surface, entity_id, confidence``
structs, repeats kept) and ``entities_raw`` (the same mentions as published
text).  Exact matching compares ids; substring matching searches the raw text,
so a needle also hits surface forms and longer ids that contain it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_MODES = ("exact", "substring")

MENTION_TYPE = "array<struct<surface:string,entity_id:string,confidence:double>>"


def mention_ids(mentions: Column | str = "mentions") -> Column:
    """The entity ids of the mentions, in order, repeats kept."""
    m = F.col(mentions) if isinstance(mentions, str) else mentions
    return m.getField("entity_id")


def distinct_ids(mentions: Column | str = "mentions") -> Column:
    """Each entity id of a post once."""
    return F.array_distinct(mention_ids(mentions))


def mentions_entity(entity: str, mentions: Column | str = "mentions") -> Column:
    """True when some mention's id equals ``entity`` exactly (case-sensitive)."""
    return F.array_contains(mention_ids(mentions), F.lit(entity))


def raw_contains(needle, raw: Column | str = "entities_raw") -> Column:
    """True when the raw entity text contains ``needle`` anywhere.

    ``contains`` is used rather than ``LIKE`` because ids hold ``_``.
    """
    r = F.col(raw) if isinstance(raw, str) else raw
    return r.contains(needle if isinstance(needle, Column) else F.lit(needle))


def matches(entity: str, match: str) -> Column:
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}")
    return mentions_entity(entity) if match == "exact" else raw_contains(entity)


def attitude(pos: str = "pos", neg: str = "neg") -> Column:
    """``pos + neg``, the attitude of one post."""
    return F.col(pos) + F.col(neg)


def sentimentality(pos: str = "pos", neg: str = "neg") -> Column:
    """``pos - neg - 2``; 0 for a neutral post ``(1, -1)``."""
    return F.col(pos) - F.col(neg) - F.lit(2)
