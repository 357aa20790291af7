"""Groups, topics, audiences, peaks and names on small made-up posts, with values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mentionlens.operators import discussion, groups

SCHEMA = ("post_id string, user_id string, posted_at timestamp, mentions array<struct<surface:string,entity_id:string,"
          "confidence:double>>, pos int, neg int, month string")


@pytest.fixture()
def posts(spark):
    """Make posts of (user, month, entity ids[, pos, neg]); each gets an id of its own."""
    def make(rows):
        return spark.createDataFrame([
            (str(i), user, dt.datetime(2015, month, 3, tzinfo=dt.UTC), [(e, e, -1.0) for e in ids], *(score or [1, -1]), "x")
            for i, (user, month, ids, *score) in enumerate(rows)], SCHEMA)
    return make


def entities(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "entity_id string")


def test_long_chain_of_ties_is_one_group(spark, posts):
    chain = [f"e{i:03}" for i in range(90)]
    rows = [("u", 1, [a, b]) for a, b in zip(chain, chain[1:], strict=False) for _ in range(2)]
    found = {r.entity_id: r for r in groups.entity_groups(posts(rows)).collect()}
    assert set(found) == set(chain) and {(r.group_id, r.n_members) for r in found.values()} == {("e000", 90)}
    assert [found[e].n_ties for e in chain[:3]] == [1, 2, 2]


def test_ties_need_two_different_posts_and_a_tenth_of_either(spark, posts):
    rows = ([("u", 1, ["a", "b", "b"])] * 2 + [("u", 1, ["a"])] * 17 + [("u", 1, ["b"])]  # 2 of 20 posts: tied
            + [("u", 1, ["c", "d"])] * 2 + [("u", 1, ["c"])] * 19  # 2 of 21: not
            + [("u", 1, ["e", "f"])])
    table = posts(rows)
    repeats = table.where(F.array_contains("mentions.entity_id", "e"))
    found = {tuple(r) for r in groups.entity_groups(table.unionByName(repeats)).collect()}
    assert found == {("a", "a", 2, 1), ("a", "b", 2, 1)}
    stop = spark.createDataFrame([("b",)], "word string")
    assert groups.entity_groups(table, stop).collect() == []
    assert groups.entity_groups(table.limit(0)).collect() == []


def test_a_post_with_two_members_counts_once_for_the_topic(spark, posts):
    rows = [("u1", 1, ["a", "b", "a"], 4, -1), ("u1", 1, ["a", "b", "a"], 4, -1), ("u2", 1, ["b", "x"], 1, -4), ("u3", 1, ["x"]),
            ("u3", 2, ["x"])]
    lists = spark.createDataFrame([("t", "a"), ("t", "b"), ("t", "b"), ("none", "zz")], "list_name string, entity_id string")
    found = {(r.topic, r.month): r for r in discussion.topic_monthly_profiles(posts(rows), lists).collect()}
    assert len(found) == 4
    r = found["t", "2015-01"]
    assert (r.n_posts, r.n_members, r.post_share, r.user_share) == (3, 2, 0.75, 2 / 3)
    assert (r.attitude, r.sentimentality, r.controversiality) == (1.0, 3.0, 0.5)
    for empty in (found["t", "2015-02"], found["none", "2015-01"]):
        assert (empty.n_posts, empty.n_members, empty.popularity, empty.attitude) == (0, 0, 0.0, None)


def test_each_author_counts_once_in_an_audience(spark, posts):
    rows = [("busy", 1, ["a"])] * 50 + [("busy", 2, ["b", "b"])] + [("u", 1, ["a", "b"]), ("v", 1, ["a"]), ("w", 1, ["c", "z"])]
    found = discussion.audience_overlap(posts(rows), entities(spark, "b", "a", "c", "a")).collect()
    assert [tuple(r) for r in found] == [("a", "b", 3, 2, 2, 2 / 3)]


def test_peaks_take_the_earlier_of_equal_months_and_may_lack_company(spark, posts):
    rows = [("u", 1, ["a", "x"]), ("v", 1, ["a", "y", "y"]), ("u", 2, ["a", "x"]), ("v", 2, ["a", "z"]),
            ("u", 3, ["b"]), ("u", 4, ["b", "x"]), ("w", 4, ["q"])]
    listed = entities(spark, "a", "b", "unknown")
    peaks = {r.entity_id: (r.peak_month, r.popularity) for r in discussion.popularity_peaks(posts(rows), listed).collect()}
    assert peaks == {"a": ("2015-01", 1.0), "b": ("2015-03", 1.0)}
    found = discussion.explain_popularity_peaks(posts(rows), listed).collect()
    assert [(r.entity_id, r.other_id, r.peak_share, r.usual_share, r["rank"]) for r in found] == [("a", "y", 2 / 3, 0.0, 1)]


def test_forms_ignore_case_and_spaces_but_not_accents(spark):
    names = [("  New   York ", "NYC", -1.0), ("new york", "NYC", math.nan), ("NEW YORK", "York", None), ("Été", "Summer", 1.0),
             ("été", "Summer", 2.0), ("ete", "Summer", math.nan), ("   ", "NYC", 1.0), (None, "NYC", 1.0), ("x", None, 1.0)]
    posts = spark.createDataFrame([(names,), ([],), (None,)], SCHEMA.split("timestamp, ")[1].split(", pos")[0])
    found = {(r.form, r.entity_id): tuple(r)[2:] for r in discussion.surface_form_links(posts).collect()}
    assert found == {("new york", "NYC"): (2, 2 / 3, -1.0, 2, 1), ("new york", "York"): (1, 1 / 3, None, 2, 2),
                     ("été", "Summer"): (2, 1.0, 1.5, 1, 1), ("ete", "Summer"): (1, 1.0, None, 1, 1)}
