"""Exact results on the 11-row worked archive, under the archive's historical
settings (end day at midnight only; the matching each measure historically
uses) and under the corrected ones (whole end day, exact matching)."""

from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F

from mentionlens.operators import measures, networks, statistics, timeline
from mentionlens.operators.selection import posts_between

START, END = "2015-10-01", "2015-10-06"
STOP = ["the"]


def approx(x):
    return pytest.approx(float(x), abs=1e-12)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


@pytest.mark.parametrize("end_bound, expected", [
    ("midnight", dict(post_share=Q(5, 8), user_share=Q(3, 5), popularity=Q(3, 8), attitude=0,
                      sentimentality=Q(12, 5), controversiality=Q(4, 5))),
    ("day", dict(post_share=Q(2, 3), user_share=Q(2, 3), popularity=Q(4, 9),
                 attitude=Q(-2, 3), sentimentality=Q(8, 3), controversiality=Q(5, 9))),
])
def test_entity_profile(worked, end_bound, expected):
    got = one(measures.entity_profile(worked, "Ada", START, END, 2.0, end_bound, "exact"))
    for k, v in expected.items():
        assert got[k] == approx(v), k


@pytest.mark.parametrize("end_bound, match, expected", [
    ("midnight", "substring", (Q(3, 13), Q(4, 3), Q(61, 78))),
    ("day", "exact", (Q(3, 13), Q(2, 3), Q(35, 78))),
])
def test_connectedness(worked, end_bound, match, expected):
    c = posts_between(worked, START, END, end_bound)
    got = one(networks.connectedness(c, "Ada", "Bob", match))
    assert (got["direct"], got["indirect"], got["total"]) == tuple(approx(x) for x in expected)


@pytest.mark.parametrize("end_bound, expected", [
    ("midnight", [("Bob", Q(3, 5)), ("Bob_Co", Q(1, 5)), ("Cy", Q(1, 5))]),
    ("day", [("Bob", Q(1, 2)), ("Cy", Q(1, 3)), ("Bob_Co", Q(1, 6))]),
])
def test_k_network(worked, end_bound, expected):
    c = posts_between(worked, START, END, end_bound)
    rows = networks.k_network(c, "Ada", 10, STOP).orderBy("rank").collect()
    assert [(r.other_id, r.score) for r in rows] == [(i, approx(s)) for i, s in expected]
    assert [r.rank for r in rows] == [1, 2, 3]


@pytest.mark.parametrize("end_bound, match, pair, positive, negative", [
    ("midnight", "substring", {"Bob": 2, "Bob_Co": -4, "Cy": -6},
     [("Bob", Q(3, 5))], [("Bob_Co", Q(1, 5)), ("Cy", Q(1, 5))]),
    ("day", "exact", {"Bob": 5, "Bob_Co": -4, "Cy": -7},
     [("Bob", Q(1, 3))], [("Cy", Q(1, 3)), ("Bob_Co", Q(1, 6))]),
])
def test_pair_networks(worked, end_bound, match, pair, positive, negative):
    c = posts_between(worked, START, END, end_bound)
    pa = {r.other_id: r.pair_attitude for r in networks.pair_attitude(c, "Ada", STOP, match).collect()}
    assert pa == {k: approx(v) for k, v in pair.items()}
    pos = networks.positive_network(c, "Ada", 2.0, 10, STOP, match).orderBy("rank").collect()
    neg = networks.negative_network(c, "Ada", 2.0, 10, STOP, match).orderBy("rank").collect()
    assert [(r.other_id, r.score) for r in pos] == [(i, approx(s)) for i, s in positive]
    assert [(r.other_id, r.score) for r in neg] == [(i, approx(s)) for i, s in negative]


def _series(df):
    return [r.score for r in df.orderBy("period_start").collect()]


@pytest.mark.parametrize("end_bound, match, pop, high_att, low_att, contro", [
    ("midnight", "substring", [1, Q(4, 9), Q(1, 4)], [7, 6, 2], [2, 4, 2], [0, 1, None]),
    ("day", "exact", [1, Q(1, 9), Q(4, 9)], [8, 1, 3], [6, 3, 7], [Q(1, 2), 0, 0]),
])
def test_period_scores(worked, end_bound, match, pop, high_att, low_att, contro):
    def exp(xs):
        return [None if x is None else approx(x) for x in xs]
    kw = dict(end_bound=end_bound, match=match)
    assert _series(timeline.high_popularity_periods(worked, "Ada", 3, START, END, 2, **kw)) == exp(pop)
    assert _series(timeline.high_attitude_periods(worked, "Ada", 3, START, END, 2, **kw)) == exp(high_att)
    assert _series(timeline.low_attitude_periods(worked, "Ada", 3, START, END, 2, **kw)) == exp(low_att)
    assert _series(timeline.high_controversiality_periods(worked, "Ada", 3, START, END, 2,
                                                          **kw)) == exp(contro)


def test_period_ranking_puts_null_last_and_breaks_ties_by_start(worked):
    low = timeline.low_controversiality_periods(worked, "Ada", 3, START, END, 2)
    assert [(str(r.period_start), r.rank) for r in low.orderBy("rank").collect()] == [
        ("2015-10-01", 1), ("2015-10-03", 2), ("2015-10-05", 3)]
    high = timeline.high_controversiality_periods(worked, "Ada", 3, START, END, 2)
    assert [str(r.period_start) for r in high.orderBy("rank").collect()] == [
        "2015-10-03", "2015-10-01", "2015-10-05"]


def test_timeline_keeps_empty_and_short_periods(worked):
    t = timeline.entity_timeline(worked, "Nobody", "2015-10-01", "2015-10-07", 3)
    rows = t.orderBy("period_start").collect()
    assert [(str(r.period_start), str(r.period_end)) for r in rows] == [
        ("2015-10-01", "2015-10-03"), ("2015-10-04", "2015-10-06"), ("2015-10-07", "2015-10-07")]
    assert rows[2].n_posts == 0 and rows[2].popularity is None
    assert rows[0].popularity == 0.0


def test_archive_statistics_and_audit(worked):
    stats = {r.month: tuple(r)[1:] for r in statistics.monthly_archive_statistics(worked).collect()}
    assert stats == {"2015-10": (9, 17, 8, 1), "2015-11": (2, 4, 2, 0)}
    assert tuple(one(statistics.duplicate_id_audit(worked)).values()) == (11, 10)


def test_edges_count_mentions_posts_and_attitude(worked):
    e = {(r.entity_id, r.other_id): (r.n_mentions, r.n_posts, r.sum_attitude)
         for r in networks.cooccurrence_edges(posts_between(worked, START, END, "day")).collect()}
    assert e[("Ada", "Bob")] == (3, 2, 5)
    assert e[("Bob", "Ada")] == (2, 2, 5)
    assert ("Ada", "Ada") not in e


def test_all_entity_profiles_agrees_with_single_profile(worked):
    allp = {r.entity_id: r for r in measures.all_entity_profiles(worked, START, END).collect()}
    single = one(measures.entity_profile(worked, "Ada", START, END))
    for k, v in single.items():
        assert getattr(allp["Ada"], k) == (None if v is None else approx(v))


def test_results_do_not_depend_on_partitioning(worked):
    a = sorted(map(tuple, measures.all_entity_profiles(worked, START, END).collect()))
    b = sorted(map(tuple, measures.all_entity_profiles(worked.repartition(7), START, END).collect()))
    assert a == b


def test_day_bound_period_counts_sum_to_span(worked):
    t = timeline.entity_timeline(worked, "Ada", START, END, 2, end_bound="day")
    total = t.agg(F.sum("n_posts")).first()[0]
    assert total == posts_between(worked, START, END, "day").count()


def test_bad_spans_are_rejected(worked):
    with pytest.raises(ValueError):
        timeline.entity_timeline(worked, "Ada", END, START, 2)
    with pytest.raises(ValueError):
        timeline.entity_timeline(worked, "Ada", START, END, 0)


def test_substring_matches_of_odd_ids(spark):
    texts = ["Ada L.:Ada_Labs:0.9;x:Bo:1", "null;", "", "Ada L.:Ada_Labs:0.9;x:Bo:1"]
    ids = ["", "Ada", "Labs:0", ";", "Bo:1", "bo", "null"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, entities_raw string")
    found = networks.substring_matches(rows, spark.createDataFrame([(i,) for i in ids], "other_id string"))
    assert sorted((r.n, r.other_id) for r in found.collect()) == sorted(
        (n, i) for n, text in enumerate(texts) for i in ids if i in text)


def test_posts_are_not_compared_one_by_one(spark, data_dir):
    posts = spark.read.parquet(f"{data_dir}/sf0.001/posts.parquet")
    listed = spark.range(10_001).selectExpr("concat('id', id) AS entity_id").unionByName(
        spark.createDataFrame([("Marlo_Vintrell",)], "entity_id string"))
    series = timeline.entity_list_timelines(posts, listed, "2015-10-01", "2015-11-04", 30)
    assert series.where("popularity > 0").select("entity_id").distinct().count() == 1
    pairs = networks.pair_attitude(posts, "Marlo_Vintrell", ["the"])
    for plan in (series, pairs):
        assert "NestedLoop" not in plan._jdf.queryExecution().executedPlan().toString()


def test_substring_matches_in_long_parts(spark):
    """A long part is searched in stretches of a few lengths; every id inside it is found."""
    text = "ab" * 5000 + "Needle_of_more_than_16" + "cd" * 100
    ids = ["Needle_of_more_than_16", "Needle_of_more_than_17", "dle_", "babN", "", "zz", "c"]
    rows = spark.createDataFrame([(f"x:{text}:1;",), ("x:ab:1",)], "entities_raw string")
    found = networks.substring_matches(rows, spark.createDataFrame([(i,) for i in ids], "other_id string"))
    hits = {(len(r.entities_raw) > 20, r.other_id) for r in found.collect()}
    assert hits == {(True, i) for i in ids if i in text} | {(False, "")}
