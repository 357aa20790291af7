"""Archives that change in place, on a few made-up crawl lines."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mentionlens.plans import month_folders

DATES = {1: "Thu Jan 01 10:00:00 +0000 2015", 2: "Sun Feb 01 10:00:00 +0000 2015", 3: "Sun Mar 01 10:00:00 +0000 2015"}


@pytest.fixture()
def crawl(spark):
    """Make crawl lines of (line id, arrival day, post id, author, month, text); a month of None is malformed."""
    def make(*rows):
        return spark.createDataFrame([
            (i, "2015-06-01", dt.datetime(2015, 6, day, tzinfo=dt.UTC),
             f"{post}\t{author}\t{DATES.get(month, 'junk')}\tnull;\t1 -1\ten\t\t{text}") for i, day, post, author, month, text in rows],
            "line_id long, crawl_batch string, ingested_at timestamp, line string")
    return make


def held(spark, path):
    return {(r.post_id, r.line_id, r.month) for r in spark.read.schema(month_folders.CURRENT).parquet(f"{path}/current").collect()}


def test_newer_versions_replace_older_ones_in_other_months(spark, crawl, tmp_path):
    path = str(tmp_path)
    first = crawl((1, 1, "7", "u", 1, "a"), (2, 2, "7", "u", 1, "a"), (3, 2, "07", "u", 1, "b"), (4, 1, "8", "u", 2, "c"), (5, 9, "9", "u", 3, "d"))
    month_folders.merge_post_versions(first, path, "one")
    assert held(spark, path) == {("7", 2, "2015-01"), ("07", 3, "2015-01"), ("8", 4, "2015-02"), ("9", 5, "2015-03")}
    later = crawl((6, 4, "7", "u", 3, "a"), (7, 4, "8", "u", 3, "c"), (8, 3, "9", "u", 1, "late"), (9, 4, "new", "u", None, "x"))
    for _ in range(2):  # merging a batch again changes nothing
        found = {r.post_id: r for r in month_folders.merge_post_versions(later, path, "two").collect()}
        assert held(spark, path) == {("7", 6, "2015-03"), ("07", 3, "2015-01"), ("8", 7, "2015-03"), ("9", 5, "2015-03")}
        assert {p: (r.n_lines, r.n_versions) for p, r in found.items()} == {"7": (3, 2), "07": (1, 1), "8": (2, 2), "9": (2, 2)}
    assert {r[0] for r in spark.read.parquet(f"{path}/current").select(F.col("month").cast("string")).distinct().collect()} == {"2015-01", "2015-03"}
    everything = month_folders.merge_post_versions(later.unionByName(first), f"{path}/at-once", "all")
    assert {tuple(r) for r in everything.collect()} == {tuple(r) for r in found.values()}


def left(spark, paths):
    ids = [Counter(r.line_id for r in spark.read.parquet(p).collect()) for p in (paths[0], paths[2])]
    return *ids, Counter(r.value.split("\t")[0] for r in spark.read.text(paths[1]).collect())


KEPT = (Counter({10: 2, 11: 2, 12: 2, 30: 2}), Counter({41: 2}), Counter({"10": 2, "11": 2, "12": 2, "30": 2}))
