"""The worked 11-row archive shared by several tests."""

from pyspark.sql import functions as F


def posts_from_tsv(spark, text: str):
    """A posts table from five-field TSV lines (id, user, date, entities, sentiment)."""
    from mentionlens.sources.crawl import parse_date, parse_mentions
    rows = [(line,) for line in text.strip("\n").split("\n")]
    raw = spark.createDataFrame(rows, "line string")
    f = F.split("line", "\t", -1)
    s = F.split(F.get(f, 4), " ", -1)
    return raw.select(
        F.get(f, 0).alias("post_id"), F.get(f, 1).alias("user_id"),
        parse_date(F.get(f, 2)).alias("posted_at"), F.get(f, 3).alias("entities_raw"),
        parse_mentions(F.get(f, 3)).alias("mentions"),
        F.get(s, 0).cast("int").alias("pos"), F.get(s, 1).cast("int").alias("neg"))


# A small archive with one row per edge case; all ids and users are made up.
WORKED_ARCHIVE = """
1\tu1\tThu Oct 01 00:00:00 +0000 2015\tada:Ada:-1.0;bob:Bob:-1.5\t4 -1
2\tu2\tThu Oct 01 12:00:00 +0000 2015\tada:Ada:-1.0;bob:Bob:-1.5;bobby:Bob:-2.0;\t3 -1
3\tu1\tFri Oct 02 09:00:00 +0000 2015\tada:Ada:-1.0;cy:Cy:-2.0\t1 -4
4\tu3\tSat Oct 03 08:00:00 +0000 2015\tada:Ada:-1.0;the:The:-2.9;bob co:Bob_Co:-1.1\t1 -3
5\tu4\tSat Oct 03 10:00:00 +0000 2015\tada labs:Ada_Labs:-0.5;dee:Dee:-1.0\t5 -1
6\tu5\tSun Oct 04 00:00:00 +0000 2015\tnull;\t1 -1
7\tu2\tMon Oct 05 07:00:00 +0000 2015\tbob:Bob:-1.5;eve:Eve:-1.0\t2 -2
8\tu3\tMon Oct 05 18:00:00 +0000 2015\tada:Ada:-1.0\t2 -2
9\tu6\tTue Oct 06 15:00:00 +0000 2015\tada:Ada:-1.0;cy:Cy:-2.0\t1 -5
10\tu1\tSat Oct 31 23:30:00 -0200 2015\tada:Ada:-1.0;eve:Eve:-1.0\t3 -1
10\tu1\tSat Oct 31 23:30:00 -0200 2015\tada:Ada:-1.0;eve:Eve:-1.0\t3 -1
"""
