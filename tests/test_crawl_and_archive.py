"""Crawl parsing, quarantine reasons and the archive writers (round trips)."""

import datetime as dt
import os
import tempfile
from mentionlens.sources.crawl import parse_post_lines, quarantine_lines

GOOD = "7\tuser\tSat Oct 31 23:30:00 -0200 2015\ta:b: c:A:-1.5;x:Y:oops;\t3 -1\ten\t\ttext\twith tab"
# Made-up malformed lines, one per failed check.
BAD = {
    "fewer_than_8_fields": "1\tu\tThu Oct 01 00:00:00 +0000 2015\tnull;",
    "bad_date": "2\tu\tjunk\tnull;\t1 -1\ten\t\tt",
    "bad_date_feb30": "3\tu\tMon Feb 30 10:00:00 +0000 2015\tnull;\t1 -1\ten\t\tt",
    "bad_sentiment": "4\tu\tThu Oct 01 00:00:00 +0000 2015\tnull;\tx y\ten\t\tt",
    "bad_sentiment_3": "5\tu\tThu Oct 01 00:00:00 +0000 2015\tnull;\t2 -1 0\ten\t\tt",
    "bad_entities": "6\tu\tThu Oct 01 00:00:00 +0000 2015\tada Ada -1.0\t1 -1\ten\t\tt",
}


def lines_frame(spark, lines):
    return spark.createDataFrame([(i, "2015-11-02", l) for i, l in enumerate(lines)],
                                 "line_id long, crawl_batch string, line string")


def test_parse_good_line(spark):
    row = parse_post_lines(lines_frame(spark, [GOOD])).first()
    assert row.posted_at == dt.datetime(2015, 11, 1, 1, 30)
    assert [(m.surface, m.entity_id, m.confidence) for m in row.mentions] == [
        ("a", "b", -1.5), ("x", "Y", None)]
    assert (row.pos, row.neg, row.text) == (3, -1, "text")


def test_quarantine_reasons_and_partition_of_lines(spark):
    df = lines_frame(spark, [GOOD, *BAD.values()])
    q = {r.line: r.reason for r in quarantine_lines(df).collect()}
    for label, line in BAD.items():
        assert q[line] == label.split("_feb30")[0].replace("bad_sentiment_3", "bad_sentiment")
    assert parse_post_lines(df).count() + len(q) == df.count()
