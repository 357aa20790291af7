"""Streaming jobs: results after a stop and restart equal the batch results."""

import tempfile

from pyspark.sql import functions as F

from mentionlens.operators import spam
from mentionlens.operators.measures import grouped_counts
from mentionlens.sources.crawl import valid_lines
from mentionlens.sources.lexicons import Lexicons
from mentionlens.streaming import crawl as S


def _line(i, date, ents, sent="2 -1"):
    return (i, "2015-11-02", None, f"{i}\tu{i % 3}\t{date}\t{ents}\t{sent}\ten\t\ttext {i}")


# Made-up arrivals: the third is late for October, the fourth is malformed.
BATCHES = [
    [_line(1, "Thu Oct 01 10:00:00 +0000 2015", "a:A:-1;b:B:-1"),
     _line(2, "Mon Nov 02 10:00:00 +0000 2015", "a:A:-1;a:A:-2;")],
    [_line(3, "Fri Oct 02 10:00:00 +0000 2015", "null;", "1 -1"),
     _line(4, "junk", "a:A:-1"),
     _line(5, "Mon Nov 02 12:00:00 +0000 2015", "c:C:-1")],
]


def _land(spark, landing, rows):
    df = spark.createDataFrame(rows, S.CRAWL_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, start):
    S.await_all(start(S.crawl_stream(spark, landing, 1)))


def test_monthly_statistics_and_daily_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{root}/landing"
    for batch in BATCHES:
        _land(spark, landing, batch)
        _run(spark, landing, lambda s: [
            S.monthly_statistics_stream(s, f"{root}/stats", f"{root}/ck-stats"),
            S.entity_daily_counts_stream(s, f"{root}/daily", f"{root}/ck-daily")])
    # Running again with nothing new must not change anything.
    _run(spark, landing, lambda s: S.monthly_statistics_stream(s, f"{root}/stats", f"{root}/ck-stats"))
    stats = {r.month: tuple(r)[1:] for r in S.read_monthly_statistics(spark, f"{root}/stats").collect()}
    assert stats == {"2015-10": (2, 2, 2, 1), "2015-11": (2, 3, 2, 0)}
    daily = {(r.entity_id, str(r.day)): (r.n_posts, r.sum_pos, r.sum_neg)
             for r in S.read_entity_daily_counts(spark, f"{root}/daily").collect()}
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], S.CRAWL_SCHEMA)
    batch = valid_lines(all_rows).select(
        "day", F.col("user_handle").alias("user_id"), "pos", "neg",
        F.explode(F.array_distinct("mentions.entity_id")).alias("entity_id"))
    expected = {(r.entity_id, str(r.day)): (r.n_posts, r.sum_pos, r.sum_neg)
                for r in grouped_counts(batch, ["entity_id", "day"]).collect()}
    assert daily == expected


def test_ingest_is_exactly_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{root}/landing"
    for batch in BATCHES:
        _land(spark, landing, batch)
        for _ in range(2):
            _run(spark, landing, lambda s: S.ingest_lines(
                s, f"{root}/archive", f"{root}/quarantine", f"{root}/ck"))
    ids = sorted(r.line_id for r in spark.read.parquet(f"{root}/archive").collect())
    assert ids == [1, 2, 3, 5]
    bad = [(r.line_id, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()]
    assert bad == [(4, "bad_date")]


def test_compacted_snapshot_gives_the_same_statistics(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{root}/landing"
    _land(spark, landing, BATCHES[0])
    _run(spark, landing, lambda s: S.monthly_statistics_stream(s, f"{root}/stats", f"{root}/ck"))
    assert S.compact_partials(spark, f"{root}/stats", f"{root}/snap", "monthly") is not None
    _land(spark, landing, BATCHES[1])
    _run(spark, landing, lambda s: S.monthly_statistics_stream(s, f"{root}/stats", f"{root}/ck"))
    plain = sorted(map(tuple, S.read_monthly_statistics(spark, f"{root}/stats").collect()))
    with_snap = sorted(map(tuple, S.read_monthly_statistics(
        spark, f"{root}/stats", f"{root}/snap").collect()))
    assert plain == with_snap
    S.compact_partials(spark, f"{root}/stats", f"{root}/snap", "monthly")
    again = S.compact_partials(spark, f"{root}/stats", f"{root}/snap", "monthly")
    assert sorted(map(tuple, S.read_monthly_statistics(
        spark, f"{root}/stats", f"{root}/snap").collect())) == plain
    assert again is not None


def test_spam_stream_applies_a_large_lexicon_like_the_batch_job(spark):
    # A made-up slang list of 6,000 entries that all mean "prize".
    lexicon = spark.range(6000).select(
        F.lit("slang").alias("lexicon"), F.col("id").cast("int").alias("line_no"),
        F.concat(F.lit("zz"), F.col("id").cast("string"), F.lit("-prize")).alias("line"))
    train = spark.createDataFrame([(0.0, ["prize"]), (1.0, ["lunch"])], "label double, tokens array<string>")
    model = spam.train_spam_model(spam.hash_term_features(train, 1 << 10))
    texts = {1: "zz17 zz5999", 2: "lunch", 3: "zz0", 4: "lunch lunch zz4242"}
    rows = [(i, "2015-11-02", None, "\t".join(["1", "u", "date", "null;", "1 -1", "en", "", text]))
            for i, text in texts.items()]
    root = tempfile.mkdtemp(prefix="stream-test-")
    joined = Lexicons.from_lines(lexicon, joined=True)
    for part in (rows[:2], rows[2:]):
        _land(spark, f"{root}/landing", part)
        _run(spark, f"{root}/landing", lambda s: S.filter_spam_stream(
            s, model, joined, f"{root}/ham", f"{root}/ck", 1 << 10))
    lines = spark.createDataFrame(rows, S.CRAWL_SCHEMA).select("line_id", "line")
    streamed = sorted((r.line_id, r.line) for r in spark.read.parquet(f"{root}/ham").collect())
    assert streamed == [(i, line) for i, _, _, line in rows if i in (2, 4)]
    for lex in (joined, Lexicons.from_lines(lexicon)):
        assert sorted(map(tuple, spam.filter_spam(lines, model, lex, 1 << 10).collect())) == streamed


def test_monthly_statistics_read_arrivals_and_partials_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    # made-up lines: an empty entity id counts as an id, repeats count as mentions
    _land(spark, f"{root}/landing", [*BATCHES[0], *BATCHES[1], _line(6, "Thu Dec 03 10:00:00 +0000 2015", "d::-1;a:A:-1;a:A:-1")])
    partials = S._month_partials(spark.read.schema(S.CRAWL_SCHEMA).parquet(f"{root}/landing"))
    december = {r.entity_id: (r.n_lines, r.n_mentions, r.n_lines_without_entities)
                for r in partials.where("month = '2015-12'").collect()}
    assert december == {None: (1, 3, 0), "": (None, None, None), "A": (None, None, None)}
    partials.write.parquet(f"{root}/stats/batch_id=0")
    stats = S.read_monthly_statistics(spark, f"{root}/stats")
    assert {r.month: tuple(r)[1:] for r in stats.collect()} == {
        "2015-10": (2, 2, 2, 1), "2015-11": (2, 3, 2, 0), "2015-12": (1, 3, 2, 0)}
    for df in (partials, stats):
        assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
