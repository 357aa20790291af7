"""Continuous versions of the crawl jobs, on Structured Streaming.

Crawl lines arrive as Parquet files (``line_id, crawl_batch, ingested_at,
line``) in a landing folder; :func:`crawl_stream` reads them in arrival
order.  Progress is recorded in each query's checkpoint folder, so a query
restarted after a stop resumes where it left off:

* :func:`ingest_lines` uses the file sink, which commits every micro-batch
  exactly once.
* :func:`filter_spam_stream` scores every micro-batch like a table and writes
  its ham lines into a folder named by the batch id, which a replay overwrites.
* :func:`monthly_statistics_stream` and :func:`entity_daily_counts_stream`
  write one partial aggregate per micro-batch into a folder named by the
  batch id.  A replayed batch has the same id and input, so it overwrites its
  own folder and is never counted twice; a late line simply adds to the
  partial of the batch it arrived in.  Readers add the partials up.  No line
  is dropped for being late, and no streaming state grows.
* :func:`entity_windows_stream` is the event-time variant: tumbling windows
  with a watermark, which finalises windows and drops lines that arrive
  behind it.

The default trigger processes everything available and stops
(``availableNow``); pass ``trigger={'processingTime': '1 minute'}`` to keep
a query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionlens.functions.mentions import distinct_ids
from mentionlens.operators import spam
from mentionlens.sources.crawl import classify_lines, valid_lines
from mentionlens.sources.lexicons import Lexicons

CRAWL_SCHEMA = "line_id bigint, crawl_batch string, ingested_at timestamp, line string"
INGEST_COLUMNS = ["day", "line_id", "post_id", "user_handle", "posted_at", "entities_raw",
                  "pos", "neg", "text"]


def crawl_stream(spark: SparkSession, landing_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The crawl lines landing in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(CRAWL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig).start()


def ingest_lines(lines: DataFrame, archive_path: str, quarantine_path: str,
                 checkpoint_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Parse arriving lines into day folders of the typed archive; set invalid ones aside."""
    valid = valid_lines(lines).select(*INGEST_COLUMNS)
    bad = classify_lines(lines).where(F.col("reason").isNotNull()) \
        .select("line_id", "line", "reason")
    q1 = _start(valid.writeStream.format("parquet").partitionBy("day")
                .option("checkpointLocation", f"{checkpoint_dir}/archive")
                .option("path", archive_path), trigger)
    q2 = _start(bad.writeStream.format("parquet")
                .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
                .option("path", quarantine_path), trigger)
    return [q1, q2]


def filter_spam_stream(lines: DataFrame, model, lexicons: Lexicons, out_path: str,
                       checkpoint_dir: str, num_features: int = spam.NUM_FEATURES,
                       trigger: dict | None = None) -> StreamingQuery:
    """Score arriving lines with a fixed model and pass on the ham lines unchanged.

    ``out_path`` gets one ``batch_id=<n>`` folder per micro-batch.  Lexicons may
    be literals or DataFrames, as in the batch job.
    """
    def ham(batch: DataFrame) -> DataFrame:
        return spam.filter_spam(batch.select("line_id", "line"), model, lexicons, num_features)

    return _start(lines.writeStream.foreachBatch(_partials(out_path, ham))
                  .option("checkpointLocation", checkpoint_dir), trigger)


def _partials(out_path: str, aggregate):
    """A ``foreachBatch`` writer of one partial result per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return write


def _month_partials(batch: DataFrame) -> DataFrame:
    """Per month, a row of counters with a NULL entity_id, and one row with NULL counters for each entity.

    Every line gives one row for itself and one for each of its mentions, so the
    batch is read and parsed once.
    """
    per_line = valid_lines(batch).select("month", F.col("mentions.entity_id").alias("ids"),
                                         (F.col("entities_raw") == F.lit("null;")).alias("empty"))
    itself = F.array(F.lit(None).cast("string"))
    rows = per_line.select("month", "empty", F.size("ids").alias("n_ids"),
                           F.explode(F.concat(itself, "ids")).alias("entity_id"))

    def total(value):
        return F.sum(F.when(F.col("entity_id").isNull(), value)).cast("long")

    return rows.groupBy("month", "entity_id").agg(
        total(F.lit(1)).alias("n_lines"), total(F.col("n_ids")).alias("n_mentions"),
        total(F.col("empty").cast("int")).alias("n_lines_without_entities"))


def monthly_statistics_stream(lines: DataFrame, out_path: str, checkpoint_dir: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep per-month line, mention and distinct-entity counts as lines arrive."""
    return _start(lines.writeStream.foreachBatch(_partials(out_path, _month_partials))
                  .option("checkpointLocation", checkpoint_dir), trigger)


def _combine_month_partials(p: DataFrame) -> DataFrame:
    """Fold many monthly partials into one, in the same row format."""
    return p.groupBy("month", "entity_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_mentions").alias("n_mentions"),
        F.sum("n_lines_without_entities").alias("n_lines_without_entities"))


def _combine_daily_partials(p: DataFrame) -> DataFrame:
    return p.groupBy("entity_id", "day").agg(
        F.sum("n_posts").alias("n_posts"), F.sum("sum_pos").alias("sum_pos"),
        F.sum("sum_neg").alias("sum_neg"))


COMBINERS = {"monthly": _combine_month_partials, "daily": _combine_daily_partials}


def _latest_snapshot(spark: SparkSession, snapshots_path: str | None):
    from mentionlens.session import path_exists
    if not snapshots_path or not path_exists(spark, snapshots_path):
        return None, None
    snaps = spark.read.parquet(snapshots_path)
    upto = snaps.agg(F.max("upto")).first()[0]
    return upto, snaps.where(F.col("upto") == F.lit(upto)).drop("upto")


def current_partials(spark: SparkSession, out_path: str, snapshots_path: str | None = None,
                     upto: int | None = None) -> DataFrame:
    """The latest snapshot (if any) plus the partials of the batches after it
    (and up to batch ``upto`` when given).

    Batch folders up to the snapshot are pruned by partition filter, so they
    are not read again.
    """
    partials = spark.read.parquet(out_path)
    if upto is not None:
        partials = partials.where(F.col("batch_id") <= F.lit(upto))
    covered, latest = _latest_snapshot(spark, snapshots_path)
    if latest is None:
        return partials.drop("batch_id")
    newer = partials.where(F.col("batch_id") > F.lit(covered)).drop("batch_id")
    return latest.unionByName(newer)


def compact_partials(spark: SparkSession, out_path: str, snapshots_path: str,
                     kind: str) -> int | None:
    """Fold the latest snapshot and the partials after it into a new snapshot.

    ``kind`` is ``'monthly'`` or ``'daily'``.  The batches covered are fixed
    before reading, so batches committed meanwhile are left for the next
    compaction.  Returns the last batch id covered.  Existing folders stay in
    place; readers skip the ones a snapshot covers.
    """
    upto = spark.read.parquet(out_path).agg(F.max("batch_id")).first()[0]
    covered, _ = _latest_snapshot(spark, snapshots_path)
    if upto is None or (covered is not None and covered >= upto):
        return covered
    merged = COMBINERS[kind](current_partials(spark, out_path, snapshots_path, upto))
    merged.write.mode("overwrite").parquet(f"{snapshots_path}/upto={upto}")
    return upto


def read_monthly_statistics(spark: SparkSession, out_path: str,
                            snapshots_path: str | None = None) -> DataFrame:
    """Current monthly statistics: snapshot and later partials added up."""
    return _combine_month_partials(current_partials(spark, out_path, snapshots_path)).groupBy("month").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_mentions").alias("n_mentions"),
        F.count("entity_id").alias("n_entities"),
        F.sum("n_lines_without_entities").alias("n_lines_without_entities"))


def _daily_partials(batch: DataFrame) -> DataFrame:
    v = valid_lines(batch)
    rows = v.select("day", "pos", "neg", F.explode(distinct_ids()).alias("entity_id"))
    return rows.groupBy("entity_id", "day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("pos").cast("long").alias("sum_pos"),
        F.sum("neg").cast("long").alias("sum_neg"))


def entity_daily_counts_stream(lines: DataFrame, out_path: str, checkpoint_dir: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Per entity and UTC day, running post counts and sentiment sums."""
    return _start(lines.writeStream.foreachBatch(_partials(out_path, _daily_partials))
                  .option("checkpointLocation", checkpoint_dir), trigger)


def read_entity_daily_counts(spark: SparkSession, out_path: str,
                             snapshots_path: str | None = None) -> DataFrame:
    """Current per-entity daily counts: snapshot and later partials added up."""
    return _combine_daily_partials(current_partials(spark, out_path, snapshots_path))


def entity_windows_stream(lines: DataFrame, out_path: str, checkpoint_dir: str,
                          window: str = "10 days", watermark: str = "30 days",
                          trigger: dict | None = None) -> StreamingQuery:
    """Per entity, tumbling event-time windows of posts, finalised by a watermark.

    Windows are emitted once the watermark (the latest ``posted_at`` seen,
    minus ``watermark``) passes their end; lines arriving behind the
    watermark are dropped, as event-time windowing does.
    """
    v = valid_lines(lines).withWatermark("posted_at", watermark)
    rows = v.select("posted_at", "pos", "neg", F.explode(distinct_ids()).alias("entity_id"))
    agg = rows.groupBy(F.window("posted_at", window).alias("w"), "entity_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("pos").cast("long").alias("sum_pos"),
        F.sum("neg").cast("long").alias("sum_neg"))
    out = agg.select("entity_id", F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), "n_posts", "sum_pos", "sum_neg")
    return _start(out.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint_dir)
                  .option("path", out_path), trigger)


def await_all(queries) -> None:
    """Wait for queries started with the ``availableNow`` trigger to finish."""
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


__all__ = ["crawl_stream", "ingest_lines", "filter_spam_stream", "monthly_statistics_stream",
           "read_monthly_statistics", "entity_daily_counts_stream", "read_entity_daily_counts",
           "entity_windows_stream", "await_all", "compact_partials", "current_partials"]
