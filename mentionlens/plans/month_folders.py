"""Archives that change in place: current versions of posts, and erased authors.

Both rewrite only the folders that hold a line to be replaced or removed.  The
new content of those folders is first written beside the archive and only then
put in their place, so a run that stops half-way loses nothing: the next one
finds each folder as it was, as it should be, or missing, and in that case
takes it from what the stopped run had written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.plans.archive import rebalanced
from mentionlens.session import fresh_folder, path_exists, remove_folder, use_utc
from mentionlens.sources.crawl import valid_lines
from mentionlens.sources.tables import read_table

FORMATS = {"parquet": {"compression": "zstd"}, "text": {"compression": "gzip"}}
CURRENT = "month string, post_id string, line_id long, ingested_at timestamp, crawl_batch string, line string"
VERSIONS = "post_id string, version binary, n_lines long, first_seen timestamp, last_seen timestamp"


def _written(df: DataFrame, path: str, by: str, fmt: str, mode: str) -> None:
    (rebalanced(df, by).write.mode(mode).format(fmt).options(**FORMATS[fmt], partitionOverwriteMode="dynamic")
     .partitionBy(by).save(path))


def _read(spark: SparkSession, path: str, schema: str, fmt: str) -> DataFrame:
    """The rows of a folder, or none if it is not there or has no files."""
    none = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return none
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    lines = spark.read.text(path)  # a text schema names folders only where there are some
    return lines.select(*(F.col(c).cast("string").alias(c) for c in none.columns)) if set(none.columns) <= set(lines.columns) else none


def restore_folders(spark: SparkSession, path: str, by: str, schema: str, staging_path: str, fmt: str = "parquet") -> None:
    """Put back the folders that an earlier run removed and did not get to replace.

    A folder that run left without rows was emptied, not removed.
    """
    if not path_exists(spark, staging_path):
        return
    staged = _read(spark, staging_path, f"run string, {schema}", fmt)
    folders = [(r[0], r[1]) for r in staged.select("run", by).distinct().collect()]  # one per run and month
    lost = {value: run for run, value in folders if not path_exists(spark, f"{path}/{by}={value}")}
    for value, run in lost.items():
        _written(staged.where((F.col("run") == run) & (F.col(by) == value)).drop("run"), path, by, fmt, "overwrite")


def replace_folders(path: str, rows: DataFrame, values: list[str], by: str, staging_path: str, fmt: str = "parquet") -> None:
    """Make ``rows`` the content of the ``by=value`` folders of an archive, and leave its others alone.

    ``rows`` may be read from those folders.  A folder without rows is left
    empty, and readers no longer see its month.
    """
    spark = rows.sparkSession
    if not values:
        return
    run = f"{staging_path.rstrip('/')}/run={uuid.uuid4().hex}"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    _written(rows, run, by, fmt, "errorifexists")
    staged = _read(spark, run, schema, fmt)
    emptied = [value for value in values if not path_exists(spark, f"{run}/{by}={value}")]
    _written(staged, path, by, fmt, "overwrite")
    for value in emptied:
        (staged.limit(0).drop(by).withColumn("part", F.lit("")).write.mode("overwrite").format(fmt)
         .options(partitionOverwriteMode="static", **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
         .partitionBy("part").save(f"{path}/{by}={value}"))
    remove_folder(spark, run)


# --- current versions ---------------------------------------------------------

def merge_post_versions(lines: DataFrame, archive_path: str, batch: str) -> DataFrame:
    """Merge crawl lines into an archive that holds the current line of every post.

    The line that arrived last is current, the higher ``line_id`` if several did.
    It lies unchanged in the folder of its own month; if a newer version has
    another date, the older one leaves its month.  ``batch`` names the lines, so
    that merging them again changes nothing.  Returns :func:`current_versions`.
    """
    spark = lines.sparkSession
    use_utc(spark)
    current, versions, staging = (f"{archive_path}/{name}" for name in ("current", "versions", "staging"))
    new = valid_lines(lines).select("month", "post_id", "line_id", "ingested_at", "crawl_batch", "line")
    seen = new.groupBy("post_id", F.unhex(F.sha2("line", 256)).alias("version")).agg(
        F.count("*").alias("n_lines"), F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"))
    _written(seen.withColumn("batch", F.lit(batch)), versions, "batch", "parquet", "overwrite")

    restore_folders(spark, current, "month", CURRENT, staging)
    filed = _read(spark, current, CURRENT, "parquet")
    arrival = F.struct("ingested_at", "line_id")
    latest = new.groupBy("post_id").agg(F.max_by(F.struct(*new.columns), arrival).alias("row")).select("row.*")
    posts = latest.select("post_id")
    rivals = (filed.join(posts, "post_id", "left_semi").unionByName(latest)
              .select("post_id", "month", arrival.alias("arrival")))
    winners = rivals.groupBy("post_id").agg(F.max("arrival").alias("winner"))
    months = [r[0] for r in latest.select("month").union(  # at most one for each month
        rivals.join(winners, "post_id").where("arrival < winner").select("month")).distinct().collect()]
    rows = (filed.where(F.col("month").isin(months)).unionByName(latest).join(winners, "post_id", "left")
            .where(F.isnull("winner") | (arrival == F.col("winner"))).drop("winner")
            .where(F.col("month").isin(months)).dropDuplicates(["post_id"]))
    replace_folders(current, rows, months, "month", staging)
    return current_versions(spark, archive_path)


def current_versions(spark: SparkSession, archive_path: str) -> DataFrame:
    """(post_id, line_id, month, n_lines, n_versions, first_seen, last_seen) of every post in the archive."""
    filed = _read(spark, f"{archive_path}/current", CURRENT, "parquet").select("post_id", "line_id", "month")
    seen = _read(spark, f"{archive_path}/versions", VERSIONS, "parquet")
    per_version = seen.groupBy("post_id", "version").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    history = per_version.groupBy("post_id").agg(
        F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_versions"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    return filed.join(history, "post_id")


# --- erasure ------------------------------------------------------------------

def _erase(spark: SparkSession, path: str, by: str, schema: str, is_author: Column, fmt: str, staging_path: str,
           folders: list[str] | None = None) -> None:
    """Remove the author's rows from the given folders, or from all that hold any, which are then searched for."""
    restore_folders(spark, path, by, schema, staging_path, fmt)
    rows = _read(spark, path, schema, fmt)
    if folders is None:
        folders = [r[0] for r in rows.where(is_author).select(by).distinct().collect()]
    kept = rows.where(F.col(by).isin(folders) & ~F.coalesce(is_author, F.lit(False)))
    replace_folders(path, kept, folders, by, staging_path, fmt)


def erase_author(spark: SparkSession, handle: str, archive_path: str, published_path: str, quarantine_path: str,
                 staging_path: str, salt: str = "") -> DataFrame:
    """Remove one author's lines from a line archive, its published copy and the quarantine.

    The archive holds crawl lines in ``month=`` folders, the copy published
    lines as gzip text with pseudonymous authors, the quarantine malformed lines
    in ``reason=`` folders.  An author is matched by the whole second field, case
    and blanks included.  Only folders with such lines are rewritten; a month
    without other lines is left as an empty folder.  ``staging_path`` is this
    request's own folder; running it again completes a stopped erasure.

    Returns (month, n_removed, n_left), counted before the first line is removed.
    """
    archive = "line_id long, crawl_batch string, line string, month string"

    def written_by(column: str, name: Column) -> Column:
        return F.get(F.split(column, "\t", -1), F.lit(1)) == name

    restore_folders(spark, archive_path, "month", archive, f"{staging_path}/archive")
    mine = F.coalesce(written_by("line", F.lit(handle)), F.lit(False))
    counts = (_read(spark, archive_path, archive, "parquet").groupBy("month")
              .agg(F.count_if(mine).alias("n_removed"), F.count_if(~mine).alias("n_left")).where("n_removed > 0"))
    months = counts.collect()  # at most one row for each month
    _erase(spark, quarantine_path, "reason", "line_id long, line string, reason string", written_by("line", F.lit(handle)),
           "parquet", f"{staging_path}/quarantine")
    _erase(spark, published_path, "month", "value string, month string",
           written_by("value", F.md5(F.lit(salt + handle).cast("binary"))), "text", f"{staging_path}/published")
    _erase(spark, archive_path, "month", archive, mine, "parquet", f"{staging_path}/archive", [r.month for r in months])
    return spark.createDataFrame(months, counts.schema)


def current_post_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the whole crawl into an archive with one current line per post; returns what it holds."""
    lines = read_table(spark, tables_dir, "post_lines")
    return merge_post_versions(lines, out_dir or fresh_folder(spark, "post-versions"), "crawl")
