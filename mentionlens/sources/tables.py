"""Readers for the archive tables.

Tables are Parquet, one folder or file per table under a tables folder.  The
typed archive may also be month-partitioned (``month=yyyy-MM`` folders, as the
indexing jobs write it); :func:`read_archive_span` then prunes partitions, and
on a flat table it pushes the month range down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions.time import check_span, instant, month_range, utc_month

POST_COLUMNS = ["post_id", "user_id", "posted_at", "entities_raw", "mentions", "pos", "neg"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annotated archive: one row per published post line."""
    return read_table(spark, tables_dir, "posts")


def read_archive_span(spark: SparkSession, path: str, start, end,
                      ts_column: str = "posted_at") -> DataFrame:
    """The archive rows of every month from the start month to the end month.

    On a month-partitioned archive only the folders of those months are
    listed and read.  On a flat table the month range becomes a pushed-down
    timestamp filter, so Parquet row groups outside it are skipped.  A month
    without rows contributes nothing.
    """
    _, last = check_span(start, end)
    df = spark.read.parquet(path)
    first, after = month_range(start, end)
    if "month" in df.columns:
        return df.where(F.col("month").between(F.lit(f"{first:%Y-%m}"), F.lit(f"{last:%Y-%m}")))
    return df.where((F.col(ts_column) >= instant(first)) & (F.col(ts_column) < instant(after)))


def with_month(df: DataFrame, ts_column: str = "posted_at") -> DataFrame:
    """Add the UTC ``month`` (``yyyy-MM``) of the timestamp column."""
    return df.withColumn("month", utc_month(ts_column))
