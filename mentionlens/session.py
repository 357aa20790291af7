"""Session settings and shared folders used by the jobs.

Every job in this package computes calendar days and months in UTC, so the
entry points pin ``spark.sql.session.timeZone`` to UTC.  Jobs that cut lineage
or write intermediate tables use the shared folder the cluster names in
``spark.checkpoint.dir``, which is set before the session starts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "mentionlens", master: str | None = None,
                  conf: dict[str, str] | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on.

    ``checkpoint_dir`` is the shared folder for intermediate tables; without it
    the cluster's own setting holds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    shared = {"spark.checkpoint.dir": checkpoint_dir} if checkpoint_dir else {}
    for key, value in {**DEFAULT_CONF, **shared, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; months and days are UTC throughout."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _conf_value(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``; an error if there is none."""
    root = _conf_value(spark, "spark.checkpoint.dir")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share "
                           "before the session starts, or give the job an output folder")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a new read, not a new computation.
    ``path`` is a fresh folder of the caller, who removes it once the table has been used.
    """
    path = path or fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local or Hadoop)."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
