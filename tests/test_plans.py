"""Plan shape: span filters reach the scan, month folders are pruned, no
Python UDF runs, and a single-entity job scans the archive once."""

import tempfile

from pyspark.sql import functions as F

from compare import tables_dir
from mentionlens.operators import measures
from mentionlens.plans import entity_jobs, text_jobs
from mentionlens.sources.tables import read_archive_span, table_path, with_month


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_span_filter_is_pushed_to_the_scan(spark):
    p = plan(entity_jobs.entity_profile(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(posted_at), GreaterThanOrEqual(posted_at" in p
    assert p.count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark):
    p = plan(entity_jobs.entity_profile(spark, tables_dir("sf0.001")))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "post_id" not in schema and "entities_raw" not in schema


def test_month_partitions_are_pruned(spark):
    out = tempfile.mkdtemp(prefix="archive-test-") + "/archive"
    posts = spark.read.parquet(table_path(tables_dir("sf0.001"), "posts"))
    with_month(posts).write.partitionBy("month").parquet(out)
    df = read_archive_span(spark, out, "2015-10-01", "2015-11-04")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(month" in p
    months = {r.month for r in df.select(F.col("month").cast("string")).distinct().collect()}
    assert months <= {"2015-10", "2015-11"}


def test_no_python_udf_in_any_entity_or_text_plan(spark):
    folder = tables_dir("sf0.001")
    jobs = [entity_jobs.all_entity_profiles, entity_jobs.pair_attitude,
            entity_jobs.monthly_positive_networks, entity_jobs.entity_list_timelines,
            entity_jobs.connectedness_matrix, text_jobs.normalize_corpus]
    for job in jobs:
        p = plan(job(spark, folder))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__


def test_profile_distinct_users_without_expand(spark):
    posts = spark.read.parquet(table_path(tables_dir("sf0.001"), "posts"))
    p = plan(measures.entity_profile(posts, "Marlo_Vintrell", "2015-10-01", "2015-11-04"))
    assert "Expand" not in p
