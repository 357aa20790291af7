"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.components import sent_if_small


#: Parts in which the rows of one label are ranked first, so that no task sorts them all.
BUCKETS = 64


def in_training(id_col: str):
    """True for four rows in five, by a checksum of the id; the others are held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0


def labelled_sample(rows: DataFrame, label: str, per_label: int, id_col: str) -> DataFrame:
    """At most ``per_label`` rows of each label, picked by a hash of the id.

    The hash spreads the choice over the whole table and picks the same rows in
    every run.  Only ids and labels are ranked; the rows are joined afterwards.
    """
    picked = rows.where(F.col(label).isNotNull()).select(id_col, label, F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).alias("bucket"))
    for group in ([label, "bucket"], [label]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64(id_col), id_col)
        picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place")
    picked = picked.drop("bucket")
    if len(rows.columns) == 2:
        return picked
    return rows.join(sent_if_small(picked.select(id_col).distinct()), id_col, "left_semi")
