"""Parse raw crawl lines into typed posts, setting malformed lines aside.

A crawl line is tab-separated: 0 post id, 1 user handle, 2 date as
``EEE MMM dd HH:mm:ss Z yyyy``, 3 entities (``surface:entity_id:confidence``
items joined by ``;``, or ``null;`` for none), 4 sentiment ``pos neg``,
5 language, 6 client, 7 text; later fields are ignored.

The whole check is a handful of built-in expressions evaluated once per line:
no Python UDF, and a malformed line never fails the job.  It goes to the
quarantine output with the label of the first check it failed instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.time import utc_day, utc_month

# Date layout after the weekday name: Spark does not parse ``EEE``, and the
# weekday is not checked against the date, so it is stripped first.
DATE_PATTERN = "MMM dd HH:mm:ss Z yyyy"
SENTIMENT_PATTERN = r"^[+-]?[0-9]+ [+-]?[0-9]+$"
NO_ENTITIES = "null;"

REASON_FIELDS = "fewer_than_8_fields"
REASON_DATE = "bad_date"
REASON_SENTIMENT = "bad_sentiment"
REASON_ENTITIES = "bad_entities"

PARSED_COLUMNS = ["line_id", "post_id", "user_handle", "posted_at", "entities_raw",
                  "mentions", "pos", "neg", "text"]


def fields(line: Column) -> Column:
    """The tab-separated fields of a line, trailing empty fields kept."""
    return F.split(line, "\t", -1)


def parse_date(raw: Column) -> Column:
    """The instant of a ``EEE MMM dd HH:mm:ss Z yyyy`` date; NULL when invalid.

    Strict parsing rejects impossible dates such as February 30.
    """
    body = F.regexp_extract(raw, r"^\S+ (.+)$", 1)
    return F.try_to_timestamp(body, F.lit(DATE_PATTERN))


def entity_items(raw: Column) -> Column:
    """The non-empty ``;``-separated items of an entity field."""
    return F.filter(F.split(raw, ";", -1), lambda item: item != F.lit(""))


def entities_valid(raw: Column) -> Column:
    """``null;``, or items that all have at least three ``:``-separated parts."""
    items_ok = F.forall(entity_items(raw),
                        lambda item: F.size(F.split(item, ":", -1)) >= 3)
    return (raw == F.lit(NO_ENTITIES)) | items_ok


def parse_mentions(raw: Column) -> Column:
    """One struct per item: surface, entity id (second part), confidence (last part).

    A ``:`` inside a surface form therefore shifts the id, as in the
    published archive.  A confidence that is not a number is NULL.
    """
    def one(item: Column) -> Column:
        parts = F.split(item, ":", -1)
        return F.struct(
            F.get(parts, 0).alias("surface"),
            F.get(parts, 1).alias("entity_id"),
            F.element_at(parts, -1).try_cast("double").alias("confidence"),
        )
    return F.when(raw == F.lit(NO_ENTITIES),
                  F.array().cast("array<struct<surface:string,entity_id:string,"
                                 "confidence:double>>")) \
        .otherwise(F.transform(entity_items(raw), one))


def _sentiment_part(raw: Column, index: int) -> Column:
    return F.get(F.split(raw, " ", -1), index).try_cast("int")


def classify_lines(lines: DataFrame, line_column: str = "line",
                   min_fields: int = 8) -> DataFrame:
    """Add ``posted_at``, parsed fields and ``reason`` (NULL for a valid line).

    The checks run in the order fields, date, sentiment, entities, and
    ``reason`` names the first that failed.  Crawl lines need 8 fields;
    published archive lines (no text) need 5.
    """
    f = fields(F.col(line_column))
    n = F.size(f)
    date_raw, ent_raw, sent_raw = F.get(f, 2), F.get(f, 3), F.get(f, 4)
    df = lines.select(
        "*",
        n.alias("_n_fields"),
        F.get(f, 0).alias("post_id"),
        F.get(f, 1).alias("user_handle"),
        parse_date(date_raw).alias("posted_at"),
        ent_raw.alias("entities_raw"),
        sent_raw.alias("_sentiment"),
        F.get(f, 7).alias("text"),
    )
    pos = _sentiment_part(F.col("_sentiment"), 0)
    neg = _sentiment_part(F.col("_sentiment"), 1)
    sentiment_ok = (F.col("_sentiment").rlike(SENTIMENT_PATTERN)
                    & pos.isNotNull() & neg.isNotNull())
    short = REASON_FIELDS if min_fields == 8 else f"fewer_than_{min_fields}_fields"
    reason = (F.when(F.col("_n_fields") < min_fields, F.lit(short))
              .when(F.col("posted_at").isNull(), F.lit(REASON_DATE))
              .when(~F.coalesce(sentiment_ok, F.lit(False)), F.lit(REASON_SENTIMENT))
              .when(~F.coalesce(entities_valid(F.col("entities_raw")), F.lit(False)),
                    F.lit(REASON_ENTITIES)))
    return (df.withColumn("reason", reason)
              .withColumn("pos", F.when(F.col("reason").isNull(), pos))
              .withColumn("neg", F.when(F.col("reason").isNull(), neg))
              .withColumn("mentions", F.when(F.col("reason").isNull(),
                                             parse_mentions(F.col("entities_raw"))))
              .drop("_n_fields", "_sentiment"))


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Typed posts of the valid crawl lines, repeats included.

    ``lines`` needs ``line_id`` and ``line``.  Invalid lines are left out;
    :func:`quarantine_lines` returns them.
    """
    return classify_lines(lines).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """The crawl lines that fail validation, unchanged, with the failed check."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "line", "reason"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with their original text plus ``posted_at``, ``day``, ``month``.

    Extra input columns (``crawl_batch``, ``ingested_at``) are kept.
    """
    return (classify_lines(lines).where(F.col("reason").isNull())
            .withColumn("day", utc_day("posted_at"))
            .withColumn("month", utc_month("posted_at")))
