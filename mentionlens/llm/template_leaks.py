"""Benchmark questions in a corpus, re-parameterised ones included.

Numbers, names and units are replaced by typed placeholders, in documents as in
benchmark items, so that a question with other figures keeps its template.
Windows of template words are hashed and joined.  Items too short for a window,
or made mostly of placeholders, are looked up by their very words instead.  Each document that shares one
is then laid along the item word by word.  It counts as a leak if enough words
agree and its slots are filled consistently: the same value of the item always
became the same value in the document.  Each copy is judged by itself, so that
one with other figures does not hide a verbatim one.

Everything is a column expression, a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.components import sent_if_small

#: Words of a window; all windows of a document are looked up among all windows of the items.
WINDOW = 8
#: Share of an item's words that a document must hold in place.
COVERAGE = 0.6
UNITS = ("km|cm|mm|m|miles?|kg|g|mg|lbs?|l|ml|hours?|minutes?|seconds?|days?|weeks?|years?|percent|dollars?|euros?|"
         "cents?|degrees?|meters?|metres?|grams?|litres?|liters?")


def _plain(text: Column) -> Column:
    """The text without signs, so that words alone count."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s]+", ""))


def _template(plain: Column) -> Column:
    """Names, numbers and units as placeholders, one for each word, and the rest in lower case."""
    named = F.regexp_replace(plain, r"(?<=[\p{Ll}\p{N}]\s)\p{Lu}\S*", "<name>")
    numbered = F.regexp_replace(F.lower(named), r"(?<!\S)\p{Nd}\S*", "<number>")
    return F.regexp_replace(numbered, rf"(?<=<number>\s)(?:{UNITS})(?!\S)", "<unit>")


def _words(text: Column) -> Column:
    return F.split(text, r"\s+")


def _windows(words: str, size: int | Column = WINDOW) -> Column:
    """(place, hash) of all runs of ``size`` words in a column of words."""
    last = F.size(words) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i + 1, size)).alias("hash")))


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, coverage, n_slots, changed_slots) for every item found in a document.

    ``coverage`` is the share of the item's words that the document holds in
    place; ``changed_slots`` counts slots with another value than in the item.
    Items with fewer than WINDOW words are found only word for word, but for
    upper and lower case.  Null and empty texts hold nothing.  Rows that repeat a document or an item count once.
    """
    item, pair = ["item_id", "item_key"], ["doc_id", "doc_key", "item_id", "item_key"]
    items = (benchmark.select(F.col(item_col).alias("item_id"), _plain(F.col(item_text_col)).alias("plain"))
             .where("plain <> ''").dropDuplicates(["item_id", "plain"])
             .select("item_id", F.xxhash64("plain").alias("item_key"), "plain", _words(_template(F.col("plain"))).alias("item_words")))
    asked = items.select(*item, "item_words", F.explode(_windows("item_words")).alias("w"))
    slots = F.size(F.filter(F.slice("item_words", F.col("w.place") + 1, WINDOW), lambda x: x.startswith("<")))
    by_template = asked.where(2 * slots <= WINDOW).select(*item, F.size("item_words").alias("n_words"), "w")
    exact = (items.join(by_template.select(*item).distinct(), item, "left_anti")
             .select(*item, F.size("item_words").alias("n_words"), _words(F.lower("plain")).alias("exact_words"))
             .withColumn("size", F.least("n_words", F.lit(WINDOW))))
    sizes = sorted(r.size for r in exact.select("size").distinct().collect())  # WINDOW different ones at most
    by_words = exact.select(*item, "n_words", F.explode(_windows("exact_words", F.col("size"))).alias("w"))
    asked = sent_if_small(by_template.unionByName(by_words)
                          .select(*item, "n_words", F.col("w.place").alias("item_place"), F.col("w.hash").alias("hash")))

    texts = (documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
             .withColumn("doc_key", F.xxhash64("text")))
    plain = texts.select("doc_id", "doc_key", _plain(F.col("text")).alias("plain"))
    looked = plain.select("doc_id", "doc_key", _words(_template(F.col("plain"))).alias("words"),
                          *([_words(F.lower("plain")).alias("exact_words")] if sizes else []))
    windows = F.concat(_windows("words"), *(_windows("exact_words", size) for size in sizes))
    looked = (looked.select("doc_id", "doc_key", F.explode(windows).alias("w"))
              .select("doc_id", "doc_key", F.col("w.place").alias("place"), F.col("w.hash").alias("hash")))
    # A short item stands there as a whole wherever it is met, so its first place will do.
    shift = F.col("place") - F.col("item_place")
    hits = (looked.join(asked, "hash").groupBy(*pair, "n_words", "item_place", F.when(F.col("n_words") >= WINDOW, shift).alias("many"))
            .agg(F.min(shift).alias("shift")).drop("many"))

    # Shifts less than an item apart belong to one passage, with words added or left out.
    along = Window.partitionBy(*pair).orderBy("shift")
    begins = F.coalesce(F.col("shift") - F.lag("shift").over(along) >= F.col("n_words"), F.lit(True))
    passages = (hits.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(along))
                .groupBy(*pair, "passage").agg(F.collect_set(F.struct("shift", "item_place")).alias("hits"))
                .withColumn("shifts", F.array_distinct("hits.shift")))
    alone = F.transform("shifts", lambda s: F.array(F.struct(s.alias("shift"), F.lit(0).alias("item_place"))))
    met = (passages.select(*pair, F.when(F.size("shifts") > 1, F.concat(alone, F.array("hits"))).otherwise(alone).alias("ways"))
           .groupBy(*pair).agg(F.flatten(F.collect_list("ways")).alias("ways")))

    def nearest(i: Column) -> Column:
        """The shift of the shared window nearest to a place; among equals, one that keeps the value."""
        return F.array_min(F.transform("way", lambda hit: F.struct(
            F.greatest(hit.item_place - i, i - hit.item_place - (WINDOW - 1), F.lit(0)).alias("distance"),
            (~F.get("values", i + hit.shift).eqNullSafe(F.get("item_values", i))).alias("changed"),
            hit.shift.alias("shift")))).shift

    # Lay each document that shares a window along the item, in every way that the windows allow.
    aligned = (texts.join(met, ["doc_id", "doc_key"]).join(items, item)
               .select(*pair, "ways", "item_words", _words(F.col("plain")).alias("item_values"),
                       _plain(F.col("text")).alias("doc_plain"))
               .select("*", _words(_template(F.col("doc_plain"))).alias("words"), _words(F.col("doc_plain")).alias("values"))
               .select(*pair, F.posexplode("ways").alias("number", "way"), "item_words", "item_values", "words", "values")
               .select(*pair, "number", F.size("item_words").alias("n_words"), "item_words", "item_values", "words", "values",
                       F.explode(F.array(F.transform("item_words", lambda _, i: i + nearest(i)))).alias("places"))
               .select(*pair, "number", "n_words", F.explode(F.transform("item_words", lambda word, i: F.struct(
                   i.alias("place"), word.alias("word"), F.get("item_values", i).alias("value"),
                   ((F.get("words", F.get("places", i)) == word)
                    | (F.lower(F.get("values", F.get("places", i))) == F.lower(F.get("item_values", i)))).alias("same"),
                   F.get("values", F.get("places", i)).alias("doc_value")))).alias("at"))
               .where("at.same").select(*pair, "number", "n_words", "at.*"))
    slot = F.col("word").startswith("<") & (F.col("word") != "<unit>")
    filled = F.when(slot, F.struct("word", F.lower("value").alias("value"), F.lower("doc_value").alias("doc_value")))
    found = aligned.groupBy(*pair, "number", "n_words").agg(
        F.count_distinct("place").alias("n_same"), F.collect_set(filled).alias("slots"))
    sources = F.size(F.array_distinct(F.transform("slots", lambda s: F.struct(s.word, s.value))))
    changed = F.size(F.filter("slots", lambda s: s.value != s.doc_value))
    return (found.withColumn("coverage", F.col("n_same") / F.col("n_words"))
            .where((F.col("coverage") >= COVERAGE) & (F.size("slots") == sources))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("coverage", (-changed).alias("kept"), F.size("slots").alias("n_slots"))).alias("best"))
            .select("doc_id", "item_id", "best.coverage", "best.n_slots", (-F.col("best.kept")).alias("changed_slots")))
