"""Filter for web addresses: host rules first, then a classifier of host and path.

The classifier is a logistic regression on hashed character n-grams, trained
from a small table of labelled addresses; Spark ML holds it, so scoring stays a
plain column operation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the character n-grams, and buckets that they are hashed to.
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 14


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they stand; digits read as 0."""
    def grams(text: Column, mark: str) -> Column:
        shown = F.concat(F.lit("^"), F.regexp_replace(text, r"\d+", "0"), F.lit("$"))
        return F.array_distinct(F.concat(*(
            F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(shown) - n + 1)),
                        lambda i, n=n: F.concat(F.lit(mark), F.substring(shown, i, F.lit(n)))) for n in NGRAMS)))
    return F.concat(grams(host, "h"), grams(path, "p"))


def _hashed(urls: DataFrame) -> DataFrame:
    """Each distinct (host, shape of path) with its n-gram vector."""
    found = urls.withColumn("ngrams", _ngrams(F.col("host"), F.col("shape")))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="ngrams", outputCol="features").transform(found)


def _shape(path: Column) -> Column:
    return F.regexp_replace(path, r"\d+", "0")


def train_url_filter(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> LogisticRegressionModel:
    """Fit the classifier on labelled addresses (1: block, 0: allow); null labels are left out."""
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        host_of(url_col).alias("host"), _shape(path_of(url_col)).alias("shape"),
        F.col(label_col).cast("double").alias("label"))
    return LogisticRegression(maxIter=50, regParam=0.01).fit(_hashed(rows).select("features", "label"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], model: LogisticRegressionModel,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row.

    ``rules`` holds (action, host, path): a rule fits its host and all
    subdomains if the path begins with the rule's; the longest wins, then the
    first.  Where none fits, the classifier decides.  Null urls and texts
    without ``://`` have an empty host and path, and are judged like others.
    """
    judged = pages.select(F.col(id_col).alias("page_id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    fits = [F.when(((F.col("host") == host) | F.endswith("host", F.lit("." + host)))
                   & F.startswith("path", F.lit(path)), F.struct(F.lit(host + path).alias("rule"), F.lit(action).alias("action")))
            for action, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    by_rule = F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,action:string>")
    # Addresses repeat by host and shape: each kind is scored once.
    kinds = judged.select("host", _shape(F.col("path")).alias("shape")).distinct()
    scored = model.transform(_hashed(kinds)).select(
        "host", "shape", vector_to_array("probability")[1].alias("score"))
    return (judged.withColumn("shape", _shape(F.col("path"))).join(scored, ["host", "shape"], "left")
            .withColumn("by_rule", by_rule)
            .select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
                    F.coalesce("by_rule.action", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
                    "score"))
