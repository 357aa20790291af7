"""Score formulas over pre-aggregated counts.

Every entity measure is arithmetic on a handful of counts and sums taken per
grouping key (a span, a month, a period, an entity).  Keeping the formulas
here lets one aggregation serve the single-entity, list and timeline jobs.
A zero denominator gives NULL, never NaN or Infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def controversiality(n_positive, n_negative, n_entity_posts) -> Column:
    """``min(P,N)/max(P,N) * (P+N)/n``; NULL when ``max(P,N)`` or ``n`` is 0."""
    p, n, total = _c(n_positive), _c(n_negative), _c(n_entity_posts)
    return ratio(F.least(p, n), F.greatest(p, n)) * ratio(p + n, total)


def popularity(post_share, user_share) -> Column:
    return _c(post_share) * _c(user_share)


MEASURE_COLUMNS = ["post_share", "user_share", "popularity", "attitude",
                   "sentimentality", "controversiality"]


def measure_columns() -> list[Column]:
    """The six entity measures from the standard count columns.

    Expects ``n_posts, n_users, n_entity_posts, n_entity_users,
    sum_attitude, sum_sentimentality, n_positive, n_negative``.
    """
    post_share = ratio("n_entity_posts", "n_posts")
    user_share = ratio("n_entity_users", "n_users")
    return [
        post_share.alias("post_share"),
        user_share.alias("user_share"),
        (post_share * user_share).alias("popularity"),
        ratio("sum_attitude", "n_entity_posts").alias("attitude"),
        ratio("sum_sentimentality", "n_entity_posts").alias("sentimentality"),
        controversiality("n_positive", "n_negative", "n_entity_posts").alias("controversiality"),
    ]
