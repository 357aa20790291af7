"""Runnable entity-analysis jobs over a tables folder.

Each job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
are the standing example analysis in :mod:`mentionlens.plans.defaults`, reads
the tables it needs and returns a lazy DataFrame.  The statements in
:mod:`mentionlens.plans.entity_sql` state the same results in plain SQL over
the tables (as DuckDB views); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionlens.operators import discussion, groups, measures, networks, selection, statistics, timeline
from mentionlens.plans import defaults as D
from mentionlens.session import use_utc
from mentionlens.sources.lexicons import stopword_frame, watchlist
from mentionlens.sources.tables import (POST_COLUMNS, read_archive_span, read_posts,
                                        read_table, table_path)


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_posts(spark, tables_dir)


def span_posts(spark, tables_dir, start, end, end_bound="midnight") -> DataFrame:
    """Posts of the span, reading only the months it touches."""
    use_utc(spark)
    archive = read_archive_span(spark, table_path(tables_dir, "posts"), start, end)
    return selection.posts_between(archive, start, end, end_bound)


def stopwords(spark, tables_dir) -> DataFrame:
    """The stop-word lexicon as a one-column DataFrame."""
    return stopword_frame(read_table(spark, tables_dir, "lexicon_lines"))


def watchlist_ids(spark, tables_dir, name) -> DataFrame:
    """The distinct ids of one watchlist."""
    return watchlist(read_table(spark, tables_dir, "watchlist_entries"), name)


# --- selections -----------------------------------------------------------

def posts_in_span(spark, tables_dir, start=D.SPAN[0], end=D.SPAN[1]) -> DataFrame:
    """Archive rows with ``start 00:00 <= posted_at <= end 00:00`` UTC."""
    return span_posts(spark, tables_dir, start, end).select(*POST_COLUMNS)


def archive_span(spark, tables_dir, start=D.SPAN[0], end=D.SPAN[1]) -> DataFrame:
    """Every row of the months from the start month to the end month."""
    use_utc(spark)
    return read_archive_span(spark, table_path(tables_dir, "posts"), start, end).select(*POST_COLUMNS)


def posts_mentioning_entity(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0],
                            end=D.SPAN[1]) -> DataFrame:
    """Span rows with a mention whose id equals the entity exactly."""
    return selection.posts_mentioning(span_posts(spark, tables_dir, start, end), entity) \
        .select(*POST_COLUMNS)


def posts_matching_substring(spark, tables_dir, needle=D.ENTITY, start=D.SPAN[0],
                             end=D.SPAN[1]) -> DataFrame:
    """Span rows whose raw entity text contains the needle."""
    return selection.posts_matching(span_posts(spark, tables_dir, start, end), needle) \
        .select(*POST_COLUMNS)


def entity_mentions(spark, tables_dir) -> DataFrame:
    """The whole archive flattened to one row per mention."""
    return selection.entity_mentions(_posts(spark, tables_dir))


def co_mentions(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1]) -> DataFrame:
    """Mentions alongside the entity in its span posts, self and stop words dropped."""
    c = span_posts(spark, tables_dir, start, end)
    return selection.co_mentions(c, entity, stopwords(spark, tables_dir))


# --- single-entity measures -----------------------------------------------

def _profile_counts(spark, tables_dir, entity, start, end, delta, end_bound="midnight",
                    match="exact"):
    use_utc(spark)
    archive = read_archive_span(spark, table_path(tables_dir, "posts"), start, end)
    return measures.entity_profile_counts(archive, entity, start, end, delta, end_bound, match)


def entity_popularity(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1]):
    """Share of posts, share of users and their product."""
    return _profile_counts(spark, tables_dir, entity, start, end, D.DELTA).select(
        "n_posts", "n_entity_posts", "n_users", "n_entity_users",
        "post_share", "user_share", "popularity")


def entity_attitude(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1]):
    """Mean ``pos + neg`` over the entity's posts."""
    return _profile_counts(spark, tables_dir, entity, start, end, D.DELTA) \
        .select("n_entity_posts", "attitude")


def entity_sentimentality(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1]):
    """Mean ``pos - neg - 2`` over the entity's posts."""
    return _profile_counts(spark, tables_dir, entity, start, end, D.DELTA) \
        .select("n_entity_posts", "sentimentality")


def entity_controversiality(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0],
                            end=D.SPAN[1], delta=D.DELTA):
    """Balance of clearly positive and clearly negative posts."""
    return _profile_counts(spark, tables_dir, entity, start, end, delta) \
        .select("n_entity_posts", "n_positive", "n_negative", "controversiality")


def entity_profile(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1],
                   delta=D.DELTA):
    """The six measures in one row (end day at midnight only, exact match)."""
    return _profile_counts(spark, tables_dir, entity, start, end, delta) \
        .select(*measures.MEASURE_COLUMNS)


def entity_profile_whole_days(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0],
                              end=D.SPAN[1], delta=D.DELTA):
    """The six measures with the whole end day included and exact matching."""
    return _profile_counts(spark, tables_dir, entity, start, end, delta, "day", "exact") \
        .select(*measures.MEASURE_COLUMNS)


def all_entity_profiles(spark, tables_dir, start=D.YEAR_SPAN[0], end=D.YEAR_SPAN[1],
                        delta=D.DELTA):
    """The six measures of every entity mentioned in the span."""
    use_utc(spark)
    archive = read_archive_span(spark, table_path(tables_dir, "posts"), start, end)
    return measures.all_entity_profiles(archive, start, end, delta)


def entity_daily_activity(spark, tables_dir, delta=D.DELTA):
    """Per entity and UTC day, the additive counts behind every measure."""
    return measures.entity_daily_activity(_posts(spark, tables_dir), delta)


def entity_burst_days(spark, tables_dir, trailing_days=30, factor=3.0, min_posts=3):
    """Per entity, the days whose posts jump above its trailing daily mean."""
    return measures.entity_burst_days(_posts(spark, tables_dir), trailing_days, factor, min_posts)


def entity_author_concentration(spark, tables_dir):
    """Per entity and month, the share of its posts by its most active author."""
    return measures.entity_author_concentration(_posts(spark, tables_dir))


def entity_sentiment_shift(spark, tables_dir, threshold=1.0, min_posts=5):
    """Per entity, months whose mean attitude moved sharply from its previous month."""
    return measures.entity_sentiment_shift(_posts(spark, tables_dir), threshold, min_posts)


def approx_entity_user_reach(spark, tables_dir):
    """Per entity and month: posts and approximate distinct users."""
    return measures.approx_entity_user_reach(_posts(spark, tables_dir))


def approx_monthly_distinct_entities(spark, tables_dir):
    """Per month: posts and approximate distinct entities."""
    return measures.approx_monthly_distinct_entities(_posts(spark, tables_dir))


def monthly_top_entities(spark, tables_dir, k=D.K):
    """Per month, the k entities in the most posts."""
    return measures.monthly_top_entities(_posts(spark, tables_dir), k)


def monthly_archive_statistics(spark, tables_dir):
    """Per month: posts, mentions, distinct entities, posts without entities."""
    return statistics.monthly_archive_statistics(_posts(spark, tables_dir))


def post_id_duplicate_audit(spark, tables_dir):
    """Rows against distinct post ids."""
    return statistics.duplicate_id_audit(_posts(spark, tables_dir))


# --- networks and connectedness -------------------------------------------

def k_network(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1], k=D.K):
    """The k entities most often co-mentioned with the entity."""
    c = span_posts(spark, tables_dir, start, end)
    return networks.k_network(c, entity, k, stopwords(spark, tables_dir))


def pair_attitude(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1],
                  match="substring"):
    """Shared posts, doubled mean attitude and share score per co-mentioned id."""
    c = span_posts(spark, tables_dir, start, end)
    return networks.pair_attitude(c, entity, stopwords(spark, tables_dir), match)


def pair_attitude_exact(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1]):
    """Pair attitude with the shared posts found by exact id."""
    return pair_attitude(spark, tables_dir, entity, start, end, "exact")


def positive_network(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1],
                     delta=D.DELTA, k=D.K):
    """The k co-mentioned ids with clearly positive shared posts."""
    c = span_posts(spark, tables_dir, start, end)
    return networks.positive_network(c, entity, delta, k, stopwords(spark, tables_dir))


def negative_network(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1],
                     delta=D.DELTA, k=D.K):
    """The k co-mentioned ids with clearly negative shared posts."""
    c = span_posts(spark, tables_dir, start, end)
    return networks.negative_network(c, entity, delta, k, stopwords(spark, tables_dir))


def direct_connectedness(spark, tables_dir, e1=D.ENTITY, e2=D.SECOND_ENTITY,
                         start=D.CONNECTEDNESS_SPAN[0], end=D.CONNECTEDNESS_SPAN[1]):
    """Mentions of e2 among all mentions in e1's posts (substring match for e1)."""
    return networks.direct_connectedness(span_posts(spark, tables_dir, start, end), e1, e2)


def indirect_connectedness(spark, tables_dir, e1=D.ENTITY, e2=D.SECOND_ENTITY,
                           start=D.CONNECTEDNESS_SPAN[0], end=D.CONNECTEDNESS_SPAN[1]):
    """The asymmetric shared-id ratio of e1 to e2."""
    return networks.indirect_connectedness(span_posts(spark, tables_dir, start, end), e1, e2)


def connectedness_matrix(spark, tables_dir, list_name=D.WATCHLIST,
                         start=D.CONNECTEDNESS_SPAN[0], end=D.CONNECTEDNESS_SPAN[1]):
    """Connectedness for every ordered pair of a watchlist's ids."""
    c = span_posts(spark, tables_dir, start, end)
    return networks.connectedness_matrix(c, watchlist_ids(spark, tables_dir, list_name))


def connectedness_matrix_exact(spark, tables_dir, list_name=D.WATCHLIST,
                               start=D.CONNECTEDNESS_SPAN[0], end=D.CONNECTEDNESS_SPAN[1]):
    """Connectedness for every ordered pair of a watchlist's ids, matching ids exactly."""
    c = span_posts(spark, tables_dir, start, end)
    return networks.connectedness_matrix(c, watchlist_ids(spark, tables_dir, list_name), "exact")


def entity_cooccurrence_edges(spark, tables_dir, start=D.YEAR_SPAN[0], end=D.YEAR_SPAN[1]):
    """The directed co-occurrence graph of the span."""
    return networks.cooccurrence_edges(span_posts(spark, tables_dir, start, end))


# --- month-by-month lists -------------------------------------------------

def monthly_entity_profiles(spark, tables_dir, list_name=D.WATCHLIST, start=D.YEAR_SPAN[0],
                            end=D.YEAR_SPAN[1], delta=D.DELTA):
    """The six measures for every listed entity and month."""
    from mentionlens.operators import monthly
    c = span_posts(spark, tables_dir, start, end)
    return monthly.monthly_entity_profiles(c, watchlist_ids(spark, tables_dir, list_name),
                                           start, end, delta)


def monthly_k_networks(spark, tables_dir, list_name=D.WATCHLIST, start=D.YEAR_SPAN[0],
                       end=D.YEAR_SPAN[1], k=D.K):
    """The k-network of every listed entity in every month."""
    from mentionlens.operators import monthly
    c = span_posts(spark, tables_dir, start, end)
    return monthly.monthly_k_networks(c, watchlist_ids(spark, tables_dir, list_name), start, end,
                                      k, stopwords(spark, tables_dir))


def monthly_positive_networks(spark, tables_dir, list_name=D.WATCHLIST, start=D.YEAR_SPAN[0],
                              end=D.YEAR_SPAN[1], delta=D.DELTA, k=D.K):
    """The positive network of every listed entity in every month."""
    from mentionlens.operators import monthly
    c = span_posts(spark, tables_dir, start, end)
    return monthly.monthly_positive_networks(c, watchlist_ids(spark, tables_dir, list_name),
                                             start, end, delta, k, stopwords(spark, tables_dir))


def monthly_negative_networks(spark, tables_dir, list_name=D.WATCHLIST, start=D.YEAR_SPAN[0],
                              end=D.YEAR_SPAN[1], delta=D.DELTA, k=D.K):
    """The negative network of every listed entity in every month."""
    from mentionlens.operators import monthly
    c = span_posts(spark, tables_dir, start, end)
    return monthly.monthly_negative_networks(c, watchlist_ids(spark, tables_dir, list_name),
                                             start, end, delta, k, stopwords(spark, tables_dir))


# --- timelines and top periods --------------------------------------------

def _timeline_posts(spark, tables_dir, start, end):
    use_utc(spark)
    return read_archive_span(spark, table_path(tables_dir, "posts"), start, end)


def entity_timeline(spark, tables_dir, entity=D.ENTITY, start=D.SPAN[0], end=D.SPAN[1],
                    days=D.PERIOD_DAYS, delta=D.DELTA):
    """Counts and scores of the entity in every period of the span."""
    t = timeline.entity_timeline(_timeline_posts(spark, tables_dir, start, end), entity,
                                 start, end, days, delta)
    return t.select(*timeline.TIMELINE_COLUMNS)


def _top(fn, spark, tables_dir, entity, n, start, end, days, **kw):
    return fn(_timeline_posts(spark, tables_dir, start, end), entity, n, start, end, days, **kw)


def high_popularity_periods(spark, tables_dir, entity=D.ENTITY, n=D.TOP_N, start=D.SPAN[0],
                            end=D.SPAN[1], days=D.PERIOD_DAYS):
    """The n periods of highest popularity."""
    return _top(timeline.high_popularity_periods, spark, tables_dir, entity, n, start, end, days)


def low_popularity_periods(spark, tables_dir, entity=D.ENTITY, n=D.TOP_N, start=D.SPAN[0],
                           end=D.SPAN[1], days=D.PERIOD_DAYS):
    """The n periods of lowest popularity."""
    return _top(timeline.low_popularity_periods, spark, tables_dir, entity, n, start, end, days)


def high_attitude_periods(spark, tables_dir, entity=D.ENTITY, n=D.TOP_N, start=D.SPAN[0],
                          end=D.SPAN[1], days=D.PERIOD_DAYS):
    """The n periods of largest summed positive strength."""
    return _top(timeline.high_attitude_periods, spark, tables_dir, entity, n, start, end, days)


def low_attitude_periods(spark, tables_dir, entity=D.ENTITY, n=D.TOP_N, start=D.SPAN[0],
                         end=D.SPAN[1], days=D.PERIOD_DAYS):
    """The n periods of largest summed negative strength."""
    return _top(timeline.low_attitude_periods, spark, tables_dir, entity, n, start, end, days)


def mean_attitude_periods(spark, tables_dir, entity=D.ENTITY, n=D.TOP_N, start=D.SPAN[0],
                          end=D.SPAN[1], days=D.PERIOD_DAYS):
    """The n periods of highest mean attitude."""
    return _top(timeline.mean_attitude_periods, spark, tables_dir, entity, n, start, end, days)


def high_controversiality_periods(spark, tables_dir, entity=D.ENTITY, n=D.TOP_N,
                                  start=D.SPAN[0], end=D.SPAN[1], days=D.PERIOD_DAYS,
                                  delta=D.DELTA):
    """The n most controversial periods."""
    return _top(timeline.high_controversiality_periods, spark, tables_dir, entity, n, start,
                end, days, delta=delta)


def low_controversiality_periods(spark, tables_dir, entity=D.ENTITY, n=D.TOP_N,
                                 start=D.SPAN[0], end=D.SPAN[1], days=D.PERIOD_DAYS,
                                 delta=D.DELTA):
    """The n least controversial periods."""
    return _top(timeline.low_controversiality_periods, spark, tables_dir, entity, n, start,
                end, days, delta=delta)


def entity_list_timelines(spark, tables_dir, list_name=D.WATCHLIST, start=D.SPAN[0],
                          end=D.SPAN[1], days=D.PERIOD_DAYS, delta=D.DELTA):
    """The period series of every listed entity."""
    return timeline.entity_list_timelines(_timeline_posts(spark, tables_dir, start, end),
                                          watchlist_ids(spark, tables_dir, list_name),
                                          start, end, days, delta)


# --- discussions and groups -------------------------------------------------

def entity_groups(spark, tables_dir, min_posts=2, min_share=0.1) -> DataFrame:
    """The groups of entities that are mostly discussed together."""
    return groups.entity_groups(_posts(spark, tables_dir), stopwords(spark, tables_dir), min_posts, min_share)


def entity_audience_overlap(spark, tables_dir) -> DataFrame:
    """Which listed entities the same people discuss."""
    return discussion.audience_overlap(_posts(spark, tables_dir), read_table(spark, tables_dir, "watchlist_entries"))


def topic_monthly_profiles(spark, tables_dir, delta=D.DELTA) -> DataFrame:
    """The six measures of every analysts' list as one topic, month by month."""
    return discussion.topic_monthly_profiles(_posts(spark, tables_dir),
                                             read_table(spark, tables_dir, "watchlist_entries"), delta)


def explain_popularity_peaks(spark, tables_dir, k=D.K) -> DataFrame:
    """Each listed entity's most popular month and the ids that set it apart."""
    return discussion.explain_popularity_peaks(_posts(spark, tables_dir), read_table(spark, tables_dir, "watchlist_entries"),
                                               stopwords(spark, tables_dir), k)


def surface_form_links(spark, tables_dir) -> DataFrame:
    """The entities that every name was linked to."""
    return discussion.surface_form_links(_posts(spark, tables_dir))
