"""Reference SQL for the entity jobs, in DuckDB's dialect.

Each constant states, over the tables registered as views under their own
names, what the job of the same name in :mod:`mentionlens.plans.entity_jobs`
returns with its default parameters.  They are deliberately naive (range
joins, per-row subqueries) and serve as independent checks in the tests.
"""

# Example-analysis parameters, spelled out once for all statements.
_E = "'Marlo_Vintrell'"
_E2 = "'Kestrune_Accord'"


def _span(start: str, end: str) -> str:
    """Posts from start 00:00 UTC to end 00:00 UTC inclusive, with their id list."""
    return (f"SELECT *, [m.entity_id FOR m IN mentions] AS ids FROM posts "
            f"WHERE posted_at >= TIMESTAMPTZ '{start} 00:00:00+00' "
            f"AND posted_at <= TIMESTAMPTZ '{end} 00:00:00+00'")


_C = _span("2015-10-01", "2015-11-04")
_C_WEEK = _span("2015-10-01", "2015-10-07")
_C_YEAR = _span("2015-01-01", "2015-12-31")
_STOP = "SELECT DISTINCT line AS w FROM lexicon_lines WHERE lexicon = 'stopwords'"
_LIST = "SELECT DISTINCT entity_id AS e FROM watchlist_entries WHERE list_name = 'politics'"
_POST_COLS = "post_id, user_id, posted_at, entities_raw, mentions, pos, neg"


def _profile(span: str, hit: str) -> str:
    return f"""
WITH c AS ({span}),
agg AS (
  SELECT count(*) AS n_posts,
         count(*) FILTER (WHERE {hit}) AS n_entity_posts,
         count(DISTINCT user_id) AS n_users,
         count(DISTINCT user_id) FILTER (WHERE {hit}) AS n_entity_users,
         sum(pos + neg) FILTER (WHERE {hit}) AS s_att,
         sum(pos - neg - 2) FILTER (WHERE {hit}) AS s_sent,
         count(*) FILTER (WHERE {hit} AND pos + neg >= 2) AS p,
         count(*) FILTER (WHERE {hit} AND pos + neg <= -2) AS n
  FROM c)
SELECT n_posts, n_entity_posts, n_users, n_entity_users,
       n_entity_posts::DOUBLE / NULLIF(n_posts, 0) AS post_share,
       n_entity_users::DOUBLE / NULLIF(n_users, 0) AS user_share,
       (n_entity_posts::DOUBLE / NULLIF(n_posts, 0))
         * (n_entity_users::DOUBLE / NULLIF(n_users, 0)) AS popularity,
       s_att::DOUBLE / NULLIF(n_entity_posts, 0) AS attitude,
       s_sent::DOUBLE / NULLIF(n_entity_posts, 0) AS sentimentality,
       p AS n_positive, n AS n_negative,
       least(p, n)::DOUBLE / NULLIF(greatest(p, n), 0)
         * (p + n)::DOUBLE / NULLIF(n_entity_posts, 0) AS controversiality
FROM agg"""


_PROFILE = _profile(_C, f"list_contains(ids, {_E})")
_MEASURES = "post_share, user_share, popularity, attitude, sentimentality, controversiality"

ENTITY_POPULARITY_SQL = f"""SELECT n_posts, n_entity_posts, n_users, n_entity_users,
post_share, user_share, popularity FROM ({_PROFILE})"""
ENTITY_ATTITUDE_SQL = f"SELECT n_entity_posts, attitude FROM ({_PROFILE})"
ENTITY_SENTIMENTALITY_SQL = f"SELECT n_entity_posts, sentimentality FROM ({_PROFILE})"
ENTITY_CONTROVERSIALITY_SQL = f"""SELECT n_entity_posts, n_positive, n_negative,
controversiality FROM ({_PROFILE})"""
ENTITY_PROFILE_SQL = f"SELECT {_MEASURES} FROM ({_PROFILE})"
ENTITY_PROFILE_WHOLE_DAYS_SQL = f"""SELECT {_MEASURES} FROM ({_profile(
    "SELECT *, [m.entity_id FOR m IN mentions] AS ids FROM posts "
    "WHERE posted_at >= TIMESTAMPTZ '2015-10-01 00:00:00+00' "
    "AND posted_at < TIMESTAMPTZ '2015-11-05 00:00:00+00'",
    f"list_contains(ids, {_E})")})"""

ALL_ENTITY_PROFILES_SQL = f"""
WITH c AS ({_C_YEAR}),
tot AS (SELECT count(*) AS n_posts, count(DISTINCT user_id) AS n_users FROM c),
x AS (SELECT user_id, pos, neg, unnest(list_distinct(ids)) AS entity_id FROM c),
g AS (
  SELECT entity_id, count(*) AS ne, count(DISTINCT user_id) AS ue,
         sum(pos + neg) AS sa, sum(pos - neg - 2) AS ss,
         count(*) FILTER (WHERE pos + neg >= 2) AS p,
         count(*) FILTER (WHERE pos + neg <= -2) AS n
  FROM x GROUP BY entity_id)
SELECT entity_id, ne AS n_entity_posts,
       ne::DOUBLE / tot.n_posts AS post_share,
       ue::DOUBLE / tot.n_users AS user_share,
       (ne::DOUBLE / tot.n_posts) * (ue::DOUBLE / tot.n_users) AS popularity,
       sa::DOUBLE / ne AS attitude, ss::DOUBLE / ne AS sentimentality,
       least(p, n)::DOUBLE / NULLIF(greatest(p, n), 0) * (p + n)::DOUBLE / ne AS controversiality
FROM g, tot"""

POSTS_IN_SPAN_SQL = f"SELECT {_POST_COLS} FROM ({_C})"
POSTS_MENTIONING_ENTITY_SQL = f"SELECT {_POST_COLS} FROM ({_C}) WHERE list_contains(ids, {_E})"
POSTS_MATCHING_SUBSTRING_SQL = f"SELECT {_POST_COLS} FROM ({_C}) WHERE contains(entities_raw, {_E})"
READ_ARCHIVE_SPAN_SQL = f"""SELECT {_POST_COLS} FROM posts
WHERE strftime(timezone('UTC', posted_at), '%Y-%m') BETWEEN '2015-10' AND '2015-11'"""

ENTITY_MENTIONS_SQL = """
SELECT post_id, user_id, posted_at,
       unnest(range(len(mentions)))::INTEGER AS position,
       unnest([m.surface FOR m IN mentions]) AS surface,
       unnest([m.entity_id FOR m IN mentions]) AS entity_id,
       unnest([m.confidence FOR m IN mentions]) AS confidence
FROM posts"""

MONTHLY_ARCHIVE_STATISTICS_SQL = """
WITH p AS (SELECT strftime(timezone('UTC', posted_at), '%Y-%m') AS month, entities_raw,
                  [m.entity_id FOR m IN mentions] AS ids FROM posts),
a AS (SELECT month, count(*) AS n_posts, sum(len(ids))::BIGINT AS n_mentions,
             count(*) FILTER (WHERE entities_raw = 'null;') AS n_posts_without_entities
      FROM p GROUP BY month),
d AS (SELECT month, count(DISTINCT e) AS n_entities
      FROM (SELECT month, unnest(ids) AS e FROM p) GROUP BY month)
SELECT a.month, n_posts, n_mentions, coalesce(n_entities, 0) AS n_entities,
       n_posts_without_entities
FROM a LEFT JOIN d USING (month)"""

POST_ID_DUPLICATE_AUDIT_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT post_id) AS n_distinct_ids FROM posts"""

ENTITY_DAILY_ACTIVITY_SQL = """
WITH x AS (SELECT user_id, pos, neg, CAST(timezone('UTC', posted_at) AS DATE) AS day,
                  unnest(list_distinct([m.entity_id FOR m IN mentions])) AS entity_id
           FROM posts)
SELECT entity_id, day, count(*) AS n_posts, count(DISTINCT user_id) AS n_users,
       sum(pos)::BIGINT AS sum_pos, sum(neg)::BIGINT AS sum_neg,
       count(*) FILTER (WHERE pos + neg >= 2) AS n_positive,
       count(*) FILTER (WHERE pos + neg <= -2) AS n_negative
FROM x GROUP BY entity_id, day"""

ENTITY_BURST_DAYS_SQL = """
WITH x AS (SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day,
                  unnest(list_distinct([m.entity_id FOR m IN mentions])) AS entity_id
           FROM posts),
d AS (SELECT entity_id, day, count(*) AS n_posts FROM x GROUP BY entity_id, day),
w AS (SELECT d.*, coalesce(sum(n_posts) OVER (
          PARTITION BY entity_id ORDER BY (day - DATE '1970-01-01')
          RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) / 30.0 AS trailing_mean
      FROM d)
SELECT entity_id, day, n_posts, trailing_mean FROM w
WHERE n_posts >= 3 AND n_posts >= 3.0 * trailing_mean"""

ENTITY_AUTHOR_CONCENTRATION_SQL = """
WITH x AS (SELECT user_id, strftime(timezone('UTC', posted_at), '%Y-%m') AS month,
                  unnest(list_distinct([m.entity_id FOR m IN mentions])) AS entity_id
           FROM posts),
u AS (SELECT entity_id, month, user_id, count(*) AS n FROM x GROUP BY ALL),
r AS (SELECT u.*, row_number() OVER (PARTITION BY entity_id, month ORDER BY n DESC, user_id) AS rk,
             sum(n) OVER (PARTITION BY entity_id, month) AS n_posts,
             count(user_id) OVER (PARTITION BY entity_id, month) AS n_users
      FROM u)
SELECT entity_id, month, n_posts::BIGINT AS n_posts, n_users, user_id AS top_user_id,
       n::DOUBLE / n_posts AS top_user_share
FROM r WHERE rk = 1"""

ENTITY_SENTIMENT_SHIFT_SQL = """
WITH x AS (SELECT strftime(timezone('UTC', posted_at), '%Y-%m') AS month, pos + neg AS a,
                  unnest(list_distinct([m.entity_id FOR m IN mentions])) AS entity_id
           FROM posts),
m AS (SELECT entity_id, month, count(*) AS n_posts, avg(a) AS attitude
      FROM x GROUP BY entity_id, month HAVING count(*) >= 5),
w AS (SELECT m.*, lag(month) OVER (PARTITION BY entity_id ORDER BY month) AS previous_month,
             lag(attitude) OVER (PARTITION BY entity_id ORDER BY month) AS previous_attitude
      FROM m)
SELECT entity_id, month, n_posts, attitude, previous_month, previous_attitude,
       attitude - previous_attitude AS shift
FROM w WHERE abs(attitude - previous_attitude) >= 1.0"""

MONTHLY_TOP_ENTITIES_SQL = """
WITH p AS (SELECT strftime(timezone('UTC', posted_at), '%Y-%m') AS month,
                  list_distinct([m.entity_id FOR m IN mentions]) AS ids FROM posts),
tot AS (SELECT month, count(*) AS n FROM p GROUP BY month),
g AS (SELECT month, e AS entity_id, count(*) AS n_posts
      FROM (SELECT month, unnest(ids) AS e FROM p) GROUP BY month, e),
r AS (SELECT g.*, row_number() OVER (PARTITION BY month ORDER BY n_posts DESC, entity_id) AS rk
      FROM g)
SELECT r.month, entity_id, n_posts, n_posts::DOUBLE / tot.n AS post_share, rk::INTEGER AS rank
FROM r JOIN tot USING (month) WHERE rk <= 10"""

_F = f"""
c AS ({_C}),
ce AS (SELECT * FROM c WHERE list_contains(ids, {_E})),
f AS (SELECT post_id, user_id, posted_at, other_id
      FROM (SELECT post_id, user_id, posted_at, unnest(ids) AS other_id FROM ce)
      WHERE other_id <> {_E} AND lower(other_id) NOT IN ({_STOP})),
t AS (SELECT count(*) AS n FROM f)"""

CO_MENTIONS_SQL = f"""WITH {_F}
SELECT {_E} AS entity_id, post_id, user_id, posted_at, other_id FROM f"""

K_NETWORK_SQL = f"""WITH {_F},
g AS (SELECT other_id, count(*) AS cnt FROM f GROUP BY other_id),
r AS (SELECT other_id, cnt::DOUBLE / t.n AS score,
             row_number() OVER (ORDER BY cnt DESC, other_id) AS rk FROM g, t)
SELECT other_id, score, rk::INTEGER AS rank FROM r WHERE rk <= 10"""


def _pair(match: str) -> str:
    return f"""WITH {_F},
cand AS (SELECT DISTINCT other_id FROM f),
px AS (SELECT cand.other_id, count(*) AS np, sum(ce.pos + ce.neg) AS sa
       FROM cand JOIN ce ON {match} GROUP BY cand.other_id),
pa AS (SELECT cand.other_id, coalesce(px.np, 0) AS n_posts,
              2.0 * px.sa / px.np AS pair_attitude,
              coalesce(px.np, 0)::DOUBLE / t.n AS score
       FROM cand LEFT JOIN px USING (other_id), t)"""


_PAIR_SUB = _pair("contains(ce.entities_raw, cand.other_id)")
PAIR_ATTITUDE_SQL = f"{_PAIR_SUB} SELECT other_id, n_posts, pair_attitude, score FROM pa"
PAIR_ATTITUDE_EXACT_SQL = f"""{_pair("list_contains(ce.ids, cand.other_id)")}
SELECT other_id, n_posts, pair_attitude, score FROM pa"""


def _signed(cond: str) -> str:
    return f"""{_PAIR_SUB},
r AS (SELECT other_id, score, row_number() OVER (ORDER BY n_posts DESC, other_id) AS rk
      FROM pa WHERE {cond})
SELECT other_id, score, rk::INTEGER AS rank FROM r WHERE rk <= 10"""


POSITIVE_NETWORK_SQL = _signed("pair_attitude >= 2.0")
NEGATIVE_NETWORK_SQL = _signed("pair_attitude <= -2.0")

DIRECT_CONNECTEDNESS_SQL = f"""
WITH c AS ({_C_WEEK}),
m AS (SELECT unnest(ids) AS id FROM c WHERE contains(entities_raw, {_E})),
a AS (SELECT count(*) AS n_mentions, count(*) FILTER (WHERE id = {_E2}) AS n_e2_mentions FROM m)
SELECT n_mentions, n_e2_mentions,
       CASE WHEN n_e2_mentions = 0 THEN 0.0 ELSE n_e2_mentions::DOUBLE / n_mentions END AS direct
FROM a"""

INDIRECT_CONNECTEDNESS_SQL = f"""
WITH c AS ({_C_WEEK}),
v1 AS (SELECT DISTINCT unnest(ids) AS id FROM c WHERE contains(entities_raw, {_E})),
v2 AS (SELECT DISTINCT unnest(ids) AS id FROM c WHERE contains(entities_raw, {_E2})),
a AS (SELECT (SELECT count(*) FROM v1) AS n_ids_e1,
             (SELECT count(*) FROM v1 WHERE id IN (SELECT id FROM v2)) AS n_shared)
SELECT n_ids_e1, n_shared, n_shared::DOUBLE / NULLIF(n_ids_e1 - n_shared, 0) AS indirect FROM a"""

def _matrix(hit: str) -> str:
    return f"""
WITH c AS ({_C_WEEK}),
l AS ({_LIST}),
m AS (SELECT e, id, count(*) AS cnt
      FROM (SELECT l.e, unnest(c.ids) AS id FROM l JOIN c ON {hit})
      GROUP BY e, id),
tot AS (SELECT e, sum(cnt) AS n_m, count(*) AS n_ids FROM m GROUP BY e),
sh AS (SELECT a.e AS e1, b.e AS e2, count(*) AS n_sh FROM m a JOIN m b
       ON a.id = b.id AND a.e <> b.e GROUP BY a.e, b.e),
g AS (SELECT a.e AS e1, b.e AS e2 FROM l a, l b WHERE a.e <> b.e),
v AS (SELECT g.e1, g.e2,
             CASE WHEN coalesce(d.cnt, 0) = 0 THEN 0.0 ELSE d.cnt::DOUBLE / t.n_m END AS direct,
             coalesce(sh.n_sh, 0)::DOUBLE
               / NULLIF(coalesce(t.n_ids, 0) - coalesce(sh.n_sh, 0), 0) AS indirect
      FROM g LEFT JOIN m d ON d.e = g.e1 AND d.id = g.e2
             LEFT JOIN tot t ON t.e = g.e1
             LEFT JOIN sh ON sh.e1 = g.e1 AND sh.e2 = g.e2)
SELECT e1, e2, direct, indirect, (direct + indirect) / 2 AS total FROM v"""


CONNECTEDNESS_MATRIX_SQL = _matrix("contains(c.entities_raw, l.e)")
CONNECTEDNESS_MATRIX_EXACT_SQL = _matrix("list_contains(list_distinct(c.ids), l.e)")

ENTITY_COOCCURRENCE_EDGES_SQL = f"""
WITH c AS ({_C_YEAR}),
p AS (SELECT row_number() OVER () AS rid, ids, pos + neg AS a FROM c),
e AS (SELECT DISTINCT rid, a, entity_id FROM (SELECT rid, a, unnest(ids) AS entity_id FROM p)),
x AS (SELECT rid, other_id, count(*) AS cnt
      FROM (SELECT rid, unnest(ids) AS other_id FROM p) GROUP BY rid, other_id)
SELECT e.entity_id, x.other_id, sum(x.cnt)::BIGINT AS n_mentions, count(*) AS n_posts,
       sum(e.a)::BIGINT AS sum_attitude
FROM e JOIN x ON e.rid = x.rid AND e.entity_id <> x.other_id
GROUP BY e.entity_id, x.other_id"""


def _periods() -> str:
    return """SELECT i, DATE '2015-10-01' + (10 * i)::INTEGER AS ps,
       least(DATE '2015-10-01' + (10 * i + 9)::INTEGER, DATE '2015-11-04') AS pe
FROM range(4) t(i)"""


_TIMELINE = f"""
WITH per AS ({_periods()}),
c AS (SELECT per.i, p.user_id, p.pos, p.neg, contains(p.entities_raw, {_E}) AS hit
      FROM per JOIN posts p
        ON p.posted_at >= timezone('UTC', per.ps::TIMESTAMP)
       AND p.posted_at <= timezone('UTC', per.pe::TIMESTAMP)),
a AS (SELECT i, count(*) AS n_posts, count(DISTINCT user_id) AS n_users,
             count(*) FILTER (WHERE hit) AS n_entity_posts,
             count(DISTINCT user_id) FILTER (WHERE hit) AS n_entity_users,
             coalesce(sum(pos) FILTER (WHERE hit), 0)::BIGINT AS sum_pos,
             coalesce(sum(neg) FILTER (WHERE hit), 0)::BIGINT AS sum_neg,
             count(*) FILTER (WHERE hit AND pos + neg >= 2) AS n_positive,
             count(*) FILTER (WHERE hit AND pos + neg <= -2) AS n_negative
      FROM c GROUP BY i),
tl AS (SELECT per.ps AS period_start, per.pe AS period_end,
              coalesce(n_posts, 0) AS n_posts, coalesce(n_users, 0) AS n_users,
              coalesce(n_entity_posts, 0) AS n_entity_posts,
              coalesce(n_entity_users, 0) AS n_entity_users,
              n_entity_posts::DOUBLE / NULLIF(n_posts, 0)
                * (n_entity_users::DOUBLE / NULLIF(n_users, 0)) AS popularity,
              coalesce(sum_pos, 0) AS sum_pos, coalesce(sum_neg, 0) AS sum_neg,
              coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative,
              least(n_positive, n_negative)::DOUBLE / NULLIF(greatest(n_positive, n_negative), 0)
                * (n_positive + n_negative)::DOUBLE / NULLIF(n_entity_posts, 0) AS controversiality,
              (sum_pos + sum_neg)::DOUBLE / NULLIF(n_entity_posts, 0) AS mean_attitude
       FROM per LEFT JOIN a USING (i))"""

ENTITY_TIMELINE_SQL = f"""{_TIMELINE}
SELECT period_start, period_end, n_posts, n_users, n_entity_posts, n_entity_users, popularity,
       sum_pos, sum_neg, n_positive, n_negative, controversiality FROM tl"""


def _top(score: str, order: str) -> str:
    return f"""{_TIMELINE},
r AS (SELECT period_start, period_end, {score} AS score,
             row_number() OVER (ORDER BY {score} {order} NULLS LAST, period_start) AS rk FROM tl)
SELECT period_start, period_end, score, rk::INTEGER AS rank FROM r WHERE rk <= 3"""


HIGH_POPULARITY_PERIODS_SQL = _top("popularity", "DESC")
LOW_POPULARITY_PERIODS_SQL = _top("popularity", "ASC")
HIGH_ATTITUDE_PERIODS_SQL = _top("sum_pos::DOUBLE", "DESC")
LOW_ATTITUDE_PERIODS_SQL = _top("(-sum_neg)::DOUBLE", "DESC")
MEAN_ATTITUDE_PERIODS_SQL = _top("mean_attitude", "DESC")
HIGH_CONTROVERSIALITY_PERIODS_SQL = _top("controversiality", "DESC")
LOW_CONTROVERSIALITY_PERIODS_SQL = _top("controversiality", "ASC")

ENTITY_LIST_TIMELINES_SQL = f"""
WITH per AS ({_periods()}),
l AS ({_LIST}),
c AS (SELECT per.i, p.user_id, p.pos, p.neg, p.entities_raw
      FROM per JOIN posts p
        ON p.posted_at >= timezone('UTC', per.ps::TIMESTAMP)
       AND p.posted_at <= timezone('UTC', per.pe::TIMESTAMP)),
tot AS (SELECT i, count(*) AS n_posts, count(DISTINCT user_id) AS n_users FROM c GROUP BY i),
h AS (SELECT l.e, c.i, count(*) AS ne, count(DISTINCT c.user_id) AS ue,
             sum(c.pos)::BIGINT AS sp, sum(c.neg)::BIGINT AS sn,
             count(*) FILTER (WHERE c.pos + c.neg >= 2) AS p,
             count(*) FILTER (WHERE c.pos + c.neg <= -2) AS n
      FROM l JOIN c ON contains(c.entities_raw, l.e) GROUP BY l.e, c.i)
SELECT l.e AS entity_id, per.ps AS period_start, per.pe AS period_end,
       coalesce(h.ne, 0)::DOUBLE / NULLIF(tot.n_posts, 0)
         * (coalesce(h.ue, 0)::DOUBLE / NULLIF(tot.n_users, 0)) AS popularity,
       coalesce(h.sp, 0) AS sum_pos, coalesce(h.sn, 0) AS sum_neg,
       least(h.p, h.n)::DOUBLE / NULLIF(greatest(h.p, h.n), 0)
         * (h.p + h.n)::DOUBLE / NULLIF(h.ne, 0) AS controversiality
FROM l CROSS JOIN per LEFT JOIN h ON h.e = l.e AND h.i = per.i LEFT JOIN tot ON tot.i = per.i"""

_MONTHS = "SELECT strftime(DATE '2015-01-01' + INTERVAL (m) MONTH, '%Y-%m') AS month FROM range(12) t(m)"
_CM = f"""c AS (SELECT *, strftime(timezone('UTC', posted_at), '%Y-%m') AS month FROM ({_C_YEAR})),
l AS ({_LIST})"""

MONTHLY_ENTITY_PROFILES_SQL = f"""
WITH {_CM},
tot AS (SELECT month, count(*) AS n_posts, count(DISTINCT user_id) AS n_users FROM c GROUP BY month),
x AS (SELECT month, user_id, pos, neg, unnest(list_distinct(ids)) AS e FROM c),
h AS (SELECT x.month, x.e, count(*) AS ne, count(DISTINCT user_id) AS ue,
             sum(pos + neg) AS sa, sum(pos - neg - 2) AS ss,
             count(*) FILTER (WHERE pos + neg >= 2) AS p,
             count(*) FILTER (WHERE pos + neg <= -2) AS n
      FROM x JOIN l ON x.e = l.e GROUP BY x.month, x.e),
g AS (SELECT l.e, mo.month FROM l CROSS JOIN ({_MONTHS}) mo)
SELECT g.e AS entity_id, g.month,
       coalesce(h.ne, 0)::DOUBLE / NULLIF(tot.n_posts, 0) AS post_share,
       coalesce(h.ue, 0)::DOUBLE / NULLIF(tot.n_users, 0) AS user_share,
       coalesce(h.ne, 0)::DOUBLE / NULLIF(tot.n_posts, 0)
         * (coalesce(h.ue, 0)::DOUBLE / NULLIF(tot.n_users, 0)) AS popularity,
       h.sa::DOUBLE / NULLIF(h.ne, 0) AS attitude,
       h.ss::DOUBLE / NULLIF(h.ne, 0) AS sentimentality,
       least(h.p, h.n)::DOUBLE / NULLIF(greatest(h.p, h.n), 0)
         * (h.p + h.n)::DOUBLE / NULLIF(h.ne, 0) AS controversiality
FROM g LEFT JOIN h ON h.e = g.e AND h.month = g.month LEFT JOIN tot ON tot.month = g.month"""

_MF = f"""{_CM},
ce AS (SELECT c.*, e FROM (SELECT *, unnest(list_distinct(ids)) AS e FROM c) c
       WHERE e IN (SELECT e FROM l)),
f AS (SELECT month, e, other_id FROM (SELECT month, e, unnest(ids) AS other_id FROM ce)
      WHERE other_id <> e AND lower(other_id) NOT IN ({_STOP})),
t AS (SELECT month, e, count(*) AS n FROM f GROUP BY month, e)"""

MONTHLY_K_NETWORKS_SQL = f"""
WITH {_MF},
g AS (SELECT month, e, other_id, count(*) AS cnt FROM f GROUP BY month, e, other_id),
r AS (SELECT g.*, row_number() OVER (PARTITION BY g.month, g.e ORDER BY cnt DESC, other_id) AS rk
      FROM g)
SELECT r.e AS entity_id, r.month, other_id, cnt::DOUBLE / t.n AS score, rk::INTEGER AS rank
FROM r JOIN t ON t.month = r.month AND t.e = r.e WHERE rk <= 10"""


def _monthly_signed(cond: str) -> str:
    return f"""
WITH {_MF},
cand AS (SELECT DISTINCT month, e, other_id FROM f),
px AS (SELECT cand.month, cand.e, cand.other_id, count(*) AS np, sum(ce.pos + ce.neg) AS sa
       FROM cand JOIN ce ON ce.month = cand.month AND ce.e = cand.e
        AND contains(ce.entities_raw, cand.other_id)
       GROUP BY cand.month, cand.e, cand.other_id),
pa AS (SELECT px.*, 2.0 * sa / np AS pair_attitude, np::DOUBLE / t.n AS score
       FROM px JOIN t ON t.month = px.month AND t.e = px.e),
r AS (SELECT pa.*, row_number() OVER (PARTITION BY month, e ORDER BY np DESC, other_id) AS rk
      FROM pa WHERE {cond})
SELECT e AS entity_id, month, other_id, score, rk::INTEGER AS rank FROM r WHERE rk <= 10"""


MONTHLY_POSITIVE_NETWORKS_SQL = _monthly_signed("pair_attitude >= 2.0")
MONTHLY_NEGATIVE_NETWORKS_SQL = _monthly_signed("pair_attitude <= -2.0")

# Job name -> reference statement.
REFERENCE_SQL = {
    "entity_popularity": ENTITY_POPULARITY_SQL,
    "entity_attitude": ENTITY_ATTITUDE_SQL,
    "entity_sentimentality": ENTITY_SENTIMENTALITY_SQL,
    "entity_controversiality": ENTITY_CONTROVERSIALITY_SQL,
    "entity_profile": ENTITY_PROFILE_SQL,
    "entity_profile_whole_days": ENTITY_PROFILE_WHOLE_DAYS_SQL,
    "all_entity_profiles": ALL_ENTITY_PROFILES_SQL,
    "posts_in_span": POSTS_IN_SPAN_SQL,
    "posts_mentioning_entity": POSTS_MENTIONING_ENTITY_SQL,
    "posts_matching_substring": POSTS_MATCHING_SUBSTRING_SQL,
    "archive_span": READ_ARCHIVE_SPAN_SQL,
    "entity_mentions": ENTITY_MENTIONS_SQL,
    "monthly_archive_statistics": MONTHLY_ARCHIVE_STATISTICS_SQL,
    "post_id_duplicate_audit": POST_ID_DUPLICATE_AUDIT_SQL,
    "entity_daily_activity": ENTITY_DAILY_ACTIVITY_SQL,
    "monthly_top_entities": MONTHLY_TOP_ENTITIES_SQL,
    "entity_burst_days": ENTITY_BURST_DAYS_SQL,
    "entity_author_concentration": ENTITY_AUTHOR_CONCENTRATION_SQL,
    "entity_sentiment_shift": ENTITY_SENTIMENT_SHIFT_SQL,
    "co_mentions": CO_MENTIONS_SQL,
    "k_network": K_NETWORK_SQL,
    "pair_attitude": PAIR_ATTITUDE_SQL,
    "pair_attitude_exact": PAIR_ATTITUDE_EXACT_SQL,
    "positive_network": POSITIVE_NETWORK_SQL,
    "negative_network": NEGATIVE_NETWORK_SQL,
    "direct_connectedness": DIRECT_CONNECTEDNESS_SQL,
    "indirect_connectedness": INDIRECT_CONNECTEDNESS_SQL,
    "connectedness_matrix": CONNECTEDNESS_MATRIX_SQL,
    "connectedness_matrix_exact": CONNECTEDNESS_MATRIX_EXACT_SQL,
    "entity_cooccurrence_edges": ENTITY_COOCCURRENCE_EDGES_SQL,
    "entity_timeline": ENTITY_TIMELINE_SQL,
    "mean_attitude_periods": MEAN_ATTITUDE_PERIODS_SQL,
    "entity_list_timelines": ENTITY_LIST_TIMELINES_SQL,
    "monthly_entity_profiles": MONTHLY_ENTITY_PROFILES_SQL,
    "monthly_k_networks": MONTHLY_K_NETWORKS_SQL,
    "monthly_positive_networks": MONTHLY_POSITIVE_NETWORKS_SQL,
    "monthly_negative_networks": MONTHLY_NEGATIVE_NETWORKS_SQL,
}
