"""Reference SQL for the jobs on discussions and groups, in DuckDB's dialect."""

_STOP = "SELECT line FROM lexicon_lines WHERE lexicon = 'stopwords'"
_MONTH = "strftime(timezone('UTC', posted_at), '%Y-%m')"

ENTITY_GROUPS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT row_number() OVER () AS i, list_distinct([m.entity_id FOR m IN mentions]) AS ids FROM (SELECT DISTINCT * FROM posts)),
x AS (SELECT i, id FROM (SELECT i, unnest(ids) AS id FROM p) WHERE id IS NOT NULL AND lower(id) NOT IN ({_STOP})),
n AS (SELECT id, count(*) AS n FROM x GROUP BY id),
t AS (SELECT a.id AS a, b.id AS b, count(*) AS n FROM x a JOIN x b ON a.i = b.i AND a.id <> b.id GROUP BY a.id, b.id),
tie AS (SELECT t.a, t.b FROM t JOIN n na ON na.id = a JOIN n nb ON nb.id = b
        WHERE t.n >= 2 AND 10 * t.n >= na.n + nb.n - t.n),
reach AS (SELECT a, b FROM tie UNION SELECT r.a, tie.b FROM reach r JOIN tie ON r.b = tie.a),
g AS (SELECT a AS id, min(b) AS root, count(*) AS n FROM reach GROUP BY a)
SELECT g.root AS group_id, g.id AS entity_id, g.n AS n_members, (SELECT count(*) FROM tie WHERE tie.a = g.id) AS n_ties
FROM g"""

ENTITY_AUDIENCE_OVERLAP_SQL = """
WITH u AS (SELECT DISTINCT e, user_id FROM (SELECT user_id, unnest([m.entity_id FOR m IN mentions]) AS e FROM posts)
           WHERE e IN (SELECT entity_id FROM watchlist_entries)),
n AS (SELECT e, count(*) AS n FROM u GROUP BY e),
s AS (SELECT a.e AS e1, b.e AS e2, count(*) AS k FROM u a JOIN u b ON a.user_id = b.user_id AND a.e < b.e GROUP BY a.e, b.e)
SELECT e1, e2, a.n AS n_users_1, b.n AS n_users_2, k AS n_shared, k::DOUBLE / (a.n + b.n - k) AS overlap
FROM s JOIN n a ON a.e = e1 JOIN n b ON b.e = e2"""

TOPIC_MONTHLY_PROFILES_SQL = f"""
WITH c AS (SELECT {_MONTH} AS month, user_id, pos, neg, [m.entity_id FOR m IN mentions] AS ids FROM posts),
l AS (SELECT list_name AS topic, list(DISTINCT entity_id) AS members FROM watchlist_entries GROUP BY list_name),
x AS (SELECT topic, c.*, list_has_any(ids, members) AS hit, list_intersect(ids, members) AS found FROM c CROSS JOIN l),
a AS (SELECT topic, month, count(*) AS nc, count(*) FILTER (WHERE hit) AS n, count(DISTINCT user_id) AS uc,
             count(DISTINCT user_id) FILTER (WHERE hit) AS u, avg(pos + neg) FILTER (WHERE hit) AS attitude,
             avg(pos - neg - 2) FILTER (WHERE hit) AS sentimentality, len(list_distinct(flatten(list(found)))) AS n_members,
             count(*) FILTER (WHERE hit AND pos + neg >= 2) AS p, count(*) FILTER (WHERE hit AND pos + neg <= -2) AS q
      FROM x GROUP BY topic, month)
SELECT topic, month, n AS n_posts, n_members, n / nc AS post_share, u / uc AS user_share, n / nc * (u / uc) AS popularity,
       attitude, sentimentality, least(p, q)::DOUBLE / nullif(greatest(p, q), 0) * (p + q) / nullif(n, 0) AS controversiality
FROM a"""

EXPLAIN_POPULARITY_PEAKS_SQL = f"""
WITH c AS (SELECT {_MONTH} AS month, user_id, [m.entity_id FOR m IN mentions] AS ids FROM posts),
tot AS (SELECT month, count(*) AS n, count(DISTINCT user_id) AS u FROM c GROUP BY month),
ce AS (SELECT * FROM (SELECT *, unnest(list_distinct(ids)) AS e FROM c) WHERE e IN (SELECT entity_id FROM watchlist_entries)),
pop AS (SELECT e, month, count(*)::DOUBLE / any_value(tot.n) * (count(DISTINCT ce.user_id)::DOUBLE / any_value(tot.u)) AS popularity
        FROM ce JOIN tot USING (month) GROUP BY e, month),
peak AS (SELECT e, month AS peak_month, popularity FROM pop
         QUALIFY row_number() OVER (PARTITION BY e ORDER BY popularity DESC, month) = 1),
f AS (SELECT e, month = peak_month AS at_peak, x FROM (SELECT e, month, unnest(ids) AS x FROM ce) JOIN peak USING (e)
      WHERE x <> e AND lower(x) NOT IN ({_STOP})),
s AS (SELECT DISTINCT e, x, count(*) FILTER (WHERE at_peak) OVER w::DOUBLE / nullif(count(*) FILTER (WHERE at_peak) OVER v, 0) AS ps,
             coalesce(count(*) FILTER (WHERE NOT at_peak) OVER w::DOUBLE
                      / nullif(count(*) FILTER (WHERE NOT at_peak) OVER v, 0), 0) AS us
      FROM f WINDOW w AS (PARTITION BY e, x), v AS (PARTITION BY e))
SELECT e AS entity_id, peak_month, popularity, x AS other_id, ps AS peak_share, us AS usual_share, ps - us AS rise,
       row_number() OVER (PARTITION BY e ORDER BY ps - us DESC, x)::INT AS rank
FROM s JOIN peak USING (e) WHERE ps - us > 0 QUALIFY rank <= 10"""

SURFACE_FORM_LINKS_SQL = """
WITH m AS (SELECT unnest(mentions, recursive := true) FROM posts),
f AS (SELECT trim(regexp_replace(lower(surface), ' +', ' ', 'g'), ' ') AS form, entity_id,
             CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence FROM m),
c AS (SELECT form, entity_id, count(*) AS n, avg(confidence) AS mean_confidence
      FROM f WHERE form <> '' AND entity_id IS NOT NULL GROUP BY form, entity_id)
SELECT form, entity_id, n AS n_mentions, n / sum(n) OVER (PARTITION BY form) AS share, mean_confidence,
       count(*) OVER (PARTITION BY form) AS n_entities,
       row_number() OVER (PARTITION BY form ORDER BY n DESC, entity_id)::INT AS rank
FROM c"""

# Job name -> reference statement.
REFERENCE_SQL = {
    "entity_groups": ENTITY_GROUPS_SQL,
    "entity_audience_overlap": ENTITY_AUDIENCE_OVERLAP_SQL,
    "topic_monthly_profiles": TOPIC_MONTHLY_PROFILES_SQL,
    "explain_popularity_peaks": EXPLAIN_POPULARITY_PEAKS_SQL,
    "surface_form_links": SURFACE_FORM_LINKS_SQL,
}
