"""Reference SQL for the jobs that explore an archive, in DuckDB's dialect."""

ENTITY_CAMPS_SQL = """
WITH m AS (SELECT user_id, unnest(list_distinct([m.entity_id FOR m IN mentions])) AS id, pos + neg AS a FROM posts),
i AS (SELECT user_id, id, count(*) FILTER (WHERE a >= 2) - count(*) FILTER (WHERE a <= -2) AS side FROM m
      WHERE id IS NOT NULL GROUP BY user_id, id),
c AS (SELECT * FROM i WHERE side <> 0 AND id IN (SELECT entity_id FROM watchlist_entries)),
n AS (SELECT id, count(*) FILTER (WHERE side > 0) AS s, count(*) FILTER (WHERE side < 0) AS o FROM c GROUP BY id
      HAVING s >= 5 AND o >= 5),
g AS (SELECT c.id AS entity_id, i.id AS other_id, any_value(n.s) AS n_supporters, any_value(n.o) AS n_opponents,
             count(*) FILTER (WHERE c.side > 0)::DOUBLE / any_value(n.s) AS supporter_share,
             count(*) FILTER (WHERE c.side < 0)::DOUBLE / any_value(n.o) AS opponent_share
      FROM c JOIN n ON n.id = c.id JOIN i ON i.user_id = c.user_id AND i.id <> c.id
      WHERE lower(i.id) NOT IN (SELECT line FROM lexicon_lines WHERE lexicon = 'stopwords') GROUP BY c.id, i.id)
SELECT entity_id, row_number() OVER (PARTITION BY entity_id
         ORDER BY round(abs(supporter_share - opponent_share), 9) DESC, other_id)::INT AS rank,
       other_id, n_supporters, n_opponents, supporter_share, opponent_share, supporter_share - opponent_share AS gap
FROM g WHERE round(abs(supporter_share - opponent_share), 9) > 0 QUALIFY rank <= 10"""

IDENTIFIABLE_AUTHORS_SQL = """
WITH f AS (SELECT DISTINCT user_id, date_trunc('day', timezone('UTC', posted_at)) AS day,
                  unnest([m.entity_id FOR m IN mentions]) AS id FROM posts),
t AS (SELECT user_id, count(*) OVER (PARTITION BY id, day) = 1 AS telling FROM f WHERE id IS NOT NULL),
a AS (SELECT user_id, count(*) AS n_facts, count(*) FILTER (WHERE telling) AS n_telling FROM t GROUP BY user_id)
SELECT user_id, (SELECT count(*) FROM posts p WHERE p.user_id = a.user_id) AS n_posts, n_facts, n_telling
FROM a WHERE n_telling > 0"""

# Job name -> reference statement.
REFERENCE_SQL = {}
