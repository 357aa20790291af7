"""Reference SQL for the crawl parsing and indexing jobs, in DuckDB's dialect.

The validity rule of a crawl line is restated independently: at least 8 tab
fields, a parseable ``EEE MMM dd HH:mm:ss Z yyyy`` date, a sentiment of two
integers, and ``null;`` or entity items of at least three ``:`` parts.
"""

_CLASSIFIED = r"""
WITH s AS (SELECT line_id, crawl_batch, line, string_split(line, chr(9)) AS f FROM post_lines),
p AS (
  SELECT line_id, crawl_batch, line, f, len(f) AS nf,
         try_strptime(regexp_extract(f[3], '^\S+ (.+)$', 1), '%b %d %H:%M:%S %z %Y') AS ts,
         f[4] AS ents, f[5] AS sent
  FROM s),
q AS (
  SELECT *,
    CASE
      WHEN nf < 8 THEN 'fewer_than_8_fields'
      WHEN ts IS NULL THEN 'bad_date'
      WHEN NOT coalesce(regexp_full_match(sent, '[+-]?[0-9]+ [+-]?[0-9]+')
                        AND try_cast(string_split(sent, ' ')[1] AS INTEGER) IS NOT NULL
                        AND try_cast(string_split(sent, ' ')[2] AS INTEGER) IS NOT NULL, false)
        THEN 'bad_sentiment'
      WHEN NOT (ents = 'null;' OR len(list_filter(string_split(ents, ';'),
                 lambda x: x <> '' AND len(string_split(x, ':')) < 3)) = 0)
        THEN 'bad_entities'
    END AS reason
  FROM p),
v AS (SELECT *, strftime(timezone('UTC', ts), '%Y-%m') AS month,
             CAST(timezone('UTC', ts) AS DATE) AS day
      FROM q WHERE reason IS NULL)"""

PARSE_POST_LINES_SQL = _CLASSIFIED + """
SELECT line_id, f[1] AS post_id, f[2] AS user_handle, ts AS posted_at, ents AS entities_raw,
       CASE WHEN ents = 'null;' THEN []
            ELSE list_transform(list_filter(string_split(ents, ';'), lambda x: x <> ''),
                   lambda x: {'surface': string_split(x, ':')[1],
                              'entity_id': string_split(x, ':')[2],
                              'confidence': try_cast(string_split(x, ':')[-1] AS DOUBLE)})
       END AS mentions,
       CAST(string_split(sent, ' ')[1] AS INTEGER) AS pos,
       CAST(string_split(sent, ' ')[2] AS INTEGER) AS neg,
       f[8] AS text
FROM v"""

QUARANTINE_MALFORMED_LINES_SQL = _CLASSIFIED + """
SELECT line_id, line, reason FROM q WHERE reason IS NOT NULL"""

INDEX_BY_MONTH_SQL = _CLASSIFIED + """
SELECT month, line_id FROM v WHERE month BETWEEN '2013-01' AND '2017-02'"""

INDEX_POSTS_BY_DAY_SQL = _CLASSIFIED + """
SELECT day, line_id FROM v WHERE day BETWEEN DATE '2013-01-01' AND DATE '2017-04-01'"""

PUBLISH_DATASET_SQL = _CLASSIFIED + """
SELECT month, concat_ws(chr(9), f[1], md5(f[2]), f[3], f[4], f[5]) AS out_line
FROM v WHERE month BETWEEN '2013-01' AND '2017-01'"""

BUILD_TYPED_ARCHIVE_SQL = "SELECT month, * EXCLUDE (month) FROM (" + _CLASSIFIED + """
SELECT month, line_id, f[1] AS post_id, f[2] AS user_handle, ts AS posted_at,
       ents AS entities_raw,
       CASE WHEN ents = 'null;' THEN []
            ELSE list_transform(list_filter(string_split(ents, ';'), lambda x: x <> ''),
                   lambda x: {'surface': string_split(x, ':')[1],
                              'entity_id': string_split(x, ':')[2],
                              'confidence': try_cast(string_split(x, ':')[-1] AS DOUBLE)})
       END AS mentions,
       CAST(string_split(sent, ' ')[1] AS INTEGER) AS pos,
       CAST(string_split(sent, ' ')[2] AS INTEGER) AS neg,
       f[8] AS text
FROM v)"""

REINDEX_LATE_LINES_SQL = _CLASSIFIED + """
, touched AS (SELECT DISTINCT month FROM v WHERE crawl_batch > '2016-12-31')
SELECT month,
       count(*) FILTER (WHERE crawl_batch <= '2016-12-31') AS n_old,
       count(*) FILTER (WHERE crawl_batch > '2016-12-31') AS n_new,
       count(*) AS n_lines
FROM v WHERE month IN (SELECT month FROM touched) GROUP BY month"""

STREAMING_MONTHLY_STATISTICS_SQL = _CLASSIFIED + """
, m AS (SELECT month, ents,
               CASE WHEN ents = 'null;' THEN []
                    ELSE list_transform(list_filter(string_split(ents, ';'), lambda x: x <> ''),
                                        lambda x: string_split(x, ':')[2]) END AS ids
        FROM v),
a AS (SELECT month, count(*) AS n_lines, sum(len(ids))::BIGINT AS n_mentions,
             count(*) FILTER (WHERE ents = 'null;') AS n_lines_without_entities
      FROM m GROUP BY month),
d AS (SELECT month, count(DISTINCT e) AS n_entities
      FROM (SELECT month, unnest(ids) AS e FROM m) GROUP BY month)
SELECT a.month, n_lines, n_mentions, coalesce(n_entities, 0) AS n_entities,
       n_lines_without_entities
FROM a LEFT JOIN d USING (month)"""

STREAMING_ENTITY_DAILY_COUNTS_SQL = _CLASSIFIED + """
, x AS (SELECT day, CAST(string_split(sent, ' ')[1] AS INTEGER) AS pos,
               CAST(string_split(sent, ' ')[2] AS INTEGER) AS neg,
               unnest(list_distinct(CASE WHEN ents = 'null;' THEN []
                 ELSE list_transform(list_filter(string_split(ents, ';'), lambda x: x <> ''),
                                     lambda x: string_split(x, ':')[2]) END)) AS entity_id
        FROM v)
SELECT entity_id, day, count(*) AS n_posts, sum(pos)::BIGINT AS sum_pos,
       sum(neg)::BIGINT AS sum_neg
FROM x GROUP BY entity_id, day"""

STREAMING_LINE_INGEST_SQL = _CLASSIFIED + """
SELECT day, line_id, f[1] AS post_id, f[2] AS user_handle, ts AS posted_at, ents AS entities_raw,
       CAST(string_split(sent, ' ')[1] AS INTEGER) AS pos,
       CAST(string_split(sent, ' ')[2] AS INTEGER) AS neg, f[8] AS text
FROM v"""

_ARRIVED = _CLASSIFIED.replace("SELECT line_id, crawl_batch,", "SELECT line_id, ingested_at, crawl_batch,")

CURRENT_POST_VERSIONS_SQL = _ARRIVED + """
SELECT f[1] AS post_id, arg_max(line_id, (ingested_at, line_id)) AS line_id, arg_max(month, (ingested_at, line_id)) AS month,
       count(*) AS n_lines, count(DISTINCT line) AS n_versions, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM v GROUP BY f[1]"""

ERASE_AUTHOR_SQL = _CLASSIFIED + """
SELECT month, count(*) FILTER (WHERE f[2] = 'relaybot_0042') AS n_removed, count(*) FILTER (WHERE f[2] <> 'relaybot_0042') AS n_left
FROM v WHERE month BETWEEN '2013-01' AND '2017-01' GROUP BY month HAVING n_removed > 0"""

REFERENCE_SQL = {
    "parse_post_lines_job": PARSE_POST_LINES_SQL,
}
