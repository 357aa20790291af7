"""Reference SQL (DuckDB dialect) for the loaders and saved reports."""

from mentionlens.plans.entity_sql import (ENTITY_PROFILE_SQL, INDIRECT_CONNECTEDNESS_SQL,
                                          DIRECT_CONNECTEDNESS_SQL, K_NETWORK_SQL,
                                          NEGATIVE_NETWORK_SQL, POSITIVE_NETWORK_SQL)

LOAD_LABELED_TEXTS_SQL = """
SELECT sample_id AS id, CASE WHEN label = 'ham' THEN 1.0 ELSE 0.0 END AS label, text
FROM labeled_texts"""

LOAD_WATCHLIST_SQL = "SELECT DISTINCT list_name, entity_id FROM watchlist_entries"

LOAD_LEXICONS_SQL = """
WITH l AS (SELECT DISTINCT lexicon, line_no, line FROM lexicon_lines),
words AS (SELECT DISTINCT lexicon, line AS term, CAST(NULL AS VARCHAR) AS value
          FROM l WHERE lexicon IN ('stopwords', 'verbs')),
opp AS (SELECT line_no, string_split(line, ',') AS p
        FROM l WHERE lexicon = 'opposites' AND len(string_split(line, ',')) >= 2),
pairs AS (
  SELECT 'opposites' AS lexicon, line_no, 0 AS step, p[1] AS term, p[2] AS value FROM opp
  UNION ALL SELECT 'opposites', line_no, 1, p[2], p[1] FROM opp
  UNION ALL SELECT 'slang', line_no, 0, string_split(line, '-')[1],
                   replace(string_split(line, '-')[2], '  ', '')
            FROM l WHERE lexicon = 'slang' AND len(string_split(line, '-')) >= 2),
latest AS (SELECT lexicon, term, arg_max(value, line_no * 2 + step) AS value
           FROM pairs GROUP BY lexicon, term)
SELECT lexicon, term, value FROM words UNION ALL SELECT lexicon, term, value FROM latest"""

_MEASURES = ["post_share", "user_share", "popularity", "attitude", "sentimentality",
             "controversiality"]

ENTITY_PROFILE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {m} AS value FROM ({ENTITY_PROFILE_SQL})" for m in _MEASURES)

ENTITY_CONNECTEDNESS_REPORT_SQL = f"""
WITH d AS ({DIRECT_CONNECTEDNESS_SQL}), i AS ({INDIRECT_CONNECTEDNESS_SQL})
SELECT 'direct' AS measure, d.direct AS value FROM d
UNION ALL SELECT 'indirect', i.indirect FROM i
UNION ALL SELECT 'total', (d.direct + i.indirect) / 2 FROM d, i"""

ENTITY_NETWORKS_REPORT_SQL = f"""
SELECT 'k' AS network, other_id, score, rank FROM ({K_NETWORK_SQL})
UNION ALL SELECT 'positive', other_id, score, rank FROM ({POSITIVE_NETWORK_SQL})
UNION ALL SELECT 'negative', other_id, score, rank FROM ({NEGATIVE_NETWORK_SQL})"""
