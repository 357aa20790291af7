"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ["posts", "post_lines", "labeled_texts", "lexicon_lines", "watchlist_entries"]


def tables_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    import decimal
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_df, sql: str, folder: str, digits: int = 9) -> str | None:
    """None when the Spark rows equal the SQL rows as multisets; else a message."""
    cols, expected = duckdb_rows(sql, folder)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} sql {cols}"
    got = normalise(spark_df.collect(), digits)
    exp = normalise(expected, digits)
    if got == exp:
        return None
    missing = [r for r in exp if r not in got][:3]
    extra = [r for r in got if r not in exp][:3]
    return (f"{len(got)} rows vs {len(exp)} expected; missing {missing}; unexpected {extra}")
