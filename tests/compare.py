"""Bag comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

POST_TABLES = ("tweets", "feed_lines", "topic_messages", "minute_counts", "rated_posts",
               "followed_accounts", "lexicon_lines", "trend_terms")


def data_dir(sf: str) -> str:
    """Folder of one scale factor below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in POST_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict(recursive=False).items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, bool):
        return int(v)
    return v


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_bag(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, show: int = 5) -> str:
    extra = spark_rows - duck_rows
    missing = duck_rows - spark_rows
    if not extra and not missing:
        return ""
    return (f"spark {sum(spark_rows.values())} rows, duckdb {sum(duck_rows.values())} rows; "
            f"only in spark: {list(extra.items())[:show]}; only in duckdb: {list(missing.items())[:show]}")
