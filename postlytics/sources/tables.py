"""The input tables, one Parquet dataset per name under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POST_TABLES = ("tweets", "feed_lines", "topic_messages", "minute_counts", "rated_posts",
               "followed_accounts", "lexicon_lines", "trend_terms")

def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
