"""Post selection and projection over the archive (``tweets``) and similar tables.

The archive is a bag: repeated rows stay repeated unless an operator says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics import DEFAULT_TZ
from postlytics.functions.text import directed_flag
from postlytics.functions.times import local_time, parse_feed_time
from postlytics.operators.common import where_once


def filter_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts with non-null text in exactly ``lang`` (case-sensitive; empty text kept)."""
    return posts.where(F.col("text").isNotNull() & (F.col("lang") == F.lit(lang)))


def english_posts(tweets: DataFrame, lang: str = "en") -> DataFrame:
    """(post_id, text, created_at) of posts in ``lang``, created_at as the raw feed string."""
    return filter_language(tweets, lang).select(F.col("id").alias("post_id"), "text", "created_at")


def with_times(posts: DataFrame, tz: str = DEFAULT_TZ, time_col: str = "created_at") -> DataFrame:
    """Add ``ts`` (instant parsed from the feed string) and ``local`` (wall clock in tz)."""
    ts = parse_feed_time(F.col(time_col))
    return posts.withColumn("ts", ts).withColumn("local", local_time(F.col("ts"), tz))


def timed_posts(tweets: DataFrame, tz: str = DEFAULT_TZ, lang: str | None = "en") -> DataFrame:
    """Posts (in ``lang`` unless None) whose creation time parses, with ``ts`` and ``local``."""
    base = filter_language(tweets, lang) if lang is not None else tweets
    return where_once(with_times(base, tz), F.col("ts").isNotNull())


def drop_missing_time(posts: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Drop rows whose time text is null or empty; blank or unparsable text stays."""
    t = F.col(time_col)
    return posts.where(t.isNotNull() & (t != ""))


def filter_recent(posts: DataFrame, now: str, minutes: int = 5, local_col: str = "local") -> DataFrame:
    """Posts with local time strictly after ``now - minutes``; no upper bound."""
    cutoff = F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(mins=F.lit(minutes))
    return where_once(posts, F.col(local_col) > cutoff)


def directed_posts(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Posts whose trimmed text starts with '@' ('RT @x' does not)."""
    return posts.where(directed_flag(F.col(text_col)) == 1)


def query_posts(posts: DataFrame, sql: str, view: str = "posts") -> DataFrame:
    """Expose ``posts`` as temporary view ``view`` and run ``sql`` over it; Catalyst
    plans the SQL exactly as it would the equivalent DataFrame calls."""
    posts.createOrReplaceTempView(view)
    return posts.sparkSession.sql(sql)
