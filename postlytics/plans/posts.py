"""Jobs that select, parse and label archived posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics import DEFAULT_TZ
from postlytics.functions.text import clean_text, split_tokens
from postlytics.functions.times import (export_label, first_seen_label, hour_label,
                                        local_time, parse_feed_time)
from postlytics.operators import posts as P
from postlytics.plans.sql_fragments import CLEAN, FEED_TS, TOKENS, TRIMMED, timed_english_sql
from postlytics.sources.tables import read_table


def filter_english_posts(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Archived posts with text in exactly ``lang``: (post_id, text, raw created_at)."""
    return P.english_posts(read_table(spark, tables_dir, "tweets"), lang)


def project_post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts with the feed-detected hashtag structs, not exploded."""
    tweets = read_table(spark, tables_dir, "tweets")
    return P.filter_language(tweets).select(
        F.col("id").alias("post_id"), "text", "created_at",
        F.col("entities.hashtags").alias("hashtags"))


def drop_missing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts whose creation time is neither null nor empty."""
    return P.drop_missing_time(filter_english_posts(spark, tables_dir))


def parse_post_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row with its creation instant ``ts`` (null when it does not parse)."""
    tweets = read_table(spark, tables_dir, "tweets")
    return tweets.select("id", "created_at", parse_feed_time(F.col("created_at")).alias("ts"))


def localize_post_time(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every archive row's instant and its wall clock in ``tz``."""
    parsed = parse_post_time(spark, tables_dir)
    return parsed.select("id", "ts", local_time(F.col("ts"), tz).alias("local"))


def format_time_labels(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Export, first-seen and hour labels of each parsable creation time in ``tz``."""
    parsed = parse_post_time(spark, tables_dir).where(F.col("ts").isNotNull())
    ts = F.col("ts")
    return parsed.select("id", export_label(ts, tz).alias("export_label"),
                         first_seen_label(ts, tz).alias("first_seen_label"),
                         hour_label(ts, tz).alias("hour_label"))


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English post text with punctuation, control characters and digits deleted, lower-cased."""
    return filter_english_posts(spark, tables_dir).select(
        "post_id", "text", clean_text(F.col("text")).alias("clean"))


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of each English post."""
    return clean_post_text(spark, tables_dir).select(
        "post_id", split_tokens(F.col("clean")).alias("tokens"))


def timed_english(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """English posts whose creation time parses, with ``ts`` and ``local`` added."""
    return P.timed_posts(read_table(spark, tables_dir, "tweets"), tz)


def recent_window_posts(spark: SparkSession, tables_dir: str, now: str = "2024-04-03 05:00:00",
                        minutes: int = 5, tz: str = DEFAULT_TZ) -> DataFrame:
    """English posts created strictly after ``now - minutes`` (local), no upper bound."""
    timed = timed_english(spark, tables_dir, tz)
    return P.filter_recent(timed, now, minutes).select(
        F.col("id").alias("post_id"), "text", F.col("local").alias("created_at"))


def directed_posts(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """English, timed posts addressed to an account (trimmed text starts with '@')."""
    return P.directed_posts(timed_english(spark, tables_dir, tz)).select(
        F.col("id").alias("post_id"), "text", F.col("local").alias("created_at"))


# Reference SQL (DuckDB) restating each job above.

ENGLISH_POSTS_SQL = "SELECT id AS post_id, text, created_at FROM tweets WHERE text IS NOT NULL AND lang = 'en'"
POSTS_WITH_TIME_TEXT_SQL = ENGLISH_POSTS_SQL + " AND created_at IS NOT NULL AND created_at <> ''"
PARSED_POST_TIME_SQL = f"SELECT id, created_at, {FEED_TS.format(c='created_at')} AS ts FROM tweets"
LOCALIZED_POST_TIME_SQL = f"SELECT id, ts, ts + INTERVAL 5 HOUR AS local FROM ({PARSED_POST_TIME_SQL})"
TIME_LABELS_SQL = f"""SELECT id,
  strftime(ts + INTERVAL 5 HOUR, '%a %b %d %H:%M:%S +0500 %Y') AS export_label,
  strftime(ts + INTERVAL 5 HOUR, '%a %b-%d, %Y  %H:%M:%S PKT') AS first_seen_label,
  strftime(ts + INTERVAL 5 HOUR, '%b-%d, %I%p') AS hour_label
FROM ({PARSED_POST_TIME_SQL}) WHERE ts IS NOT NULL"""
CLEANED_TEXT_SQL = f"SELECT post_id, text, {CLEAN.format(t='text')} AS clean FROM ({ENGLISH_POSTS_SQL})"
POST_TOKENS_SQL = f"SELECT post_id, {TOKENS.format(c='clean')} AS tokens FROM ({CLEANED_TEXT_SQL})"
RECENT_POSTS_SQL = f"""SELECT id AS post_id, text, local AS created_at FROM ({timed_english_sql()})
WHERE local > TIMESTAMP '2024-04-03 05:00:00' - INTERVAL 5 MINUTE"""
DIRECTED_POSTS_SQL = f"""SELECT id AS post_id, text, local AS created_at FROM ({timed_english_sql()})
WHERE starts_with({TRIMMED.format(t='text')}, '@')"""
POST_ENTITY_HASHTAGS_SQL = ("SELECT id AS post_id, text, created_at, entities.hashtags AS hashtags "
                            "FROM tweets WHERE text IS NOT NULL AND lang = 'en'")
