"""Batch jobs over landed feed lines and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics import DEFAULT_TZ
from postlytics.operators.common import where_once
from postlytics.sources.feed import posts_of, quarantine_reason, with_involvement, with_object, with_parsed
from postlytics.sources.inferred import field_or_null, inferred_type
from postlytics.sources.tables import read_table
from postlytics.sources.workspace import run_dir
from postlytics.streaming.jobs import author_post_rows

FOLLOWED_TOPIC = "followed-posts"


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line that cannot become a usable post, with the first reason."""
    parsed = with_parsed(read_table(spark, tables_dir, "feed_lines"))
    flagged = parsed.withColumn("reason", quarantine_reason(parsed))
    return where_once(flagged, F.col("reason").isNotNull()).select("folder", "file_name", "landed_at", "line", "reason")


def quarantine_bad_feed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unusable landed lines, with their reasons, to their own table (appended,
    partitioned by landing folder) and return that table."""
    target = out_dir or run_dir(spark, "quarantine")
    quarantined_lines(spark, tables_dir).write.mode("append").partitionBy("folder").parquet(target)
    stored = spark.read.schema("file_name string, landed_at timestamp, line string, reason string, folder string") \
        .option("basePath", target).parquet(target)
    return stored.select("folder", "file_name", "landed_at", "line", "reason")


def feed_line_kinds_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines per landing folder and kind."""
    parsed = with_parsed(read_table(spark, tables_dir, "feed_lines"))
    return parsed.groupBy("folder", "kind").agg(F.count(F.lit(1)).alias("lines"))


def late_posts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder: posts, posts later than 5 minutes and 1 day, and the largest delay."""
    parsed = with_parsed(read_table(spark, tables_dir, "feed_lines"))
    posts = posts_of(parsed, DEFAULT_TZ, lang=None)
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("ts")) / 1_000_000)
    return (posts.withColumn("delay", delay).groupBy("folder")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("delay") > 300).alias("late_5m"),
                 F.count_if(F.col("delay") > 86_400).alias("late_1d"),
                 F.max("delay").cast("bigint").alias("max_delay_s")))


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages").where(F.col("topic") == topic)


def author_posts_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(time, username, tweet) of each topic post with text, any language."""
    return author_post_rows(_topic(spark, tables_dir, FOLLOWED_TOPIC))


def filter_followed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic posts by, replying to or reposting a followed account, and how."""
    parsed = with_parsed(_topic(spark, tables_dir, FOLLOWED_TOPIC), "value")
    posts = with_involvement(where_once(parsed, F.col("kind") == "post"),
                             read_table(spark, tables_dir, "followed_accounts")).where("how is not null")
    return posts.select("msg_offset", "part_no", F.col("j.id").alias("post_id"),
                        F.col("j.user.id").alias("user_id"), "how")


def followed_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed post lines with text that involve a followed account, unchanged."""
    parsed = with_parsed(read_table(spark, tables_dir, "feed_lines"))
    posts = where_once(parsed, (F.col("kind") == "post") & F.col("j.text").isNotNull())
    return with_involvement(posts, read_table(spark, tables_dir, "followed_accounts")).where("how is not null").select("line")


def publish_to_topic(lines: DataFrame, topic: str, bootstrap_servers: str | None = None,
                     stand_in_dir: str | None = None) -> None:
    """Send each line as one unkeyed message. With ``bootstrap_servers`` through Spark's
    Kafka sink; otherwise appended to a folder of records standing in for the topic, with
    an arrival time, the writing partition as ``part_no`` and a per-partition increasing
    ``msg_offset``, so the folder streams like the topic (``topic_records``)."""
    messages = lines.select(F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))
    if bootstrap_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if not stand_in_dir:
        raise ValueError("give bootstrap_servers or stand_in_dir")
    records = messages.select("key", "value", F.current_timestamp().alias("arrival"),
                              F.spark_partition_id().alias("part_no"),
                              F.monotonically_increasing_id().alias("msg_offset"), F.lit(topic).alias("topic"))
    records.write.mode("append").partitionBy("topic").parquet(stand_in_dir)


def read_topic_messages(spark: SparkSession, topic: str, stand_in_dir: str) -> DataFrame:
    """(key, value) of the messages in a stand-in topic folder."""
    return spark.read.parquet(stand_in_dir).where(F.col("topic") == topic).select("key", "value")


def publish_posts_to_topic(spark: SparkSession, tables_dir: str, topic: str = "followed-posts",
                           bootstrap_servers: str | None = None, stand_in_dir: str | None = None) -> DataFrame:
    """Publish landed posts involving followed accounts to ``topic`` and return the
    topic's messages (read back from the stand-in folder when no broker is given)."""
    target = stand_in_dir or (None if bootstrap_servers else run_dir(spark, "topic"))
    publish_to_topic(followed_feed_lines(spark, tables_dir), topic, bootstrap_servers, target)
    if bootstrap_servers:
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return raw.select(F.col("key").cast("string"), F.col("value").cast("string"))
    return read_topic_messages(spark, topic, target)


def scan_json_inferred(spark: SparkSession, path: str, record_type: str | None = None) -> DataFrame:
    """Read JSON-lines files into (record, is_delete, corrupt), blank lines skipped.

    ``record`` is a struct of every field that any object in the files has, nested ones
    included, with a type that holds all its values. A line that is not one JSON object has a
    null record and stands whole in ``corrupt``. Finding the type takes a pass of its own over
    the files; give ``record_type`` (a struct type as SQL text) where it is known.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = with_object(lines, "value").where("kind != 'empty'")
    record_type = record_type or inferred_type(parsed, "object")
    return parsed.select(F.try_variant_get("object", "$", record_type).alias("record"),
                         (F.col("kind") == "delete").alias("is_delete"),
                         F.when(F.col("kind") == "malformed", F.col("value")).alias("corrupt"))


def scan_posts(records: DataFrame) -> DataFrame:
    """The main post fields of scanned records; one that no record has is null throughout."""
    fields = {"id": "bigint", "created_at": "string", "lang": "string", "text": "string", "user.screen_name": "string"}
    return records.select(*(field_or_null(records, f"record.{path}", kind).alias(path.split(".")[-1])
                            for path, kind in fields.items()), "is_delete", "corrupt")


# Reference SQL (DuckDB) restating the batch jobs above.
_LINE_KIND = r"""CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'empty'
  WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed'
  WHEN json_exists(line, '$.delete') THEN 'delete'
  WHEN json_exists(line, '$.limit') THEN 'limit' ELSE 'post' END"""
_FEED_TS = "try_strptime(line ->> '$.created_at', '%a %b %d %H:%M:%S +0000 %Y')"
LINE_KINDS_SQL = f"SELECT folder, {_LINE_KIND} AS kind, count(*) AS lines FROM feed_lines GROUP BY 1, 2"
QUARANTINE_SQL = f"""SELECT folder, file_name, landed_at, line, reason FROM (
  SELECT *, CASE WHEN kind = 'empty' THEN 'empty' WHEN kind = 'malformed' THEN 'malformed'
    WHEN kind = 'delete' THEN 'delete_notice' WHEN kind = 'limit' THEN 'limit_notice'
    WHEN (line ->> '$.text') IS NULL THEN 'no_text' WHEN {_FEED_TS} IS NULL THEN 'bad_time' END AS reason
  FROM (SELECT *, {_LINE_KIND} AS kind FROM feed_lines)) WHERE reason IS NOT NULL"""
LATE_POSTS_SQL = f"""WITH p AS (SELECT folder, CAST(floor(epoch(landed_at) - epoch({_FEED_TS})) AS BIGINT) AS delay
  FROM (SELECT *, {_LINE_KIND} AS kind FROM feed_lines)
  WHERE kind = 'post' AND (line ->> '$.text') IS NOT NULL AND {_FEED_TS} IS NOT NULL)
SELECT folder, count(*) AS posts, count(*) FILTER (WHERE delay > 300) AS late_5m,
  count(*) FILTER (WHERE delay > 86400) AS late_1d, max(delay) AS max_delay_s FROM p GROUP BY folder"""
_TOPIC_POSTS = f"""SELECT *, value AS line FROM topic_messages WHERE topic = 'followed-posts'"""
_TOPIC_KINDED = f"SELECT * FROM (SELECT *, {_LINE_KIND} AS kind FROM ({_TOPIC_POSTS})) WHERE kind = 'post'"
TOPIC_AUTHOR_POSTS_SQL = f"""SELECT epoch_us(arrival) / 1000000.0 AS time, line ->> '$.user.screen_name' AS username,
  line ->> '$.text' AS tweet FROM ({_TOPIC_KINDED}) WHERE (line ->> '$.text') IS NOT NULL"""
_HOW = """CASE WHEN CAST(line ->> '$.user.id' AS BIGINT) IN (SELECT account_id FROM followed_accounts) THEN 'by'
  WHEN CAST(line ->> '$.in_reply_to_user_id' AS BIGINT) IN (SELECT account_id FROM followed_accounts) THEN 'reply'
  WHEN CAST(line ->> '$.retweeted_status.user.id' AS BIGINT) IN (SELECT account_id FROM followed_accounts) THEN 'repost'
  END"""
FOLLOWED_TOPIC_POSTS_SQL = f"""SELECT msg_offset, part_no, CAST(line ->> '$.id' AS BIGINT) AS post_id,
  CAST(line ->> '$.user.id' AS BIGINT) AS user_id, how
FROM (SELECT *, {_HOW} AS how FROM ({_TOPIC_KINDED})) WHERE how IS NOT NULL"""
PUBLISHED_POSTS_SQL = f"""SELECT CAST(NULL AS VARCHAR) AS key, line AS value
FROM (SELECT *, {_LINE_KIND} AS kind, {_HOW} AS how FROM feed_lines)
WHERE kind = 'post' AND (line ->> '$.text') IS NOT NULL AND how IS NOT NULL"""
