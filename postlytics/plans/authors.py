"""Author and archive-integrity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics import DEFAULT_TZ
from postlytics.operators import authors as A
from postlytics.operators import posts as P
from postlytics.operators.influence import influence, repost_links
from postlytics.operators.sentiment import score_posts
from postlytics.plans.posts import timed_english
from postlytics.plans.sentiment import word_sets
from postlytics.plans.sql_fragments import FEED_TS, scored_cte, timed_english_sql
from postlytics.sources import keyed
from postlytics.sources.tables import read_table
from postlytics.sources.workspace import run_dir


def followed_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per followed account: distinct posts written, replied to and reposted."""
    return A.followed_activity(read_table(spark, tables_dir, "tweets"),
                               read_table(spark, tables_dir, "followed_accounts"))


def _timed_any_language(spark, tables_dir, tz):
    return P.timed_posts(read_table(spark, tables_dir, "tweets"), tz, lang=None)


def top_authors_daily(spark: SparkSession, tables_dir: str, k: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``k`` most active authors of each local day by distinct posts."""
    return A.top_authors_daily(_timed_any_language(spark, tables_dir, tz), k)


def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day: rows and estimated distinct authors."""
    return A.approx_distinct_authors_daily(_timed_any_language(spark, tables_dir, tz))


def author_sentiment_daily(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day and followed account: class counts and mean score of English posts."""
    mine = A.posts_by(timed_english(spark, tables_dir, tz), read_table(spark, tables_dir, "followed_accounts"))
    return A.author_sentiment_daily(score_posts(mine, word_sets(spark, tables_dir)))


def duplicate_post_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids the archive holds more than once, with copies and days."""
    return A.duplicate_ids(read_table(spark, tables_dir, "tweets"))


def merge_posts(spark: SparkSession, tweets: DataFrame, table_root: str, buckets: int = 256) -> DataFrame:
    """Upsert archive rows into the post table at ``table_root``: one row per id, the
    earliest-arrived copy (smallest dt) wins. Rows that arrived after all stored copies only
    add files; otherwise the id buckets the rows touch are rewritten. Merging the same rows
    again leaves the table unchanged."""
    return keyed.merge_first(spark, table_root, A.archive_post_rows(tweets), "dt", ["id"], buckets)


def dedupe_archive_posts(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the whole archive into the post table and return the table."""
    root = table_root or run_dir(spark, "posts-table")
    return merge_posts(spark, read_table(spark, tables_dir, "tweets"), root)


def _posts_once(spark: SparkSession, tables_dir: str, tz: str) -> DataFrame:
    """One row per post id, the one that the post table keeps, with ``ts`` and ``local``, null where the time doesn't parse."""
    posts = keyed.keep_first_by("dt", ["id"])(A.archive_post_rows(read_table(spark, tables_dir, "tweets")))
    return P.with_times(posts, tz)


def screen_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which screen name each account used when."""
    return A.name_spells(_posts_once(spark, tables_dir, DEFAULT_TZ))


def repost_reach(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Reposts, reposting accounts and time span of every reposted post."""
    return A.repost_reach(_posts_once(spark, tables_dir, tz))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account that reposts or is reposted, ranked by whose posts are passed on by influential accounts."""
    return influence(repost_links(read_table(spark, tables_dir, "tweets")))


# Reference SQL (DuckDB) restating each job above.
FOLLOWED_ACTIVITY_SQL = """WITH p AS (SELECT DISTINCT id, "user".id AS u, in_reply_to_user_id AS r,
  retweeted_status."user".id AS s FROM tweets WHERE id IS NOT NULL)
SELECT f.account_id, f.screen_name,
  (SELECT count(DISTINCT id) FROM p WHERE u = f.account_id) AS posts_by,
  (SELECT count(DISTINCT id) FROM p WHERE r = f.account_id) AS replies_to,
  (SELECT count(DISTINCT id) FROM p WHERE s = f.account_id) AS reposts_of
FROM followed_accounts f"""
TOP_AUTHORS_SQL = f"""WITH p AS (SELECT CAST({FEED_TS.format(c='created_at')} + INTERVAL 5 HOUR AS DATE) AS day,
  "user".id AS user_id, id FROM tweets WHERE id IS NOT NULL AND "user".id IS NOT NULL
  AND {FEED_TS.format(c='created_at')} IS NOT NULL),
c AS (SELECT day, user_id, count(DISTINCT id) AS posts FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, user_id) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, posts FROM r WHERE rank <= 10"""
AUTHOR_SENTIMENT_SQL = f"""WITH {scored_cte(timed_english_sql())}
SELECT CAST(local AS DATE) AS day, "user".id AS account_id, count(*) AS posts,
  count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative,
  avg(score) AS mean_score
FROM scored WHERE "user".id IN (SELECT account_id FROM followed_accounts) GROUP BY 1, 2"""
DUPLICATE_IDS_SQL = """SELECT id, count(*) AS copies, count(DISTINCT dt) AS days, min(dt) AS first_dt, max(dt) AS last_dt
FROM tweets WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""
DEDUPED_POSTS_SQL = """SELECT DISTINCT ON (id) id, created_at, lang, text, "user".id AS user_id,
  "user".screen_name AS screen_name, in_reply_to_user_id AS reply_to, retweeted_status.id AS repost_of, dt
FROM tweets WHERE id IS NOT NULL
ORDER BY id, dt NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST, text NULLS FIRST, user_id NULLS FIRST,
  screen_name NULLS FIRST, reply_to NULLS FIRST, repost_of NULLS FIRST"""
SCREEN_NAMES_SQL = f"""WITH p AS (SELECT id, user_id, screen_name, {FEED_TS.format(c='created_at')} AS ts FROM ({DEDUPED_POSTS_SQL})),
k AS (SELECT * FROM p WHERE user_id IS NOT NULL AND screen_name IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, lag(screen_name) OVER (PARTITION BY user_id ORDER BY ts, id) IS DISTINCT FROM screen_name AS starts FROM k),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS spell FROM f),
s AS (SELECT user_id, CAST(spell AS INTEGER) AS spell, any_value(screen_name) AS screen_name, min(ts) AS valid_from, count(*) AS posts
      FROM n GROUP BY user_id, spell)
SELECT user_id, spell, screen_name, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY spell) AS valid_to, posts FROM s"""
REPOST_REACH_SQL = f"""WITH p AS (SELECT *, {FEED_TS.format(c='created_at')} + INTERVAL 5 HOUR AS local FROM ({DEDUPED_POSTS_SQL})),
r AS (SELECT repost_of, count(*) AS reposts, count(DISTINCT user_id) AS accounts, min(local) AS first_repost, max(local) AS last_repost
      FROM p WHERE repost_of IS NOT NULL GROUP BY 1)
SELECT r.repost_of AS post_id, p.user_id AS author_id, p.text, reposts, accounts, first_repost, last_repost
FROM r LEFT JOIN p ON p.id = r.repost_of"""
