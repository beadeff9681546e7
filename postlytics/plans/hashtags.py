"""Hashtag tracker jobs over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics import DEFAULT_TZ
from postlytics.operators import hashtags as H
from postlytics.operators.sentiment import score_posts
from postlytics.plans.posts import filter_english_posts, timed_english
from postlytics.plans.sentiment import word_sets
from postlytics.plans.sql_fragments import CARRIED, HASHTAGS, TRIMMED, scored_cte, timed_english_sql
from postlytics.sources.tables import read_table
from postlytics.sources.wordlists import load_trends as _load_trends


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, tags): hashtags as written in each English post."""
    posts = filter_english_posts(spark, tables_dir)
    return H.with_hashtags(posts).select("post_id", "tags")


def flag_reposts(spark: SparkSession, tables_dir: str, mode: str = "contains") -> DataFrame:
    """(post_id, is_rt, is_original) for each English post, by the text test."""
    flagged = H.with_flags(filter_english_posts(spark, tables_dir), mode)
    return flagged.select("post_id", "is_rt", "is_original")


def resolve_tag(spark: SparkSession, tables_dir: str, tag: str | None) -> str:
    """``tag`` itself, or when None the busiest feed-detected tag of the archive."""
    if tag is not None:
        return tag
    busiest = H.busiest_detected_tag(read_table(spark, tables_dir, "tweets"))
    return busiest if busiest is not None else "#"


def _matches(spark: SparkSession, tables_dir: str, tag: str | None, substring: bool, tz: str) -> DataFrame:
    return H.match_hashtag(timed_english(spark, tables_dir, tz), resolve_tag(spark, tables_dir, tag), substring)


def posts_with_hashtag(spark: SparkSession, tables_dir: str, tag: str | None = None,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """English, timed posts carrying ``tag`` as a whole tag."""
    return _matches(spark, tables_dir, tag, False, tz).select(
        F.col("id").alias("post_id"), "text", F.col("local").alias("created_at"))


def posts_with_hashtag_substring(spark: SparkSession, tables_dir: str, tag: str | None = None,
                                 tz: str = DEFAULT_TZ) -> DataFrame:
    """English, timed posts where some hashtag contains ``tag`` anywhere."""
    return _matches(spark, tables_dir, tag, True, tz).select(
        F.col("id").alias("post_id"), "text", F.col("local").alias("created_at"))


def _flagged_matches(spark, tables_dir, tag, tz):
    return H.with_flags(_matches(spark, tables_dir, tag, False, tz))


def hashtag_summary(spark: SparkSession, tables_dir: str, tag: str | None = None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """One row of totals and shares for ``tag``."""
    return H.summarize(_flagged_matches(spark, tables_dir, tag, tz)).select(
        "total", "originals", "reposts", "directed", "pct_original", "pct_repost")


def hashtag_type_counts(spark: SparkSession, tables_dir: str, tag: str | None = None,
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """Matching posts of ``tag`` per type label."""
    return H.type_counts(_flagged_matches(spark, tables_dir, tag, tz))


def hashtag_hourly(spark: SparkSession, tables_dir: str, tag: str | None = None,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    """Reposts and originals of ``tag`` per local hour."""
    return H.hourly(_flagged_matches(spark, tables_dir, tag, tz))


def hashtag_hourly_long(spark: SparkSession, tables_dir: str, tag: str | None = None,
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """The hourly volume in long form (hour, variable, value)."""
    return H.hourly_long(hashtag_hourly(spark, tables_dir, tag, tz))


def hashtag_first_seen(spark: SparkSession, tables_dir: str, tag: str | None = None,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """Earliest local time among the posts carrying ``tag``, and its label."""
    return H.first_seen(_matches(spark, tables_dir, tag, False, tz), tz)


def hashtag_report_tables(spark: SparkSession, tables_dir: str, tag: str | None = None,
                          tz: str = DEFAULT_TZ) -> H.HashtagReport:
    """The tracker's three outputs for ``tag`` from one shared match."""
    return H.hashtag_report(timed_english(spark, tables_dir, tz), resolve_tag(spark, tables_dir, tag), tz)


def hashtag_report(spark: SparkSession, tables_dir: str, tag: str | None = None,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    """The tracker's one-row report for ``tag`` (see :func:`hashtag_report_tables`)."""
    return hashtag_report_tables(spark, tables_dir, tag, tz).summary


def hashtag_summary_all_tags(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The hashtag summary for every carried tag."""
    return H.summary_all_tags(timed_english(spark, tables_dir, tz)).select(
        "tag", "total", "originals", "reposts", "directed", "pct_original", "pct_repost")


def hashtag_pairs(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Which hashtags posts carry together, and how often each occurs at all."""
    return H.tag_pairs(timed_english(spark, tables_dir, tz))


def trending_hashtags(spark: SparkSession, tables_dir: str, every_minutes: int = 15, k: int = 35,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Top ``k`` hashtags per ``every_minutes`` local period."""
    return H.trending(timed_english(spark, tables_dir, tz), every_minutes, k)


def load_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trending-terms list without its unused count column."""
    return _load_trends(read_table(spark, tables_dir, "trend_terms"))


def trend_terms_volume(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """English posts mentioning each listed trending term; zero for unmentioned terms."""
    trends = load_trends(spark, tables_dir)
    terms = [(r.line_no, r.term) for r in trends.collect()]
    counts = H.term_volume(timed_english(spark, tables_dir, tz), terms)
    joined = trends.join(counts, "line_no", "left")
    return joined.select("line_no", "term", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


def approx_distinct_authors_per_tag(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per carried tag: exact post rows and estimated distinct authors."""
    return H.approx_authors_per_tag(timed_english(spark, tables_dir, tz))


def sentiment_per_hashtag_daily(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day and carried tag: class counts and mean lexicon score."""
    scored = score_posts(timed_english(spark, tables_dir, tz), word_sets(spark, tables_dir))
    return H.sentiment_per_tag_daily(scored)


def repost_share_daily(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day: English posts, reposts and the repost share."""
    flagged = H.with_flags(timed_english(spark, tables_dir, tz))
    daily = flagged.groupBy(F.to_date("local").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("is_rt").cast("bigint").alias("reposts"))
    return daily.withColumn("pct_repost", F.bround(F.try_divide(F.col("reposts") * 100.0, F.col("posts")), 2))


# Reference SQL (DuckDB) restating each job above, for the default tag (the busiest one).
_BUSIEST = ("(SELECT '#' || t FROM (SELECT unnest(entities.hashtags).text AS t FROM tweets) WHERE t IS NOT NULL "
            "GROUP BY t ORDER BY count(*) DESC, t LIMIT 1)")
_TAGGED = f"SELECT *, {HASHTAGS.format(t='text')} AS tags FROM ({timed_english_sql()})"
_FLAGS = (f"CAST(contains(text, 'RT') AS INTEGER) AS is_rt, 1 - CAST(contains(text, 'RT') AS INTEGER) AS is_original, "
          f"CAST(starts_with({TRIMMED.format(t='text')}, '@') AS INTEGER) AS directed")
_MATCHED = (f"SELECT *, {_FLAGS} FROM ({_TAGGED}) "
            f"WHERE list_contains({CARRIED.format(tags='tags')}, {_BUSIEST})")
_SUMMARY_COLS = """count(*) AS total, CAST(coalesce(sum(is_original), 0) AS BIGINT) AS originals,
  CAST(coalesce(sum(is_rt), 0) AS BIGINT) AS reposts, CAST(coalesce(sum(directed), 0) AS BIGINT) AS directed,
  round_even(100.0 * sum(is_original) / nullif(count(*), 0), 2) AS pct_original,
  round_even(100.0 * sum(is_rt) / nullif(count(*), 0), 2) AS pct_repost"""
POST_HASHTAGS_SQL = f"SELECT id AS post_id, {HASHTAGS.format(t='text')} AS tags FROM tweets WHERE text IS NOT NULL AND lang = 'en'"
REPOST_FLAGS_SQL = ("SELECT id AS post_id, CAST(contains(text, 'RT') AS INTEGER) AS is_rt, "
                    "1 - CAST(contains(text, 'RT') AS INTEGER) AS is_original FROM tweets WHERE text IS NOT NULL AND lang = 'en'")
TAG_POSTS_SQL = f"SELECT id AS post_id, text, local AS created_at FROM ({_MATCHED})"
TAG_SUBSTRING_POSTS_SQL = (f"SELECT id AS post_id, text, local AS created_at FROM (SELECT *, {_BUSIEST} AS busiest FROM ({_TAGGED})) "
                           f"WHERE len(list_filter(tags, lambda t: contains(t, busiest))) > 0")
TAG_SUMMARY_SQL = f"SELECT {_SUMMARY_COLS} FROM ({_MATCHED})"
TAG_TYPE_COUNTS_SQL = (f"SELECT CASE WHEN is_rt = 1 THEN 'Re-tweets' ELSE 'Original' END AS tweet_type, count(*) AS n "
                       f"FROM ({_MATCHED}) GROUP BY 1")
TAG_HOURLY_SQL = (f"SELECT date_trunc('hour', local) AS hour, CAST(sum(is_rt) AS BIGINT) AS retweets, "
                  f"CAST(sum(is_original) AS BIGINT) AS originals FROM ({_MATCHED}) GROUP BY 1")
TAG_HOURLY_LONG_SQL = (f"SELECT hour, 'Re-tweets' AS variable, retweets AS value FROM ({TAG_HOURLY_SQL}) UNION ALL "
                       f"SELECT hour, 'Original', originals FROM ({TAG_HOURLY_SQL})")
TAG_FIRST_SEEN_SQL = (f"SELECT min(local) AS first_seen, strftime(min(local), '%a %b-%d, %Y  %H:%M:%S PKT') AS label "
                      f"FROM ({_MATCHED})")
TAG_REPORT_SQL = (f"SELECT {_BUSIEST} AS tag, {_SUMMARY_COLS}, "
                  f"strftime(min(local), '%a %b-%d, %Y  %H:%M:%S PKT') AS first_seen_label FROM ({_MATCHED})")
ALL_TAG_SUMMARY_SQL = (f"SELECT tag, {_SUMMARY_COLS} FROM (SELECT *, {_FLAGS}, unnest({CARRIED.format(tags='tags')}) AS tag "
                       f"FROM ({_TAGGED})) GROUP BY tag")
TRENDING_TAGS_SQL = f"""WITH p AS (
  SELECT date_trunc('hour', local) + to_minutes(CAST(15 * (minute(local) // 15) AS BIGINT)) AS period_start,
         unnest(list_distinct(tags)) AS tag FROM ({_TAGGED})),
c AS (SELECT period_start, tag, count(*) AS posts FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY posts DESC, tag) AS rank FROM c)
SELECT period_start, CAST(rank AS INTEGER) AS rank, tag, posts FROM r WHERE rank <= 35"""
TRENDS_SQL = "SELECT line_no, term FROM trend_terms"
REPOST_SHARE_SQL = f"""SELECT CAST(local AS DATE) AS day, count(*) AS posts, CAST(sum(is_rt) AS BIGINT) AS reposts,
  round_even(100.0 * sum(is_rt) / count(*), 2) AS pct_repost
FROM (SELECT *, {_FLAGS} FROM ({timed_english_sql()})) GROUP BY 1"""
TAG_SENTIMENT_DAILY_SQL = f"""WITH {scored_cte(timed_english_sql())},
tagged AS (SELECT CAST(local AS DATE) AS day, score, unnest({CARRIED.format(tags=HASHTAGS.format(t='text'))}) AS tag FROM scored)
SELECT day, tag, count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative,
  count(*) FILTER (WHERE score = 0) AS neutral, avg(score) AS mean_score FROM tagged GROUP BY 1, 2"""
# Restates the rule with a regular expression built per term: slow, for small tables.
TREND_VOLUME_BY_PATTERN_SQL = rf"""WITH p AS ({_TAGGED}),
m AS (SELECT t.line_no, count(*) AS n FROM p, trend_terms t WHERE CASE WHEN starts_with(t.term, '#')
    THEN len(list_filter(p.tags, lambda x: regexp_matches(x, '\Q' || t.term || '\E([^\p{{L}}\p{{N}}_]|$)'))) > 0
    ELSE contains(lower(p.text), lower(t.term)) END GROUP BY t.line_no)
SELECT t.line_no, t.term, coalesce(m.n, 0) AS posts FROM trend_terms t LEFT JOIN m USING (line_no)"""
# The same counts with '#word' terms tested as carried tag cores.
TREND_VOLUME_SQL = rf"""WITH p AS (SELECT *, {CARRIED.format(tags='tags')} AS cores FROM ({_TAGGED})),
m AS (SELECT t.line_no, count(*) AS n FROM p, trend_terms t WHERE CASE
    WHEN regexp_full_match(t.term, '#[\p{{L}}\p{{N}}_]+') THEN list_contains(p.cores, t.term)
    WHEN starts_with(t.term, '#')
    THEN len(list_filter(p.tags, lambda x: regexp_matches(x, '\Q' || t.term || '\E([^\p{{L}}\p{{N}}_]|$)'))) > 0
    ELSE contains(lower(p.text), lower(t.term)) END GROUP BY t.line_no)
SELECT t.line_no, t.term, coalesce(m.n, 0) AS posts FROM trend_terms t LEFT JOIN m USING (line_no)"""
TAG_PAIRS_SQL = f"""WITH p AS (SELECT row_number() OVER () AS post, {CARRIED.format(tags='tags')} AS tags FROM ({_TAGGED})),
t AS (SELECT post, unnest(tags) AS tag FROM p), n AS (SELECT tag, count(*) AS total FROM t GROUP BY tag)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, any_value(na.total) AS posts_a, any_value(nb.total) AS posts_b
FROM t a JOIN t b ON a.post = b.post AND a.tag < b.tag JOIN n na ON na.tag = a.tag JOIN n nb ON nb.tag = b.tag GROUP BY 1, 2"""
