"""Hashtag tracking: matching, totals, repost shares, hourly volume and trends.

Tags are extracted from the text as written (not from the feed's entities). A
matching post is one row; repeats of a post row count each time.
"""

from __future__ import annotations

import re

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics import DEFAULT_TZ
from postlytics.functions.text import (carried_tags, directed_flag, extract_hashtags,
                                       has_tag_substring, has_whole_tag, repost_flag)
from postlytics.functions.times import first_seen_label, floor_local, local_time, trunc_local
from postlytics.operators.common import top_k_per_group

RETWEET_LABEL = "Re-tweets"
ORIGINAL_LABEL = "Original"


def busiest_detected_tag(tweets: DataFrame) -> str | None:
    """'#' plus the feed-detected tag text occurring most often in the archive (ties go
    to the smallest text); None when no post has a detected tag. One aggregation whose
    top row is read."""
    texts = tweets.select(F.explode(F.col("entities.hashtags.text")).alias("t")).where(F.col("t").isNotNull())
    top = (texts.groupBy("t").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("t").asc()).limit(1).collect())
    return f"#{top[0].t}" if top else None


def with_hashtags(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tags``: hashtags as written, in text order."""
    return posts.withColumn("tags", extract_hashtags(F.col(text_col)))


def with_flags(posts: DataFrame, mode: str = "contains") -> DataFrame:
    """Add ``is_rt``, ``is_original`` and ``directed`` (0/1 ints)."""
    rt = repost_flag(F.col("text"), mode)
    return (posts.withColumn("is_rt", rt).withColumn("is_original", 1 - rt)
            .withColumn("directed", directed_flag(F.col("text"))))


def match_hashtag(posts: DataFrame, tag: str, substring: bool = False, regex: bool = False) -> DataFrame:
    """Posts carrying ``tag``: as a whole tag (default), as any substring of a tag, or,
    with ``regex=True``, where some tag matches ``tag`` as a Java regular expression."""
    tags = extract_hashtags(F.col("text"))
    if regex:
        test = F.exists(tags, lambda t: t.rlike(tag))
    else:
        test = has_tag_substring(tags, tag) if substring else has_whole_tag(tags, tag)
    return posts.where(test)


def _percent(part: str, total: str):
    return F.bround(F.try_divide(F.col(part) * F.lit(100.0), F.col(total)), 2)


def summarize(flagged: DataFrame, *group_cols: str, extra_aggs: tuple = ()) -> DataFrame:
    """total, originals, reposts, directed and the two shares, per group (or overall)."""
    aggs = [F.count(F.lit(1)).alias("total"),
            F.coalesce(F.sum("is_original"), F.lit(0)).cast("bigint").alias("originals"),
            F.coalesce(F.sum("is_rt"), F.lit(0)).cast("bigint").alias("reposts"),
            F.coalesce(F.sum("directed"), F.lit(0)).cast("bigint").alias("directed"), *extra_aggs]
    grouped = flagged.groupBy(*group_cols).agg(*aggs) if group_cols else flagged.agg(*aggs)
    return (grouped.withColumn("pct_original", _percent("originals", "total"))
            .withColumn("pct_repost", _percent("reposts", "total")))


def type_counts(flagged: DataFrame) -> DataFrame:
    """(tweet_type, n): matching posts per label; an absent label has no row."""
    label = F.when(F.col("is_rt") == 1, F.lit(RETWEET_LABEL)).otherwise(F.lit(ORIGINAL_LABEL))
    return flagged.groupBy(label.alias("tweet_type")).agg(F.count(F.lit(1)).alias("n"))


def hourly(flagged: DataFrame, local_col: str = "local") -> DataFrame:
    """(hour, retweets, originals) per local hour with a match."""
    return (flagged.groupBy(trunc_local("hour", F.col(local_col)).alias("hour"))
            .agg(F.sum("is_rt").cast("bigint").alias("retweets"),
                 F.sum("is_original").cast("bigint").alias("originals")))


def hourly_long(hours: DataFrame) -> DataFrame:
    """Long form (hour, variable, value); zero values stay as rows."""
    wide = hours.select("hour", F.col("retweets").alias(RETWEET_LABEL),
                        F.col("originals").alias(ORIGINAL_LABEL))
    return wide.unpivot("hour", [RETWEET_LABEL, ORIGINAL_LABEL], "variable", "value")


def first_seen(matched: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row: earliest local time among matches and its label; nulls with no match."""
    earliest = matched.agg(F.min("ts").alias("ts"))
    return earliest.select(
        local_time(F.col("ts"), tz).alias("first_seen"),
        first_seen_label(F.col("ts"), tz).alias("label"))


class HashtagReport(NamedTuple):
    """The tracker's outputs for one tag, all from the same matched posts."""

    summary: DataFrame
    type_counts: DataFrame
    hourly_long: DataFrame


def hashtag_report(timed_posts: DataFrame, tag: str, tz: str = DEFAULT_TZ) -> HashtagReport:
    """Match ``tag`` once into a per-hour table (reposts, originals, directed posts and
    the earliest instant of each local hour), checkpoint that small table in the shared
    folder, and derive the one-row summary, the type counts and the long hourly table
    from it. The posts are scanned and matched exactly once whatever is read later."""
    matched = with_flags(match_hashtag(timed_posts, tag))
    per_hour = (matched.groupBy(trunc_local("hour", F.col("local")).alias("hour"))
                .agg(F.sum("is_rt").cast("bigint").alias("retweets"),
                     F.sum("is_original").cast("bigint").alias("originals"),
                     F.sum("directed").cast("bigint").alias("directed"),
                     F.min("ts").alias("first_ts"))
                .checkpoint(eager=True))
    totals = per_hour.agg(
        F.coalesce(F.sum(F.col("retweets") + F.col("originals")), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("originals"), F.lit(0)).cast("bigint").alias("originals"),
        F.coalesce(F.sum("retweets"), F.lit(0)).cast("bigint").alias("reposts"),
        F.coalesce(F.sum("directed"), F.lit(0)).cast("bigint").alias("directed"),
        F.min("first_ts").alias("first_ts"))
    summary = totals.select(
        F.lit(tag).alias("tag"), "total", "originals", "reposts", "directed",
        _percent("originals", "total").alias("pct_original"), _percent("reposts", "total").alias("pct_repost"),
        first_seen_label(F.col("first_ts"), tz).alias("first_seen_label"))
    types = totals.select(F.explode(F.array(
        F.struct(F.lit(RETWEET_LABEL).alias("tweet_type"), F.col("reposts").alias("n")),
        F.struct(F.lit(ORIGINAL_LABEL).alias("tweet_type"), F.col("originals").alias("n")))).alias("t")) \
        .select("t.tweet_type", "t.n").where(F.col("n") > 0)
    return HashtagReport(summary, types, hourly_long(per_hour.select("hour", "retweets", "originals")))


def explode_carried_tags(posts: DataFrame) -> DataFrame:
    """One row per (post row, carried tag core)."""
    return posts.withColumn("tag", F.explode(carried_tags(extract_hashtags(F.col("text")))))


def summary_all_tags(timed_posts: DataFrame) -> DataFrame:
    """The hashtag summary for every carried tag at once, combined map-side."""
    per_tag = with_flags(explode_carried_tags(timed_posts))
    return summarize(per_tag, "tag")


#: Parts that the pairs of one tag are spread over when they meet its total.
PAIR_PARTS = 32


def tag_pairs(posts: DataFrame) -> DataFrame:
    """(tag_a, tag_b, posts, posts_a, posts_b): how many posts carry both tags, and each of them at all.

    A post counts once for each pair of its different tags. The pairs of a tag that
    most posts carry are spread over several tasks, each with a copy of the tag's total.
    """
    tags = posts.select(F.array_sort(carried_tags(extract_hashtags(F.col("text")))).alias("tags"))
    totals = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("total"))
    parts = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PAIR_PARTS - 1))))
    with_later = F.transform("tags", lambda tag, i: F.struct(tag.alias("tag_a"), F.slice("tags", i + 2, F.size("tags")).alias("later")))
    pairs = (tags.where(F.size("tags") > 1).select(F.inline(with_later)).select("tag_a", F.explode("later").alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))
    for tag, other, total in (("tag_a", "tag_b", "posts_a"), ("tag_b", "tag_a", "posts_b")):
        found = parts.select(F.col("tag").alias(tag), "part", F.col("total").alias(total))
        pairs = pairs.withColumn("part", F.pmod(F.hash(other), F.lit(PAIR_PARTS))).join(found, [tag, "part"]).drop("part")
    return pairs.select("tag_a", "tag_b", "posts", "posts_a", "posts_b")


def trending(timed_posts: DataFrame, every_minutes: int = 15, k: int = 35) -> DataFrame:
    """Top ``k`` exact tags per local period by posts carrying them; ties by tag."""
    per_post = timed_posts.select(
        floor_local(F.col("local"), every_minutes).alias("period_start"),
        F.explode(F.array_distinct(extract_hashtags(F.col("text")))).alias("tag"))
    counts = per_post.groupBy("period_start", "tag").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k_per_group(counts, ["period_start"], [F.col("posts").desc(), F.col("tag").asc()],
                             k)
    return ranked.select("period_start", F.col("rank").cast("int"), "tag", "posts")


def term_volume(timed_posts: DataFrame, terms: list[tuple[int, str]]) -> DataFrame:
    """(line_no, posts) for a small list of (line_no, term).

    A '#' term counts posts carrying it as a whole tag; any other term counts posts
    whose lower-cased text contains it. For a term that is '#' plus letters, digits
    and underscores, a whole-tag match means exactly that the term is one of the
    post's carried tag cores, so those terms are an equi-join on the exploded cores
    (one row per post and distinct core). The remaining terms are tested per post.
    """
    spark = timed_posts.sparkSession
    core_terms = [(n, t) for n, t in terms if re.fullmatch(r"#[\w]+", t)]
    other_terms = [(n, t) for n, t in terms if (n, t) not in core_terms]
    parts = []
    if core_terms:
        wanted = spark.createDataFrame(core_terms, "line_no int, tag string")
        cores = timed_posts.select(F.explode(carried_tags(extract_hashtags(F.col("text")))).alias("tag"))
        parts.append(cores.join(wanted, "tag").select("line_no"))
    if other_terms:
        tagged = timed_posts.select(extract_hashtags(F.col("text")).alias("tags"),
                                    F.lower(F.col("text")).alias("lowered"))
        hits = [F.when(has_whole_tag(F.col("tags"), t) if t.startswith("#")
                       else F.col("lowered").contains(t.lower()), F.lit(n)) for n, t in other_terms]
        parts.append(tagged.select(F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("line_no")))
    if not parts:
        return spark.createDataFrame([], "line_no int, posts bigint")
    matched = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return matched.groupBy("line_no").agg(F.count(F.lit(1)).alias("posts"))


def approx_authors_per_tag(timed_posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """(tag, posts, authors): exact post rows and a mergeable HLL estimate of authors.

    The sketch is exact while a tag has few authors and within about 1% beyond;
    sketches combine map-side, so a hot tag costs no more than a cold one.
    """
    per_tag = explode_carried_tags(timed_posts)
    return per_tag.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user.id"), lg_k)).alias("authors"))


def sentiment_per_tag_daily(scored_posts: DataFrame) -> DataFrame:
    """(day, tag, positive, negative, neutral, mean_score) per local day and carried tag."""
    per_tag = explode_carried_tags(scored_posts).withColumn("day", F.to_date("local"))
    s = F.col("score")
    return per_tag.groupBy("day", "tag").agg(
        F.count_if(s > 0).alias("positive"), F.count_if(s < 0).alias("negative"),
        F.count_if(s == 0).alias("neutral"), F.avg(s).alias("mean_score"))
