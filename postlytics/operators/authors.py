"""Author activity: followed accounts, most active authors, distinct authors, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.operators.common import top_k_per_group


def archive_links(tweets: DataFrame) -> DataFrame:
    """(id, how, account) for each way a post involves an account: by, reply, repost."""
    links = F.array(
        F.struct(F.lit("by").alias("how"), F.col("user.id").alias("account")),
        F.struct(F.lit("reply").alias("how"), F.col("in_reply_to_user_id").alias("account")),
        F.struct(F.lit("repost").alias("how"), F.col("retweeted_status.user.id").alias("account")))
    return (tweets.where(F.col("id").isNotNull())
            .select("id", F.inline(links))
            .where(F.col("account").isNotNull()))


def followed_activity(tweets: DataFrame, followed: DataFrame) -> DataFrame:
    """Per followed account: distinct posts it wrote, received as replies, had reposted.

    Links are semi-joined to the account list first, then
    de-duplicated on (id, how, account) so copies of a post count once; the final
    count per account combines map-side, so a very active account is no hot spot.
    """
    accounts = followed.select(F.col("account_id").alias("account"))
    pairs = archive_links(tweets).join(accounts, "account", "left_semi").distinct()
    counts = pairs.groupBy("account").agg(
        F.count_if(F.col("how") == "by").alias("posts_by"),
        F.count_if(F.col("how") == "reply").alias("replies_to"),
        F.count_if(F.col("how") == "repost").alias("reposts_of"))
    joined = followed.join(counts, followed["account_id"] == counts["account"], "left")
    return joined.select("account_id", "screen_name",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("posts_by", "replies_to", "reposts_of")])


def top_authors_daily(timed_posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most distinct posts per local day; ties by user_id."""
    per_author = (timed_posts.where(F.col("id").isNotNull() & F.col("user.id").isNotNull())
                  .select(F.to_date("local").alias("day"), F.col("user.id").alias("user_id"), "id")
                  .distinct()
                  .groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("posts")))
    ranked = top_k_per_group(per_author, ["day"], [F.col("posts").desc(), F.col("user_id").asc()],
                             k)
    return ranked.select("day", F.col("rank").cast("int"), "user_id", "posts")


def approx_distinct_authors_daily(timed_posts: DataFrame, lg_k: int = 16) -> DataFrame:
    """(day, rows, authors): exact rows and a mergeable HLL estimate of distinct authors."""
    posts = timed_posts.where(F.col("id").isNotNull() & F.col("user.id").isNotNull())
    return posts.groupBy(F.to_date("local").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user.id"), lg_k)).alias("authors"))


def posts_by(posts: DataFrame, followed: DataFrame) -> DataFrame:
    """Posts written by followed accounts, with ``account_id``."""
    return posts.join(followed.select("account_id"), F.col("user.id") == F.col("account_id"))


def author_sentiment_daily(mine: DataFrame) -> DataFrame:
    """Per local day and account of scored posts: posts, positive, negative and mean score."""
    s = F.col("score")
    return mine.groupBy(F.to_date("local").alias("day"), "account_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(s > 0).alias("positive"),
        F.count_if(s < 0).alias("negative"), F.avg(s).alias("mean_score"))


def duplicate_ids(tweets: DataFrame) -> DataFrame:
    """Post ids held more than once: copies, distinct days, first and last day."""
    return (tweets.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("copies"),
                               F.count_distinct("dt").alias("days"),
                               F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
            .where(F.col("copies") >= 2))


def archive_post_rows(tweets: DataFrame) -> DataFrame:
    """Flat post rows with a non-null id, ready to merge into the post table."""
    return tweets.where(F.col("id").isNotNull()).select(
        "id", "created_at", "lang", "text", F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("in_reply_to_user_id").alias("reply_to"),
        F.col("retweeted_status.id").alias("repost_of"), "dt")


def name_spells(posts: DataFrame) -> DataFrame:
    """(user_id, spell, screen_name, valid_from, valid_to, posts) of posts (id, ts, user_id, screen_name).

    A spell is a longest run of an account's posts, by time and then id, under one exact name.
    Runs are first found within each account's hours, so that a very active account is spread
    over many tasks; only its hourly runs then meet, where those that go on are joined.
    """
    known = posts.where("user_id IS NOT NULL AND screen_name IS NOT NULL AND ts IS NOT NULL")
    hour = F.floor(F.unix_micros("ts") / 3_600_000_000)

    def numbered_runs(rows: DataFrame, keys: list[str], col: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("ts", "id")
        starts = F.lag("screen_name").over(order).eqNullSafe(F.col("screen_name"))
        return rows.withColumn("_starts", (~starts).cast("long")).withColumn(col, F.sum("_starts").over(order))

    hourly = numbered_runs(known.select("id", "ts", "user_id", "screen_name", hour.alias("_hour")), ["user_id", "_hour"], "_run")
    first = F.min(F.struct("ts", "id")).alias("_first")
    runs = (hourly.groupBy("user_id", "_hour", "_run", "screen_name").agg(first, F.count(F.lit(1)).alias("posts"))
            .select("user_id", "screen_name", "posts", "_first.ts", "_first.id"))
    spells = (numbered_runs(runs, ["user_id"], "spell").groupBy("user_id", "spell", "screen_name")
              .agg(F.min("ts").alias("valid_from"), F.sum("posts").alias("posts")))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("spell"))
    return spells.select("user_id", F.col("spell").cast("int"), "screen_name", "valid_from", following.alias("valid_to"), "posts")


def repost_reach(posts: DataFrame) -> DataFrame:
    """(post_id, author_id, text, reposts, accounts, first_repost, last_repost) of every reposted post.

    ``posts`` has one row per id with user_id, text, repost_of and ``local``, its local time or null. Accounts are
    counted exactly, by way of distinct (post, account) pairs, so one viral post is counted in many tasks.
    """
    reach = posts.where("repost_of IS NOT NULL").groupBy(F.col("repost_of").alias("post_id")).agg(
        F.count(F.lit(1)).alias("reposts"), F.count_distinct("user_id").alias("accounts"),
        F.min("local").alias("first_repost"), F.max("local").alias("last_repost"))
    authors = posts.select(F.col("id").alias("post_id"), F.col("user_id").alias("author_id"), "text")
    return reach.join(authors, "post_id", "left").select(
        "post_id", "author_id", "text", "reposts", "accounts", "first_repost", "last_repost")
