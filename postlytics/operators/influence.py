"""Which accounts' posts are passed on, and how influential that makes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rounds between two checkpoints, and so the most that a lost executor can cost.
ROUNDS = 6


def repost_links(tweets: DataFrame) -> DataFrame:
    """(source, target, weight): how many distinct posts of account ``source`` repost another account ``target``."""
    links = tweets.select("id", F.col("user.id").alias("source"), F.col("retweeted_status.user.id").alias("target"))
    # links to oneself and those with a null end drop out; each post id counts once
    return links.where("id IS NOT NULL AND source != target").distinct().groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def _with_next_term(scores: DataFrame, shares: DataFrame) -> DataFrame:
    """What every account received last is passed on along its links and added to the totals.

    An account's row in ``shares`` without a share leads to itself and keeps its figures, so that
    the scores are read once and a chain of rounds grows by one join and one aggregation each.
    """
    own, none = F.col("share").isNull(), F.lit(0.0)
    return (scores.join(shares, F.col("account_id") == F.col("source"))
            .select(F.col("target").alias("account_id"), F.when(own, F.col("total")).otherwise(none).alias("total"),
                    F.when(own, F.col("term")).otherwise(none).alias("before"), F.when(own, none).otherwise(F.col("term") * F.col("share")).alias("term"))
            .groupBy("account_id").agg((F.sum("total") + F.sum("term")).alias("total"), F.sum("before").alias("before"), F.sum("term").alias("term")))


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """(account_id, reposted, reposts, score): PageRank of every account in links (source, target, weight).

    An account passes ``damping`` of its score on to those it reposts, by weight, or to all
    accounts alike if it reposts nobody. What everyone receives alike is the same number for
    all, so it is left out while summing and only the final division brings it in: with A for
    the passing on along links, the scores are proportional to 1 + A1 + AA1 + ...

    Each round adds one term with one join and one aggregation. The rounds end once every score is
    proven to be within ``tolerance`` of itself: either the terms of all accounts shrink at
    so similar a rate that the rest can be added at once, or all that is still passed on adds up to too little.
    """
    def end(account: str, reposted: Column, reposts: Column) -> Column:
        return F.struct(F.col(account).alias("account_id"), reposted.alias("reposted"), reposts.alias("reposts"))

    weight, none = F.col("weight"), F.lit(0).cast("long")
    sums = (links.select(F.inline(F.array(end("source", none, weight), end("target", weight, none))))
            .groupBy("account_id").agg(F.sum("reposted").alias("reposted"), F.sum("reposts").alias("reposts")).checkpoint())
    given = sums.select(F.col("account_id").alias("source"), "reposts")
    shares = links.join(given, "source").select("source", "target", (damping * F.col("weight") / F.col("reposts")).alias("share"))
    markers = sums.select(F.col("account_id").alias("source"), F.col("account_id").alias("target"), F.lit(None).cast("double").alias("share"))
    shares = shares.unionByName(markers).checkpoint()
    scores = sums.select("account_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("term"))
    while True:
        for _ in range(ROUNDS):
            scores = _with_next_term(scores, shares)
        scores = scores.checkpoint()
        rate = F.when(F.col("before") > 0, F.col("term") / F.col("before")).when(F.col("term") > 0, F.lit(float("inf")))
        last = scores.agg(F.min(rate).alias("low"), F.max(rate).alias("high"), F.max(F.col("term") / F.col("total")).alias("share"),
                          F.sum("term").alias("term")).first()
        if not last.term or last.term * damping / (1 - damping) <= tolerance:
            break
        if last.high < 1:
            # terms that shrink at a rate between two bounds add up to a sum between two bounds
            low, high = last.low / (1 - last.low), last.high / (1 - last.high)
            if last.share * (high - low) / 2 <= tolerance:
                scores = scores.withColumn("total", F.col("total") + F.col("term") * (low + high) / 2)
                break
    whole = scores.agg(F.sum("total").alias("whole"))
    # one row on the right side
    return (sums.join(scores.select("account_id", "total"), "account_id").join(F.broadcast(whole))
            .select("account_id", "reposted", "reposts", (F.col("total") / F.col("whole")).alias("score")))
