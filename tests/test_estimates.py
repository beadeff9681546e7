"""Approximate and learned jobs against exact brute-force answers."""

import math
import os

from pyspark.sql import functions as F

from postlytics.plans import authors, hashtags, ratings, series
from postlytics.plans.posts import timed_english
from postlytics.operators.hashtags import explode_carried_tags


def test_distinct_authors_daily_within_two_percent(spark, tables_root):
    d = os.path.join(tables_root, "sf0.1")
    got = {r.day: (r.rows, r.authors) for r in authors.approx_distinct_authors_daily(spark, d).collect()}
    tweets = spark.read.parquet(f"{d}/tweets.parquet")
    from postlytics.operators.posts import timed_posts
    exact = (timed_posts(tweets, lang=None).where(F.col("id").isNotNull() & F.col("user.id").isNotNull())
             .groupBy(F.to_date("local").alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user.id").alias("authors")).collect())
    assert len(exact) == len(got)
    for r in exact:
        rows, est = got[r.day]
        assert rows == r.rows
        assert abs(est - r.authors) <= 0.02 * r.authors


def test_distinct_authors_per_tag_within_five_percent(spark, tables_root):
    d = os.path.join(tables_root, "sf0.1")
    got = {r.tag: (r.posts, r.authors) for r in hashtags.approx_distinct_authors_per_tag(spark, d).collect()}
    exact = (explode_carried_tags(timed_english(spark, d)).groupBy("tag")
             .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user.id").alias("authors")).collect())
    assert len(exact) == len(got)
    for r in exact:
        posts, est = got[r.tag]
        assert posts == r.posts
        if r.authors < 100:
            assert est == r.authors
        else:
            assert abs(est - r.authors) <= 0.05 * r.authors


def test_minute_quantiles_rank_within_one_percent(spark, tables_root):
    d = os.path.join(tables_root, "sf0.1")
    got = {r.day: r for r in series.minute_volume_quantiles(spark, d).collect()}
    merged = series.merged_minute_counts(spark, d)
    totals = merged.groupBy("dt").agg(F.sum("counter").alias("t")).groupBy(F.to_date("dt").alias("day")) \
        .agg(F.sort_array(F.collect_list("t")).alias("ts")).collect()
    for r in totals:
        values, n = r.ts, len(r.ts)
        row = got[r.day]
        assert row.minutes == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_classifier_at_least_as_accurate_as_the_lexicon(spark, tables_root):
    result = ratings.sentiment_classifier(spark, os.path.join(tables_root, "sf0.01"))
    report = result.report.first()
    assert report.held_out_posts > 0
    assert report.model_accuracy >= report.lexicon_accuracy
    preds = result.predictions
    assert preds.count() == preds.select("post_id").distinct().count()
    assert preds.where("held_out").count() == report.held_out_posts
    assert set(r[0] for r in preds.select("predicted").distinct().collect()) <= {"positive", "negative", "neutral"}
