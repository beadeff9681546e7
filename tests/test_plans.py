"""Physical plan shape: no Python, narrow scoring, pruned and filtered scans."""

import os

from postlytics.plans import hashtags, posts, sentiment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_narrow_and_stays_in_the_jvm(spark, tables_root):
    plan = _plan(sentiment.score_posts(spark, os.path.join(tables_root, "sf0.001")))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_text_scans_have_no_round_robin_exchange(spark, tables_root):
    assert "RoundRobin" not in _plan(posts.clean_post_text(spark, os.path.join(tables_root, "sf0.001")))


def test_minute_counts_shuffle_once_after_partial_aggregation(spark, tables_root):
    df = sentiment.sentiment_per_minute(spark, os.path.join(tables_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, tables_root):
    plan = _plan(posts.filter_english_posts(spark, os.path.join(tables_root, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<id:bigint,created_at:string,lang:string,text:string>" in scan
    assert "EqualTo(lang,en)" in scan and "IsNotNull(text)" in scan


def test_hashtag_jobs_have_no_python(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    for job in (hashtags.hashtag_summary_all_tags, hashtags.trending_hashtags, hashtags.trend_terms_volume):
        plan = _plan(job(spark, d))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_feed_lines_are_parsed_once_per_row(spark, tables_root):
    from postlytics.plans import feed
    d = os.path.join(tables_root, "sf0.001")
    for job in (feed.quarantined_lines, feed.late_posts_daily, feed.filter_followed_posts,
                feed.author_posts_from_topic):
        assert _plan(job(spark, d)).count("parseJson") == 1, job.__name__


def test_scoring_and_time_parsing_run_once_per_row(spark, tables_root):
    from postlytics.plans import authors
    d = os.path.join(tables_root, "sf0.001")
    for job in (sentiment.sentiment_per_minute, sentiment.label_post_sentiment, sentiment.lexicon_word_hits,
                hashtags.sentiment_per_hashtag_daily, authors.author_sentiment_daily):
        plan = _plan(job(spark, d))
        assert plan.count("x00-\\x1F") == 1, job.__name__
        assert plan.count("try_to_timestamp") <= 1, job.__name__
