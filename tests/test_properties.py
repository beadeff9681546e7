"""Laws that hold for any input, checked on generated texts (all made up)."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlytics.operators import hashtags as H
from postlytics.operators import sentiment as S
from postlytics.plans import sentiment as SP

WORDS = S.WordSets(positive=("cheap", "fast", "good", "great"), negative=("bad", "broken", "cheap", "slow"))
PIECES = st.sampled_from(["good", "Good", "bad", "cheap", "slow", "fast", "great", "x", "RT", "@desk", "#Tag",
                          "#Tag,", "#tag", " ", "\n", "\t", "!", "-", "9", "é", "…", "PARTY", "#A#Tag"])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=40)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(texts=TEXTS)
def test_swapping_word_lists_negates_scores(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    a = [r.score for r in S.score_posts(df, WORDS).collect()]
    b = [r.score for r in S.score_posts(df, WORDS.swapped()).collect()]
    assert a == [-x for x in b]


@SLOW
@given(texts=TEXTS)
def test_originals_plus_reposts_is_the_total(spark, texts):
    df = H.with_flags(spark.createDataFrame([(t,) for t in texts], "text string"))
    for tag in ("#Tag", "#A"):
        row = H.summarize(H.match_hashtag(df, tag)).first()
        assert row.originals + row.reposts == row.total
        if row.total:
            assert abs(row.pct_original + row.pct_repost - 100) < 0.011


@SLOW
@given(texts=TEXTS)
def test_every_whole_tag_match_is_a_substring_match(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    whole = {r.i for r in H.match_hashtag(df, "#Tag").collect()}
    sub = {r.i for r in H.match_hashtag(df, "#Tag", substring=True).collect()}
    assert whole <= sub


@SLOW
@given(texts=TEXTS)
def test_all_tag_summary_equals_the_single_tag_summary(spark, texts):
    df = H.with_flags(spark.createDataFrame([(t,) for t in texts], "text string"))
    every = {r.tag: (r.total, r.reposts, r.directed) for r in H.summary_all_tags(df).collect()}
    for tag, expected in every.items():
        one = H.summarize(H.match_hashtag(df, tag)).first()
        assert (one.total, one.reposts, one.directed) == expected


def test_minute_counters_sum_to_the_non_neutral_posts(spark, tables_root):
    d = os.path.join(tables_root, "sf0.01")
    counted = SP.sentiment_per_minute(spark, d).agg(F.sum("counter")).first()[0]
    labelled = S.label_sentiment(SP.scored_timed_posts(spark, d)).count()
    assert counted == labelled


def _brute_smooth(values, k=10):
    back, ahead = (k - 1) // 2, k // 2
    n = len(values)
    if n < k:
        return [None] * n
    full = {i: sum(values[i - back:i + ahead + 1]) / k for i in range(back, n - ahead)}
    return [full[min(max(i, back), n - 1 - ahead)] for i in range(n)]
