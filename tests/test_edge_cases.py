"""Rules on small hand-built rows (all texts and names are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlytics.functions import text as X
from postlytics.functions import times as TM
from postlytics.operators import hashtags as H
from postlytics.operators import ratings as R
from postlytics.operators import sentiment as S
from postlytics.operators.common import number_rows, top_k_per_group
from postlytics.sources.wordlists import extend_lexicon, load_lexicon, normalize_lexicon

WORDS = S.WordSets(positive=("cheap", "fast", "good", "great", "well-made"),
                   negative=("bad", "broken", "cheap", "slow"))


def test_scores(spark):
    cases = [("Good, GOOD day!", 2), ("good bad", 0), ("BAD slow good", -1), ("go0od", 1),
             ("good\nday", 0), ("well-made", 0), ("#great", 1), ("not good", 1), ("cheap", 0),
             ("good…", 0), ("", 0), ("\t  ", 0)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "post_id int, text string")
    got = dict(S.score_posts(df, WORDS).select("post_id", "score").collect())
    assert [got[i] for i in range(len(cases))] == [s for _, s in cases]


def test_swapping_lists_negates_scores(spark):
    df = spark.createDataFrame([("good bad bad",), ("fast",), ("",), ("slow slow",)], "text string")
    a = [r.score for r in S.score_posts(df, WORDS).collect()]
    b = [r.score for r in S.score_posts(df, WORDS.swapped()).collect()]
    assert a == [-x for x in b]


def test_labels_drop_neutral(spark):
    df = spark.createDataFrame([(1, 2), (2, 0), (3, -1)], "post_id int, score int")
    got = {r.post_id: r.sentiment for r in S.label_sentiment(df).collect()}
    assert got == {1: "positive", 3: "negative"}


def test_token_matches_mark_both(spark):
    df = spark.createDataFrame([(1, "cheap good xyz good")], "post_id int, text string")
    got = [(r.position, r.token, r.match) for r in S.token_matches(df, WORDS).orderBy("position").collect()]
    assert got == [(0, "cheap", "both"), (1, "good", "positive"), (2, "xyz", "none"), (3, "good", "positive")]


def test_lexicon_loading(spark):
    lines = spark.createDataFrame(
        [("positive", "; a comment"), ("positive", "good"), ("positive", "good  "), ("positive", ""),
         ("positive", "two words"), ("positive", "Wor-d"), ("negative", "good ; trailing comment")],
        "polarity string, line string")
    lex = load_lexicon(lines)
    assert sorted(map(tuple, lex.collect())) == sorted(
        [("good", "positive"), ("two", "positive"), ("words", "positive"), ("Wor-d", "positive"),
         ("good", "negative")])
    assert ("word", "positive") in set(map(tuple, normalize_lexicon(lex).collect()))
    extended = extend_lexicon(spark, lex, ["Big Win", "good"], ["meh"])
    assert extended.count() == 7
    assert extend_lexicon(spark, extended, ["Big Win", "good"], ["meh"]).count() == 7


@pytest.mark.parametrize("text,tags,whole,substring", [
    ("#Launch, #City", ["#Launch,", "#City"], True, True),
    ("#City#Launch", ["#City#Launch"], True, True),
    ("#LaunchDay", ["#LaunchDay"], False, True),
    ("#Launch_1", ["#Launch_1"], False, True),
    ("#Launché", ["#Launché"], False, True),
    ("#launch", ["#launch"], False, False),
    ("x#Launch", [], False, False),
    ("# a", [], False, False),
    ("a\n#Launch #Launch", ["#Launch", "#Launch"], True, True),
])
def test_hashtag_rules(spark, text, tags, whole, substring):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(X.extract_hashtags(F.col("text"))).first()[0] == tags
    assert H.match_hashtag(df, "#Launch").count() == int(whole)
    assert H.match_hashtag(df, "#Launch", substring=True).count() == int(substring)


def test_carried_tag_cores(spark):
    df = spark.createDataFrame([("#B#A, #Aé #a_1! ##C",)], "text string")
    cores = df.select(X.carried_tags(X.extract_hashtags(F.col("text")))).first()[0]
    assert sorted(cores) == sorted(["#B", "#A", "#Aé", "#a_1", "#C"])


def test_repost_and_directed_flags(spark):
    df = spark.createDataFrame([("PARTY time",), (" RT @x: hi",), ("rt @x",), ("\t@desk hello",), ("RT @x",)],
                               "text string")
    rows = df.select(X.repost_flag(F.col("text")).alias("c"), X.repost_flag(F.col("text"), "prefix").alias("p"),
                     X.directed_flag(F.col("text")).alias("d")).collect()
    assert [(r.c, r.p, r.d) for r in rows] == [(1, 0, 0), (1, 1, 0), (0, 0, 0), (0, 0, 1), (1, 1, 0)]


def test_summary_percentages_round_half_even(spark):
    rows = [("RT @a #T",)] + [("#T plain",)] * 31
    flagged = H.with_flags(spark.createDataFrame(rows, "text string"))
    s = H.summarize(flagged).first()
    assert (s.total, s.originals, s.reposts, s.pct_repost, s.pct_original) == (32, 31, 1, 3.12, 96.88)
    empty = H.summarize(flagged.where(F.lit(False))).first()
    assert (empty.total, empty.originals, empty.pct_original) == (0, 0, None)


def test_feed_time_and_labels(spark):
    df = spark.createDataFrame([("Wed May 13 19:30:05 +0000 2015",), ("N/A",), ("",), (None,),
                                ("2024-03-27T18:34:05Z",), ("Wed May 13 19:30:05 +0100 2015",),
                                ("Wed May 13 19:30:05 +0000 2015 ",), ("Wed May 32 19:30:05 +0000 2015",)],
                               "c string")
    ts = TM.parse_feed_time(F.col("c"))
    rows = df.select(TM.local_time(ts, "Asia/Karachi").alias("l"), TM.hour_label(ts, "Asia/Karachi").alias("h"),
                     TM.export_label(ts, "Asia/Karachi").alias("e"),
                     TM.first_seen_label(ts, "Asia/Karachi").alias("f")).collect()
    assert rows[0].l == dt.datetime(2015, 5, 14, 0, 30, 5)
    assert rows[0].h == "May-14, 12AM"
    assert rows[0].e == "Thu May 14 00:30:05 +0500 2015"
    assert rows[0].f == "Thu May-14, 2015  00:30:05 PKT"
    assert all(r.l is None and r.e is None for r in rows[1:])


def test_first_seen_compares_times_not_labels(spark):
    rows = [(dt.datetime(2024, 1, 5, 10),), (dt.datetime(2024, 1, 1, 10),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    first = H.first_seen(df, "UTC").first()
    assert first.first_seen == dt.datetime(2024, 1, 1, 10)
    assert first.label.startswith("Mon Jan-01, 2024  10:00:00")


def test_rating_consensus(spark):
    rows = [(1, "positive", "a"), (1, "Positive ", "a"), (1, "negative", "b"), (2, "neutral", "a"),
            (2, "neutral", "b"), (2, "positive", "c"), (3, "positive", "a"), (3, "positive", "a")]
    df = spark.createDataFrame([(p, r, who, dt.datetime(2024, 1, 1)) for p, r, who in rows],
                               "post_id bigint, rating string, rater string, rated_at timestamp")
    got = {r.post_id: (r.votes, r.rating) for r in R.rating_consensus(df).collect()}
    assert got == {1: (2, None), 2: (3, "neutral"), 3: (1, "positive")}


def test_top_k_matches_a_plain_window(spark):
    rows = [(d, u, (u * 7 + d) % 5) for d in range(3) for u in range(200)]
    df = spark.createDataFrame(rows, "day int, user_id int, posts int")
    order = [F.col("posts").desc(), F.col("user_id").asc()]
    got = top_k_per_group(df, ["day"], order, 10)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order))) \
        .where("rank <= 10")
    assert sorted(map(tuple, got.select("day", "rank", "user_id").collect())) == \
        sorted(map(tuple, plain.select("day", "rank", "user_id").collect()))


def test_number_rows_is_a_global_order(spark):
    base = dt.datetime(2024, 3, 20)
    rows = [(base + dt.timedelta(minutes=37 * i), s) for i in range(300) for s in ("positive", "negative")]
    df = spark.createDataFrame(rows, "dt timestamp_ntz, sentiment string")
    order = [F.col("dt").asc(), F.col("sentiment").desc()]
    got = number_rows(df, F.to_date("dt"), order).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 601))
    assert [(r.dt, r.sentiment) for r in got] == sorted(rows, key=lambda r: (r[0], r[1] == "negative"))


def test_report_tables_agree_with_the_single_jobs(spark, tables_root):
    import os
    from postlytics.plans import hashtags as HP
    from tests.compare import spark_bag
    d = os.path.join(tables_root, "odd")
    report = HP.hashtag_report_tables(spark, d)
    assert spark_bag(report.type_counts) == spark_bag(HP.hashtag_type_counts(spark, d))
    assert spark_bag(report.hourly_long) == spark_bag(HP.hashtag_hourly_long(spark, d))
    none = HP.hashtag_report_tables(spark, d, tag="#NoSuchTagAnywhere")
    row = none.summary.first()
    assert (row.total, row.originals, row.pct_repost, row.first_seen_label) == (0, 0, None, None)
    assert none.type_counts.count() == 0 and none.hourly_long.count() == 0


def test_word_lists_with_quotes_and_backslashes(spark):
    # made-up word lists holding characters that need escaping in SQL text
    words = S.WordSets(positive=("it's", "back\\slash", "café", "good"), negative=("o'clock", "\\u0041", "bad"))
    df = spark.createDataFrame([("Café GOOD bad",), ("it's o'clock",), ("A u0041",)], "text string")
    assert [r.score for r in S.score_posts(df, words).collect()] == [1, 0, 0]
    matches = S.token_matches(df.withColumn("post_id", F.lit(1)), words).where("match != 'none'")
    assert sorted(r.token for r in matches.collect()) == ["bad", "café", "good"]


def test_local_time_ignores_the_session_zone(spark):
    # 08:30 and 09:30 UTC on 2024-11-03 are both 01:30 on Los Angeles wall clocks
    instants = [dt.datetime(2024, 11, 3, 8, 30, 15, 250000, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 11, 3, 9, 30, 15, 250000, tzinfo=dt.timezone.utc)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(int(t.timestamp() * 1_000_000),) for t in instants], "us bigint") \
            .select(F.timestamp_micros("us").alias("ts"))
        rows = df.select(TM.local_time(F.col("ts"), "Asia/Karachi").alias("l"),
                         TM.trunc_local("minute", TM.local_time(F.col("ts"), "Asia/Karachi")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.l for r in rows] == [dt.datetime(2024, 11, 3, 13, 30, 15, 250000), dt.datetime(2024, 11, 3, 14, 30, 15, 250000)]
    assert [r.m for r in rows] == [dt.datetime(2024, 11, 3, 13, 30), dt.datetime(2024, 11, 3, 14, 30)]
