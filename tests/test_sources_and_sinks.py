"""Readers, SQL views and the JDBC sinks on small made-up inputs."""

import datetime as dt
import os
import uuid


from postlytics.operators import hashtags as H
from postlytics.operators.posts import query_posts
from postlytics.plans.series import legacy_lookback_minutes
from postlytics.sources.wordlists import read_trends_csv
from postlytics.sources.workspace import run_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _derby_url() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_sql_over_posts(spark):
    df = spark.createDataFrame([(1, "en", "hi"), (2, "ur", "x"), (3, "en", None)], "id int, lang string, text string")
    got = query_posts(df, "SELECT id FROM posts WHERE text IS NOT NULL AND lang = 'en'")
    assert [r.id for r in got.collect()] == [1]


def test_trends_csv_drops_counts(spark):
    folder = run_dir(spark, "trends-csv")
    os.makedirs(folder)
    # a made-up trends list
    with open(os.path.join(folder, "trends.txt"), "w", encoding="utf-8") as f:
        f.write("#Zeta,1\nplain words,1\n#Alpha,1\n#هقب,1\n")
    assert {r.term for r in read_trends_csv(spark, folder).collect()} == {"#Zeta", "plain words", "#Alpha", "#هقب"}


def test_regex_tag_search(spark):
    df = spark.createDataFrame([("#Launch1",), ("#LaunchDay",), ("#launch",)], "text string")
    assert H.match_hashtag(df, r"#Launch\d", regex=True).count() == 1
    assert H.match_hashtag(df, r"(?i)#launch", regex=True).count() == 3


def test_legacy_lookback_formula():
    assert legacy_lookback_minutes("2024-04-03 05:00:00", "2024-03-25", 0, 23) == 9 * 1440 + 23 * 60
    assert legacy_lookback_minutes("2024-04-03 05:00:00", "2024-04-03", 2, 3) == 1440 + 5 * 60


def test_legacy_lookback_keeps_the_range_rows(spark, tables_root):
    from postlytics.plans.series import sentiment_date_range
    d = os.path.join(tables_root, "sf0.01")
    default = {(r.dt, r.sentiment, r.counter) for r in sentiment_date_range(spark, d).collect()}
    legacy = sentiment_date_range(spark, d, legacy_lookback=True).collect()
    assert {(r.dt, r.sentiment, r.counter) for r in legacy} == default
    assert sorted(r.position for r in legacy) == list(range(1, len(legacy) + 1))
