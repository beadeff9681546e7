"""Upserts into the bucketed post table."""

import os

from pyspark.sql import functions as F

from postlytics.plans.authors import merge_posts
from postlytics.sources import keyed
from postlytics.sources.workspace import run_dir
from tests.compare import spark_bag


def test_merges_are_idempotent_and_order_free(spark, tables_root):
    tweets = spark.read.parquet(os.path.join(tables_root, "odd", "tweets.parquet"))
    whole = spark_bag(merge_posts(spark, tweets, run_dir(spark, "posts-whole"), buckets=16))

    root = run_dir(spark, "posts-parts")
    merge_posts(spark, tweets.where(F.col("dt") >= "20240327"), root, buckets=16)
    merge_posts(spark, tweets.where(F.col("dt") < "20240327"), root, buckets=16)
    assert spark_bag(spark.read.parquet(root).drop("bucket")) == whole

    merge_posts(spark, tweets, root, buckets=16)
    merge_posts(spark, tweets.where(F.col("dt") == "20240330"), root, buckets=16)
    assert spark_bag(spark.read.parquet(root).drop("bucket")) == whole


def test_a_merge_rewrites_only_touched_buckets(spark, tables_root):
    tweets = spark.read.parquet(os.path.join(tables_root, "sf0.001", "tweets.parquet"))
    root = run_dir(spark, "posts-touch")
    merge_posts(spark, tweets, root, buckets=64)
    before = {b: sorted(os.listdir(os.path.join(root, b))) for b in os.listdir(root) if b.startswith("bucket=")}
    one = tweets.where(F.col("id").isNotNull()).limit(1)
    merge_posts(spark, one, root, buckets=64)
    after = {b: sorted(os.listdir(os.path.join(root, b))) for b in os.listdir(root) if b.startswith("bucket=")}
    changed = [b for b in before if before[b] != after.get(b)]
    assert len(changed) == 1


def test_a_later_day_only_adds_files(spark):
    """Posts made up for the test: the second day brings a known id and new ones, the third merge an earlier copy."""
    user, root = "struct<id:long,screen_name:string>", run_dir(spark, "posts-later")
    schema = f"id long, created_at string, lang string, text string, user {user}, in_reply_to_user_id long, retweeted_status struct<id:long>, dt string"

    def merge(day, ids):
        rows = [(number, None, "en", f"{day} {number}", (1, "ann"), None, None, day) for number in ids]
        table = merge_posts(spark, spark.createDataFrame(rows, schema), root, buckets=4)
        files = {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}
        return sorted((row.id, row.dt, row.text) for row in table.collect()), files

    _, before = merge("20240302", range(40))
    rows, after = merge("20240303", [*range(30, 60), 50, None])
    assert before < after
    assert rows == [(number, day, f"{day} {number}") for number in range(60) for day in ["20240302" if number < 40 else "20240303"]]
    rows, _ = merge("20240301", [5, 50, 70])
    assert [row[:2] for row in rows if row[0] in (5, 6, 50, 51, 70)] == [
        (5, "20240301"), (6, "20240302"), (50, "20240301"), (51, "20240303"), (70, "20240301")]


def test_count_upserts_replace_by_key_and_rebuild_the_same(spark, tables_root):
    from postlytics.plans.series import merge_minute_counts, merged_minute_counts
    d = os.path.join(tables_root, "odd")
    root = run_dir(spark, "counts-table")
    first = spark_bag(merge_minute_counts(spark, d, root, buckets=8))
    assert first == spark_bag(merged_minute_counts(spark, d))
    assert spark_bag(merge_minute_counts(spark, d, root, buckets=8)) == first


def test_keys_are_looked_up_in_files_that_reach_into_their_range(spark):
    root = run_dir(spark, "posts-range")
    for start in (0, 100, 200):
        spark.range(start, start + 50, numPartitions=1).write.mode("append").parquet(root)
    near = keyed.within_ranges(spark.read.parquet(root), {"id": (120, 220)})
    scan = next(line for line in near._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(id,120)" in scan and "LessThanOrEqual(id,220)" in scan
    assert sorted(row.id for row in near.collect()) == [*range(120, 150), *range(200, 221)]


def test_first_rows_stay_for_null_and_repeated_keys(spark):
    """Rows made up for the test: the day, null keys and repeated keys come in every mix, and one merge is empty."""
    root = run_dir(spark, "posts-nulls")

    def merge(day, ids):
        rows = spark.createDataFrame([(number, day) for number in ids], "id long, dt string")
        return sorted(map(tuple, keyed.merge_first(spark, root, rows, "dt", ["id"], buckets=2).collect()), key=str)

    assert merge("20240302", [1, 2, 2]) == [(1, "20240302"), (2, "20240302")]
    assert merge("20240303", [None, None]) == [(1, "20240302"), (2, "20240302"), (None, "20240303")]
    assert merge("20240304", [None, 9, 9, 2]) == [(1, "20240302"), (2, "20240302"), (9, "20240304"), (None, "20240303")]
    assert merge("20240305", []) == [(1, "20240302"), (2, "20240302"), (9, "20240304"), (None, "20240303")]
    assert merge("20240301", [None, 2]) == [(1, "20240302"), (2, "20240301"), (9, "20240304"), (None, "20240301")]
