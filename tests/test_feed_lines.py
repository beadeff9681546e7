"""Which landed lines count as posts, notices or malformed, and zone and period labels."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postlytics.functions.times import floor_local, zone_abbreviation
from postlytics.plans.feed import scan_json_inferred, scan_posts
from postlytics.plans.sentiment import score_recent_window
from postlytics.sources.workspace import run_dir

# Lines made up for this test, some deliberately broken.
LINES = {
    '{"id": 1, "text": "a"}': "post",
    '{"id": 2, "text": "a", "user": {"id": 7, "followers_count": 1.5}, "in_reply_to_user_id": "x"}': "post",
    '{"id": 3} trailing': "malformed",
    '{"id": 4}{"id": 5}': "malformed",
    '{"id": 4},{"id": 5}': "malformed",
    "{'id': 6}": "malformed",
    '{"id": NaN}': "malformed",
    ' {"id": 7, "id": 8}': "post",
    "[1]": "malformed",
    "3": "malformed",
    '{"id": 9, "delete": false}': "post",
    '{"delete": {"status": {"id": 1}}}': "delete",
    '{"limit": {"track": 1}}': "limit",
    " \t": "empty",
    "": "empty",
}


@pytest.mark.parametrize("minutes, expected", [(15, "05:45"), (45, "05:15"), (120, "04:00")])
def test_periods_count_from_midnight(spark, minutes, expected):
    local = F.lit("2024-03-21 05:50:10").cast("timestamp_ntz")
    got = spark.range(1).select(floor_local(local, minutes).alias("t")).first().t
    assert got == dt.datetime.fromisoformat(f"2024-03-21 {expected}")


def test_zone_names_follow_their_changes(spark):
    def name(second, zone):
        return spark.range(1).select(zone_abbreviation(F.timestamp_seconds(F.lit(second)), zone).alias("n")).first().n

    assert name(1_718_000_000, "Europe/Istanbul") == "+03"
    assert name(1_402_000_000, "Europe/Istanbul") == "EEST"
    assert name(1_718_000_000, "Asia/Karachi") == "PKT"


def written(spark, *files):
    """One folder with a text file per list of lines."""
    folder = run_dir(spark, "lines")
    for lines in files:
        spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.mode("append").text(folder)
    return folder


def test_schemas_of_several_files_merge(spark):
    """Made-up lines: fields found in one file only, nested ones, mixed types, nulls, an odd name and broken lines."""
    folder = written(
        spark,
        ['{"id": 1, "user": {"screen_name": "a", "badges": [{"level": 3}]}, "mixed": 1, "none": null, "text": "x"}', '{"id": 2,', ""],
        ['{"id": 2, "user": {"verified": true}, "mixed": {"b": 1}, "VOID": 2, "an `OBJECT<` name": {}, "text": 5}', '{"delete": {"id": 7}}'])
    records = scan_json_inferred(spark, folder)
    kinds = {field.name: field.dataType.simpleString() for field in records.schema["record"].dataType.fields}
    assert kinds == {"id": "bigint", "user": "struct<badges:array<struct<level:bigint>>,screen_name:string,verified:boolean>", "mixed": "variant",
                     "none": "variant", "text": "variant", "VOID": "bigint", "an `OBJECT<` name": "variant", "delete": "struct<id:bigint>"}
    rows = scan_posts(records).collect()
    assert {(row.id, row.text, row.screen_name, row.is_delete, row.corrupt) for row in rows} == {
        (1, "x", "a", False, None), (2, "5", None, False, None), (None, None, None, True, None), (None, None, None, False, '{"id": 2,')}
    out = run_dir(spark, "records")
    records.write.parquet(out)
    assert spark.read.parquet(out).where("record.user.verified").count() == 1


@pytest.mark.parametrize("lines", [[], ["", "{"], ["{}"]])
def test_lines_without_any_field(spark, lines):
    records = scan_posts(scan_json_inferred(spark, written(spark, lines)))
    assert [tuple(row) for row in records.collect()] == [(None,) * 5 + (False, None if line == "{}" else line) for line in lines if line]
