"""Dashboard series jobs over the appended minute-counts table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import series as Q
from postlytics.sources import keyed
from postlytics.sources.tables import read_table
from postlytics.sources.workspace import run_dir

DEFAULT_NOW = "2024-04-03 05:00:00"


def merged_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per local minute and class, split and repeated rows summed."""
    return Q.merge_minute_counts(read_table(spark, tables_dir, "minute_counts"))


def merge_minute_counts(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                        buckets: int = 64) -> DataFrame:
    """Upsert the merged minute counts into the counts table keyed by (dt, sentiment) and
    return the table; rebuilding from the same source gives the same table."""
    root = table_root or run_dir(spark, "merged-minute-counts")
    merged = merged_minute_counts(spark, tables_dir)
    keys = ["dt", "sentiment"]
    return keyed.upsert(spark, root, merged, keys, keyed.replace_by_key(keys), buckets) \
        .select("dt", "sentiment", "counter")


def lookback_counts(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                    minutes: int = 240) -> DataFrame:
    """Merged counts within ``minutes`` before ``now``, both ends inclusive."""
    return Q.lookback(merged_minute_counts(spark, tables_dir), now, minutes)


def date_hour_range_counts(spark: SparkSession, tables_dir: str, start: str = "2024-03-25",
                           end: str = "2024-03-26", start_hr: int = 0, end_hr: int = 23) -> DataFrame:
    """Merged counts from ``start`` at ``start_hr``:00 to ``end`` at ``end_hr``:00."""
    return Q.date_hour_range(merged_minute_counts(spark, tables_dir), start, end, start_hr, end_hr)


def rolling_mean_counts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each class's merged counts with the centred ``k``-row rolling mean."""
    return Q.rolling_mean(merged_minute_counts(spark, tables_dir), k)


def combine_class_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both smoothed class series in one numbered, time-ordered series."""
    return Q.combine_series(rolling_mean_counts(spark, tables_dir))


def sentiment_last_hours(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                         hours: int = 12) -> DataFrame:
    """The smoothed series of the last ``hours + 1`` hours; filtered before smoothing."""
    if not 1 <= hours <= 168:
        raise ValueError("hours must be between 1 and 168")
    kept = Q.lookback(merged_minute_counts(spark, tables_dir), now, (hours + 1) * 60)
    return Q.combine_series(Q.rolling_mean(kept))


def legacy_lookback_minutes(now: str, start: str, start_hr: int, end_hr: int) -> int:
    """The dashboard's original lookback for a range: ``max(1, days from start to the
    date of now) * 1440 + (start_hr + end_hr) * 60`` minutes. It can cut off the start
    of the range, which is why it is not the default."""
    days = (_dt.date.fromisoformat(now[:10]) - _dt.date.fromisoformat(start)).days
    return max(1, days) * 1440 + (start_hr + end_hr) * 60


def sentiment_date_range(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW,
                         start: str = "2024-03-25", end: str = "2024-03-26", start_hr: int = 0,
                         end_hr: int = 23, legacy_lookback: bool = False) -> DataFrame:
    """Smooth everything up to ``now``, then cut to the date and hour range. With
    ``legacy_lookback`` only the original dashboard lookback before ``now`` is smoothed."""
    merged = merged_minute_counts(spark, tables_dir)
    if legacy_lookback:
        upto = Q.lookback(merged, now, legacy_lookback_minutes(now, start, start_hr, end_hr))
    else:
        upto = merged.where(F.col("dt") <= F.lit(now).cast("timestamp_ntz"))
    smoothed = Q.rolling_mean(upto)
    return Q.combine_series(Q.date_hour_range(smoothed, start, end, start_hr, end_hr))


def minute_volume_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per local day: active minutes and approximate p50, p90, p99 of posts per minute."""
    merged = merged_minute_counts(spark, tables_dir)
    totals = merged.groupBy("dt").agg(F.sum("counter").alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    daily = totals.groupBy(F.to_date("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"), q.alias("q"))
    return daily.select("day", "minutes", *[F.col("q")[i].cast("bigint").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))])


# Reference SQL (DuckDB) restating each job above with the default parameters.
MERGED_COUNTS_SQL = r"""SELECT strptime(dt, '%Y-%m-%d %H:%M:%S') AS dt, sentiment, CAST(sum(counter) AS BIGINT) AS counter
FROM minute_counts WHERE regexp_full_match(dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2"""
LOOKBACK_COUNTS_SQL = (f"SELECT * FROM ({MERGED_COUNTS_SQL}) WHERE dt BETWEEN "
                       f"TIMESTAMP '{DEFAULT_NOW}' - INTERVAL 240 MINUTE AND TIMESTAMP '{DEFAULT_NOW}'")
RANGE_COUNTS_SQL = (f"SELECT * FROM ({MERGED_COUNTS_SQL}) WHERE dt BETWEEN "
                    f"TIMESTAMP '2024-03-25 00:00:00' AND TIMESTAMP '2024-03-26 23:00:00'")


def smoothed_sql(source: str) -> str:
    return f"""SELECT dt, sentiment, counter, coalesce(
    last_value(f IGNORE NULLS) OVER (PARTITION BY sentiment ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(f IGNORE NULLS) OVER (PARTITION BY sentiment ORDER BY dt ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS smooth
FROM (SELECT *, CASE WHEN count(*) OVER w = 10 THEN avg(counter) OVER w END AS f FROM ({source})
      WINDOW w AS (PARTITION BY sentiment ORDER BY dt ROWS BETWEEN 4 PRECEDING AND 5 FOLLOWING))"""


def numbered_sql(source: str) -> str:
    return (f"SELECT row_number() OVER (ORDER BY dt, sentiment DESC) AS position, dt, sentiment, counter, smooth "
            f"FROM ({source})")


SMOOTHED_COUNTS_SQL = smoothed_sql(MERGED_COUNTS_SQL)
COMBINED_SERIES_SQL = numbered_sql(SMOOTHED_COUNTS_SQL)
LAST_HOURS_SERIES_SQL = numbered_sql(smoothed_sql(
    f"SELECT * FROM ({MERGED_COUNTS_SQL}) WHERE dt BETWEEN TIMESTAMP '{DEFAULT_NOW}' - INTERVAL 780 MINUTE "
    f"AND TIMESTAMP '{DEFAULT_NOW}'"))
DATE_RANGE_SERIES_SQL = numbered_sql(
    f"SELECT * FROM ({smoothed_sql(f'SELECT * FROM ({MERGED_COUNTS_SQL}) WHERE dt <= TIMESTAMP {chr(39)}{DEFAULT_NOW}{chr(39)}')}) "
    f"WHERE dt BETWEEN TIMESTAMP '2024-03-25 00:00:00' AND TIMESTAMP '2024-03-26 23:00:00'")
