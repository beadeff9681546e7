"""Keyed tables that take upserts by rewriting only the hash buckets a merge touches.

The table at ``root`` is Parquet partitioned by ``bucket = pmod(xxhash64(keys), n)``.
A merge reads the current rows of the buckets present in the incoming rows (a
partition filter, so other buckets are never read), reduces current ∪ incoming to one
row per key, stages the result in a separate folder, and then overwrites just those
bucket partitions from the staged copy (dynamic partition overwrite). Merging the
same rows again rewrites the same buckets with the same rows. Where the first row of a key
stays, ``merge_first`` adds new keys as further files instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from postlytics.sources.workspace import run_dir

BUCKET = "bucket"
# Marks rows of the merge's input (true) against rows already in the table (false).
INCOMING = "_incoming"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's rows without the bucket column, or None when it does not exist yet."""
    try:
        return spark.read.parquet(root).drop(BUCKET)
    except AnalysisException:
        return None


def upsert(spark: SparkSession, root: str, incoming: DataFrame, keys: Sequence[str],
           reduce: Callable[[DataFrame], DataFrame], buckets: int = 256) -> DataFrame:
    """Merge ``incoming`` into the keyed table at ``root`` and return the table."""
    fresh = incoming.withColumn(BUCKET, bucket_of(keys, buckets))
    existing = read_keyed(spark, root) is not None
    if not existing:
        first = reduce(fresh.drop(BUCKET).withColumn(INCOMING, F.lit(True))).drop(INCOMING)
        _write_buckets(first.withColumn(BUCKET, bucket_of(keys, buckets)), root, "errorifexists")
        return read_keyed(spark, root)
    touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
    current = spark.read.parquet(root).where(F.col(BUCKET).isin(touched)).withColumn(INCOMING, F.lit(False))
    union = current.unionByName(fresh.withColumn(INCOMING, F.lit(True)).select(*current.columns))
    merged = reduce(union.drop(BUCKET)).drop(INCOMING).withColumn(BUCKET, bucket_of(keys, buckets))
    staging = run_dir(spark, "upsert-staging")
    _write_buckets(merged, staging, "errorifexists")
    _write_buckets(spark.read.parquet(staging), root, "overwrite")
    return read_keyed(spark, root)


def within_ranges(stored: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Rows whose keys lie within ``ranges`` (least and greatest value by column) or are null. Parquet skips files that
    hold no such key."""
    for name, (least, greatest) in ranges.items():
        stored = stored.where(F.col(name).isNull() | F.col(name).between(least, greatest))
    return stored


def merge_first(spark: SparkSession, root: str, incoming: DataFrame, order_col: str, keys: Sequence[str],
                buckets: int = 256) -> DataFrame:
    """Merge ``incoming`` into the keyed table at ``root``, where each key keeps its first row by ``order_col``.

    Rows that come later than the table's change nothing there, so a merge in order only adds files with the new keys,
    and looks keys up in the files that reach into their range only. Where keys grow with time, as post ids do, those are
    recent ones, however large the table is. Buckets are rewritten, as by ``upsert``, only if some row comes no later
    than the table's."""
    first, stored = keep_first_by(order_col, keys), read_keyed(spark, root)
    if stored is None:
        return upsert(spark, root, incoming, keys, first, buckets)
    staging, limits = run_dir(spark, "merge-staging"), Observation()
    first(incoming).observe(limits, *(F.min(name).alias(f"least_{name}") for name in keys),
                            *(F.max(name).alias(f"greatest_{name}") for name in keys)).write.parquet(f"{staging}/arrived")
    arrived = spark.read.parquet(f"{staging}/arrived")
    near = within_ranges(stored, {name: (limits.get[f"least_{name}"], limits.get[f"greatest_{name}"]) for name in keys})
    held = near.select(*(F.col(name).alias(f"_held_{name}") for name in [*keys, order_col]))
    same_key = [F.col(name).eqNullSafe(F.col(f"_held_{name}")) for name in keys]
    held.join(arrived.select(*keys, order_col), same_key).write.parquet(f"{staging}/known")
    known = spark.read.parquet(f"{staging}/known")
    in_order = F.coalesce(F.col(f"_held_{order_col}") < F.col(order_col), F.lit(False))
    if not known.where(~in_order).isEmpty():
        return upsert(spark, root, arrived, keys, first, buckets)
    new = arrived.join(known.select(*(f"_held_{name}" for name in keys)), same_key, "left_anti")
    _write_buckets(new.withColumn(BUCKET, bucket_of(keys, buckets)), root, "append")
    return read_keyed(spark, root)


def _write_buckets(df: DataFrame, path: str, mode: str) -> None:
    """Write one file per bucket: rows are shuffled by bucket first, so each task owns
    whole buckets. With mode 'overwrite' only the buckets present are replaced."""
    (df.repartition(BUCKET).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def keep_first_by(order_col: str, keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Reducer keeping, per key, the row with the smallest ``order_col``; ties go to the
    row whose remaining columns are smallest in column order (nulls first), so the
    choice is the same on every run."""
    def reduce(df: DataFrame) -> DataFrame:
        rows = df.drop(INCOMING)
        others = [c for c in rows.columns if c not in keys and c != order_col]
        kept = rows.groupBy(*keys).agg(F.min(F.struct(order_col, *others)).alias("_row"))
        return kept.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rows.columns if c not in keys])
    return reduce


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Reducer for plain upserts: an incoming row replaces the table's row with its key
    (incoming rows must be unique per key)."""
    def reduce(df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in keys and c != INCOMING]
        kept = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(INCOMING)).alias("_row"))
        return kept.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    return reduce

