"""Tables that are appended to by numbered loads, each of which counts exactly once.

A load is a partition of its own. One that is delivered again, after a stop in the
middle, replaces what it wrote before and touches no other load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD = "load"


def write_load(rows: DataFrame, root: str, load: str) -> None:
    (rows.withColumn(LOAD, F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD).parquet(root))


def read_loads(spark: SparkSession, root: str, schema: str, load: str | None = None) -> DataFrame:
    """The rows (``schema``) of one load, or of all."""
    rows = spark.read.schema(f"{schema}, {LOAD} string").parquet(root)
    return (rows if load is None else rows.where(F.col(LOAD) == load)).drop(LOAD)
