"""Plan-shaping helpers used across operators.

* :func:`top_k_per_group` keeps the first rows of each group.
* :func:`number_rows` gives a global 1-based ordinal without a single-partition window.
* :func:`where_once` filters on an expensive derived column without re-evaluating it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``, with ranks 1..k.
    Spark limits each task's groups to ``k`` rows before the shuffle."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, bucket: Column, order: Sequence[Column],
                col: str = "position", partition_by: Sequence[str] = (), start: int = 1) -> DataFrame:
    """Add an ordinal ``col`` (from ``start``) under ``order``, per ``partition_by`` group
    or over the whole table.

    ``bucket`` must be a coarse key whose order agrees with ``order`` (a day for a
    time order). Rows are numbered inside each (group, bucket) and shifted by the row
    count of the group's earlier buckets, so no window ever spans a whole group. The
    numbering window already clusters rows by bucket, so the join with the per-bucket
    offsets (one row per bucket) reuses that partitioning.
    """
    keys = list(partition_by)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.sum("_n").over(earlier).alias("_offset"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (keyed.join(offsets, [*keys, "_bucket"])
            .withColumn(col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(inner)
                              + F.lit(start - 1)).cast("bigint"))
            .drop("_bucket", "_offset"))


def where_once(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, evaluating it once per row.

    A plain ``where`` on a column computed by an expensive expression (a JSON
    parse, tokenising and scoring) is pushed below the projection that computes it,
    with the expression inlined once per reference (and below any exchange, into the
    scan task). Turning the condition into a
    generated column keeps the filter above the parse: Spark does not push a filter
    on a generator's output below the generator.
    """
    flagged = df.withColumn("_keep", condition)
    kept = flagged.select("*", F.explode_outer(F.array(F.col("_keep"))).alias("_pass"))
    return kept.where(F.col("_pass")).drop("_keep", "_pass")
