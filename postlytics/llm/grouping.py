"""Groups of similar rows: candidates from shared buckets, verified links, connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.sources.workspace import run_dir, shared_dir


def saved(rows: DataFrame) -> DataFrame:
    """Rows kept in the shared checkpoint folder, so that later steps neither repeat the work nor lose it with an executor."""
    context = rows.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(shared_dir(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Rows written to the shared folder as a table and read again. It is smaller than a checkpoint, and Spark knows its size."""
    path = run_dir(rows.sparkSession, "rows")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def both_ways(links: DataFrame) -> DataFrame:
    """Every (a, b) link also as (b, a)."""
    there, back = F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return links.select(F.inline(F.array(there, back)))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, group) for every id in (a, b) links; group is the smallest id that can be reached.

    Alternates two steps until the links are stars around the smallest ids: every larger neighbour of a node moves
    to the node's smallest neighbour, then so do the smaller ones. The number of rounds grows with the logarithm of
    the longest path, and a node with very many links is a skewed join key, which adaptive execution splits.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    before, now = None, state(edges)
    while now != before:
        both = both_ways(edges)
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(nearest, "a").where("b > a").select(F.col("least").alias("a"), "b")
        lowest = large.groupBy("b").agg(F.min("a").alias("least"))
        edges = saved(large.join(lowest, "b")
                      .select(F.explode(F.array(F.struct(F.col("least").alias("a"), F.col("b")),
                                                F.struct(F.col("least").alias("a"), F.col("a").alias("b")))).alias("e"))
                      .select("e.a", "e.b").where("a < b").distinct())
        before, now = now, state(edges)
    return edges.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("group")).distinct()


def linked_in_buckets(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                      near: Callable[[Column, Column], Column] | None = None, sketches: DataFrame | None = None,
                      alike: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """(a, b) links between members (bucket, id, mark) of a bucket that `verify` accepts, enough to connect every group.

    First each member of a bucket is compared with the smallest id in it, which is linear in the bucket's size and
    joins most groups. Then, only in buckets that still hold more than one group, all pairs of members from
    different groups are compared. So every pair that shares a bucket is either compared or already in one group,
    and no bucket is expanded into all of its pairs. `near` is a cheap test of two marks that comes before `verify`. Larger
    `sketches` (id, sketch) only join the second step, where pairs that are not `alike` are left out.
    """
    close = near or (lambda left, right: F.lit(True))
    repeated = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    together = stored(members.join(repeated, "bucket").select("bucket", "id", "mark", "n"))
    shared = together.join(together.groupBy("bucket").agg(F.min(F.struct("id", "mark")).alias("pivot")), "bucket")
    first = saved(verify(shared.where((F.col("id") != F.col("pivot.id")) & close(F.col("mark"), F.col("pivot.mark")))
                         .select(F.col("pivot.id").alias("a"), F.col("id").alias("b")).distinct()))
    groups = connected_components(first)
    labelled = (shared.where("n > 2 and id != pivot.id").join(groups, "id", "left")
                .select("bucket", "id", "mark", F.coalesce("group", "id").alias("group")))
    mixed = labelled.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    open_members = labelled.join(mixed, "bucket", "left_semi")
    open_members = stored(open_members.withColumn("sketch", F.lit(0)) if sketches is None else open_members.join(sketches, "id"))
    similar = alike(F.col("sketch"), F.col("other_sketch")) if alike else F.lit(True)
    other = open_members.select("bucket", *(F.col(name).alias(f"other_{name}") for name in ("id", "mark", "group", "sketch")))
    rest = (open_members.join(other, "bucket")
            .where((F.col("id") < F.col("other_id")) & (F.col("group") != F.col("other_group"))
                   & close(F.col("mark"), F.col("other_mark")) & similar)
            .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct())
    return first.unionByName(saved(verify(rest)))
