"""The archive's daily run: attach a day, merge its posts, and bring the daily sentiment figures up to date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from postlytics import DEFAULT_TZ
from postlytics.operators.hashtags import with_flags
from postlytics.operators.posts import timed_posts
from postlytics.operators.sentiment import WordSets, score_posts
from postlytics.plans.authors import merge_posts
from postlytics.sources.files import register_day_partition

_FIGURE = "day date, posts long, reposts long, positive long, negative long, dt string"


@dataclass(frozen=True)
class Archive:
    """The archive table (in the catalog, partitioned by arrival day), the post table's folder and that of the daily figures.

    The figures are stored by the arrival day of the posts they count. What a day
    contributes follows from the post table alone, so a repeated run writes the same again.
    """

    table: str
    posts_dir: str
    figures_dir: str
    words: WordSets
    tz: str = DEFAULT_TZ
    #: Hash buckets of the post table: each holds that share of all posts.
    buckets: int = 256

    def run(self, spark: SparkSession, folders: dict[str, str]) -> None:
        """Attach the days (yyyyMMdd) in ``folders`` and count their posts.

        Usually that is one day, later than all before. An earlier day that was missed takes
        over posts which later days had first; the figures of those days are then renewed too.
        """
        for day, folder in folders.items():
            register_day_partition(spark, self.table, day, folder)
        stored = self._stored_days(spark)
        missed = min(set(folders) - stored, default=None)
        posts = merge_posts(spark, self._rows(spark, list(folders)), self.posts_dir, self.buckets)
        # a day counts as stored only after the days that it changes are right
        self._renew(spark, posts, sorted(day for day in stored - set(folders) if missed is not None and day > missed))
        self._renew(spark, posts, sorted(folders))

    def figures(self, spark: SparkSession) -> DataFrame:
        """(day, posts, reposts, positive, negative): one row per local day with an English post."""
        parts = spark.read.schema(_FIGURE).parquet(self.figures_dir).where("day IS NOT NULL")
        return parts.groupBy("day").agg(*(F.sum(name).alias(name) for name in ("posts", "reposts", "positive", "negative")))

    def _rows(self, spark: SparkSession, days: list[str]) -> DataFrame:
        return spark.table(self.table).where(F.col("dt").isin(days))

    def _stored_days(self, spark: SparkSession) -> set[str]:
        try:
            stored = spark.read.schema(_FIGURE).parquet(self.figures_dir)
        except AnalysisException:
            return set()
        # every stored day has one row that says so, see _renew
        return {row.dt for row in stored.where("day IS NULL").select("dt").collect()}

    def _renew(self, spark: SparkSession, posts: DataFrame, days: list[str]) -> None:
        """Store what the rows of the post table ``posts`` from ``days`` add to each local day."""
        if not days:
            return
        # a post that arrived on an earlier day is stored, and counts, there
        kept = posts.where(F.col("dt").isin(days))
        scored = score_posts(with_flags(timed_posts(kept, self.tz)), self.words)
        figures = scored.groupBy(F.to_date("local").alias("day"), "dt").agg(
            F.count(F.lit(1)).alias("posts"), F.sum("is_rt").cast("long").alias("reposts"),
            F.count_if(F.col("score") > 0).alias("positive"), F.count_if(F.col("score") < 0).alias("negative"))
        # a row without a local day says that the arrival day is done, whatever it adds
        done = spark.createDataFrame([(day,) for day in days], "dt string")
        (figures.unionByName(done, allowMissingColumns=True).repartition("dt").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(self.figures_dir))
