"""The live sentiment board: landed posts are stored, scored, and added to the counts that the dashboard reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics import DEFAULT_TZ
from postlytics.operators.sentiment import WordSets, label_sentiment, score_posts, sentiment_per_minute
from postlytics.operators.series import combine_series, merge_minute_counts, rolling_mean
from postlytics.sources.feed import posts_of, with_parsed
from postlytics.sources.loads import read_loads, write_load
from postlytics.streaming.jobs import LIVE

POST = "post_id long, text string, ts timestamp, created_at timestamp_ntz, folder string, landed_at timestamp"
COUNT = "dt string, sentiment string, counter long"


@dataclass(frozen=True)
class Board:
    """Where the board keeps its posts and its minute counts, and what it counts."""

    posts_dir: str
    counts_dir: str
    words: WordSets
    tz: str = DEFAULT_TZ
    #: Posts that land this many minutes after their creation, or later, are stored but not counted.
    late_minutes: int = 5

    def take_over(self, counts: DataFrame, load: str = "earlier") -> None:
        """Start from existing minute counts (dt as text, sentiment, counter); doing so again changes nothing."""
        write_load(counts.select("dt", "sentiment", "counter"), self.counts_dir, load)

    def add(self, lines: DataFrame, load: str) -> None:
        """Store the English posts of lines (line, folder, landed_at) and add their counts.

        The scoring reads the posts of this load only. A load that is added again after a stop
        replaces its own posts and counts, so that each post is counted once.
        """
        spark = lines.sparkSession
        posts = posts_of(with_parsed(lines), self.tz).select("post_id", "text", "ts", "created_at", "folder", "landed_at")
        write_load(posts, self.posts_dir, load)
        in_time = F.col("landed_at") < F.col("ts") + F.make_dt_interval(mins=F.lit(self.late_minutes))
        recent = read_loads(spark, self.posts_dir, POST, load).where(in_time)
        counts = sentiment_per_minute(label_sentiment(score_posts(recent, self.words)), "created_at")
        write_load(counts.withColumn("dt", F.date_format("dt", "yyyy-MM-dd HH:mm:ss")), self.counts_dir, load)

    def series(self, spark: SparkSession) -> DataFrame:
        """The dashboard's series over all counts: one smoothed row per minute and class, in time order."""
        merged = merge_minute_counts(read_loads(spark, self.counts_dir, COUNT))
        # smoothing reads the counts several times
        return combine_series(rolling_mean(merged.checkpoint()))


def start_board(lines: DataFrame, board: Board, checkpoint_dir: str, trigger: dict = LIVE, name: str = "live_board") -> StreamingQuery:
    """Add every micro-batch of the stream to the board.

    Loads are numbered by ``name`` and batch, so each checkpoint folder needs a name of its own
    for as long as its counts are kept.
    """
    return (lines.writeStream.foreachBatch(lambda batch, number: board.add(batch, f"{name}-{number}"))
            .option("checkpointLocation", checkpoint_dir).queryName(name).trigger(**trigger).start())
