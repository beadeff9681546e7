"""Streaming sinks beyond files: SQL tables over JDBC, exactly once per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postlytics.sources import jdbc


def start_jdbc_append(stream: DataFrame, url: str, table: str, checkpoint_dir: str,
                      trigger: dict | None = None, properties: dict | None = None,
                      name: str = "jdbc_append") -> StreamingQuery:
    """Append each micro-batch to SQL table ``table``.

    ``foreachBatch`` delivers a batch again after a failure; the batch is written as
    load ``<name>-<batch id>`` with :func:`postlytics.sources.jdbc.append_once`, so a
    re-delivered batch that already committed is skipped and a half-written one is
    invisible to :func:`postlytics.sources.jdbc.read_committed`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.append_once(batch, url, table, f"{name}-{batch_id}", properties)

    writer = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
              .queryName(name).trigger(**(trigger or {"processingTime": "60 seconds"})))
    return writer.start()
