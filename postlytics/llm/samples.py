"""Training samples of labelled documents, and scores for all documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postlytics.llm.text_arrays import slices


class Scorer(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray: ...


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, keep: Column,
                    rows: int, max_chars: int) -> pa.Table:
    """At most `rows` whole texts with their label, as (text, label); texts above `max_chars` code points are left out.

    `keep` is a condition on doc_id that says which labels may be learned from. The choice follows a hash of
    doc_id, so it does not depend on the order or the partitions of the tables. Only the chosen ids, never more
    than `rows`, are broadcast; the documents are read without a shuffle.
    """
    chosen = (labels.where(keep & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (documents.select("doc_id", "text")
            .where((F.length("text") > 0) & (F.length("text") <= max_chars))
            .join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label").limit(rows).toArrow())


def score_documents(documents: DataFrame, model: Scorer, keep_rows: bool = False) -> DataFrame:
    """(doc_id, score) for every row, from its whole text and nothing else; a null text reads as empty.

    With `keep_rows`, `row` holds all columns of the document in place of doc_id, so that no join is needed to filter.
    """
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"), "text") if keep_rows \
        else documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = pa.array(np.asarray(model.score(batch.column("text")), np.float64))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], [batch.schema.names[0], "score"])

    return rows.mapInArrow(run, StructType([rows.schema[0], StructField("score", DoubleType())]))
