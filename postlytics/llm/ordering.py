"""Documents in ascending id order across partitions, with one shuffle of their texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_id_order(documents: DataFrame, look_ahead: bool = False) -> DataFrame:
    """(part, ahead, doc_id, text), sorted by id within partitions that follow each other; null ids come first.

    Rows with equal ids are ordered by text. With `look_ahead`, the rows with the lowest id of a part are also sent,
    as `ahead`, to the end of the part before, so that every document meets its successor; the first part's go to
    the last part. There are as many parts as shuffle partitions, cut at quantiles of the ids.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts))) if parts > 1 else F.array(F.lit(0.5))
    found = documents.agg(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", shares, F.lit(100 * parts)).alias("cuts"),
                          F.max(F.col("doc_id").isNull()).alias("nulls")).first()
    cuts = np.array(sorted(set(found["cuts"] or ()) - {found["least"]}), np.int64)
    least, nulls = found["least"], bool(found["nulls"])

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        """Part times two, plus one for a look-ahead copy."""
        out = []
        for value in ids.tolist():
            null = value is None or value != value
            part = 0 if null else int(np.searchsorted(cuts, value, "right"))
            own = [2 * part]
            if look_ahead and (null or (value == least and not nulls)):
                own.append(2 * len(cuts) + 1)
            elif look_ahead and part and value == cuts[part - 1]:
                own.append(2 * part - 1)
            out.append(own)
        return pd.Series(out)

    placed = documents.select(F.explode(places(F.col("doc_id").cast("long"))).alias("place"), "doc_id", "text")
    return (placed.select(F.shiftright("place", 1).alias("part"), (F.col("place") % 2 == 1).alias("ahead"), "doc_id", "text")
            .repartitionById(parts, "part")
            .sortWithinPartitions("part", "ahead", F.col("doc_id").asc_nulls_first(), "text"))
