"""Lempel-Ziv phrase fingerprints: texts that compress alike have similar signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import SpanHashes

#: Smallest phrase hashes that a fingerprint keeps, and hex digits of each.
SIGNATURE_SIZE, DIGITS = 64, 8


def phrase_ends(data: bytes) -> list[int]:
    """Where each phrase ends: the shortest run of bytes from the last end on that is not yet in the dictionary joins it."""
    root: dict[int, dict] = {}
    node, ends = root, []
    for place, byte in enumerate(data, 1):
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            node = root
            ends.append(place)
    if node is not root:
        ends.append(len(data))
    return ends


def fingerprint(text: str | None) -> str:
    """The smallest hashes of a text's phrase set, ascending, as hex; empty for a null or empty text."""
    data = (text or "").encode()
    if not data:
        return ""
    ends = np.array(phrase_ends(data))
    hashes = SpanHashes(np.frombuffer(data, np.uint8)).of(np.concatenate([[0], ends[:-1]]), ends)
    return np.unique(hashes >> np.uint64(64 - 4 * DIGITS))[:SIGNATURE_SIZE].astype(">u4").tobytes().hex()


def likeness(left: str, right: str) -> float:
    """Share of common phrases, estimated from the smallest hashes of both sets together; 1 for two empty texts."""
    if left == right:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x or ""), ">u4") for x in (left, right))
    union = np.union1d(a, b)[:SIGNATURE_SIZE]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def add_fingerprints(rows: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The `keep` columns, and a fingerprint column for each text column named in `texts` (text column to new name).

    Equal texts that meet in a batch are parsed once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part, known = batch.slice(low, 256), {}
                columns = [part.column(name) for name in keep]
                for name in texts:
                    found = []
                    for text in part.column(name).to_pylist():
                        if text not in known:
                            known[text] = fingerprint(text)
                        found.append(known[text])
                    columns.append(pa.array(found, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*keep, *texts.values()])

    schema = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in keep] + [f"`{name}` string" for name in texts.values()]
    return rows.select(*keep, *texts).mapInArrow(run, ", ".join(schema))


def likeness_column(left: str, right: str) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)

    return compare(left, right)
