"""Removes long byte strings that a corpus has seen before, wherever they start.

A suffix array of the whole corpus would not fit a cluster's disks, so bucket-pointer refinement runs in two steps.
Sampled q-grams form the first buckets over all documents: every 100-byte window picks the q-gram with the smallest
hash inside it, so equal windows pick the same one. Almost all buckets are settled there, because they hold one text or
copies of one text. The texts of the others are brought together, and their suffixes are sorted by refining buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from postlytics.llm.text_arrays import SpanHashes, slices, utf8
from postlytics.sources.workspace import run_dir

#: Bytes of a sampled q-gram, and of the grams that start the sort.
GRAM, FIRST_GRAM = 24, 8
#: A q-gram with more different surroundings than this in one slice of documents, or in one bucket, is compared window by window.
MANY_IN_SLICE, MANY_IN_BUCKET = 64, 20_000
COPY, OPEN, CROWDED = 0, 1, 2


def equal_windows(data: np.ndarray, length: int) -> np.ndarray:
    """For each byte, a number that two positions share exactly if the `length` bytes from there on are equal.

    Buckets of the first 8 bytes are refined by sorting their members on the bucket numbers a little further on.
    Each round writes its finer numbers back, so the next one compares twice as many bytes by the same step.
    Buckets with one member are settled and never sorted again. Positions less than `length` from the end see zeros.
    """
    depth = min(FIRST_GRAM, length)
    padded = np.concatenate([data, np.zeros(length + FIRST_GRAM, np.uint8)])
    count = len(data) + length
    keys = np.zeros(count, np.uint64)
    for offset in range(depth):
        keys = keys << np.uint64(8) | padded[offset:offset + count]
    order = np.argsort(keys)
    new = _runs((keys[order],))
    pointers = np.empty(count, np.int64)
    pointers[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    while depth < length:
        sizes = np.bincount(pointers, minlength=count)
        members = np.flatnonzero(sizes[pointers[:len(data)]] > 1)
        # Both bucket numbers in one, which sorts much faster than two; members that agree in both may come in any order.
        keys = pointers[members] * count + pointers[members + min(depth, length - depth)]
        order = np.argsort(keys)
        members, keys = members[order], keys[order]
        own, places = keys // count, np.arange(len(keys))
        first = np.maximum.accumulate(np.where(_runs((own,)), places, 0))
        rank = np.maximum.accumulate(np.where(_runs((keys,)), places, 0))
        pointers[members] = own + rank - first
        depth += min(depth, length - depth)
    return pointers[:len(data)]


def _runs(keys: tuple[np.ndarray, ...]) -> np.ndarray:
    """Marks the first of each run of equal rows."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def _repeats(new: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks rows of a run that stand at another place than its first."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc_ids != doc_ids[first]) | (starts != starts[first])


def sampled_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same sampled q-gram: (text, start, windows, q-gram hash, hash of all their bytes)."""
    gram = min(GRAM, length)
    spans, width = SpanHashes(data), length - gram + 1
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    if not counts.sum():
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    bits = np.uint64(len(data).bit_length())
    least = spans.windows(gram) >> bits << bits | np.arange(len(data) - gram + 1, dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    text = np.repeat(np.arange(len(counts)), counts)
    windows = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts - offsets[:-1], counts)
    chosen = (least[windows] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    first = np.flatnonzero(_runs((chosen, text)))
    sizes, starts, chosen = np.diff(np.append(first, len(text))), windows[first], chosen[first]
    return text[first], starts, sizes, spans.of(chosen, chosen + gram), spans.of(starts, starts + sizes + length - 1)


#: Places take the lower bits of a start, a hash of the whole text those above, so that texts which share a doc_id stay apart.
PLACE_BITS = 31
PLACE = (1 << PLACE_BITS) - 1
KINDS = {"gram": "<u8", "body": "<u8", "doc_id": "<i8", "start": "<i8", "windows": "<i4"}
PACKED = "bucket int, " + ", ".join(f"{name} binary" for name in KINDS)
SPANS = "doc_id long, start long, windows int, kind int, gram long"


def _arrow(schema: str, columns: dict[str, list | np.ndarray]) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(columns[name], types[kind]) for name, kind in (x.split() for x in schema.split(", "))],
                                      [x.split()[0] for x in schema.split(", ")])


def _by_bucket(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket in use with the places of its rows."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for number in np.flatnonzero(np.diff(edges)).tolist():
        yield number, order[edges[number]:edges[number + 1]]


def _by_text(spans: DataFrame, *columns: str) -> DataFrame:
    """(doc_id, tag, spans): the spans of each text, with their places in it."""
    start, tag = F.col("start").bitwiseAND(F.lit(PLACE)).alias("start"), F.col("start").bitwiseAND(F.lit(~PLACE)).alias("tag")
    return spans.groupBy("doc_id", tag).agg(F.collect_list(F.struct(start, *columns)).alias("spans"))


def _first_buckets(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """Segments dealt out by q-gram. Copies within a slice of documents are settled here, so a passage that fills the
    corpus sends one row for each slice; they travel in buckets of their own, with q-gram 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            text, starts, windows, grams, bodies = sampled_segments(data, offsets, length)
            if not len(text):
                continue
            doc_ids, starts = batch.column("doc_id").to_numpy(zero_copy_only=False)[text], starts - offsets[text] + batch.column("tag").to_numpy()[text]
            order = np.lexsort((starts, doc_ids, bodies, grams))
            grams, bodies, doc_ids, starts, windows = (x[order] for x in (grams | np.uint64(1), bodies, doc_ids, starts, windows))
            new = _runs((grams, bodies))
            repeats = _repeats(new, doc_ids, starts)
            group = np.cumsum(_runs((grams,))) - 1
            crowded = (np.bincount(group, weights=new) > MANY_IN_SLICE)[group] & new
            marker = crowded & _runs((grams,))
            parts = [(np.zeros_like(grams), np.zeros_like(bodies), doc_ids, starts, windows, repeats),
                     (np.zeros_like(grams), np.ones_like(bodies), doc_ids, starts, windows, crowded),
                     (grams, bodies, doc_ids, starts, np.zeros_like(windows), marker),
                     (grams, bodies, doc_ids, starts, windows, new & ~crowded)]
            grams, bodies, doc_ids, starts, windows = (np.concatenate([part[k][part[5]] for part in parts]) for k in range(5))
            settled = grams == 0
            bucket = np.where(settled, starts + doc_ids, (grams >> np.uint64(8)).astype(np.int64)) % buckets
            rows: dict[str, list] = {name: [] for name in ["bucket", *KINDS]}
            for number, own in _by_bucket(bucket, buckets):
                rows["bucket"].append(number)
                for (name, kind), values in zip(KINDS.items(), (grams, bodies, doc_ids, starts, windows)):
                    rows[name].append(values[own].astype(kind).tobytes())
            yield _arrow(PACKED, rows)

    return documents.mapInArrow(run, PACKED)


def _settle(segments: DataFrame) -> DataFrame:
    """Spans of windows that are copies of an earlier segment, or whose q-gram also stands in another text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[bytes]] = {name: [] for name in KINDS}
        for batch in batches:
            for name, values in found.items():
                values.extend(batch.column(name).to_pylist())
        grams, bodies, doc_ids, starts, windows = (np.frombuffer(b"".join(found[name]), kind) for name, kind in KINDS.items())
        if not len(grams):
            return
        order = np.lexsort((starts, doc_ids, bodies, windows == 0, grams))
        grams, bodies, doc_ids, starts, windows = (x[order] for x in (grams, bodies, doc_ids, starts, windows))
        settled, real = grams == 0, windows > 0
        new = _runs((grams, bodies, real))
        group = np.cumsum(_runs((grams,))) - 1
        texts = np.bincount(group, weights=new & real)
        marked = np.bincount(group, weights=~real) > 0
        kind = np.where(marked | (texts > MANY_IN_BUCKET), CROWDED, np.where(texts > 1, OPEN, -1))[group]
        kind = np.where(new, kind, np.where(_repeats(new, doc_ids, starts), COPY, -1))
        kind = np.where(settled, np.where(bodies == 1, CROWDED, COPY), kind)
        keep = np.flatnonzero((kind >= 0) & real)
        for low in range(0, len(keep), 100_000):
            part = keep[low:low + 100_000]
            yield _arrow(SPANS, {"doc_id": doc_ids[part], "start": starts[part], "windows": windows[part], "kind": kind[part],
                                 "gram": grams[part].astype(np.int64)})

    return segments.mapInArrow(run, SPANS)


TEXT_KINDS = {"doc_id": "<i8", "start": "<i8", "windows": "<i4", "size": "<i4"}
TEXTS = "bucket int, " + ", ".join(f"{name} binary" for name in TEXT_KINDS) + ", bytes binary"


def _open_texts(documents: DataFrame, spans: DataFrame, length: int, buckets: int) -> DataFrame:
    """The bytes of unsettled segments, dealt out by q-gram. Those of crowded q-grams are cut into single windows, dealt
    out by their own hash, and windows that repeat within a slice are settled at once; they travel without bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            lists = batch.column("spans")
            flat, owner = lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            starts, windows, grams, kinds = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "windows", "gram", "kind"))
            fits = starts + windows + length - 1 <= np.diff(offsets)[owner]
            doc_ids, places = batch.column("doc_id").to_numpy(zero_copy_only=False)[owner], starts + offsets[owner]
            tags = batch.column("tag").to_numpy()[owner]
            whole = np.flatnonzero((kinds == OPEN) & fits)
            texts = [data[place:place + size + length - 1].tobytes() for place, size in zip(places[whole], windows[whole])]
            crowded = np.flatnonzero((kinds == CROWDED) & fits)
            row = np.repeat(crowded, windows[crowded])
            step = np.arange(len(row)) - np.repeat(np.cumsum(windows[crowded]) - windows[crowded], windows[crowded])
            single, ids, begin = places[row] + step, doc_ids[row], starts[row] + tags[row] + step
            hashes = SpanHashes(data).of(single, single + length)
            order = np.lexsort((begin, ids, hashes))
            single, ids, begin, hashes = single[order], ids[order], begin[order], hashes[order]
            new = _runs((hashes,)) if len(hashes) else np.zeros(0, bool)
            known = _repeats(new, ids, begin) if len(hashes) else new
            use = new | known
            texts += [b"" if copy else data[place:place + length].tobytes() for place, copy in zip(single[use], known[use])]
            bucket = np.concatenate([grams[whole].astype(np.uint64), hashes[use]]) // np.uint64(256) % np.uint64(buckets)
            columns = (np.concatenate([doc_ids[whole], ids[use]]), np.concatenate([starts[whole] + tags[whole], begin[use]]),
                       np.concatenate([windows[whole], np.ones(use.sum(), np.int32)]), np.array([len(text) for text in texts]))
            rows: dict[str, list] = {name: [] for name in ["bucket", *TEXT_KINDS, "bytes"]}
            for number, own in _by_bucket(bucket, buckets):
                rows["bucket"].append(number)
                for (name, kind), values in zip(TEXT_KINDS.items(), columns):
                    rows[name].append(values[own].astype(kind).tobytes())
                rows["bytes"].append(b"".join([texts[place] for place in own.tolist()]))
            yield _arrow(TEXTS, rows)

    listed = _by_text(spans.where(f"kind != {COPY}"), "windows", "gram", "kind")
    return documents.join(listed, ["doc_id", "tag"]).select("doc_id", "tag", "text", "spans").mapInArrow(run, TEXTS)


def _sorted_copies(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows that also start earlier, among the segments of each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[bytes]] = {name: [] for name in [*TEXT_KINDS, "bytes"]}
        for batch in batches:
            for name, values in found.items():
                values.extend(batch.column(name).to_pylist())
        if not found["size"]:
            return
        doc_ids, starts, windows, sizes = (np.frombuffer(b"".join(found[name]), kind) for name, kind in TEXT_KINDS.items())
        known = sizes == 0
        out = [(doc_ids[known], starts[known], windows[known])]
        doc_ids, starts, windows, sizes = (x[~known] for x in (doc_ids, starts, windows, sizes))
        if len(sizes):
            data = np.frombuffer(b"".join(found["bytes"]), np.uint8)
            row = np.repeat(np.arange(len(sizes)), windows)
            step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            pointers = equal_windows(data, length)[np.repeat(np.cumsum(sizes) - sizes, windows) + step]
            ids, begin = doc_ids[row], starts[row] + step
            order = np.lexsort((begin, ids, pointers))
            ids, begin = ids[order], begin[order]
            copies = _repeats(_runs((pointers[order],)), ids, begin)
            ids, begin = ids[copies], begin[copies]
            order = np.lexsort((begin, ids))
            ids, begin = ids[order], begin[order]
            if len(ids):
                first = np.flatnonzero(np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(begin) > 1)]))
                last = np.append(first[1:], len(ids)) - 1
                out.append((ids[first], begin[first], begin[last] - begin[first] + 1))
        ids, begin, count = (np.concatenate(column) for column in zip(*out))
        yield _arrow("doc_id long, start long, windows int", {"doc_id": ids, "start": begin, "windows": count})

    return texts.mapInArrow(run, "doc_id long, start long, windows int")


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row, with `kept` the remaining bytes of its UTF-8 text.

    A byte is removed if a string of `length` bytes around it also starts earlier: in a document with a smaller
    doc_id, or earlier in the same one. Overlaps count, and strings are judged on the input. Nothing is removed from
    a row without a doc_id, nor because of it. Repeated rows count as one document, so they do not remove each other.
    Different texts that share a doc_id are documents of their own, in the order of a hash of their text.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = F.shiftleft(F.xxhash64("text").bitwiseAND(F.lit((1 << 32) - 1)), PLACE_BITS)
    doc_id = F.col("doc_id") if documents.schema["doc_id"].dataType == LongType() else F.col("doc_id").cast("long")
    texts = documents.select(doc_id, tag.alias("tag"), "text")
    named, path = texts.where("doc_id is not null"), run_dir(spark, "repeats")
    _settle(_first_buckets(named, length, buckets).repartitionById(buckets, "bucket")).write.parquet(f"{path}/spans")
    spans = spark.read.schema(SPANS).parquet(f"{path}/spans")
    compared = _sorted_copies(_open_texts(named, spans, length, buckets).repartitionById(buckets, "bucket"), length)
    removed = _by_text(spans.where(f"kind = {COPY}").select("doc_id", "start", "windows").unionByName(compared), "windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            rows: dict[str, list] = {name: [] for name in ("kept", "n_bytes", "n_removed", "n_spans")}
            for row, found in enumerate(batch.column("spans")):
                text = data[offsets[row]:offsets[row + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                if found.is_valid and len(text):
                    starts, windows = (found.values.field(name).to_numpy(zero_copy_only=False) for name in ("start", "windows"))
                    np.add.at(change, np.minimum(starts, len(text)), 1)
                    np.add.at(change, np.minimum(starts + windows + length - 1, len(text)), -1)
                gone = np.cumsum(change[:-1]) > 0
                rows["kept"].append(text[~gone].tobytes())
                rows["n_bytes"].append(len(text))
                rows["n_removed"].append(int(gone.sum()))
                rows["n_spans"].append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(text) else 0)
            yield _arrow("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long",
                         {"doc_id": batch.column("doc_id"), **rows})

    # The same rows and keys as in _open_texts, so that Spark shuffles the texts once for both joins.
    marked = named.join(removed, ["doc_id", "tag"], "left").select("doc_id", "text", "spans")
    unnamed = texts.where("doc_id is null").select("doc_id", "text", F.lit(None).cast(marked.schema["spans"].dataType).alias("spans"))
    return (marked.unionByName(unnamed)
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
