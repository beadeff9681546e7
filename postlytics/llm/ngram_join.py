"""Documents whose word n-gram sets are similar, found by MinHash bands and verified on the full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.grouping import connected_components, linked_in_buckets, saved
from postlytics.llm.text_arrays import BASE, SpanHashes, distinct, mix, shingles, slices, utf8, words

#: Bins of the parities that rule pairs out before their full sets are compared.
PARITY_BINS = 1024
#: Sets, and bytes of them, that a block of a group holds on average at most, and n-grams that are compared at once.
BLOCK_SETS, BLOCK_BYTES, COMPARED_GRAMS = 256, 16_000_000, 4096


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective split in which a pair at the threshold shares a band with chance `recall`."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)) if threshold < 1 else 1)
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def signatures(values: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each text and band, over the least values of `rows` hash functions. Texts must not be empty."""
    draw = np.random.default_rng(11)
    low = (values >> np.uint64(32)).astype(np.uint32)
    total = np.zeros((len(first) - 1, bands), np.uint64)
    for band in range(bands):
        mixed = np.full(len(first) - 1, band + 1, np.uint64)
        for row in range(rows):
            factor, shift = np.uint32(draw.integers(1 << 31) * 2 + 1), np.uint32(draw.integers(1 << 32))
            scrambled = low * factor + shift
            scrambled = (scrambled ^ (scrambled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            least = np.minimum.reduceat(scrambled, first[:-1])
            mixed = mix(mixed * BASE + least)
        total[:, band] = mixed
    return total


def parities(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text's distinct values, whether an odd number of them falls into each of 1,024 bins, as 16 64-bit numbers."""
    owner, place = np.repeat(np.arange(len(first) - 1), np.diff(first)), values & np.uint64(PARITY_BINS - 1)
    bits = np.zeros((len(first) - 1, PARITY_BINS // 64), np.uint64)
    np.bitwise_xor.at(bits, (owner, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return bits


def possibly_similar(left: Column, right: Column, total: Column, threshold: float) -> Column:
    """Whether two sets with `total` members together can reach the threshold, judged by their parities.

    A value in one set only changes one bin at most, so sets differ in as many values as bins, or more. No similar pair fails.
    """
    bins = (F.bit_count(F.get(left, F.lit(word)).bitwiseXOR(F.get(right, F.lit(word)))) for word in range(PARITY_BINS // 64))
    return sum(bins, F.lit(0)) <= total * (1 - threshold) / (1 + threshold) + 1e-6


def _sets(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    hashes, _, first_word = words(*utf8(batch.column("text"), lower=True))
    return hashes, first_word, *shingles(hashes, first_word, n)


def _rows(table: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], pa.array(table.ravel().view(np.int64)))


def _signatures(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, copy, bands) of every document with a word and an id; documents of the same words have the same `copy`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first_word, values, first = _sets(batch, n)
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            starts, ends = first_word[full], first_word[full + 1]
            keys = np.stack([SpanHashes(hashes).of(starts, ends), SpanHashes(mix(hashes)).of(starts, ends)], 1)
            found = signatures(values, np.append(first[full], first[-1]), bands, rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(full)), pa.array([key.tobytes() for key in keys], pa.binary()),
                 _rows(found)],
                ["doc_id", "copy", "bands"])

    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, copy binary, bands array<long>")


def _full_sets(documents: DataFrame, n: int) -> DataFrame:
    """(id, grams, parity): the sorted distinct n-gram hashes of each text, five bytes each, and their parities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, _, values, first = _sets(batch, n)
            values, first = distinct(values >> np.uint64(24), first)
            packed = [np.frombuffer(values[low:high].tobytes(), np.uint8).reshape(-1, 8)[:, :5].tobytes() for low, high in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary()), _rows(parities(values, first))], ["id", "grams", "parity"])

    return documents.mapInArrow(run, "id long, grams binary, parity array<long>")


def _unpacked(grams: bytes) -> np.ndarray:
    wide = np.zeros((len(grams) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(grams, np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each on the right."""
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1, COMPARED_GRAMS):
        low, high = np.searchsorted(column, [start, start + COMPARED_GRAMS])
        held = np.zeros((len(sets), COMPARED_GRAMS), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        total += held[:len(left)] @ held[len(left):].T
    return total


def _count_links(groups: DataFrame, grams: DataFrame, copies: DataFrame, threshold: float) -> DataFrame:
    """(id, linked): how many documents with other words in its group each text is similar to.

    All pairs of a group are compared, block by block, so that a large group is spread over many tasks and its pairs
    never become rows.
    """
    def run(table: pa.Table) -> pa.Table:
        block, low, high = (table[name].to_numpy() for name in ("block", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = np.zeros(len(block), np.int64)
        if len(left) and len(right):
            sets, count = [_unpacked(value) for value in table["grams"].to_pylist()], table["copies"].to_numpy()
            size = np.array([len(values) for values in sets])
            common = _common([sets[row] for row in left], [sets[row] for row in right])
            alike = (common > 0) & (common >= threshold * (size[left][:, None] + size[right] - common) - 1e-9) & (left[:, None] != right)
            linked[left] = alike @ count[right]
            if low[0] != high[0]:
                linked[right] = count[left] @ alike
        return pa.table({"id": table["id"], "linked": linked})

    members = groups.join(grams.select("id", "grams"), "id").join(copies.select("id", "copies"), "id")
    blocks = members.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.octet_length("grams")) / BLOCK_BYTES)).alias("blocks"))
    dealt = (members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "grams", "copies"))
    return dealt.groupBy("group", "low", "high").applyInArrow(run, "id long, linked long").groupBy("id").agg(F.sum("linked").alias("linked"))


def similar_documents(documents: DataFrame, threshold: float = 0.8, recall: float = 0.995, n: int = 5) -> DataFrame:
    """(doc_id, class_id, n_links) for every row: the smallest doc_id of its group, and how many documents it is linked to.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams (lower case, letters and
    digits only) is at least `threshold`; groups are the connected components. Documents of exactly the same
    words are compared once, as one, and each counts the others as links. `n_links` counts all links within the group. A text without words is linked to nothing, and rows with
    the same doc_id count as one document. A row without a doc_id comes back with a null class and no links.
    """
    bands, rows = choose_bands(threshold, recall)
    marked = saved(_signatures(documents, n, bands, rows))
    copies = saved(marked.groupBy("copy").agg(F.min("doc_id").alias("id"), F.count_distinct("doc_id").alias("copies"), F.first("bands").alias("bands")))
    members = copies.select(F.explode("bands").alias("bucket"), "id", F.lit(0).alias("mark"))

    repeated = members.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").select("bucket")
    wanted = members.join(repeated, "bucket", "left_semi").select("id").distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    grams = saved(_full_sets(texts, n).groupBy("id").agg(F.max(F.struct("grams", "parity")).alias("row")).select("id", "row.*"))

    def verify(pairs: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                    shorter, longer = sorted((len(left), len(right)))
                    common = 0
                    if shorter >= threshold * longer:
                        common = len(np.intersect1d(_unpacked(left), _unpacked(right), assume_unique=True))
                    keep.append(common >= threshold * ((shorter + longer) // 5 - common) - 1e-9 and common > 0)
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        return (pairs.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("left")), "a")
                .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("right")), "b")
                .select("a", "b", "left", "right").mapInArrow(run, "a long, b long"))

    def alike(left: Column, right: Column) -> Column:
        return possibly_similar(left["parity"], right["parity"], left["size"] + right["size"], threshold)

    sketches = grams.select("id", F.struct("parity", (F.octet_length("grams") / 5).alias("size")).alias("sketch"))
    groups = saved(connected_components(linked_in_buckets(members, verify, sketches=sketches, alike=alike)))
    linked = _count_links(groups, grams, copies, threshold)
    classes = (copies.select("copy", "id", "copies").join(groups, "id", "left").join(linked, "id", "left")
               .select("copy", F.coalesce("group", "id").alias("class_id"),
                       (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = (marked.select("doc_id", "copy").join(classes, "copy").groupBy("doc_id")
             .agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")))
    return (documents.select(F.col("doc_id").cast("long")).join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
