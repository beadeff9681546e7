"""Documents that hold benchmark items, found by SimHash fingerprints of item-sized windows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import mix, shingles, slices, utf8, words

#: A fingerprint has this many blocks of 8 bits.
BLOCKS = 16
#: Bits in which the fingerprints of a window and an item may differ for their shingles to be compared.
RADIUS = 2 * BLOCKS - 1
BIT_COUNT = np.array([bin(value).count("1") for value in range(256)], np.uint8)
#: Characters of benchmark text that one pass over the documents looks for at most.
PASS_CHARS = 8_000_000
#: Pairs of a window and an item that are looked at together, at a few bytes each.
PAIRS_AT_ONCE = 1 << 16


def _signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for every shingle and fingerprint bit."""
    wide = np.stack([hashes, mix(hashes)], 1)
    return np.unpackbits(wide.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


class BlockTables:
    """Finds all fingerprints within RADIUS bits of another one.

    Two fingerprints that differ in fewer than 2 * BLOCKS bits differ in at most one bit of some block. So each block has a
    table from its value to the rows with that value or one a single bit away, kept as bits, and
    only rows that one of the tables names are compared in full.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        near = np.flatnonzero(BIT_COUNT <= 1).astype(np.uint8)  # a block that is equal, or differs in one bit
        self.tables = np.zeros((BLOCKS, 256, (len(fingerprints) + 7) // 8), np.uint8)
        row = np.arange(len(fingerprints))
        for change in near:
            for block in range(BLOCKS):
                np.bitwise_or.at(self.tables[block], (fingerprints[:, block] ^ change, row >> 3), (1 << (row & 7)).astype(np.uint8))

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        return self.pairs_within_radius(fingerprint[np.newaxis])[1]

    def pairs_within_radius(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of one of these fingerprints and a known one within RADIUS bits, as rows of both, in order."""
        named = self.tables[0][fingerprints[:, 0]]
        for block in range(1, BLOCKS):
            named |= self.tables[block][fingerprints[:, block]]
        wanted, rows = np.nonzero(np.unpackbits(named, axis=1, count=len(self.fingerprints), bitorder="little"))
        near = BIT_COUNT[self.fingerprints[rows] ^ fingerprints[wanted]].sum(axis=1, dtype=np.int32) <= RADIUS
        return wanted[near], rows[near]


class ItemIndex:
    """Benchmark items by length, with tables of their fingerprints' blocks."""

    def __init__(self, items: pa.Table, n: int, threshold: float):
        self.n, self.threshold = n, threshold
        self.items: dict[int, list[tuple[object, dict[int, int]]]] = defaultdict(list)
        fingerprints: dict[int, list[np.ndarray]] = defaultdict(list)
        self.known: dict[int, np.ndarray] = {}
        hashes, _, first = words(*utf8(items["text"], lower=True))
        for row, item_id in enumerate(items["item_id"].to_pylist()):
            own = hashes[first[row]:first[row + 1]]
            if len(own):
                size = min(n, len(own))
                grams, _ = shingles(own, np.array([0, len(own)]), size)
                self.items[size].append((item_id, len(grams), self._weights(grams)))
                fingerprints[size].append(np.packbits(_signs(grams).sum(axis=0) > 0))
        self.lengths = {size: np.array([count for _, count, _ in rows]) for size, rows in self.items.items()}
        #: Rows of `items` with as many shingles, and the tables of their fingerprints.
        self.tables: dict[tuple[int, int], tuple[np.ndarray, BlockTables]] = {}
        for size, found in fingerprints.items():
            self.known[size] = np.unique(np.concatenate([np.fromiter(w, np.uint64) for _, _, w in self.items[size]]))
            for length in np.unique(self.lengths[size]).tolist():
                rows = np.flatnonzero(self.lengths[size] == length)
                self.tables[size, length] = rows, BlockTables(np.stack([found[row] for row in rows.tolist()]))

    @staticmethod
    def _weights(grams: np.ndarray) -> dict[int, int]:
        values, counts = np.unique(grams, return_counts=True)
        return dict(zip(values.tolist(), counts.tolist()))

    def similarity(self, left: dict[int, int], right: dict[int, int]) -> float:
        """Weighted Jaccard similarity: each shingle weighs as often as it occurs."""
        common = sum(min(count, right[gram]) for gram, count in left.items() if gram in right)
        return common / (sum(left.values()) + sum(right.values()) - common)

    def find(self, grams: np.ndarray, size: int) -> dict[object, tuple[float, int]]:
        """Item id to (similarity, first word) of its most similar window in one text."""
        hits = np.concatenate([[0], np.cumsum(np.isin(grams, self.known[size]))])
        sums: np.ndarray | None = None
        best: dict[object, tuple[float, int]] = {}
        for length in np.unique(self.lengths[size]).tolist():
            # a text shorter than the item is one window
            width = min(length, len(grams))
            # a window of which fewer shingles occur in any item cannot reach the threshold
            starts = np.flatnonzero(hits[width:] - hits[:len(hits) - width] >= self.threshold * length)
            if not len(starts):
                continue
            if sums is None:
                sums = np.zeros((len(grams) + 1, 8 * BLOCKS), np.int32)
                np.cumsum(_signs(grams), axis=0, out=sums[1:])
            rows, tables = self.tables[size, length]
            # windows are compared many at a time, fewer where there are many items
            step = max(1, PAIRS_AT_ONCE // max(len(rows), 8 * BLOCKS))
            for part in np.split(starts, range(step, len(starts), step)):
                windows, found = tables.pairs_within_radius(np.packbits(sums[part + width] - sums[part] > 0, axis=1))
                for start, row in zip(part[windows].tolist(), rows[found].tolist()):
                    item_id, _, weights = self.items[size][row]
                    likeness = self.similarity(self._weights(grams[start:start + width]), weights)
                    if likeness >= self.threshold and likeness > best.get(item_id, (0.0, 0))[0]:
                        best[item_id] = (likeness, start)
        return best


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every document and benchmark item that it holds.

    A document holds an item if a window of as many words, or the whole of a shorter document, has a weighted Jaccard similarity of at least `threshold`
    on word n-grams (lower case, letters and digits only). Items of fewer than n words are one n-gram. Texts and
    items that are null or without words match nothing; ids may be null and are passed on. The documents are read
    once for each PASS_CHARS characters of benchmark text and are never shuffled.
    """
    items = benchmark.select("item_id", "text").where("length(text) > 0").distinct()
    passes = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS))
    kinds = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"

    def one_pass(number: int) -> DataFrame:
        index = ItemIndex(items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toArrow(), n, threshold)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                hashes, _, first_word = words(*utf8(batch.column("text"), lower=True))
                found = []
                for size, known in index.known.items():
                    grams, first = shingles(hashes, first_word, size)
                    hits = np.searchsorted(first, np.flatnonzero(np.isin(grams, known)), "right") - 1
                    for row in np.unique(hits).tolist():
                        for item_id, (likeness, start) in index.find(grams[first[row]:first[row + 1]], size).items():
                            found.append((row, item_id, likeness, start))
                rows, item_ids, similarity, starts = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(item_ids, items_type),
                     pa.array(similarity, pa.float64()), pa.array(starts, pa.int64())],
                    ["doc_id", "item_id", "similarity", "first_word"])

        return documents.select("doc_id", "text").mapInArrow(run, f"{kinds}, similarity double, first_word long")

    items_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    return reduce(DataFrame.unionByName, (one_pass(number) for number in range(passes)))
