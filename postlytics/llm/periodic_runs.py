"""Finds stretches of a text that repeat with a fixed period in words, and collapses each to one copy.

A run with period q and length L is a pair of places q words apart that share L - q words and can be extended neither to
the left nor to the right: a maximal pair. The pairs come from the tree of common-prefix intervals of the suffix array,
walked from the leaves up; every interval keeps its places in text order and, by the word to their left, in class lists.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from postlytics.llm.text_arrays import mix, slices

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


class Places:
    """Where the words shared by an interval occur: in text order, and by the word to the left."""

    __slots__ = ("ordered", "by_left")

    def __init__(self, place: int, left: int):
        self.ordered = [place]
        self.by_left = {left: [place]}

    def partners(self, place: int, left: int, reach: int) -> Iterator[int]:
        """Places at most `reach` from `place` with another word to their left.

        `reach` is at most half of the shared length, so the places around stand at equal distances, and all but the
        first of them have the same word to their left. Those of the class of `place` are passed over in one step.
        """
        ordered, alike = self.ordered, self.by_left.get(left, [])
        known = bisect_left(alike, place - reach)
        edge = alike[known] if known < len(alike) and alike[known] < place else place
        before = bisect_left(ordered, edge) - 1
        if before >= 0 and ordered[before] >= place - reach:
            yield ordered[before]
        known = bisect_right(alike, place)
        end = min(place + reach + 1, alike[known]) if known < len(alike) else place + reach + 1
        yield from ordered[bisect_right(ordered, place):bisect_left(ordered, end)]

    def take_in(self, other: Places) -> None:
        for left, places in other.by_left.items():
            alike = self.by_left.setdefault(left, [])
            for place in places:
                insort(alike, place)
                insort(self.ordered, place)


def least_shared(shortest: int, copies: int) -> int:
    """Words that the two places of any run share at least."""
    return min(max(shortest - period, (copies - 1) * period) for period in range(1, shortest + 1))


def repeated_stretches(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Which words belong to a group of `size` words that occurs more than once in its text.

    Only they can be part of a run. Groups are told apart by 64-bit hashes: a false match costs time, no result.
    """
    count = len(words) - size + 1
    inside = np.zeros(len(words), bool)
    if count <= 0:
        return inside
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes = mix(owner[:count].astype(np.uint64))
    for offset in range(size):
        hashes = mix(hashes + words[offset:offset + count].astype(np.uint64))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(count, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    again &= owner[:count] == owner[size - 1:]
    for offset in range(size):
        inside[offset:offset + count] |= again
    return inside


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of each suffix. Groups that agree in so many symbols are split by the ranks as many places on, then by twice that."""
    order, step = np.argsort(symbols, kind="stable"), 1
    ranks = np.empty(len(symbols), np.int64)
    ranks[order] = np.searchsorted(symbols[order], symbols[order])
    while True:
        sizes = np.bincount(ranks[order], minlength=1)
        order = order[sizes[ranks[order]] > 1]
        if not len(order):
            return ranks
        group = ranks[order]
        later = np.append(ranks + 1, 0)[np.minimum(order + step, len(ranks))]
        by_both = np.lexsort((later, group))
        order, group, later = order[by_both], group[by_both], later[by_both]
        place = np.arange(len(order))
        new_group = np.append(True, group[1:] != group[:-1])
        new_part = new_group | np.append(True, later[1:] != later[:-1])
        # a group's rank is that of its first suffix; each part moves on by its distance from the group's start
        ranks[order] = group + np.maximum.accumulate(np.where(new_part, place, 0)) - np.maximum.accumulate(np.where(new_group, place, 0))
        step *= 2


def shared_lengths(symbols: list[int], ranks: list[int], suffixes: list[int]) -> list[int]:
    """Symbols that each suffix shares with the one sorted before it; the last symbol must occur once."""
    shared, length = [0] * len(symbols), 0
    for place, rank in enumerate(ranks):
        if not rank:
            length = 0
            continue
        before = suffixes[rank - 1]
        while symbols[place + length] == symbols[before + length]:
            length += 1
        shared[rank] = length
        length = max(length - 1, 0)
    return shared


def maximal_pairs(symbols: np.ndarray, least: int, copies: int) -> dict[tuple[int, int], int]:
    """The least period of every run of at least `copies` periods, by its start and length."""
    ranks = suffix_ranks(symbols)
    suffixes = np.empty_like(ranks)
    suffixes[ranks] = np.arange(len(ranks))
    text, suffixes = symbols.tolist(), suffixes.tolist()
    shared = shared_lengths(text, ranks.tolist(), suffixes)
    found: dict[tuple[int, int], int] = {}

    def joined(one: Places, other: Places, length: int) -> Places:
        small, large = (one, other) if len(one.ordered) < len(other.ordered) else (other, one)
        reach = length // (copies - 1)
        for left, places in small.by_left.items():
            for place in places:
                for partner in large.partners(place, left, reach):
                    period = abs(place - partner)
                    run = min(place, partner), length + period
                    found[run] = min(period, found.get(run, period))
        large.take_in(small)
        return large

    intervals: list[tuple[int, Places]] = []
    for rank, place in enumerate(suffixes):
        following = shared[rank + 1] if rank + 1 < len(shared) else 0
        if following < least and not intervals:
            continue
        # the first place has no word to its left, which is as good as one of its own
        current = Places(place, text[place - 1] if place else -1)
        while intervals and intervals[-1][0] >= following:
            length, waiting = intervals.pop()
            current = joined(waiting, current, length)
            if length == following:
                break
        if following >= least:
            intervals.append((following, current))
    return found


def find_runs(texts: list[list[bytes]], shortest: int, copies: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, given as words, by start and period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    first = np.concatenate([[0], np.cumsum([len(words) for words in texts])]).astype(np.int64)
    if not first[-1]:
        return runs
    words = pa.array([word for text in texts for word in text], pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    least = least_shared(shortest, copies)
    kept = np.flatnonzero(repeated_stretches(words, first, least))
    if not len(kept):
        return runs
    owner = np.searchsorted(first, kept, "right") - 1
    # what is left out lies between stretches; a symbol of its own after each stretch keeps them apart
    breaks = np.append((np.diff(kept) > 1) | (np.diff(owner) > 0), True)
    _, symbols = np.unique(owner * (words.max() + 1) + words[kept], return_inverse=True)
    place = np.arange(len(kept)) + np.concatenate([[0], np.cumsum(breaks)[:-1]])
    joined = symbols.max() + 1 + np.arange(len(kept) + breaks.sum())
    joined[place] = symbols
    origin = np.zeros(len(joined), np.int64)
    origin[place] = kept
    for (start, length), period in maximal_pairs(joined, least, copies).items():
        if length >= shortest:
            text = int(np.searchsorted(first, origin[start], "right")) - 1
            runs[text].append((int(origin[start] - first[text]), length, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, without those that lie in a run behind its first period."""
    kept, done = [], 0
    for low, high in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:low]
        done = max(done, high)
    return b" ".join(kept + words[done:]).decode()


def collapse_runs(documents: DataFrame, shortest: int = 6, copies: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of documents (doc_id, text).

    Words are separated by ASCII white space. `runs` lists start, length and least period, in words, of every longest
    stretch of at least `shortest` words and `copies` periods (3 at least); `collapsed` is the text
    with one period of each run. A null or empty text has no runs and collapses to an empty text. Rows are independent
    of each other: repeated ids, null ids and other columns change nothing, and an empty table gives an empty result.
    """
    if copies < 3:
        raise ValueError("copies must be at least 3")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [(text or b"").split() for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            runs = find_runs(texts, shortest, copies)
            first = np.concatenate([[0], np.cumsum([len(found) for found in runs])]).astype(np.int32)
            values = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            found = pa.ListArray.from_arrays(pa.array(first), pa.StructArray.from_arrays([pa.array(column) for column in values.T], RUN.names))
            collapsed = pa.array([without_repeats(*pair) for pair in zip(texts, runs)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, collapsed], ["doc_id", "runs", "collapsed"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]))
