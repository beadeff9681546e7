"""Byte-level BPE over a file of merge ranks, for texts of any shape, and its inverse."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from postlytics.llm.pieces import SLICE, PieceEncoder
from postlytics.llm.text_arrays import slices

#: The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: In place of a rank: pairs that are no token, and parts that belong to the part before.
NO_RANK, JOINED = -1, -2


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions by rank: one bucket for each rank, and bitmaps over the buckets in use.

    Each bit of a bitmap word stands for a word of the level below that has a bit set, so the lowest rank in
    use is found with one find-first-set step on each of three levels, however many ranks there are.
    """

    def __init__(self) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._top = 0
        self._middle: dict[int, int] = {}
        self._low: dict[int, int] = {}

    def push(self, rank: int, positions: list[int]) -> None:
        bucket = self._buckets.get(rank)
        if bucket is not None:
            bucket += positions
            return
        self._buckets[rank] = positions
        word, group = rank >> 6, rank >> 12
        self._low[word] = self._low.get(word, 0) | 1 << (rank & 63)
        self._middle[group] = self._middle.get(group, 0) | 1 << (word & 63)
        self._top |= 1 << group

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank in use and its positions, from left to right."""
        if not self._top:
            return None
        group = (self._top & -self._top).bit_length() - 1
        bits = self._middle[group]
        word = group << 6 | (bits & -bits).bit_length() - 1
        bits = self._low[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        self._low[word] &= ~(1 << (rank & 63))
        if not self._low[word]:
            self._middle[group] &= ~(1 << (word & 63))
            if not self._middle[group]:
                self._top &= ~(1 << group)
        return rank, sorted(self._buckets.pop(rank))


class BytePairCoder:
    """Encodes and decodes texts by merge ranks; the ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cache: int = 400_000):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._single = np.array([ranks.get(bytes([value]), NO_RANK) for value in range(256)])
        self._double = np.full(1 << 16, NO_RANK)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._double[token[0] << 8 | token[1]] = rank
        self.encode = PieceEncoder(self._encode_pieces, cache)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of pre-tokens: in each, the pair of lowest rank is joined first, the leftmost of equals.

        All of them share one queue. Pre-tokens do not touch each other, so a rank's pairs are joined in all of them at once.
        """
        data, get, queue = b"".join(words), self._ranks.get, RankQueue()
        bounds = np.cumsum([0, *map(len, words)])
        size, codes = len(data), np.frombuffer(data, np.uint8).astype(np.int64)
        ends = list(range(1, size + 1))                           # of the part that starts here
        starts = np.arange(-1, size)                              # of the part before, -1 if there is none in the pre-token
        starts[bounds] = -1
        before, ids = starts.tolist(), self._single[codes].tolist()   # JOINED once a part is joined to the one before
        pairs = np.append(self._double[codes[:-1] << 8 | codes[1:]], NO_RANK)[:size]
        pairs[bounds[(bounds > 0)] - 1] = NO_RANK
        found = np.flatnonzero(pairs != NO_RANK)
        found = found[np.argsort(pairs[found], kind="stable")]
        edges = np.flatnonzero(np.diff(pairs[found], prepend=NO_RANK, append=NO_RANK)).tolist()
        places, pair_rank = found.tolist(), pairs.tolist()
        for low, high in zip(edges, edges[1:]):
            queue.push(pair_rank[places[low]], places[low:high])
        while (lowest := queue.pop()) is not None:
            rank, positions = lowest
            for place, start in enumerate(positions, 1):
                if pair_rank[start] != rank:
                    continue                                      # stale: one of the parts has changed since
                middle = ends[start]
                end = ends[start] = ends[middle]
                ids[start], ids[middle], pair_rank[middle] = rank, JOINED, NO_RANK
                new = least = NO_RANK
                if before[end] >= 0:
                    before[end] = start
                    new = least = get(data[start:ends[end]], NO_RANK)
                    if new != NO_RANK:
                        queue.push(new, [start])
                pair_rank[start] = new
                left = before[start]
                if left >= 0:
                    new = pair_rank[left] = get(data[left:end], NO_RANK)
                    if new != NO_RANK:
                        queue.push(new, [left])
                        least = new if least == NO_RANK else min(least, new)
                if NO_RANK < least < rank and place < len(positions):
                    queue.push(rank, positions[place:])           # the new pair comes first
                    break
        joined = np.array(ids, np.int64)
        if (joined == NO_RANK).any():
            raise KeyError(f"no rank for byte {data[ids.index(NO_RANK)]}")
        kept = joined != JOINED
        out, cuts = joined[kept].astype("<u4").tobytes(), (4 * np.concatenate([[0], np.cumsum(kept)])[bounds]).tolist()
        return [out[low:high] for low, high in zip(cuts, cuts[1:])]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        cut = [self._split.findall(piece) for piece in pieces]
        words = list({part for parts in cut for part in parts})
        data = [word.encode() for word in words]
        known = {word: self._ranks[text].to_bytes(4, "little") for word, text in zip(words, data) if text in self._ranks}
        others = [place for place, word in enumerate(words) if word not in known]
        known.update(zip([words[place] for place in others], self.merge([data[place] for place in others])))
        return [b"".join([known[part] for part in parts]) for parts in cut]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_coders: dict[tuple[int, str], BytePairCoder] = {}


def coder_for(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> BytePairCoder:
    """The coder of this Python worker, kept with its cache for the tasks that follow."""
    key = (hash(frozenset(ranks.items())), pattern)
    if key not in _coders:
        _coders.clear()
        _coders[key] = BytePairCoder(ranks, pattern)
    return _coders[key]


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) for every document, with ids as little-endian unsigned 32-bit integers in one binary value.

    A null or empty text has no ids. A null doc_id and repeated rows stay as they are. Other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(ranks, pattern)
        for batch in slices(batches, "text", SLICE):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(coder.encode(batch.column("text")), pa.binary())],
                ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids, decoded) for every row of (doc_id, ids); decoded holds the text's UTF-8 bytes."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(ranks)
        for batch in slices(batches, "ids"):
            ids = batch.column("ids")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(map(coder.decode, ids.to_pylist()), pa.binary())],
                ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, decoded binary")
