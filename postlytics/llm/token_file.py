"""Token ids of a corpus in binary blocks, with document boundaries in Elias-Fano code."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlytics.llm.ordering import in_id_order
from postlytics.llm.pieces import SLICE, PieceEncoder
from postlytics.llm.text_arrays import slices

#: One stored position for every so many boundaries leads a lookup near its place.
SAMPLE_EVERY = 64
BLOCK_SCHEMA = ("part int, block int, ids_before long, n_ids long, width int, doc_ids array<bigint>, ids binary, "
                "low_bits int, low binary, high binary, samples binary")


@dataclass
class EliasFano:
    """A non-decreasing sequence of integers from 0 on, in about 2 + log2(largest / count) bits each.

    The lower `low_bits` bits of each value are packed side by side. The upper parts are a bit vector in which
    value i sets bit (upper part + i); `samples` holds the place of every 64th set bit.
    """

    low_bits: int
    low: bytes
    high: bytes
    samples: bytes
    count: int

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(count, 1)).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)).tobytes()
        places = (values >> low_bits) + np.arange(count)
        bits = np.zeros((int(places[-1]) if count else 0) + 1, np.uint8)
        bits[places] = 1
        return cls(low_bits, low, np.packbits(bits, bitorder="little").tobytes(), places[::SAMPLE_EVERY].astype("<u4").tobytes(), count)

    def select(self, i: int) -> int:
        """Value i, from the nearest sample on, without decoding the rest."""
        place = int(np.frombuffer(self.samples, "<u4", 1, i // SAMPLE_EVERY * 4)[0])
        left, byte = i % SAMPLE_EVERY, place >> 3
        bits = self.high[byte] >> (place & 7) << (place & 7)
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        upper = byte * 8 + (bits & -bits).bit_length() - 1 - i
        start = i * self.low_bits
        window = int.from_bytes(self.low[start >> 3:(start + self.low_bits + 7) >> 3], "big")
        total = ((start + self.low_bits + 7) >> 3) * 8 - (start >> 3) * 8
        lower = 0
        for bit in range(self.low_bits):
            lower |= (window >> (total - 1 - (start & 7) - bit) & 1) << bit
        return upper << self.low_bits | lower

    def values(self) -> np.ndarray:
        """All values at once."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.count]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8))[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        lower = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return (places - np.arange(self.count)) << self.low_bits | lower


_encoders: dict[int, PieceEncoder] = {}


def encoder_for(tokenizer_json: str) -> PieceEncoder:
    """This Python worker's encoder for a byte-level tokenizer, kept with its cache for the tasks that follow."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        library = Tokenizer.from_str(tokenizer_json)
        library.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = library.get_vocab()
        spaced, broken = np.zeros((2, max(vocabulary.values(), default=0) + 1), bool)
        spaced[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        broken[[number for token, number in vocabulary.items() if token == "Ċ"]] = True

        def ids_of(texts: list[str]) -> list[np.ndarray]:
            return [np.array(found.ids, "<u4") for found in library.encode_batch_fast(texts, add_special_tokens=False)]

        def together(words: list[str], before: str, marks: np.ndarray) -> list[bytes]:
            """Encodes words as one text, in which a marked id, that of `before` if it is a token of its own, starts each word."""
            out: list[bytes] = []
            for low in range(0, len(words), 5000):
                part = words[low:low + 5000]
                ids = ids_of([before + before.join(part)])[0]
                starts = np.flatnonzero(marks[ids])
                if len(starts) != len(part):
                    out += [found.tobytes() for found in ids_of([word if before == "\n" else before + word for word in part])]
                    continue
                data, ends = ids.tobytes(), [*starts[1:].tolist(), len(ids)]
                skipped = int(before == "\n")
                out += [data[4 * (start + skipped):4 * end] for start, end in zip(starts.tolist(), ends)]
            return out

        def encode(pieces: list[str]) -> list[bytes]:
            """Encodes many pieces at a time: words after a space, words at the start of a line, and all others one by one."""
            kinds: tuple[list[str], ...] = ([], [], [])
            for piece in pieces:
                words = piece.split()
                rest = len(piece) - len(words[0]) if len(words) == 1 else 2
                kinds[0 if rest == 1 and piece[0] == " " else 1 if rest == 0 else 2].append(piece)
            known = dict(zip(kinds[0], together([piece[1:] for piece in kinds[0]], " ", spaced)))
            known.update(zip(kinds[1], together(kinds[1], "\n", broken)))
            known.update(zip(kinds[2], [found.tobytes() for found in ids_of(kinds[2])]))
            return [known[piece] for piece in pieces]

        _encoders.clear()
        _encoders[key] = PieceEncoder(encode)
    return _encoders[key]


def write_token_blocks(documents: DataFrame, tokenizer_json: str, end_id: int, path: str, block_ids: int = 1 << 20) -> None:
    """Encodes whole texts, ends each with `end_id`, and writes their ids in ascending doc_id order.

    Each row of the written table is a block of about `block_ids` ids, 16 bits each where the vocabulary allows
    it, else 32, with the end of every document in it in Elias-Fano code. A null or empty text has the end id
    only. Null doc_ids come first, and documents with equal ids follow each other. The tokenizer must be
    byte-level BPE with the usual split pattern, in the JSON form of the tokenizers library.
    """
    width = 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder_for(tokenizer_json), np.array([end_id], "<u4").tobytes()
        part, before, block, size = 0, 0, 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal before, block, size, doc_ids, texts
            bounds = EliasFano.encode(np.cumsum([len(ids) // 4 for ids in texts]))
            ids = np.frombuffer(b"".join(texts), "<u4").astype(f"<u{width}").tobytes()
            row = {"part": part, "block": block, "ids_before": before, "n_ids": size, "width": width, "doc_ids": doc_ids,
                   "ids": ids, "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high, "samples": bounds.samples}
            before, block, size, doc_ids, texts = before + size, block + 1, 0, [], []
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()),
                ("high", pa.binary()), ("samples", pa.binary())]))

        for batch in slices(batches, "text", SLICE):
            rows = zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist(), encode(batch.column("text")))
            for row_part, doc_id, ids in rows:
                if doc_ids and (row_part != part or size >= block_ids):
                    yield flush()
                if row_part != part:
                    part, before, block = row_part, 0, 0
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
        if doc_ids:
            yield flush()

    in_id_order(documents).select("part", "doc_id", "text").mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) for every document of a written folder.

    `start` counts the ids of all documents before it, and `ids` are little-endian unsigned 32-bit integers.
    Only the id count of each part, one number for each partition of the writing job, passes through the Spark driver.
    """
    table = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = {row["part"]: row["n"] for row in table.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before = dict(zip(sorted(totals), np.concatenate([[0], np.cumsum([totals[part] for part in sorted(totals)])]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                doc_ids = block["doc_ids"]
                ends = EliasFano(block["low_bits"], block["low"], block["high"], block["samples"], len(doc_ids)).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(block["ids"], f"<u{block['width']}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + before[block["part"]] + block["ids_before"]),
                     pa.array([ids[low:high].tobytes() for low, high in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return table.mapInArrow(documents, "doc_id long, start long, ids binary")
