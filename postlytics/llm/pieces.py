"""Byte-pair encoding of whole texts by cached pieces."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of texts that are encoded together; they share their pieces.
SLICE = 1 << 22
#: Stands between pieces while a text is cut.
CUT = "\0"
#: The place before a space that stands alone between two other characters.
LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
#: Two white space characters side by side; \s is ASCII only in Arrow.
WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SPACE_RUN = f"{WHITE}{WHITE}|{CUT}"
#: A letter and a sign after it.
SIGN = r"""(\pL)([.,;:!?%*#$&|)"])"""


def cut_plain(texts: pa.Array) -> pa.ListArray:
    """Cuts texts without runs of white space before spaces, around line breaks, and between letters and signs after them."""
    texts = pc.replace_substring(pc.replace_substring(texts, " ", CUT + " "), "\n", f"{CUT}\n{CUT}")
    return pc.split_pattern(pc.replace_substring_regex(texts, SIGN, rf"\1{CUT}\2"), CUT)


def cut_others(texts: pa.Array) -> pa.ListArray:
    """Cuts texts before lone spaces only."""
    return pa.array([LONE_SPACE.split(text) for text in texts.to_pylist()], pa.list_(pa.large_string()))


class PieceEncoder:
    """Encodes texts to token ids (little-endian unsigned 32-bit), asking `encode` once for each new piece.

    Split patterns that let a single leading space join the next word, number or sign never match across the
    places where texts are cut, so encoding piece by piece gives the ids of the whole text. When the cache would hold
    more than `limit` pieces, only those in use stay; that costs time, never a result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self._encode, self._limit = encode, limit
        self._known: dict[str, bytes] = {}

    def _look_up(self, wanted: list[str]) -> list[bytes]:
        found = list(map(self._known.get, wanted))
        new = [place for place, ids in enumerate(found) if ids is None]
        pieces = [wanted[place] for place in new]
        encoded = self._encode(pieces)
        for place, ids in zip(new, encoded):
            found[place] = ids
        if len(self._known) + len(new) > self._limit:
            self._known = dict(zip(wanted, found))
        else:
            self._known.update(zip(pieces, encoded))
        return found

    def _join(self, cut: pa.ListArray) -> list[bytes]:
        """The ids of texts from their pieces; each different piece is looked up once."""
        words = cut.flatten().dictionary_encode()
        joined = pa.array(self._look_up(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        _, offsets, data = joined.buffers()
        ends = np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))
        bounds, data = np.frombuffer(offsets, np.int64)[ends].tolist(), memoryview(data or b"")
        return [bytes(data[low:high]) for low, high in zip([0, *bounds], bounds)]

    def __call__(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        column = pc.fill_null((texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()), "")
        runs = pc.match_substring_regex(column, SPACE_RUN).to_numpy(zero_copy_only=False)
        out = np.empty(len(column), object)
        for rows, cut in ((~runs, cut_plain), (runs, cut_others)):
            if rows.any():
                out[rows] = self._join(cut(column.filter(pa.array(rows))))
        return out.tolist()
