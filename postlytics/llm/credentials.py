"""Finds credentials in texts: by fixed patterns, and by formats learned from what the patterns found."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from postlytics.llm.format_automaton import Automaton, infer
from postlytics.llm.text_arrays import slices

#: Pattern, group that holds the credential, and its least length. Letters are ASCII in either case for the first only.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
ORDINARY = "ordinary"
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("learned", BooleanType())])


def with_kinds(texts: pa.Array) -> Iterator[tuple[str, list[str]]]:
    """Every text (null reads as empty) and the kinds whose pattern it may hold.

    Arrow's matcher reads a batch in a fraction of the time that `re` takes, so that `re` only sees the few texts with a
    match. Arrow takes letters of any script that fold to an ASCII one for the same, so it may name a text too many.
    """
    held = [pc.fill_null(pc.match_substring_regex(texts, pattern.pattern, ignore_case=bool(pattern.flags & re.IGNORECASE)), False).to_pylist()
            for pattern, _, _ in PATTERNS.values()]
    for text, *flags in zip(texts.to_pylist(), *held):
        yield text or "", list(compress(PATTERNS, flags))


def pattern_spans(text: str, kinds: Iterable[str] = tuple(PATTERNS)) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of every match of the kinds' patterns, by start and then in the kinds' order."""
    found = []
    for kind in kinds:
        pattern, group, least = PATTERNS[kind]
        found += [(kind, *match.span(), match[group]) for match in pattern.finditer(text) if len(match[group]) >= least]
    return sorted(found, key=lambda span: span[1])


def other_tokens(text: str, spans: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Longer tokens outside of all spans that do not border on a letter or digit of any script."""
    taken = iter([*((start, end) for _, start, end, _ in spans), (len(text), len(text))])
    start, end = next(taken)
    for match in TOKEN.finditer(text):
        low, high = match.span()
        while end <= low and start < len(text):
            start, end = next(taken)
        if start >= high and not text[low - 1:low].isalnum() and not text[high:high + 1].isalnum():
            yield low, high, match[0]


@dataclass
class Formats:
    """An automaton for each kind with enough examples, the least likelihood a character that they reach, and one for ordinary tokens."""

    kinds: dict[str, tuple[Automaton, float]]
    ordinary: Automaton

    def kind_of(self, token: str, least_ratio: float) -> str | None:
        """The likeliest kind, if the token fits its format and is `least_ratio` times (as a logarithm) likelier there than as an ordinary token."""
        fitting = {}
        for kind, (automaton, least) in self.kinds.items():
            bound = least * (len(token) + 1)
            likelihood = automaton.log_likelihood(token, bound)
            if likelihood >= bound:
                fitting[kind] = likelihood
        if not fitting:
            return None  # as for nearly all tokens, mostly after a few characters
        usual, best = self.ordinary.log_likelihood(token) + least_ratio, None
        for kind, likelihood in fitting.items():
            if likelihood >= usual:
                usual, best = likelihood, kind
        return best


def learn_formats(documents: DataFrame, examples: int = 1_000, least_examples: int = 30) -> Formats:
    """Learns the formats of credentials from those that the patterns find in documents (text).

    At most `examples` distinct credentials of each kind, and as many ordinary tokens, reach the driver, chosen by a hash
    of their text. A kind with fewer than `least_examples` has no format, so that nothing is added for it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = set()
            for text, held in with_kinds(batch.column("text")):
                spans = pattern_spans(text, held)
                found.update((kind, value) for kind, _, _, value in spans)
                found.update((ORDINARY, token) for _, _, token in other_tokens(text, spans) if zlib.crc32(token.encode()) % 16 == 0)
            kinds, values = zip(*sorted(found)) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"])

    values = documents.select("text").mapInArrow(run, "kind string, value string").distinct()
    sample: dict[str, list[str]] = {kind: [] for kind in (*PATTERNS, ORDINARY)}
    # the limit on a row number lets every task pass on `examples` values of a kind at most
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    for row in values.withColumn("rank", rank).where(F.col("rank") <= examples).collect():
        sample[row.kind].append(row.value)
    kinds = {}
    for kind in PATTERNS:
        if len(sample[kind]) >= least_examples:
            automaton = infer(sample[kind])
            rates = [automaton.log_likelihood(value) / (len(value) + 1) for value in sample[kind]]
            kinds[kind] = automaton, float(np.quantile(rates, 0.01))
    return Formats(kinds, infer(sample[ORDINARY]))


def find_credentials(documents: DataFrame, formats: Formats, least_ratio: float = 10.0) -> DataFrame:
    """(doc_id, spans) for every row of documents (doc_id, text).

    A span has kind, start, end (code points, end exclusive) and `learned`: false for matches of the patterns, which are
    all kept, and true for other tokens that fit a learned format (see Formats.kind_of). Spans are sorted by start, then
    in the patterns' order. A null or empty text has none. Rows are independent of each other, so repeated or null ids
    and other columns change nothing; an empty table gives an empty result.
    """
    order = {kind: number for number, kind in enumerate(PATTERNS)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            first, rows = [0], []
            for text, held in with_kinds(batch.column("text")):
                spans = pattern_spans(text, held)
                found = [(kind, start, end, False) for kind, start, end, _ in spans]
                for start, end, token in other_tokens(text, spans):
                    kind = formats.kind_of(token, least_ratio)
                    if kind:
                        found.append((kind, start, end, True))
                rows += sorted(found, key=lambda span: (span[1], order[span[0]]))
                first.append(len(rows))
            columns = zip(*rows) if rows else ((), (), (), ())
            types = (pa.string(), pa.int64(), pa.int64(), pa.bool_())
            spans = pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], SPAN.names)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans)], ["doc_id", "spans"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"], StructField("spans", ArrayType(SPAN))]))
