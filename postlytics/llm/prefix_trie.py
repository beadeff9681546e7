"""The trie of conversation beginnings: which conversations share their first turns, and what sharing them saves.

Every turn becomes an id of fixed width, every conversation the string of its turns' ids. The strings are sorted across
the cluster and cut into slices, so that neither a common first turn nor a conversation with many copies gathers in one
task. Each slice builds a radix tree and reads the trie's nodes off the depths at which a turn ends. Only beginnings shared by
neighbouring slices lie in more than one; their figures add up, because each slice knows what it shares with its
neighbours and counts a node as new, or as a leaf, in one slice alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.radix_tree import Node, insert, leaves_first, shared_bytes
from postlytics.llm.text_arrays import slices

#: Bytes of a turn's id.
WIDTH = 16
#: Bytes of conversation strings in one tree.
TREE_BYTES = 1 << 22
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_PART = ("conv_id long, depth long, parent_conv_id long, " + "".join(f"{name} long, " for name in _COUNTS)
         + "ends string, node binary, parent binary, place long")


def conversation_strings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key, n_chars): the ids of a conversation's turns, in big-endian bytes end to end, and their lengths."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), F.concat(role, text)), 256)
    rows = turns.select("conv_id", F.struct("turn", F.substring(digest, 1, 2 * WIDTH).alias("id"), F.char_length(text).alias("n_chars")).alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # sort_array puts null turns first, and collect_list leaves out the null entries of conversations without turns
    entries = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return entries.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("entries.id", "")).alias("key"), F.col("entries.n_chars").alias("n_chars"))


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """Turns that two conversations have in common from the start; -1 if one of them doesn't exist."""
    return -1 if one is None or other is None else shared_bytes(one, other) // WIDTH


@dataclass
class Slice:
    """Neighbouring conversations in sorted order, and how many turns the first and the last share with those beyond."""

    place: int
    conv_ids: list[int]
    keys: list[bytes]
    n_chars: np.ndarray
    first_chars: np.ndarray
    before: int
    after: int = -1


@dataclass
class Gathered:
    """What the part of a tree below some point adds up to."""

    n_convs: int = 0
    conv_id: int | None = None
    member: int = 0
    n_leaves: int = 0
    saved_chars: int = 0
    n_new: int = 0
    rows: list[int] = field(default_factory=list)

    def add(self, other: Gathered) -> None:
        self.n_convs += other.n_convs
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.member = other.member
        self.n_leaves += other.n_leaves
        self.saved_chars += other.saved_chars
        self.n_new += other.n_new
        self.rows += other.rows


def _prefix_ids(key: bytes, depth: int) -> list[bytes]:
    """Digests of the beginnings of a conversation, from none to `depth` turns."""
    state, found = hashlib.sha256(), []
    for turn in range(depth + 1):
        state.update(key[(turn - 1) * WIDTH:turn * WIDTH] if turn else b"")
        found.append(state.digest()[:WIDTH])
    return found


def slice_nodes(part: Slice) -> list[list]:
    """The nodes of one slice as rows of _PART. `node` names a node that other slices hold too, `parent` such a parent."""
    root, low = Node(b""), 0
    for index, key in enumerate(part.keys):
        if index + 1 == len(part.keys) or part.keys[index + 1] != key:
            insert(root, key, (low, index + 1))
            low = index + 1
    from_first, from_last = _prefix_ids(part.keys[0], part.before), _prefix_ids(part.keys[-1], part.after)
    rows: list[list] = []
    waiting: list[tuple[int, Gathered, bool, bool]] = []

    for node, length in leaves_first(root):
        gathered, ends, first, last = Gathered(), None, False, False
        while waiting and waiting[-1][0] == length:
            _, below, has_first, has_last = waiting.pop()
            gathered.add(below)
            first, last = first or has_first, last or has_last
        if node.value is not None:
            low, high = node.value
            ends = ",".join(map(str, part.conv_ids[low:high]))
            gathered.add(Gathered(high - low, min(part.conv_ids[low:high]), low))
            first, last = first or low == 0, last or high == len(part.keys)
        above = length - len(node.path)
        # the root has depth 0; any other node's path covers the depths after its upper end
        for depth in range(length // WIDTH, above // WIDTH if length else -1, -1):
            held_before, held_after = first and depth <= part.before, last and depth <= part.after
            name = from_first[depth] if held_before else from_last[depth] if held_after else None
            n_chars = int(part.n_chars[part.first_chars[gathered.member] + depth - 1]) if depth else 0
            if not gathered.rows and not held_after:
                gathered.n_leaves += 1
            gathered.saved_chars += n_chars * (gathered.n_convs - (not held_before))
            for row in gathered.rows:
                rows[row][2], rows[row][9] = (gathered.conv_id, None) if name is None else (None, name)
            rows.append([gathered.conv_id, depth, None, gathered.n_convs, gathered.n_new, gathered.n_leaves, gathered.saved_chars,
                         ends if depth * WIDTH == length else None, name, None, part.place])
            gathered.rows, gathered.n_new = [len(rows) - 1], int(not held_before)
        if length:
            waiting.append((above, gathered, first, last))
    return rows


def _cut(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]]) -> Iterator[Slice]:
    waiting = None
    for number, batch in enumerate(slices(batches, "key", TREE_BYTES)):
        partition = batch.column("partition")[0].as_py()
        keys, chars = batch.column("key").to_pylist(), batch.column("n_chars")
        current = Slice((partition << 32) + number, batch.column("conv_id").to_pylist(), keys, chars.values.to_numpy(),
                        chars.offsets.to_numpy(), borders[partition][0])
        if waiting is not None:
            waiting.after = current.before = shared_turns(waiting.keys[-1], keys[0])
            yield waiting
        current.after = borders[partition][1]
        waiting = current
    if waiting is not None:
        yield waiting


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts of each node, which follow each other; a list of ends is hashed piece by piece, never held whole."""
    total: dict | None = None

    def finished(row: dict) -> pa.RecordBatch:
        row["ends_sha256"] = row.pop("ends").hexdigest()
        return pa.RecordBatch.from_pylist([row], merged_schema)

    merged_schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), *((name, pa.int64()) for name in _COUNTS),
                               ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary())])
    for batch in batches:
        for row in batch.to_pylist():
            ends = row.pop("ends")
            if total is None or total["node"] != row["node"]:
                if total is not None:
                    yield finished(total)
                total, started = {name: row[name] for name in merged_schema.names if name != "ends_sha256"}, False
                total["ends"] = hashlib.sha256()
            else:
                total["conv_id"] = min(total["conv_id"], row["conv_id"])
                total["parent"] = total["parent"] or row["parent"]
                for name in _COUNTS:
                    total[name] += row[name]
            if ends is not None:
                total["ends"].update((("," if started else "") + ends).encode())
                started = True
    if total is not None:
        yield finished(total)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in turns (conv_id, turn, role, text), the empty one included.

    Columns: conv_id, the smallest id among the conversations with this beginning; depth, its turns; parent_conv_id, the
    same id for the beginning one turn shorter (null for the empty one); n_convs, conversations with it; n_children,
    beginnings one turn longer; n_leaves, the beginnings from here on that no conversation continues; saved_chars, code
    points that need no second copy if every turn from here on is stored once per beginning; and ends_sha256, the digest
    of the ids, ascending and joined by commas, of the conversations that end here. That list can name any share of all conversations.

    A null role or text counts as empty. Turns are taken by number, null first, and those with equal numbers in a fixed
    order; repeated rows are turns of their own. Rows without conv_id belong to no conversation and are left out. The
    optional `conversations` (conv_id) names conversations that may have no turns. Other columns are ignored. Without any
    conversation the result is empty. The ids of one conversation's turns, not their texts, must fit in a task's memory.
    """
    ordered = (conversation_strings(turns, conversations).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
               .withColumn("partition", F.spark_partition_id()).checkpoint())
    # one row per partition: what its first and last conversation share with the neighbours
    ranges = ordered.groupBy("partition").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("partition").collect()
    shared = [-1, *(shared_turns(one.high, other.low) for one, other in zip(ranges, ranges[1:])), -1]
    borders = {row.partition: (shared[index], shared[index + 1]) for index, row in enumerate(ranges)}
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS),
                        ("ends", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("place", pa.int64())])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _cut(batches, borders):
            rows = slice_nodes(part)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    parts = ordered.mapInArrow(nodes, _PART).checkpoint()
    merged = (parts.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "place")
              .mapInArrow(_merged, "conv_id long, depth long, " + "".join(f"{name} long, " for name in _COUNTS)
                          + "ends_sha256 string, node binary, parent binary"))
    whole = parts.where("node IS NULL").withColumn("ends_sha256", F.sha2(F.coalesce("ends", F.lit("")), 256))
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    rows = whole.select(*columns, "parent").unionByName(merged.select(*columns[:2], *columns[3:], "parent"), allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    found = rows.where("parent IS NOT NULL").join(parents, "parent", "left").withColumn("parent_conv_id", F.col("shared_parent"))
    return rows.where("parent IS NULL").select(columns).unionByName(found.select(columns))
