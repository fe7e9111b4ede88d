"""Prefixes that conversations share, as a trie with what caching each prefix would save.

Conversations are sorted by their turns, so that those with a common beginning lie side by side and the number of turns
that neighbours share (their common prefix) bounds every group. For a prefix that begins at some row, binary search over
a sparse table of range minima finds how far to the left and right the neighbours share that much: the group's members,
each found on its own.

Rows are sorted over the cluster by digests of their turns, and each task works on blocks of a bounded number of turns.
Where a block ends, the next one counts the prefixes that both hold once more; :func:`overlap` takes that back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.session import cut_lineage

#: Turns that a block holds, if not one conversation alone has more.
BLOCK_TURNS = 1 << 16
#: Rows of a result that are made at a time.
BATCH = 10_000
#: Key of the prefix without turns. Every other prefix is named by a digest of its turns.
ROOT = b""
DIGEST = 16

NODE = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                  ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string())])
NODE_DDL = ("key binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
            "saved_tokens bigint, ends string")
BORDER = (("task", pa.int32()), ("first", pa.binary()), ("last", pa.binary()), ("chars", pa.list_(pa.int64())))
BORDER_DDL = "task int, first binary, last binary, chars array<bigint>"


class Sequence(NamedTuple):
    """Conversations with the same turns: digests of the turns end to end, the characters of each, how many
    conversations they are, the smallest one and a digest of all their numbers."""

    turns: bytes
    chars: list[int]
    n: int
    conv_id: int
    ends: str


def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Equal neighbours as one; the numbers of a large group stream through the digest."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for turns, group in groupby(rows, itemgetter(0)):
        digest, n, smallest, chars = hashlib.sha256(), 0, None, None
        for _, conv_id, chars in group:
            digest.update(f",{conv_id}".encode() if n else str(conv_id).encode())
            smallest, n = conv_id if n == 0 else smallest, n + 1
        yield Sequence(turns, chars, n, smallest, digest.hexdigest())


def blocks(rows: Iterator[Sequence]) -> Iterator[list[Sequence]]:
    block, turns = [], 0
    for row in rows:
        if block and turns + len(row.chars) > BLOCK_TURNS:
            yield block
            block, turns = [], 0
        block.append(row)
        turns += len(row.chars) + 1
    if block:
        yield block


class RangeMinimum:
    """Minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << len(self.levels) - 1):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each closed range."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def reach_right(self, row: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last row up to which all values after ``row`` are at least ``least``."""
        end = row.copy()
        for k in reversed(range(len(self.levels))):
            minima = self.levels[k]
            at = np.minimum(end + 1, len(minima) - 1)
            end += ((end + 1 < len(minima)) & (minima[at] >= least)) << k
        return end

    def reach_left(self, row: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first row from which all values up to ``row``, its own excluded, are at least ``least``."""
        start = row.copy()
        for k in reversed(range(len(self.levels))):
            at = start - (1 << k) + 1
            start -= ((at > 0) & (self.levels[k][np.maximum(at, 0)] >= least)) << k
        return start


def counted(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``lengths`` items of each row: the item's row and its number there."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def shared_turns(turns: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each row shares with the one before; -1 for the first, which shares not even the root."""
    common = np.minimum(sizes, np.concatenate([[0], sizes[:-1]]))
    row, place = counted(common)
    differ = (turns[at[row] + place] != turns[at[row - 1] + place]).any(axis=1)
    np.minimum.at(common, row[differ], place[differ])
    common[0] = -1
    return common


def prefixes(block: list[Sequence]) -> pa.RecordBatch:
    """Every prefix of a block of sorted, different sequences, with its figures within the block."""
    sizes = np.array([len(s.chars) for s in block])
    at = np.cumsum(sizes) - sizes
    turns = np.frombuffer(b"".join(s.turns for s in block), np.uint64).reshape(-1, DIGEST // 8)
    shared = shared_turns(turns, at, sizes)
    weight, conv_id = np.array([s.n for s in block]), np.array([s.conv_id for s in block])

    row, place = counted(sizes - shared)
    depth = shared[row] + 1 + place
    table = RangeMinimum(shared)
    last = table.reach_right(row, depth)
    above = table.reach_left(row, depth - 1)
    first_node = np.cumsum(sizes - shared) - (sizes - shared)
    parent = np.where(depth > 0, first_node[above] + depth - 1 - (shared[above] + 1), -1)

    upto = np.concatenate([[0], np.cumsum([c for s in block for c in s.chars], dtype=np.int64)])
    chars = lambda rows, turn: upto[at[rows] + np.maximum(turn, 0)] - upto[at[rows]]
    everyone = np.arange(len(block))
    whole = chars(everyone, sizes)
    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    within = lambda total, first: total[last + 1] - total[first]
    n_convs = within(sums(weight), row)
    ends_here = np.append(shared[1:] < sizes[:-1], True)
    outside = chars(row, depth - 1)
    said = within(sums(weight * whole), row) - n_convs * outside
    once = within(sums(whole), row) - within(sums(chars(everyone, shared)), row + 1) - outside

    keys, digests = [], [s.turns for s in block]
    for r, d, p in zip(row.tolist(), depth.tolist(), parent.tolist()):
        keys.append(prefix_key(keys[p], digests[r], d) if d else ROOT)
    return pa.RecordBatch.from_arrays([
        pa.array(keys, pa.binary()), pa.array([keys[p] if p >= 0 else None for p in parent.tolist()], pa.binary()), pa.array(depth, pa.int64()),
        pa.array(RangeMinimum(conv_id).of(row, last), pa.int64()), pa.array(n_convs, pa.int64()),
        pa.array(np.bincount(parent[parent >= 0], minlength=len(row)), pa.int64()), pa.array(within(sums(ends_here), row), pa.int64()),
        pa.array(said - once, pa.int64()), pa.array([block[r].ends if sizes[r] == d else None for r, d in zip(row, depth)], pa.string()),
    ], schema=NODE)


def prefix_key(parent: bytes, turns: bytes, depth: int) -> bytes:
    return hashlib.md5(parent + turns[(depth - 1) * DIGEST:depth * DIGEST], usedforsecurity=False).digest()


def overlap(last: bytes, chars: list[int], first: bytes) -> Iterator[dict]:
    """What the prefixes that two sorted neighbours share count too much, if the neighbours lie in different blocks.

    Each of them is a child of its parent in both blocks, its characters are taken off as said once in both, and the
    left neighbour is no end of the trie if the right one goes on from it.
    """
    depth = 0
    while depth < min(len(last), len(first)) // DIGEST and last[depth * DIGEST:][:DIGEST] == first[depth * DIGEST:][:DIGEST]:
        depth += 1
    key, left = ROOT, sum(chars[:depth])
    for d in range(depth + 1):
        key = prefix_key(key, last, d) if d else ROOT
        yield {"key": key, "n_convs": 0, "n_children": -(d < depth), "n_leaves": -(depth == len(chars)), "saved_tokens": left}
        left -= chars[d - 1] if d else 0


def task_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes of a task's sorted rows, and one row with its first and last sequence."""
    schema = pa.schema([*NODE, *BORDER])
    first = before = None
    for block in blocks(sequences(batches)):
        nodes = prefixes(block)
        for start in range(0, nodes.num_rows, BATCH):
            part = nodes.slice(start, BATCH)
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.nulls(part.num_rows, t) for _, t in BORDER)], schema=schema)
        if before:
            yield pa.RecordBatch.from_pylist(list(overlap(before.turns, before.chars, block[0].turns)), schema)
        first, before = first or block[0], block[-1]
    if before:
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"task": task, "first": first.turns, "last": before.turns, "chars": before.chars}], schema)


def border_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(list(overlap(row["last"], row["chars"], row["following"])), NODE)


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every different beginning of the conversations: its first ``depth`` turns, from none on.

    ``conv_id`` is the smallest member, that is conversation with this beginning, and ``n_convs`` the number of members.
    ``n_children`` counts the beginnings that are one turn longer, ``n_leaves`` the ones at or below this one that
    nothing continues. ``saved_tokens`` sums, over this beginning and all that continue it, the characters of the last
    turn times the members but one: what need not be read again if the beginning is kept. ``ends_sha256`` is a digest of
    the members without further turns, in ascending order and joined by commas.

    Turns are taken by ``turn`` (nulls first), then role, then in a fixed order of their texts. A null role or text
    counts as empty. ``conversations`` names conversations that may have no turns; these are members of the root alone.
    Rows without a ``conv_id`` belong to no conversation and are left out. Repeated rows are turns of their own, empty
    tables give no rows, and other columns are not read.

    Of a conversation only digests and lengths of its turns come together. Equal conversations meet in one task, which
    reads their numbers one after the other, as the digest requires.
    """
    text = lambda c: F.coalesce(c, F.lit(""))
    role = text("role")
    said = turns.select(
        "conv_id", F.struct("turn", role.alias("role"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text("text")))).alias("digest"),
                            F.length(text("text")).cast("bigint").alias("chars")).alias("said"))
    everyone = said.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True).where("conv_id is not null")
    ordered = everyone.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    digests = F.unhex(F.array_join(F.transform("said", lambda s: F.hex(s["digest"])), ""))
    rows = ordered.select(digests.alias("turns"), "conv_id", F.transform("said", lambda s: s["chars"]).alias("chars"))
    found = cut_lineage(rows.repartitionByRange("turns").sortWithinPartitions("turns", "conv_id")
                        .mapInArrow(task_prefixes, f"{NODE_DDL}, {BORDER_DDL}"))
    borders = (found.where("task is not null").select("last", "chars", F.lead("first").over(Window.orderBy("task")).alias("following"))
               .where("following is not null").mapInArrow(border_overlaps, NODE_DDL))
    nodes = (found.where("task is null").select(*NODE.names).unionByName(borders).groupBy("key")
             .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                  *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends")))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
