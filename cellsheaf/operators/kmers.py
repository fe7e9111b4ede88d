"""Reads matched to sequences by shared k-mers.

A k-mer and its reverse complement are one number of 62 bits. Each k-mer also has a minimiser, the smallest hash of the
shorter words in it, and neighbouring k-mers mostly share theirs. So reads and sequences travel as pieces whose k-mers
have one minimiser, not as single k-mers, and meet where that minimiser leads them: a task reads the sequences' pieces of
a bucket first and looks up the reads' pieces as they stream by.

The reads of a minimiser that very many have, as of poly-A tails, are dealt to several copies of its bucket. Only the
sequences' pieces with such a minimiser go to every copy; all others go to the first one alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.session import cut_lineage

K, M = 31, 15
BUCKETS = 512
COPIES = 8
#: A minimiser that more pieces of one batch of reads have is dealt to the copies.
COMMON = 200
#: One read in so many is looked at to find these minimisers.
DRAWN = 16
#: Bases that are worked on at a time.
BASES = 1 << 21

CODES = np.full(256, 4, np.uint8)
for code, base in enumerate(b"ACGT"):
    CODES[base] = CODES[base | 32] = code
PIECE = "bucket int, part int, common boolean, seq string"
MIX = np.uint64(0x9E3779B97F4A7C15)


def canonical(codes: np.ndarray, k: int) -> np.ndarray:
    """For each place, the smaller of the ``k`` bases from there on and their reverse complement, two bits a base."""
    forward, backward = codes & np.uint64(3), np.uint64(3) - (codes & np.uint64(3))
    joined, size = None, 1
    while True:
        if k & size:
            joined = (forward, backward, size) if joined is None else join(joined, (forward, backward, size))
        if size * 2 > k:
            return np.minimum(joined[0], joined[1])
        forward, backward, size = join((forward, backward, size), (forward, backward, size))


def join(left: tuple, right: tuple) -> tuple:
    """Words of ``left`` followed by those of ``right``."""
    (f, b, n), (g, c, m) = left, right
    places = max(min(len(f), len(g) - n), 0)
    f, b, g, c = f[:places], b[:places], g[n:n + places], c[n:n + places]
    return f << np.uint64(2 * m) | g, c << np.uint64(2 * n) | b, n + m


def windows(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, k: int = K) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all k-mers without other letters than A, C, G and T, the row each belongs to, and the bases' codes."""
    codes = CODES[text]
    row = np.repeat(np.arange(len(starts)), ends - starts)
    bad = np.concatenate([[0], np.cumsum(codes > 3)])
    at = np.arange(max(len(text) - k + 1, 0))
    at = at[(at + k <= ends[row[at]]) & (bad[at + k] == bad[at])]
    return at, row[at], codes.astype(np.uint64)


def minimisers(codes: np.ndarray, k: int = K, m: int = M) -> np.ndarray:
    """For each place, the smallest hash among the words of ``m`` bases in the k-mer from there on."""
    words = canonical(codes, m) * MIX
    words ^= words >> np.uint64(29)
    least, size, width = words, 1, k - m + 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    return np.minimum(least[:len(words) - width + 1], least[width - size:])


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each row starts and ends; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return text, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]


def bounded(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Record batches cut to about ``BASES`` letters, or one row, each."""
    for batch in batches:
        _, starts, ends = flat(batch.column(column))
        first = 0
        while first < batch.num_rows:
            n = max(int(np.searchsorted(ends, starts[first] + BASES, "right")) - first, 1)
            yield batch.slice(first, n)
            first += n


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows' sequences cut where the minimiser changes, with the bucket that the minimiser leads to, 16 bits
    of it as ``part``, and whether very many pieces have these."""
    for batch in bounded(batches, "seq"):
        text, starts, ends = flat(batch.column("seq"))
        at, row, codes = windows(text, starts, ends)
        if not len(at):
            continue
        least = minimisers(codes)[at]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row) != 0) | (least[1:] != least[:-1])]))
        first, last = at[new], at[np.append(new[1:], len(at)) - 1] + K
        sizes = last - first
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = text[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)]
        seq = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters.tobytes()))
        kept = [c for c in batch.schema.names if c != "seq"]
        rows = pa.array(row[new])
        # a minimiser taken for common by chance is only dealt more widely
        part = (least[new] >> np.uint64(24) & np.uint64(0xFFFF)).astype(np.int64)
        common = np.bincount(part)[part] > COMMON
        yield pa.RecordBatch.from_arrays([pa.array((least[new] >> np.uint64(40)) % BUCKETS, pa.int32()), pa.array(part, pa.int32()), pa.array(common),
                                          seq.cast(pa.string()), *(batch.column(c).take(rows) for c in kept)],
                                         ["bucket", "part", "common", "seq", *kept])


def in_order(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their columns, and which rows in it differ from the one before."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
    return order, new


class Lookup:
    """The sets of sequences that hold each k-mer of a bucket."""

    def __init__(self, names: list[str], seqs: list[str]):
        self.names = sorted(set(names))
        text, starts, ends = flat(pa.array(seqs, pa.string()))
        at, row, codes = windows(text, starts, ends)
        place = {name: i for i, name in enumerate(self.names)}
        owner = np.array([place[n] for n in names])[row]
        kmers = canonical(codes, K)[at]
        order, new = in_order(kmers, owner)
        kmers, owner = kmers[order[new]], owner[order[new]]
        first = np.flatnonzero(np.concatenate([[True], kmers[1:] != kmers[:-1]]))
        self.kmers = kmers[first]
        # equal sets have equal sums of two random numbers for each member
        marks = np.random.default_rng(7).integers(0, 1 << 63, (len(self.names), 2), np.uint64)[owner]
        sums = np.add.reduceat(marks, first, axis=0)
        order, new = in_order(sums[:, 0], sums[:, 1])
        self.set_of = np.empty(len(first), np.int64)
        self.set_of[order] = np.cumsum(new) - 1
        upto = np.append(first[1:], len(kmers))
        self.sets = [frozenset(owner[first[e]:upto[e]].tolist()) for e in order[new]]

    def common(self, seqs: pa.Array) -> tuple[list[int], list[list[str]]]:
        """The rows that share a k-mer, with the names that hold all of their shared k-mers."""
        text, starts, ends = flat(seqs)
        at, row, codes = windows(text, starts, ends)
        kmers = canonical(codes, K)[at]
        place = np.minimum(np.searchsorted(self.kmers, kmers), len(self.kmers) - 1)
        hit = self.kmers[place] == kmers
        found = np.unique(row[hit] * len(self.sets) + self.set_of[place[hit]])
        rows, sets = found // len(self.sets), found % len(self.sets)
        new = np.flatnonzero(np.diff(rows, prepend=-1))
        known: dict[tuple, list[str]] = {}
        names = []
        for a, b in zip(new, np.append(new[1:], len(rows))):
            key = tuple(sets[a:b].tolist())
            if key not in known:
                known[key] = [self.names[i] for i in sorted(frozenset.intersection(*(self.sets[s] for s in key)))]
            names.append(known[key])
        return rows[new].tolist(), names


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by bucket, copy and reference, each time the sequences' pieces before the reads'."""
    group, known, lookup = None, [], None
    columns = ["bucket", "copy", "reference", "is_read"]
    for batch in batches:
        codes = np.array([batch.column(c).dictionary_encode("encode").indices.to_numpy() for c in columns])
        edges = np.flatnonzero(np.any(np.diff(codes, axis=1, prepend=-1, append=-1), axis=0)).tolist()
        for first, last in zip(edges, edges[1:]):
            part = batch.slice(first, last - first)
            *here, is_read = (part.column(c)[0].as_py() for c in columns)
            if here != group:
                group, known, lookup = here, [], None
            if not is_read:
                known.append(part)
            elif known:
                lookup = lookup or Lookup(*([x for p in known for x in p.column(c).to_pylist()] for c in ("record_id", "seq")))
                rows, found = lookup.common(part.column("seq"))
                if rows:
                    yield pa.RecordBatch.from_arrays([part.column("read").take(pa.array(rows)), pa.array(found, pa.list_(pa.string()))],
                                                     ["read", "transcripts"])


def common_minimisers(reads: DataFrame) -> DataFrame:
    """``part`` of the minimisers that very many pieces of ``reads`` have, judged by one read in ``DRAWN``.

    They only decide how the work is dealt, never which k-mers are compared. The table is stored, since reads and sequences
    must be dealt by the same one.
    """
    drawn = reads.select("seq").sample(1 / DRAWN, seed=7)
    return cut_lineage(drawn.mapInArrow(pieces, PIECE).filter("common").select("part", "common").distinct())


def index_pieces(records: DataFrame, common: DataFrame) -> DataFrame:
    """Pieces of the sequences for every copy of a bucket that reads with their minimiser are dealt to."""
    cut = (records.select("reference", "record_id", "seq").distinct()
           .mapInArrow(pieces, PIECE + ", reference string, record_id string").drop("common"))
    copies = F.sequence(F.lit(0), F.when(F.col("common"), COPIES - 1).otherwise(0))
    return cut.join(common, "part", "left").withColumn("copy", F.explode(copies)).drop("part", "common")


def shared_kmers(reads: DataFrame, records: DataFrame, keys: list[str], common: DataFrame | None = None) -> DataFrame:
    """``keys`` and ``transcripts`` of reads that share 31-mers with ``records``: the ids that hold all shared ones.

    ``reads`` has the columns ``keys``, ``reference`` and ``seq``, ``records`` has ``reference``, ``record_id`` and
    ``seq``; only equal references are compared. Rows with equal keys, such as mates, count as one read. Reads without a
    shared 31-mer get no row, and one whose 31-mers have no sequence in common gets an empty list. ``common`` are the
    :func:`common_minimisers` of the reads, if the caller has them.
    """
    common = common if common is not None else common_minimisers(reads)
    read = F.struct(*keys)
    read_type = reads.select(read.alias("read")).schema["read"].dataType.simpleString()
    # the rows are few for the work they make: with a stated number of partitions they are not merged into fewer tasks
    tasks = int(reads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = (reads.select("reference", read.alias("read"), "seq")
           .mapInArrow(pieces, f"{PIECE}, reference string, read {read_type}").drop("common")
           .join(F.broadcast(common), "part", "left")
           .withColumn("copy", F.when(F.col("common"), F.pmod(F.xxhash64("read"), F.lit(COPIES))).otherwise(0).cast("int"))
           .drop("part", "common").withColumn("is_read", F.lit(True)))
    index = index_pieces(records, F.broadcast(common)).withColumn("is_read", F.lit(False))
    order = ["bucket", "copy", "reference", "is_read"]
    found = (cut.unionByName(index, allowMissingColumns=True).repartition(tasks, "bucket", "copy").sortWithinPartitions(*order)
             .select(*order, "seq", "read", "record_id").mapInArrow(look_up, f"read {read_type}, transcripts array<string>"))
    common = F.aggregate(F.slice("sets", 2, 1 << 30), F.col("sets")[0], lambda acc, x: F.array_intersect(acc, x))
    return (found.select("read.*", "transcripts").groupBy(*keys).agg(F.collect_set("transcripts").alias("sets"))
            .select(*keys, common.alias("transcripts")))
