"""Near-duplicate texts by the bits in which their SimHash fingerprints differ.

Fingerprints lie in tiles of equal population counts (one count for each quarter of the 64 bits). Two fingerprints
differ in at least as many bits as these counts do in sum, so only tile pairs within the radius are compared, all
pairs of them, with an exclusive or and a bit count. Equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsheaf.llm.common import slices, texts_of
from cellsheaf.llm.components import connected_components, smallest_linked
from cellsheaf.session import cut_lineage

SEED = 42
#: Most fingerprints in a tile, and most pairs compared at once (8 bytes each, and as much again).
TILE_ROWS, PAIRS_AT_ONCE = 50_000, 1 << 21
QUARTERS = 4


def fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set where more than half of the word shingles' hashes set it; 0 without a word."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space matter
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))])
    counts = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for start in range(0, len(rows), 1 << 16):
        counts += np.unpackbits(rows[start:start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            fps = np.array([fingerprint(x, shingle) for x in texts_of(b.column("text"))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id bigint, fp bigint")


def steps_within(radius: int) -> list[tuple[int, ...]]:
    """Differences of population counts that sum to the radius at most, one of each pair of opposite ones."""
    near = [d for d in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    return [d for d in near if d >= (0,) * QUARTERS]


def tile_class(fp: str) -> Column:
    """The population counts of the four quarters as the digits of one number; room is left for a step's carry."""
    part = lambda i: F.bit_count(F.shiftrightunsigned(F.col(fp), 16 * i).bitwiseAND(F.lit(0xFFFF).cast("bigint")))
    return sum((part(i) * (100 ** i) for i in range(QUARTERS)), F.lit(0).cast("bigint"))


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``rep`` values of fingerprints that differ in ``radius`` bits or fewer.

    ``distinct`` has one row (``fp``, ``rep``) for each fingerprint. Not every link is returned, but enough to
    connect whatever links connect.
    """
    homes = distinct.withColumn("class", tile_class("fp"))
    # at most 17 ** 4 classes, whatever the number of rows, so this table may be broadcast
    sizes = homes.groupBy("class").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    homes = homes.join(F.broadcast(sizes), "class").withColumn("tile", F.pmod(F.xxhash64("fp"), "tiles").cast("int"))
    moves = F.array(*[F.lit(sum(x * 100 ** i for i, x in enumerate(d))).cast("bigint") for d in steps_within(radius)])
    sent = (homes.withColumn("move", F.explode(moves))
            .select("fp", "rep", "move", "tile", (F.col("class") + F.col("move")).alias("class"))
            .join(F.broadcast(sizes), "class")
            .withColumn("to", F.explode(F.when(F.col("move") == 0, F.sequence("tile", F.col("tiles") - 1))
                                        .otherwise(F.sequence(F.lit(0), F.col("tiles") - 1))))
            .select("class", "to", ((F.col("move") != 0) | (F.col("to") != F.col("tile"))).alias("guest"), "fp", "rep"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, own, own_reps = None, [], []
        for b in batches:
            keys, to, guest, fps, reps = (b.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            fps = fps.view(np.uint64)
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(to) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                if (keys[lo], to[lo]) != tile:
                    tile, own, own_reps = (keys[lo], to[lo]), fps[:0], reps[:0]
                mid = lo + int(np.searchsorted(guest[lo:hi], True))  # a tile's own rows come first
                if mid > lo:
                    new = fps[lo:mid]
                    own, own_reps = np.concatenate([own, new]), np.concatenate([own_reps, reps[lo:mid]])
                if len(own):
                    yield from links(own, own_reps, fps[lo:hi], reps[lo:hi])

    def links(own, own_reps, others, other_reps) -> Iterator[pa.RecordBatch]:
        step = max(1, PAIRS_AT_ONCE // len(own))
        for start in range(0, len(others), step):
            some = others[start:start + step]
            i, j = np.nonzero(np.bitwise_count(own[:, None] ^ some) <= radius)
            reps = np.concatenate([own_reps, other_reps[start:start + step]])
            used, places = np.unique(np.concatenate([reps[i], reps[len(own) + j]]), return_inverse=True)
            least = smallest_linked(places[:len(i)], places[len(i):], len(used))
            linked = least != np.arange(len(used))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(used[linked]), pa.array(used[least[linked]])], ["a", "b"])

    return (sent.repartition("class", "to").sortWithinPartitions("class", "to", "guest")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Two documents are linked if their fingerprints differ in ``radius`` bits or fewer; the component is the smallest
    doc_id that links lead to. Null and empty texts have the fingerprint 0 and are linked like any other. Rows of one
    doc_id count as separate texts; rows without a doc_id get the component of their fingerprint.
    """
    each = cut_lineage(fingerprints(docs, shingle))
    distinct = cut_lineage(each.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    parts = connected_components(linked_fingerprints(distinct.where("rep is not null"), radius))
    of_fingerprint = (distinct.join(parts, F.col("rep") == F.col("node"), "left")
                      .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return each.join(of_fingerprint, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
