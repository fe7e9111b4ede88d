"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors at random to eight dimensions and decodes them to the nearest point of the E8
lattice, whose cells are as round as eight dimensions allow. A vector lies in its own cell and also visits the
neighbouring cells that it is closest to. Vectors that meet in a cell are compared by their cosine in double precision.
Equal embeddings count as one vector with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.llm.components import connected_components, smallest_linked
from cellsheaf.session import cut_lineage

TABLES, CELLS = 4, 8
#: Lattice cells have an inner radius of 0.71 after the projected unit vectors are stretched by this.
STRETCH = 7.5
PAIRS_AT_ONCE = 1 << 20


def shortest_points() -> np.ndarray:
    """The 240 lattice points next to the origin: two entries of +-1, or all of +-1/2 with an even number of minuses."""
    whole = [[a if k == i else b if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [[x / 2 for x in s] for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(whole + half)


NEIGHBOURS = shortest_points()


def nearest_point(y: np.ndarray) -> np.ndarray:
    """The E8 lattice point closest to each row: the better of the closest integer points with an even sum and of the
    closest such points moved by one half."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        off = x[odd] - near[odd]
        worst = np.abs(off).argmax(axis=1)
        near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return near

    a, b = even(y), even(y - 0.5) + 0.5
    return np.where((((y - a) ** 2).sum(axis=1) <= ((y - b) ** 2).sum(axis=1))[:, None], a, b)


def cells_of(unit: np.ndarray) -> np.ndarray:
    """For each vector and table the numbers of its own cell and of the closest ones around it."""
    n, width = unit.shape
    mix = np.random.default_rng(5).integers(1, 2 ** 62, 8) * 2 + 1
    out = np.empty((n, TABLES, CELLS), np.int64)
    for t in range(TABLES):
        project = np.random.default_rng((width, t)).normal(0, 1 / np.sqrt(width), (width, 8))
        y = unit @ project * STRETCH
        own = nearest_point(y)
        nearest = np.argsort(-((y - own) @ NEIGHBOURS.T), axis=1, kind="stable")[:, :CELLS - 1]
        points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[nearest]], axis=1)
        out[:, t] = ((points * 2).astype(np.int64) * mix).sum(axis=2) * TABLES + t
    return out


def units(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return v / np.sqrt((v ** 2).sum(axis=1, keepdims=True))


def met_before(guest: np.ndarray, home: np.ndarray, table: int, guest_ids: np.ndarray, home_ids: np.ndarray) -> np.ndarray:
    """Whether a pair, given by its cells, is also compared elsewhere and counts there: in an earlier table, or in this
    one where the first visits the second's cell as well and has the smaller id."""
    out = np.zeros(len(guest), bool)
    for t in range(table + 1):
        out_of = (guest[:, t] == home[:, t, :1]).any(axis=1)
        back = (home[:, t] == guest[:, t, :1]).any(axis=1)
        out |= out_of | back if t < table else back & (guest[:, t, 0] != home[:, t, 0]) & (guest_ids < home_ids)
    return out


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors are linked if their cosine is ``least`` or more. Null, empty and zero vectors and those with null or
    non-finite components link with nothing, and vectors only with those of their own length. Rows that share an id
    count as different vectors. Recall depends on the tables and cells; every returned link is exact.
    """
    fine = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                  "and exists(embedding, x -> x <> 0)")
    one_zero = F.transform("embedding", lambda x: x + F.lit(0.0).cast("float") if dict(vectors.dtypes)["embedding"] == "array<float>" else x + F.lit(0.0))
    usable = vectors.where(F.coalesce(fine, F.lit(False)) & F.col("vec_id").isNotNull()).select("vec_id", one_zero.alias("embedding"))
    each = cut_lineage(usable.withColumn("content", F.sha2(F.to_binary(F.array_join("embedding", ","), F.lit("utf-8")), 256)))
    distinct = cut_lineage(each.groupBy("content").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = np.array(pa.compute.list_value_length(b.column("embedding")).to_pylist())
            for width in np.unique(lengths):
                own = b.filter(pa.array(lengths == width))
                values = own.column("embedding").flatten().to_numpy().astype(np.float64).reshape(-1, width)
                for start in range(0, len(values), 4096):
                    cells = cells_of(units(values[start:start + 4096]))
                    row = np.repeat(np.arange(len(cells)), TABLES * CELLS)
                    part = own.slice(start, 4096).take(pa.array(row))
                    data = pa.array([c.tobytes() for c in cells], pa.binary()).take(pa.array(row))
                    guest = np.tile(np.arange(CELLS) > 0, len(cells) * TABLES)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells.ravel()), pa.array(guest), part.column("rep"), part.column("copies"), data, part.column("embedding")],
                        ["cell", "guest", "rep", "copies", "cells", "embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, home = None, None
        for b in batches:
            keys, guests = b.column("cell").to_numpy(), b.column("guest").to_numpy(zero_copy_only=False)
            sizes = np.array(pa.compute.list_value_length(b.column("embedding")).to_pylist())
            cuts = np.flatnonzero(np.diff(keys) | np.diff(guests) | np.diff(sizes)) + 1
            reps, copies = b.column("rep").to_numpy(), b.column("copies").to_numpy()
            codes = np.frombuffer(b"".join(b.column("cells").to_pylist()), np.int64).reshape(-1, TABLES, CELLS)
            values, first = b.column("embedding").flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                part = (reps[lo:hi], copies[lo:hi], codes[lo:hi], units(values[first[lo]:first[hi]].reshape(hi - lo, -1)))
                if (keys[lo], sizes[lo]) != cell:
                    cell, home = (keys[lo], sizes[lo]), None
                if guests[lo]:
                    if home is not None:
                        yield from links(home, part, int(keys[lo] % TABLES), False)
                    continue
                if home is None:
                    yield from links(part, part, int(keys[lo] % TABLES), True)
                    home = part
                else:
                    yield from links(home, part, int(keys[lo] % TABLES), False)
                    yield from links(part, part, int(keys[lo] % TABLES), True)
                    home = tuple(map(np.concatenate, zip(home, part)))

    def links(home, other, table: int, same: bool) -> Iterator[pa.RecordBatch]:
        if same and len(home[0]) == 1:
            return
        step = max(1, PAIRS_AT_ONCE // len(home[0]))
        for start in range(0, len(other[0]), step):
            some = [x[start:start + step] for x in other]
            i, j = np.nonzero(some[3] @ home[3].T >= least)
            if same:
                i, j = i[start + i > j], j[start + i > j]
            if not len(i):
                continue
            new = np.concatenate([~met_before(some[2][i[k:k + 100_000]], home[2][j[k:k + 100_000]], table, some[0][i[k:k + 100_000]], home[0][j[k:k + 100_000]])
                                  for k in range(0, len(i), 100_000)])
            i, j = i[new], j[new]
            n = len(some[0])
            counts = np.concatenate([np.bincount(i, home[1][j], n), np.bincount(j, some[1][i], len(home[0]))]).astype(np.int64)
            least_linked = smallest_linked(i, n + j, n + len(home[0]))
            reps = np.concatenate([some[0], home[0]])
            own = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(reps[own]), pa.array(reps[least_linked[own]]), pa.array(counts[own])], ["a", "b", "links"])

    width = distinct.schema["embedding"].dataType.simpleString()
    sent = distinct.select("rep", "copies", "embedding").mapInArrow(
        spread, f"cell bigint, guest boolean, rep bigint, copies bigint, cells binary, embedding {width}")
    found = cut_lineage(sent.repartition("cell").sortWithinPartitions("cell", F.size("embedding"), "guest").mapInArrow(compare, "a bigint, b bigint, links bigint"))
    parts = connected_components(found.select("a", "b"))
    result = (distinct.select("content", "rep", "copies")
              .join(found.groupBy("a").agg(F.sum("links").alias("links")), F.col("rep") == F.col("a"), "left").drop("a")
              .join(parts, F.col("rep") == F.col("node"), "left")
              .select("content", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    linked = each.select("vec_id", "content").join(result, "content").drop("content")
    alone = (vectors.where(~F.coalesce(fine, F.lit(False)) | F.col("vec_id").isNull())
             .select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
