"""Exact top-k search by inner product with a KD-tree for each shard of the vectors.

Trees split at the median of their widest dimension and keep the tight box of every node. A query opens the nodes in
the order of the highest inner product that their box allows, and stops at the first that cannot reach its k-th score
so far. A query is first answered by its own shard; the k-th score that it finds there goes with it to the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.session import cut_lineage

SHARD_ROWS, LEAF_ROWS = 20_000, 256
HITS = "query_id bigint, vec_id bigint, score bigint"


class Tree:
    """Nodes are numbered from 0, the root; ``children`` of a leaf are None and its rows ``rows[start:end]``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.children: list[tuple[int, int] | None] = []
        self.spans: list[tuple[int, int]] = []
        low, high = [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, end, parent = waiting.pop()
            own = vectors[order[start:end]]
            node = len(low)
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            self.spans.append((start, end))
            self.children.append(None)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            width = high[-1] - low[-1]
            if end - start > LEAF_ROWS and width.any():
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own[:, width.argmax()], half)]
                waiting += [(start, start + half, node), (start + half, end, node)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.vectors = ids[order], vectors[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product of each query with any point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` other vectors that reach ``floor``, ties to the smaller id."""
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heappop(heap)
            if -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heappush(heap, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            scores = self.vectors[start:end] @ query
            hit = np.flatnonzero(scores >= floor)
            hit = hit[self.ids[start + hit] != query_id]
            if len(hit):
                ids, scores = np.concatenate([best_ids, self.ids[start + hit]]), np.concatenate([best, scores[hit]])
                first = np.lexsort((ids, -scores))[:k]
                best_ids, best = ids[first], scores[first]
                if len(best) == k:
                    floor = max(floor, best[-1])
        return best_ids, best


def searched(rows: DataFrame, k: int) -> DataFrame:
    """Hits of the queries among the vectors of the same shard. ``rows``: shard, floor (null for a vector to search), id, v."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, vectors, tree = None, [], [], None
        for b in batches:
            shards, floors = b.column("shard").to_numpy(), b.column("floor")
            own_ids = b.column("id").to_numpy()
            values = b.column("v").flatten().to_numpy().reshape(b.num_rows, -1) if len({*pa.compute.list_value_length(b.column("v")).to_pylist()}) == 1 else None
            asks = ~np.asarray(floors.is_null())
            cuts = np.flatnonzero(np.diff(shards) | np.diff(asks)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, b.num_rows]):
                if shards[lo] != shard:
                    shard, ids, vectors, tree = shards[lo], [], [], None
                part = values[lo:hi] if values is not None else np.array(b.column("v").slice(lo, hi - lo).to_pylist())
                if not asks[lo]:
                    ids.append(own_ids[lo:hi])
                    vectors.append(part)
                    continue
                if not ids:
                    continue
                if tree is None:
                    every = np.concatenate(vectors)
                    # sums of such products are exact in doubles below 2 ** 53
                    exact = float(np.abs(every).max()) * max(1.0, float(np.abs(every).max())) * every.shape[1] < 2 ** 50
                    tree = Tree(np.concatenate(ids), every.astype(np.float64) if exact else every)
                queries = part.astype(np.float64) if exact and float(np.abs(part).max()) * float(np.abs(tree.vectors).max()) * part.shape[1] < 2 ** 53 else part
                bounds = tree.bounds(queries)
                for q, query, bound, floor in zip(own_ids[lo:hi].tolist(), queries, bounds, floors.slice(lo, hi - lo).to_pylist()):
                    found, scores = tree.search(q, query, bound, k, floor)
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), q)), pa.array(found), pa.array(scores.astype(np.int64))],
                                                         ["query_id", "vec_id", "score"])

    return (rows.repartition("shard").sortWithinPartitions("shard", F.col("floor").isNotNull())
            .select("shard", "floor", "id", "v").mapInArrow(run, HITS))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best others (all, if there are fewer).

    ``vectors`` has ``vec_id`` and ``v``, an array of bigint. Rows with a null id, array or component take no part, and
    vectors are compared with those of their own length. Rows that share an id are different vectors, but none of
    them is a hit of a query with that id.
    """
    usable = cut_lineage(vectors.select(F.col("vec_id").alias("id"), "v", is_query.alias("asks"))
                         .where("id is not null and v is not null and size(v) > 0 and not exists(v, x -> x is null)"))
    shards = max(1, -(-usable.count() // SHARD_ROWS))
    home = F.size("v") * F.lit(shards).cast("bigint") + F.pmod(F.xxhash64("id"), F.lit(shards))
    lowest = float(-2 ** 63)
    stored = usable.select(home.alias("shard"), F.lit(None).cast("double").alias("floor"), "id", "v")
    asked = usable.where("asks").select(home.alias("shard"), F.lit(lowest).alias("floor"), "id", "v")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    first = searched(stored.unionByName(asked), k)
    if shards > 1:
        first = cut_lineage(first)
        floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(lowest).alias("reached"))
        others = F.explode(F.sequence(F.size("v") * F.lit(shards).cast("bigint"), F.size("v") * F.lit(shards).cast("bigint") + shards - 1))
        sent = (asked.join(floors, F.col("id") == F.col("query_id"), "left")
                .select(F.col("shard").alias("own"), F.coalesce("reached", F.lit(lowest)).alias("floor"), "id", "v", others.alias("shard"))
                .where("shard <> own").select("shard", "floor", "id", "v"))
        first = first.unionByName(searched(stored.unionByName(sent), k))
    return first.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
