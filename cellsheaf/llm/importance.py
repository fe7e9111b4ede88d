"""Importance resampling: documents that look like a target text, drawn from all documents.

Two generative models of hashed words and word pairs are counted, one over every document and one over the target's.
A document's log weight is the log ratio of its probability under both. Gumbel noise on the log weights makes the
largest ``k`` of them a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.llm.common import slices, texts_of
from cellsheaf.session import cut_lineage

BITS = 14
#: Target documents at most that its model is counted over.
TARGET_TEXTS = 20_000
BASE = 0x9E3779B97F4A7C15


def byte_kinds() -> np.ndarray:
    """0 for white space, 1 for letters and digits (every byte of a longer character among them), 2 for the rest."""
    return np.array([0 if chr(b).isspace() and b < 128 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


KINDS = byte_kinds()


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, modulo 2 ** 64."""
    up = lambda x: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]), dtype=np.uint64)
    return up(BASE), up(pow(BASE, -1, 2 ** 64))


def buckets_of(text: str) -> np.ndarray:
    """The model's place of each word or run of punctuation and of each pair of neighbours."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    kinds = KINDS[data]
    starts = np.flatnonzero(np.diff(kinds, prepend=0))
    ends = np.append(starts[1:], len(data))
    own = kinds[starts] > 0
    starts, ends = starts[own], ends[own]
    power, inverse = powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[:len(data)], dtype=np.uint64)])
    words = (sums[ends] - sums[starts]) * inverse[starts]
    words ^= words >> np.uint64(29)
    both = np.concatenate([words, words[:-1] * np.uint64(0xBF58476D1CE4E5B9) + words[1:]])
    return (both * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of target and raw probability of each bucket. ``target`` holds the doc_id of target documents."""
    chosen = target.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_TEXTS).withColumn("wanted", F.lit(True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for b in slices(batches, "text"):
            for text, wanted in zip(texts_of(b.column("text")), b.column("wanted").to_pylist()):
                n = np.bincount(buckets_of(text), minlength=1 << BITS)
                totals[0] += n
                if wanted:
                    totals[1] += n
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], ["bucket", "raw", "target"])

    # the chosen ids are at most TARGET_TEXTS, and the sums at most 2 ** BITS rows
    flagged = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select("text", "wanted")
    sums = (flagged.mapInArrow(count, "bucket bigint, raw bigint, target bigint").groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, wanted = np.ones(1 << BITS), np.ones(1 << BITS)
    raw[sums["bucket"]] += sums["raw"]
    wanted[sums["bucket"]] += sums["target"]
    return np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())


def log_weights(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row; a null or empty text has the weight 0."""
    model = docs.sparkSession.sparkContext.broadcast(ratio)  # a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            weights = [float(model.value[buckets_of(x)].sum()) for x in texts_of(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, log_weight double")


def largest(rows: DataFrame, column: str, tie: str, k: int, bins: int = 4096, few: int = 10_000) -> DataFrame:
    """The ``k`` rows with the largest ``column``, ties to the smaller ``tie``.

    Counts by equal bins narrow down the range in which the last of them lies until it holds few rows or a single
    value, so that neither a task nor the driver sorts the table. ``rows`` should be a written table.
    """
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or not n:
        return rows.limit(0)
    if k >= n:
        return rows.where(F.col(column).isNotNull())
    value, above = F.col(column), 0
    inside = F.lit(True)
    while n > few and high > low:
        width = (high - low) / bins
        if low + width == low:
            break
        place = F.least(F.floor((value - low) / width), F.lit(bins - 1))
        table = sorted(((r[0], r[1], r[2], r[3]) for r in rows.where(inside).groupBy(place).agg(F.count("*"), F.min(column), F.max(column)).collect()), reverse=True)
        for _, count, low_, high_ in table:
            if above + count >= k:
                n, low, high = count, low_, high_
                inside = value.between(low, high)
                break
            above += count
    if n > few:  # one value shared by many rows: the tie column decides
        edge = largest(rows.where(inside).select((-F.col(tie)).alias("t"), F.col(tie)), "t", tie, k - above)
    else:
        edge = rows.where(inside).orderBy(value.desc(), tie).limit(k - above).select(tie)
    return rows.where(value > high).unionByName(rows.where(inside).join(edge.select(tie), tie, "left_semi").select(*rows.columns))


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``draw`` of the sampled documents, ``share`` of all rows.

    The noise of a document follows from its id, so a repeated run draws the same sample. Repeated rows are drawn together,
    apart from those at the sample's edge.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    drawn = cut_lineage(log_weights(docs, fit(docs, target)).withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
                        .withColumn("row", F.monotonically_increasing_id()))
    return largest(drawn, "draw", "row", round(share * drawn.count())).drop("row")
