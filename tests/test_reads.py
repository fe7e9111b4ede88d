import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellsheaf.operators import kmers, reads as RD

READS = "read_key bigint, run string, mate tinyint, file_name string, record_no bigint, header string, seq string, " \
        "qual string"


def rc(s):
    return s.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def brute_kmers(seq, k=31):
    s = seq.upper()
    out = []
    for i in range(len(s) - k + 1):
        w = s[i:i + k]
        if "N" not in w:
            out.append(min(w, rc(w)))
    return out


def test_quality_filter_drops_both_mates(spark):
    good, bad = "I" * 40, "#" * 30 + "I" * 10
    rows = [(1, "R", 1, "f", 1, "@R.1 1/1", "A" * 40, good), (2, "R", 2, "f", 1, "@R.1 1/2", "A" * 40, bad),
            (3, "R", 1, "f", 2, "@R.2 2/1", "A" * 40, good), (3, "R", 1, "f", 2, "@R.2 2/1", "A" * 40, good)]
    df = spark.createDataFrame(rows, READS)
    assert sorted(r["read_key"] for r in RD.filter_read_quality(df).collect()) == [3]


def test_trim_quality_and_poly_at(spark):
    rows = [(1, "R", 1, "f", 1, "h", "C" * 40 + "GG", "I" * 40 + "##"),
            (2, "R", 1, "f", 2, "h", "T" * 9 + "C" * 30 + "A" * 8, "I" * 47),
            (3, "R", 1, "f", 3, "h", "C" * 30, "I" * 30)]
    df = spark.createDataFrame(rows, READS)
    q = {r["read_key"]: r["seq"] for r in RD.trim_read_quality(df).collect()}
    assert q == {1: "C" * 40, 2: "T" * 9 + "C" * 30 + "A" * 8}
    p = {r["read_key"]: (r["seq"], r["qual"]) for r in RD.trim_poly_at(df).collect()}
    assert p == {1: ("C" * 40 + "GG", "I" * 40 + "##")}


def test_artifacts_and_uncalled(spark):
    rows = [(1, "R", 1, "f", 1, "h", "A" * 37 + "CGTA", "I" * 41), (2, "R", 1, "f", 2, "h", "ACGT" * 10, "I" * 40),
            (3, "R", 1, "f", 3, "h", "N" * 3 + "ACGT" * 9, "I" * 39)]
    df = spark.createDataFrame(rows, READS)
    assert [(r["read_key"], r["base"]) for r in RD.artifact_reads(df).collect()] == [(1, "A")]
    assert [r["read_key"] for r in RD.uncalled_reads(df).collect()] == [3]


def test_only_pieces_of_very_common_minimisers_are_dealt_to_copies():
    """Made-up reads: most pieces of a batch stay in the first copy of their bucket."""
    rng = random.Random(5)
    tails = ["A" * 60] * 500
    others = ["".join(rng.choice("ACGT") for _ in range(60)) for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"seq": tails + others, "tail": [True] * 500 + [False] * 500})
    got = pa.Table.from_batches(kmers.pieces(iter([batch]))).to_pydict()
    assert got["common"] == got["tail"] and len(set(got["tail"])) == 2


def test_read_runs_limit_matches_filtered_corpus(spark, data_dir):
    from cellsheaf.plans import read_jobs
    from cellsheaf.plans.corpus import Corpus

    root = os.path.join(data_dir, "sf0.01")
    full = Corpus(spark, root)
    droplet = read_jobs.droplet_counts(full).cache()
    plate = read_jobs.plate_counts(full).cache()
    runs = sorted({r["run"] for r in droplet.select("run").distinct().collect()}
                  | {r["run"] for r in plate.select("run").distinct().collect()})
    chosen = runs[::2]
    assert chosen
    limited = Corpus(spark, root, read_runs=spark.createDataFrame([(r,) for r in chosen], "run string"))
    for whole, part in ((droplet, read_jobs.droplet_counts(limited)), (plate, read_jobs.plate_counts(limited))):
        want = sorted(tuple(r) for r in whole.filter(F.col("run").isin(chosen)).collect())
        got = sorted(tuple(r) for r in part.collect())
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert all(x == pytest.approx(y) if isinstance(x, float) else x == y for x, y in zip(g, w))


def test_minimisers_of_tails_are_common(spark):
    """Made-up reads: half of them are poly-A tails."""
    rng = random.Random(5)
    reads = [("A" * 60,)] * 8000 + [("".join(rng.choices("ACGT", k=60)),) for _ in range(8000)]
    assert kmers.common_minimisers(spark.createDataFrame(reads, "seq string").coalesce(1)).count() == 1
