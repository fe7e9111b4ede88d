import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cellsheaf.functions.indexing import positional_index
from cellsheaf.operators import matrix as M
from cellsheaf.plans import matrix_jobs
from cellsheaf.sources.tables import read_table

COUNTS = "experiment string, species string, protocol string, library string, barcode string, gene_id string, " \
         "value double"


def small_counts(spark):
    rows = [
        ("E", "hs", "10xv2", "L1", "AAA", "g1", 2.0), ("E", "hs", "10xv2", "L1", "AAA", "g1", 1.0),
        ("E", "hs", "10xv2", "L1", "AAA", "g2", 5.0), ("E", "hs", "10xv2", "L1", "CCC", "g2", 4.0),
        ("E", "hs", "smart-seq2", "P1", None, "g1", 1.5), ("E", "hs", "smart-seq2", "P1", None, "g3", 0.5),
        ("E", "hs", "10xv2", "L1", "GGG", "g3", 1.0), ("E", "hs", "10xv2", "L1", "GGG", "g3", -1.0),
        ("F", "mm", "10xv2", "L9", "AAA", "g1", 3.0),
    ]
    return spark.createDataFrame(rows, COUNTS)


def test_study_matrix_sums_and_names(spark):
    m = M.study_matrix(small_counts(spark))
    got = {(r["experiment"], r["cell"], r["gene_id"]): r["value"] for r in m.collect()}
    assert got[("E", "L1-AAA", "g1")] == 3.0 and got[("E", "P1", "g3")] == 0.5
    assert ("E", "L1-GGG", "g3") not in got  # sums to zero
    assert sum(got.values()) == pytest.approx(3 + 5 + 4 + 1.5 + 0.5 + 3)


def test_positional_index_matches_sort(spark):
    df = spark.createDataFrame([("a", f"k{i:03d}") for i in range(57)] + [("b", f"z{i}") for i in range(5)],
                               "g string, k string")
    got = positional_index(df, ["g"], "k", partitions=7).collect()
    for g in ("a", "b"):
        keys = sorted(r["k"] for r in got if r["g"] == g)
        idx = {r["k"]: r["idx"] for r in got if r["g"] == g}
        assert [idx[k] for k in keys] == list(range(1, len(keys) + 1))


def test_normalise_sums_to_scale(spark):
    n = M.normalise(M.study_matrix(small_counts(spark)))
    for r in n.groupBy("experiment", "cell").agg(F.sum("value").alias("s")).collect():
        assert r["s"] == pytest.approx(10000.0)


def dense(m_rows, cells, genes):
    x = np.zeros((len(cells), len(genes)))
    for c, g, v in m_rows:
        x[cells.index(c), genes.index(g)] = v
    return x


def marker_case(spark):
    rng = np.random.default_rng(7)
    rows, labels = [], []
    for i in range(30):
        typ = "A" if i < 12 else ("B" if i < 25 else "C")
        labels.append((f"c{i}", typ))
        for j in range(8):
            lam = 6.0 if (typ == "A" and j < 3) else 2.0
            v = float(rng.poisson(lam))
            if v > 0:
                rows.append(("E", "hs", f"c{i}", f"g{j}", v))
    m = spark.createDataFrame(rows, "experiment string, species string, cell string, gene_id string, value double")
    groups = spark.createDataFrame([("E", "hs", c, t) for c, t in labels],
                                   "experiment string, species string, cell string, group string")
    return m, groups, rows, labels


def test_markers_match_dense_numpy(spark):
    m, groups, rows, labels = marker_case(spark)
    normed = M.normalise(m)
    got = {(r["group"], r["gene_id"]): (r["t"], r["rank"]) for r in M.find_markers(normed, groups, n=3).collect()}
    cells = [c for c, _ in labels]
    genes = [f"g{j}" for j in range(8)]
    x = dense([(c, g, v) for _, _, c, g, v in rows], cells, genes)
    x = np.log1p(x * 10000 / x.sum(axis=1, keepdims=True))
    types = np.array([t for _, t in labels])
    for typ in ("A", "B", "C"):
        g_, r_ = x[types == typ], x[types != typ]
        ng = len(g_)
        t = (g_.mean(0) - r_.mean(0)) / np.sqrt(g_.var(0, ddof=1) / ng + r_.var(0, ddof=1) / ng)
        order = sorted(range(8), key=lambda j: (-t[j], genes[j]))[:3]
        for rank, j in enumerate(order, start=1):
            assert got[(typ, genes[j])][1] == rank
            assert got[(typ, genes[j])][0] == pytest.approx(t[j])


def test_group_stats_median_counts_zeros(spark):
    m = spark.createDataFrame([("E", "hs", "c1", "g", 4.0), ("E", "hs", "c2", "g", 2.0)],
                              "experiment string, species string, cell string, gene_id string, value double")
    groups = spark.createDataFrame([("E", "hs", c, "T") for c in ("c1", "c2", "c3", "c4", "c5")],
                                   "experiment string, species string, cell string, group string")
    r = M.group_stats(m, groups).first()
    assert r["n_cells"] == 5 and r["mean"] == pytest.approx(6 / 5) and r["median"] == 0.0
    groups4 = groups.filter(F.col("cell") != "c5").filter(F.col("cell") != "c4")
    r = M.group_stats(m, groups4).first()
    assert r["median"] == pytest.approx(2.0)  # values 0, 2, 4 -> 2


def test_regression_and_scale_closed_form_match_numpy(spark):
    m, _, rows, labels = marker_case(spark)
    normed = M.normalise(m)
    genes = spark.createDataFrame([("E", "hs", "g0"), ("E", "hs", "g5")], "experiment string, species string, "
                                                                          "gene_id string")
    cells, fits = M.regression_fit(normed, m, genes)
    out = {(r["cell"], r["gene_id"]): r["scaled"] for r in M.scale(M.residuals(normed, cells, fits)).collect()}
    names = [c for c, _ in labels]
    allg = [f"g{j}" for j in range(8)]
    raw = dense([(c, g, v) for _, _, c, g, v in rows], names, allg)
    total = raw.sum(axis=1)
    y = np.log1p(raw * 10000 / total[:, None])
    for j in (0, 5):
        b, a = np.polyfit(total, y[:, j], 1)
        res = y[:, j] - (a + b * total)
        z = (res - res.mean()) / res.std(ddof=1)
        for i, c in enumerate(names):
            assert out[(c, f"g{j}")] == pytest.approx(z[i], abs=1e-6)


def test_study_matrix_matches_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r["experiment"], r["species"], r["cell"], r["gene_id"]): r["value"]
           for r in matrix_jobs.aggregate_study_matrix(spark, root).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW library_counts AS SELECT * FROM '{root}/library_counts.parquet'")
    want = {tuple(r[:4]): r[4] for r in con.execute(matrix_jobs.STUDY_MATRIX_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


@pytest.mark.parametrize("job,sql,key", [
    ("filter_genes", "GENE_FILTER_SQL", ("experiment", "species", "gene_id")),
    ("cell_to_library", "CELL_LIBRARY_SQL", ("experiment", "cell_id")),
    ("normalise_counts", "NORMALISED_COUNTS_SQL", ("experiment", "species", "cell", "gene_id")),
])
def test_jobs_match_sql(spark, data_dir, job, sql, key):
    root = os.path.join(data_dir, "sf0.01")
    df = getattr(matrix_jobs, job)(spark, root)
    con = duckdb.connect()
    for t in ("library_counts", "cell_labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    res = con.execute(getattr(matrix_jobs, sql))
    cols = [d[0] for d in res.description]
    want = {tuple(r[cols.index(k)] for k in key): r for r in res.fetchall()}
    got = {tuple(r[k] for k in key): r for r in df.collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        for c in cols:
            a, b = r[c], want[k][cols.index(c)]
            assert (math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) else a == b)


def test_markers_on_corpus_have_ranks(spark, data_dir):
    df = matrix_jobs.find_markers(spark, os.path.join(data_dir, "sf0.001"))
    rows = df.collect()
    assert rows and all(1 <= r["rank"] <= 100 for r in rows)
    counts = read_table(spark, os.path.join(data_dir, "sf0.001"), "library_counts")
    assert counts.count() > 0
