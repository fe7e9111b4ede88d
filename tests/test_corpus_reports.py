"""Reports across studies: cell quality, expression atlas, curation worklist, delivered reads and pooled replicates."""

import os

import duckdb
import pytest

from cellsheaf.operators import cells as C, matrix as M, reads as RD
from cellsheaf.operators.fields import normalise_runs, sheet_rows
from cellsheaf.plans import matrix_jobs
from cellsheaf.sources.sheets import read_sheets

from helpers import rows_of, sheet

MATRIX = "experiment string, species string, cell string, gene_id string, value double"
READS = "read_key bigint, run string, mate tinyint, record_no bigint"
HEADERS = ["Comment[ENA_RUN]", "Characteristics[organism]", "Comment[library construction]",
           "Comment[LIBRARY_LAYOUT]", "Comment[technical replicate group]", "Comment[single cell quality]"]


def runs_of(spark, studies):
    entries = sheet(spark, {(name, 1): (HEADERS, rows) for name, rows in studies.items()})
    return normalise_runs(sheet_rows(read_sheets(entries)))


def test_quality_metrics_leave_spikes_out_of_genes(spark):
    matrix = spark.createDataFrame([
        ("E", "hs", "c1", "MT1", 2.0), ("E", "hs", "c1", "G1", 6.0), ("E", "hs", "c1", "ERCC-1", 8.0),
        ("E", "hs", "c2", "ERCC-1", 5.0), ("E", "hs", "c3", "unknown", 1.0)], MATRIX)
    annotation = spark.createDataFrame([("MT1", True), ("G1", False)], "gene_id string, mito boolean")
    assert rows_of(M.quality_metrics(matrix, annotation), "cell", "total", "n_genes", "mito_share", "spike_share") == [
        ("c1", 16.0, 2, 0.25, 0.5), ("c2", 5.0, 0, None, 1.0), ("c3", 1.0, 1, 0.0, 0.0)]


def test_quality_metrics_match_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for table in ("library_counts", "gtf_rows"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    want = {r[:3]: r[3:] for r in con.execute(matrix_jobs.CELL_QUALITY_SQL).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in matrix_jobs.cell_quality_metrics(spark, root).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_atlas_counts_absent_genes_as_zero(spark):
    normalised = spark.createDataFrame([
        ("E1", "hs", "a", "G1", 10000.0), ("E1", "hs", "b", "G1", 4000.0), ("E1", "hs", "b", "G2", 6000.0),
        ("E2", "hs", "a", "G2", 10000.0), ("E2", "hs", "untyped", "G3", 10000.0)], MATRIX)
    matched = spark.createDataFrame([("E1", "a", " T Cell"), ("E1", "b", "t-cell"), ("E2", "a", "T cell"),
                                     ("E2", "untyped", None)], "experiment string, cell string, cell_type string")
    terms = spark.createDataFrame([("O2", "cell type", "T cell", ["x"]), ("O1", "cell type", "lymph", ["T-cell", "t cell"]),
                                   ("O0", "disease", "t cell", [])],
                                  "term_id string, attribute string, label string, synonyms array<string>")
    types = C.cell_type_terms(matched, terms)
    cells = normalised.select("experiment", "species", "cell").distinct().join(types, ["experiment", "cell"])
    got = rows_of(M.expression_atlas(normalised, cells), "term_id", "gene_id", "n_studies", "n_cells", "n_detected", "mean")
    assert got == [("O1", "G1", 2, 3, 2, pytest.approx(14000 / 3)), ("O1", "G2", 2, 3, 2, pytest.approx(16000 / 3))]


def test_atlas_means_of_a_term_sum_to_the_scale(spark, data_dir):
    atlas = matrix_jobs.expression_atlas(spark, os.path.join(data_dir, "sf0.01"))
    sums = [r["s"] for r in atlas.groupBy("species", "term_id").agg({"mean": "sum"}).toDF("sp", "t", "s").collect()]
    assert sums and sums == pytest.approx([10000.0] * len(sums))


def test_worklist_folds_spellings_and_ranks(spark):
    rows = [("E1", "a", "characteristic", "disease", "Odd  Fever", None), ("E1", "a", "factor", "disease", "odd fever", None),
            ("E2", "a", "characteristic", "disease", " odd fever ", None), ("E1", "b", "characteristic", "disease", "ague", None),
            ("E1", "c", "characteristic", "disease", "Zoster", None), ("E1", "d", "characteristic", "disease", "NA", None),
            ("E1", "e", "characteristic", "disease", "flu", "O1"), ("E1", "f", "characteristic", "age", "five", None)]
    annotated = spark.createDataFrame(rows, "experiment string, cell string, kind string, name string, value string, term_id string")
    terms = spark.createDataFrame([("disease",)], "attribute string")
    assert rows_of(C.curation_worklist(annotated, terms), "ord", "value", "n_cells", "n_experiments", "n_spellings") == [
        (1, "odd fever", 2, 2, 3), (2, "ague", 1, 1, 1), (3, "zoster", 1, 1, 1)]


def test_reconciled_runs(spark):
    runs = runs_of(spark, {"E": [
        ["R#1", "Homo sapiens", "smart-seq2", "paired", "", "OK"], ["R2", "Homo sapiens", "smart-seq2", "SINGLE", "", "OK"],
        ["R3", "Homo sapiens", "10xv2", "SINGLE", "", "OK"], ["R4", "Homo sapiens", "smart-seq2", "SINGLE", "", "OK"],
        [" ", "Homo sapiens", "smart-seq2", "SINGLE", "", "OK"]]})
    reads = [("R_1", 1, 1), ("R_1", 2, 1), ("R_1", 2, 1), ("R_1", 1, 2),  # one record twice, one without its mate
             ("R2", 1, 1), ("R2", 1, 4), ("R3", 1, 1), ("R3", 2, 1), ("R9", 1, 2)]
    reads = spark.createDataFrame([(i, *r) for i, r in enumerate(reads)], READS)
    assert rows_of(RD.reconcile(reads, runs), "run", "in_sheet", "paired", "n_records", "n_unpaired", "n_gaps", "status") == [
        ("R2", True, False, 2, 0, 2, "incomplete"), ("R3", True, True, 1, 0, 0, "complete"),
        ("R4", True, False, 0, 0, 0, "no_reads"), ("R9", False, False, 1, 0, 1, "not_in_sheet"),
        ("R_1", True, True, 2, 1, 0, "incomplete")]
