import datetime as dt

from cellsheaf.operators import listing as listing_operators
from cellsheaf.operators.cells import cell_to_library, match_cell_metadata
from cellsheaf.plans import access_jobs, matrix_jobs

from helpers import T0, rows_of, sheet

LABELS = "experiment string, cell_id string, cell_type string, inferred_cell_type string, annotated_at timestamp"
T = dt.datetime(2024, 1, 1)


def test_library_cut_last_and_first(spark):
    labels = spark.createDataFrame([("E", "a-b-ACGT", "x", None, T), ("E", "solo", "y", None, T)], LABELS)
    assert rows_of(cell_to_library(labels), "cell_id", "library") == [("a-b-ACGT", "a-b"), ("solo", "solo")]
    assert rows_of(cell_to_library(labels, "first"), "cell_id", "library") == [("a-b-ACGT", "a"), ("solo", "solo")]


def test_match_retries_whole_experiment(spark):
    cells = spark.createDataFrame([("E1", "group_1"), ("E1", "L2-AC"), ("E2", "x-1"), ("E3", "c1")],
                                  "experiment string, cell string")
    labels = spark.createDataFrame([
        ("E1", "group 1", " T cell ", None, T), ("E1", "L2-AC", "not available", "B", T),
        ("E2", "x 1", "x", None, T), ("E2", "x_1", "y", None, T),  # both fold to x_1: two rows on the retry
        ("E3", "c1", "z", None, T), ("E3", "c1", "z", None, T),  # an exact duplicate counts once
    ], LABELS)
    matched, failures = match_cell_metadata(cells, labels)
    assert rows_of(matched, "experiment", "cell", "cell_type", "matched_on_retry") == [
        ("E1", "L2-AC", None, True), ("E1", "group_1", "T cell", True), ("E3", "c1", "z", False)]
    assert rows_of(failures, "experiment") == [("E2",)]


def test_cells_of_a_unit_carry_their_batch(spark, tmp_path):
    """Made-up sheets: replicates that share a library, a library spelt in two ways, and two columns for the batch."""
    headers = ["Comment[ENA_RUN]", "Characteristics[organism]", "Comment[library construction]", "Comment[technical replicate group]",
               "Characteristics[ Donor_id]", "Comment[donor id]", "Characteristics[donor id]"]
    rows = [["ERR1", "Homo sapiens", "smart-seq2", "g#1 ", "", "d1", "x"], ["ERR2", "Homo sapiens", "smart-seq2", "g#1 ", "", "d2", "x"],
            ["ERR3", "Homo sapiens", "smart-seq2", "g2", "", "d3", "x"], ["ERR4", "Homo sapiens", "smart-seq2", "g2", "", " ", "x"],
            ["R#5", "Homo sapiens", "10xv2", "", "", "d5", "x"], ["R-5", "Mus musculus", "10xv2", "", "", "d6", "x"]]
    sheet(spark, {("E-1", 1): (headers, rows)}).write.parquet(str(tmp_path / "sheet_entries.parquet"))
    spark.createDataFrame([("E-1", 1, T0, 1, "Comment[Batch Effect]", ["donor_id"])],
                          "experiment string, revision int, modified_at timestamp, line_no int, key string, vals array<string>") \
        .write.parquet(str(tmp_path / "idf_lines.parquet"))
    cells = ["g 1", "g 1", "ERR1", "g2", "R 5-ACGT", "r_5-ACGT"]
    spark.createDataFrame([("E-1", c) for c in cells], "experiment string, cell_id string").write.parquet(str(tmp_path / "cell_labels.parquet"))
    got = rows_of(matrix_jobs.unit_cells(spark, str(tmp_path)), "species", "protocol", "cell_id", "library", "batch")
    assert got == [("homo_sapiens", "10xv2", "R 5-ACGT", "R_5", "d5"), ("homo_sapiens", "smart-seq2", "g 1", "g_1", "d1"),
                   ("homo_sapiens", "smart-seq2", "g2", "g2", "d3"), ("mus_musculus", "10xv2", "R 5-ACGT", "R-5", "d6")]


def test_fresh_results_join_the_stored_ones(spark):
    listing = spark.createDataFrame([(p, T0 + dt.timedelta(days=d), 1) for p, d in [
        ("results/E-1/s/quantification/p/E-1.quant.done", 1), ("results/E-1/s/quantification/q/E-1.quant.done", 5),
        ("results/E-1/s/aggregation/matrices/counts_mtx.zip", 2), ("results/E-1/s/aggregation/matched_metadata.tsv", 2),
        ("results/E-1/s/scanpy/clusters_for_bundle.txt", 6), ("bundles/E-1/s/bundle/MANIFEST", 3), ("results/E-2/s/scanpy/clusters.txt", 6)]],
        "path string, modified timestamp, bytes bigint")
    parts = access_jobs.split_parts(listing_operators.parse_listing(listing))
    got = {r["experiment"]: r for r in access_jobs.assemble_results(*parts).collect()}
    assert got["E-1"]["complete"] and got["E-1"]["fresh_parts"] == ["clusters", "quantification"] and len(got["E-1"]["quantification"]) == 2
    assert not got["E-2"]["complete"] and got["E-2"]["fresh_parts"] == []
