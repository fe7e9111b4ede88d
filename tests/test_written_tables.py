"""Tables that jobs write besides their result, and the positions that written matrices rest on."""

import os

import pytest
from pyspark.sql import functions as F

from cellsheaf.functions.indexing import positional_index
from cellsheaf.operators import matrix as M
from cellsheaf.plans import matrix_jobs, metadata_jobs, read_jobs, sweep_jobs


def test_positions_are_distinct_on_a_large_table_with_further_columns(spark, tmp_path):
    rows = spark.range(400_000, numPartitions=16).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("more"))
    positional_index(rows, [], "k").write.parquet(str(tmp_path / "t"))
    got = spark.read.parquet(str(tmp_path / "t")).agg(F.count_distinct("idx"), F.min("idx"), F.max("idx")).first()
    assert tuple(got) == (400_000, 1, 400_000)


def test_markers_of_several_groupings_equal_those_of_each(spark):
    values = spark.range(600).selectExpr("'E' experiment", "'s' species", "concat('c', id % 30) cell", "concat('g', id div 30) gene_id",
                                         "double(1 + (id * 7919) % 13) value")
    groups = spark.range(60).selectExpr("'E' experiment", "'s' species", "concat('c', id % 30) cell", "id div 30 resolution",
                                        "if(id < 30, id % 2, id % 3) `group`")
    together = M.find_markers(values, groups, within=("resolution",))
    for r in (0, 1):
        alone = M.find_markers(values, groups.where(F.col("resolution") == r).drop("resolution"))
        got = together.where(F.col("resolution") == r)
        key = lambda df: sorted((x["group"], x["gene_id"], round(x["t"], 6)) for x in df.collect())
        assert key(got) == key(alone) and alone.count() > 0


def test_cells_together_in_all_groupings_are_one_group(spark):
    groups = spark.createDataFrame([("E", "s", c, r, g) for c, of in (("a", "xy"), ("b", "xy"), ("c", "xz")) for r, g in enumerate(of)],
                                   "experiment string, species string, cell string, resolution int, `group` string")
    cells, belongs = M.alike_cells(groups, ("resolution",))
    assert sorted((r["cell"], r["group"]) for r in cells.collect()) == [("a", "a"), ("b", "a"), ("c", "c")]
    assert sorted((r["kind"], r["resolution"], r["group"]) for r in belongs.collect()) == [
        ("a", 0, "x"), ("a", 1, "y"), ("c", 0, "x"), ("c", 1, "z")]


@pytest.mark.parametrize("job, tables", [
    (metadata_jobs.ingest_study_metadata, ["runs", "violations"]),
    (metadata_jobs.validate_studies, ["violations"]),
    (metadata_jobs.configure_units, ["units", "quantification_view", "tertiary_view"]),
    (metadata_jobs.split_units, ["unit_rows"]),
    (matrix_jobs.aggregate_study_matrix, ["matrix", "genes", "cells"]),
    (read_jobs.build_reference_tables, ["transcript_to_gene", "gene_annotation"]),
    (sweep_jobs.detect_study_changes, ["change_classes", "snapshot", "stale_outputs"]),
])
def test_jobs_write_their_tables(spark, data_dir, tmp_path, job, tables):
    assert job(spark, os.path.join(data_dir, "sf0.001"), out=str(tmp_path)).count() > 0
    for name in tables:
        assert spark.read.parquet(str(tmp_path / name)).count() > 0 or name == "stale_outputs"
