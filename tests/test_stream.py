"""Sheet revisions on the stream: late and split revisions, restarts, and what a micro-batch needs of earlier ones."""

import os

from pyspark.sql import functions as F

from cellsheaf.streaming import sheet_updates as SU, study_state

from helpers import rows_of, sheet

COLUMNS = ("experiment", "current_revision", "n_rows", "n_columns", "revisions_seen")
HEADERS = ["Source Name", "Comment[ENA_RUN]", "Characteristics[organism]", "Comment[library construction]"]


def arrive(cells, folder, name):
    os.makedirs(folder, exist_ok=True)
    cells.toPandas().to_parquet(os.path.join(folder, name), coerce_timestamps="us", allow_truncated_timestamps=True)


def snapshot(spark, work):
    return rows_of(SU.current(spark, work, "snapshot"), *COLUMNS)


def test_restart_and_late_revision(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    new = sheet(spark, {("E-1", 2): (["Source Name", "Comment[RUN]"], [["a", "r1"], ["b", "r2"]])})
    old = sheet(spark, {("E-1", 1): (["Source Name"], [["a"]])}, start_key=100)
    arrive(new, src, "part-1.parquet")
    SU.run_stream(spark, src, work, "part-*")
    assert snapshot(spark, work) == [("E-1", 2, 2, 2, 1)]
    # the older revision arrives late, together with a replay of the first file's rows
    arrive(old.unionByName(new), src, "part-2.parquet")
    SU.run_stream(spark, src, work, "part-*")
    assert snapshot(spark, work) == [("E-1", 2, 2, 2, 2)]
    # the late revision is the first one now, and the newer one is compared with it
    changes = rows_of(SU.current(spark, work, "revision_changes"), "revision", "change_class")
    assert [r for r, _ in changes] == [1, 2]
    # a restart with nothing new changes nothing
    SU.run_stream(spark, src, work, "part-*")
    assert snapshot(spark, work) == [("E-1", 2, 2, 2, 2)]


def test_a_revision_in_pieces_is_judged_whole_without_earlier_files(spark, tmp_path, monkeypatch):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    rows = [[f"s{i}", f"ERR{i}", "Homo sapiens", "smart-seq2"] for i in range(600)]
    cells = sheet(spark, {("E-1", 1): (HEADERS, rows), ("E-2", 1): (HEADERS, rows[:2])})
    arrive(cells.where("row_no % 2 = 0 and col_no < 4"), src, "part-1.parquet")
    SU.run_stream(spark, src, work, "part-*")
    before = {(e, r): n for e, r, n in rows_of(SU.current(spark, work, "verdicts"), "experiment", "revision", "n_errors")}
    assert snapshot(spark, work) == [("E-1", 1, 300, 3, 1), ("E-2", 1, 1, 3, 1)]
    # only the state remembers the first file
    os.rename(os.path.join(src, "part-1.parquet"), str(tmp_path / "gone.parquet"))
    for table in SU.TABLES:
        os.rename(os.path.join(work, table), str(tmp_path / table))
    arrive(cells.where("experiment = 'E-1' and not (row_no % 2 = 0 and col_no < 4)"), src, "part-2.parquet")
    SU.run_stream(spark, src, work, "part-*")
    assert snapshot(spark, work) == [("E-1", 1, 600, 4, 1)]
    after = rows_of(SU.current(spark, work, "verdicts"), "experiment", "revision", "n_errors")
    whole = tmp_path / "whole"
    arrive(cells.where("experiment = 'E-1'"), str(whole / "src"), "part-1.parquet")
    SU.run_stream(spark, str(whole / "src"), str(whole / "work"), "part-*")
    assert after == rows_of(SU.current(spark, str(whole / "work"), "verdicts"), "experiment", "revision", "n_errors")
    assert after[0][2] != before[("E-1", 1)]


def test_files_that_wait_together_are_one_micro_batch(spark, tmp_path):
    src = str(tmp_path / "src")
    cells = sheet(spark, {("E-1", 1): (HEADERS, [[f"s{i}", f"ERR{i}", "Homo sapiens", "smart-seq2"] for i in range(6)])})
    for i in range(3):
        arrive(cells.where(f"row_no % 3 = {i}"), src, f"part-{i}.parquet")
    # of files larger than batch_bytes each is a micro-batch
    for batch_bytes, batches in ((SU.BATCH_BYTES, 1), (1, 3)):
        work = str(tmp_path / f"work-{batches}")
        SU.run_stream(spark, src, work, "part-*", batch_bytes)
        assert snapshot(spark, work) == [("E-1", 1, 6, 4, 1)]
        assert len([f for f in os.listdir(os.path.join(work, "verdicts")) if f.startswith("batch=")]) == batches


def test_blocks_keep_cells_as_they_are(spark):
    cells = sheet(spark, {("E-1", 1): (["é", ""], [["a", ""], ["ü\t", "x"]])}).withColumn("modified_us", F.unix_micros("modified_at")).toPandas()
    assert study_state.unpacked(study_state.packed(cells)).values.tolist() == cells[study_state.CELL].values.tolist()
