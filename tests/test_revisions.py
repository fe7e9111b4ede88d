"""Changes between sheet revisions, in stored sheets and on the stream."""

from cellsheaf.operators import changes as CH
from cellsheaf.plans import stream_jobs, sweep_jobs
from cellsheaf.streaming import sheet_updates as SU

from helpers import rows_of, sheet

HEADERS = ["Source Name", "Comment[ENA_RUN]", "Characteristics[organism]", "Comment[library construction]",
           "Factor Value[disease]"]
ROW = ["a", "ERR1#1", "Homo sapiens", "smart-seq2", "none"]


def revisions(spark):
    """Made-up sheets: E-1 renames a column, E-2 respells its run, E-3 changes a factor, E-4 has one revision."""
    def changed(i, value):
        return [*ROW[:i], value, *ROW[i + 1:]]
    spaced = [HEADERS[0], "Comment [ENA_RUN]", *HEADERS[2:]]
    return sheet(spark, {("E-1", 1): (HEADERS, [ROW]), ("E-1", 2): (spaced, [ROW]),
                         ("E-2", 1): (HEADERS, [ROW]), ("E-2", 2): (HEADERS, [changed(1, "ERR1_1")]),
                         ("E-3", 1): (HEADERS, [ROW]), ("E-3", 2): (HEADERS, [changed(4, "None")]),
                         ("E-4", 1): (HEADERS, [ROW])})


def test_revisions_differ_by_raw_values_only(spark, tmp_path):
    revisions(spark).write.parquet(str(tmp_path / "sheet_entries.parquet"))
    got = rows_of(sweep_jobs.diff_snapshots(spark, str(tmp_path)), "experiment", "view", "changed")
    assert got == [("E-1", "quantification", False), ("E-1", "tertiary", False),
                   ("E-2", "quantification", True), ("E-2", "tertiary", False),
                   ("E-3", "quantification", False), ("E-3", "tertiary", True),
                   ("E-4", "quantification", True), ("E-4", "tertiary", True)]


def test_stream_reads_a_folder_of_parts_and_records_each_revision(spark, tmp_path):
    cells = revisions(spark)
    cells.repartition(3, "entry_key").write.parquet(str(tmp_path / "sheet_entries.parquet"))
    work = str(tmp_path / "work")
    for _ in range(2):  # the second run finds nothing new
        got = rows_of(stream_jobs.ingest_sheet_updates_stream(spark, str(tmp_path), work), "experiment", "current_revision", "n_rows", "n_columns",
                      "revisions_seen")
        assert got == [("E-1", 2, 1, 5, 2), ("E-2", 2, 1, 5, 2), ("E-3", 2, 1, 5, 2), ("E-4", 1, 1, 5, 1)]
    changes = rows_of(SU.current(spark, work, "revision_changes"), "experiment", "revision", "change_class")
    first, second = changes[::2], changes[1::2]
    assert {c for _, _, c in first} == {"changed_for_quantification"}
    assert [c for _, _, c in second] == ["unchanged", "changed_for_quantification", "changed_for_aggregation"]
    assert SU.current(spark, work, "violations").where("experiment = 'E-1'").count() > 0


def test_a_removed_protocol_changes_its_species(spark):
    """Made-up units: E-1 has lost a protocol, E-2 a species, E-3 nothing."""
    unit = "experiment string, species string, protocol string"
    units = spark.createDataFrame([("E-1", "s", "p"), ("E-2", "s", "p"), ("E-3", "s", "p"), ("E-4", "s", None)], unit)
    diffs = spark.createDataFrame([(e, "s", "p", v, False) for e in ("E-1", "E-2", "E-3") for v in ("quantification", "tertiary")]
                                  + [("E-1", "s", "q", "quantification", True), ("E-2", "t", "p", "quantification", True)],
                                  f"{unit}, view string, changed boolean")
    outputs = spark.createDataFrame([(e, "s", ["p"], True, True, True, True) for e in ("E-1", "E-2", "E-3", "E-4")],
                                    "experiment string, species string, quantified_protocols array<string>, aggregated boolean, "
                                    "matched boolean, tertiary boolean, bundled boolean")
    got = rows_of(CH.classify_changes(units, diffs, outputs), "experiment", "species", "change_class")
    assert got == [("E-1", "s", "changed_for_quantification"), ("E-2", "s", "unchanged"), ("E-3", "s", "unchanged"), ("E-4", "s", "unchanged")]
