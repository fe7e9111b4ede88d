import datetime as dt

from pyspark.sql import functions as F

from cellsheaf.operators import checks, runs as R
from cellsheaf.operators.fields import normalise_runs, resolve_fields, sheet_rows
from cellsheaf.sources.sheets import idf_entries, parse_idf, read_sheets

from helpers import rows_of, sheet

PLATE_HEADERS = ["Source Name", "Characteristics [Organism]", "Comment[ENA_RUN]", "Comment[RUN]",
                 "Comment[library construction]", "Comment[LIBRARY_LAYOUT]", "Characteristics[single cell quality]",
                 "Comment[spike in]", "Comment[technical replicate group]", "Comment[FASTQ_URI]",
                 "Factor Value[disease]", "Comment[sex]", "Characteristics[sex]"]


def plate_study(spark):
    rows = [
        ["s1", "Homo  sapiens", "R#1", "X1", "Smart-seq2", "PAIRED", "OK", "ERCC mix", "g1", "d/R1_1.fq"],
        ["s1", "Homo  sapiens", "R#1", "X1", "Smart-seq2", "PAIRED", "OK", "ERCC mix", "g1", "d/R1_2.fq"],
        ["s2", "Homo sapiens", "R2", "X2", "smart-like", "PAIRED", "not  OK", "", "", "d/R2_1.fq"],
        ["s3", "Mus musculus", "R3", "X3", "10xV2", "PAIRED", "OK", "", "", "d/R3_1.fq"],
    ]
    rows = [r + ["normal", "male", "male"] for r in rows]
    # one exact repeat of a cell, as the ingest service may deliver twice
    df = sheet(spark, {("E-T-1", 1): (PLATE_HEADERS, rows)})
    return df.unionByName(df.limit(1))


def test_latest_revision_and_dedupe(spark):
    old = sheet(spark, {("E-T-2", 1): (["Source Name"], [["a"], ["b"]])})
    new = sheet(spark, {("E-T-2", 2): (["Source Name"], [["c"]])}, start_key=100)
    s = read_sheets(old.unionByName(new).unionByName(new))
    assert rows_of(s, "experiment", "revision", "value") == [("E-T-2", 2, "c")]


def test_field_binding_prefers_first_name(spark):
    s = read_sheets(plate_study(spark))
    b = {r["field"]: r["col_no"] for r in resolve_fields(s).collect()}
    assert b["run"] == 3 and b["organism"] == 2 and b["library construction"] == 5


def test_rules_find_planted_faults(spark):
    s = read_sheets(plate_study(spark))
    runs = normalise_runs(sheet_rows(s))
    assert rows_of(checks.check_header_kinds(s), "name") == [("sex",)]
    assert rows_of(checks.check_pairs(runs), "run", "n_rows") == [("R2", 1)]
    assert rows_of(checks.check_protocol_mix(runs), "species", "rule") == []
    mixed = runs.withColumn("species", F.lit("homo_sapiens"))
    assert ("droplet_mixed",) in rows_of(checks.check_protocol_mix(mixed), "rule")
    q = {r["protocol"]: r["all_not_ok"] for r in checks.check_quality(runs).collect()}
    assert q["smart-seq"] is True and q["smart-seq2"] is False
    assert rows_of(checks.check_spikes_and_techreps(mixed.withColumn("protocol", F.lit("p"))), "rule") == [
        ("spikes",), ("techrep_partial",)]


def test_idf_precedence_and_keys(spark):
    lines = [
        (1, "E-T-1", 1, dt.datetime(2024, 1, 1), 1, "Comment[EAExperimentType]", ["baseline"]),
        (2, "E-T-1", 1, dt.datetime(2024, 1, 1), 2, "Comment[ExperimentType]", ["other"]),
        (3, "E-T-1", 1, dt.datetime(2024, 1, 1), 3, "Comment[SecondaryAccession]", ["A"]),
        (4, "E-T-1", 1, dt.datetime(2024, 1, 1), 4, "Comment[SecondaryAccession]", ["B"]),
        (5, "E-T-1", 1, dt.datetime(2024, 1, 1), 5, " ", [""]),
        (6, "E-T-1", 1, dt.datetime(2024, 1, 1), 6, "SDRF File", ["E-T-9.sdrf.txt", ""]),
        (7, "E-T-1", 1, dt.datetime(2024, 1, 1), 7, "Comment[EAExpectedClusters]", ["zero"]),
    ]
    df = spark.createDataFrame(lines, "line_key bigint, experiment string, revision int, modified_at timestamp, "
                                      "line_no int, key string, vals array<string>")
    parsed = parse_idf(df)
    kv = {r["key"]: r["values"] for r in parsed.collect()}
    assert kv["experimenttype"] == ["baseline"]
    assert "secondaryaccession" not in kv and kv["sdrffile"] == ["E-T-9.sdrf.txt"]
    found = rows_of(checks.check_idf_keys(idf_entries(df), parsed), "rule", "key", "severity")
    assert ("repeated", "secondaryaccession", "warning") in found
    assert ("sdrf_name", "sdrffile", "error") in found
    assert ("missing", "protocolname", "error") in found
