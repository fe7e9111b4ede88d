"""The verdict on made-up studies with one planted fault each."""

import pytest

from cellsheaf.operators import checks
from cellsheaf.operators.fields import normalise_runs, sheet_rows
from cellsheaf.sources.sheets import idf_entries, parse_idf, read_sheets

from helpers import T0, sheet

COLUMNS = {"Source Name": "s", "Comment[LIBRARY_STRATEGY]": "RNA-Seq", "Comment[LIBRARY_SOURCE]": "TRANSCRIPTOMIC",
           "Comment[LIBRARY_SELECTION]": "cDNA", "Comment[LIBRARY_LAYOUT]": "SINGLE", "Characteristics[organism]": "Homo sapiens",
           "Comment[ENA_RUN]": "ERR1", "Material Type": "cell", "Comment[library construction]": "smart-seq2",
           "Comment[single cell isolation]": "FACS", "Comment[library strand]": "not applicable", "Comment[FASTQ_URI]": "ftp://x/ERR1.fastq.gz",
           "Comment[single cell quality]": "OK", "Comment[spike in]": "", "Comment[technical replicate group]": "", "Factor Value[disease]": "none"}
DESCRIPTION = {"SDRF File": ["E-1.sdrf.txt"], "Comment[EAExperimentType]": ["baseline"], "Experimental Factor Name": ["disease"],
               "Protocol Name": ["P1"], "Comment[AEExperimentType]": ["RNA-seq of coding RNA from single cells"]}
TWO_PROTOCOLS = [{}, {"Comment[ENA_RUN]": "ERR2", "Comment[library construction]": "10xv2"}]

FAULTS = {
    "none": ([{}], {}, set(), 0),
    "two columns missing": ([{}], {}, {"Source Name", "Comment[LIBRARY_SOURCE]"}, 2),
    "a paired run with three rows is one error": ([{"Comment[LIBRARY_LAYOUT]": "PAIRED"}] * 3, {}, set(), 1),
    "two paired runs with one row each": ([{"Comment[LIBRARY_LAYOUT]": "PAIRED", "Comment[ENA_RUN]": r} for r in "ab"], {}, set(), 2),
    "a species without good cells counts once": ([{"Comment[single cell quality]": "Not  OK", **p} for p in ({}, {"Comment[library construction]": "smarter"})], {}, set(), 1),
    "partly single-cell": ([{}, {"Comment[ENA_RUN]": "b", "Comment[library construction]": "bulk"}], {}, set(), 1),
    "two spike-ins": ([{}, {"Comment[ENA_RUN]": "b", "Comment[spike in]": "ERCC"}], {}, set(), 1),
    "droplet mixed with plate and no read size": (TWO_PROTOCOLS, {}, set(), 2),
    "unknown experiment type": ([{}], {"Comment[EAExperimentType]": ["Baseline"]}, set(), 1),
    "another sheet's name": ([{}], {"SDRF File": ["E-2.sdrf.txt"]}, set(), 1),
    "a repeated key": ([{}], {"protocol name": ["P2"]}, set(), 1),
    "a missing key": ([{}], {"Protocol Name": None}, set(), 1),
    "a factor of the sheet alone is a warning": ([{}], {"Experimental Factor Name": ["disease", "age"]}, set(), 0),
}


@pytest.fixture(scope="module")
def judged(spark):
    sheets, lines = {}, []
    for i, (rows, description, dropped, _) in enumerate(FAULTS.values()):
        headers = [h for h in COLUMNS if h not in dropped]
        sheets[(f"E-{i}", 1)] = headers, [[(COLUMNS | row)[h] for h in headers] for row in rows]
        named = {k: [v.replace("E-1.", f"E-{i}.") for v in vals] for k, vals in DESCRIPTION.items()}
        lines += [(f"E-{i}", 1, T0, n, k, v) for n, (k, v) in enumerate((named | description).items()) if v is not None]
    idf = spark.createDataFrame(lines, "experiment string, revision int, modified_at timestamp, line_no int, key string, vals array<string>")
    cells = read_sheets(sheet(spark, sheets)).cache()
    runs = normalise_runs(sheet_rows(cells)).cache()
    found = checks.violations(cells, runs, idf_entries(idf), parse_idf(idf)).cache()
    verdicts = {r["experiment"]: r for r in checks.verdicts(cells.select("experiment").distinct(), found).collect()}
    return verdicts, found.collect()


@pytest.mark.parametrize("fault", FAULTS)
def test_each_finding_of_an_error_counts_once(judged, fault):
    verdicts, found = judged
    study = f"E-{list(FAULTS).index(fault)}"
    verdict = verdicts[study]
    errors = [(r["rule"], r["detail"]) for r in found if r["experiment"] == study and r["severity"] == "error"]
    assert (verdict["n_errors"], verdict["accepted"]) == (FAULTS[fault][3], FAULTS[fault][3] == 0), errors
