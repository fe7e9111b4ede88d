"""Jobs on whole studies: conditions compared, matrices brought up to date, doublets found. All counts are made up."""

import math

import numpy as np
import pytest

from cellsheaf.operators import conditions, matrix as M

from helpers import rows_of

COUNTS = "experiment string, species string, library string, barcode string, gene_id string, value double"
MATRIX = "experiment string, species string, cell string, gene_id string, value double"


def test_conditions_are_compared_on_libraries(spark):
    """Six libraries of two cells: three conditions, one of a single library, a gene that only one library shows."""
    state = {"L1": "Ill", "L2": " ill ", "L3": "well", "L4": "well", "L5": "healing", "L6": "n/a", "L7": "NA"}
    rng = np.random.default_rng(2)
    rows, levels = [], {}
    for lib in state:
        genes = {"a": float(rng.integers(1, 30)), "b": 5.0, "c": float(rng.integers(1, 9))}
        if lib == "L3":
            genes["rare"] = 2.0
        genes["rest"] = 100 - sum(genes.values())
        levels[lib] = {g: math.log2(1 + 1e6 * 2 * v / 200) for g, v in genes.items()}
        rows += [("E", "hs", f"{lib}-{b}", g, v) for b in ("AC", "GT") for g, v in genes.items()]
        rows.append(("E", "hs", f"{lib}-TT", "a", 50.0))
    matrix = spark.createDataFrame(rows, MATRIX)
    cells = sorted({r[2] for r in rows})
    libraries = spark.createDataFrame([("E", "hs", c, c[:2]) for c in cells], "experiment string, species string, cell string, library string")
    labels = [("E", c.replace("-", " "), t) for c in cells for t in ([" T  cell"] if c[3:] != "TT" else ["B", "T cell"])]
    types = conditions.one_type_per_cell(spark.createDataFrame(labels, "experiment string, cell_id string, cell_type string"))
    attributes = spark.createDataFrame([("E", lib, "factor", "disease", v) for lib, v in state.items()],
                                       "experiment string, library string, kind string, name string, value string")
    got = {(r.condition, r.gene_id): r for r in conditions.compare_conditions(
        matrix, libraries, types, conditions.library_conditions(attributes)).collect()}
    cleaned = {lib: v.strip().lower() for lib, v in state.items() if v != "NA"}
    assert {c for c, _ in got} == {"ill", "well"} and len(got) == 10
    for (condition, gene), r in got.items():
        x = np.array([levels[lib].get(gene, 0.0) for lib, v in cleaned.items() if v == condition])
        y = np.array([levels[lib].get(gene, 0.0) for lib, v in cleaned.items() if v != condition])
        root = math.sqrt(x.var(ddof=1) / len(x) + y.var(ddof=1) / len(y))
        assert (r.cell_type, r.n_with, r.n_other) == ("t cell", len(x), len(y))
        assert r.log2_fold == pytest.approx(x.mean() - y.mean(), abs=1e-9)
        if gene == "b":
            assert r.t is None
        else:
            assert r.t == pytest.approx((x.mean() - y.mean()) / root, rel=1e-6)


def test_fresh_libraries_replace_their_stored_rows(spark):
    stored = spark.createDataFrame([("E", "hs", "R#1", "AC", "g", 4.0), ("E", "hs", "R#1", "GT", "h", 1.0), ("E", "hs", "R2", None, "g", 3.0),
                                    ("F", "hs", "R#1", "AC", "g", 7.0), ("E", "hs", "R3", None, "g", 2.0)], COUNTS)
    fresh = spark.createDataFrame([("E", "hs", "R_1", "AC", "g", 5.0), ("E", "hs", "R3", None, "g", 0.0), ("E", "mm", "R2", None, "g", 1.5)], COUNTS)
    got = rows_of(M.updated_matrix(stored, fresh), "experiment", "species", "cell", "gene_id", "value", "fresh")
    assert got == [("E", "hs", "R2", "g", 3.0, False), ("E", "hs", "R3", "g", 2.0, False), ("E", "hs", "R_1-AC", "g", 5.0, True),
                   ("E", "mm", "R2", "g", 1.5, True), ("F", "hs", "R#1-AC", "g", 7.0, False)]
