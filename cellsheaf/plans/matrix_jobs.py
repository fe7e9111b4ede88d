"""Corpus jobs over stored count matrices and cell labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.functions.text import run_name
from cellsheaf.operators import cells as C, coexpression, conditions, matrix as M, reduction, reference as REF, runs as R, units as U
from cellsheaf.plans.corpus import Corpus
from cellsheaf.session import cut_lineage, new_folder, publish

ES = M.ES


def stored_counts(c: Corpus) -> DataFrame:
    """Stored library counts of all studies, deeply sequenced ones included."""
    columns = [*ES, "library", "barcode", "gene_id", "value"]
    return c.table("library_counts").select(*columns).unionByName(c.table("deep_counts").select(*columns))


def study_matrix(c: Corpus, rename_libraries: bool = False) -> DataFrame:
    counts = c.table("library_counts")
    return M.study_matrix(counts, run_name("library") if rename_libraries else None)


def every_study_matrix(c: Corpus) -> DataFrame:
    """The matrices of all studies with stored counts, deeply sequenced ones included."""
    return M.study_matrix(stored_counts(c))


def aggregate_study_matrix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One sparse gene-by-cell matrix per experiment and species; droplet cells are LIBRARY-BARCODE.

    Written as the table ``matrix``, with the positions of genes and cells in ``genes`` and ``cells``.
    """
    out = out or new_folder(spark, "study-matrix")
    matrix = publish(study_matrix(Corpus(spark, root)), "matrix", out)
    for name, axis in zip(("genes", "cells"), M.axes(matrix)):
        publish(axis, name, out)
    return matrix


def read_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Matrix entries with the 1-based gene and cell positions of a Matrix Market triple."""
    return M.indexed(study_matrix(Corpus(spark, root)))


def write_matrix_files(spark: SparkSession, root: str) -> DataFrame:
    """Body rows of each study's Matrix Market file (genes and cells in ascending id order)."""
    return read_matrix(spark, root).select(*ES, "gene_idx", "cell_idx", "value")


def cell_to_library(spark: SparkSession, root: str, split: str = "last") -> DataFrame:
    return C.cell_to_library(Corpus(spark, root).table("cell_labels"), split)


def _matched(c: Corpus) -> tuple[DataFrame, DataFrame]:
    cells = study_matrix(c, rename_libraries=True).select("experiment", "cell").distinct()
    return C.match_cell_metadata(cells, c.table("cell_labels"))


def match_cell_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One cell-label row per matrix cell of each experiment whose cells all match."""
    return _matched(Corpus(spark, root))[0]


def unmatched_experiments(spark: SparkSession, root: str) -> DataFrame:
    """Experiments whose cells fail both matching passes."""
    return _matched(Corpus(spark, root))[1]


def cell_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per matrix cell: total, detected genes, mitochondrial and spike-in share, to judge damaged cells."""
    c = Corpus(spark, root)
    return M.quality_metrics(study_matrix(c), REF.gene_annotation(REF.read_features(c.table("gtf_rows"))))


def filter_cells(spark: SparkSession, root: str, min_counts: float = 1000, min_genes: int = 4500) -> DataFrame:
    return M.filter_cells(study_matrix(Corpus(spark, root)), min_counts, min_genes)


def filter_genes(spark: SparkSession, root: str, min_cells: int = 5) -> DataFrame:
    return M.filter_genes(study_matrix(Corpus(spark, root)), min_cells)


def normalise_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.normalise(study_matrix(Corpus(spark, root)))


def subset_layer(spark: SparkSession, root: str, min_counts: float = 500, min_genes: int = 20,
                 min_cells: int = 5) -> DataFrame:
    """Entries of cells passing the cell filter and genes passing the gene filter on those cells."""
    m = study_matrix(Corpus(spark, root))
    kept_cells = M.filter_cells(m, min_counts, min_genes)
    on_kept = m.join(kept_cells.select(*ES, "cell"), [*ES, "cell"], "left_semi")
    return M.subset_layer(m, kept_cells, M.filter_genes(on_kept, min_cells))


def _typed_cells(c: Corpus) -> tuple[DataFrame, DataFrame]:
    """Normalised matrix (libraries named as runs) and the cell -> matched cell type groups."""
    m = M.normalise(study_matrix(c, rename_libraries=True))
    matched = _matched(c)[0].filter(F.col("cell_type").isNotNull())
    groups = (m.select(*ES, "cell").distinct()
              .join(matched.select("experiment", "cell", F.col("cell_type").alias("group")), ["experiment", "cell"]))
    return m, groups


def find_markers(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Top marker genes per labelled cell type of each study."""
    m, groups = _typed_cells(Corpus(spark, root))
    return M.find_markers(m, groups, n).withColumnRenamed("group", "cell_type")


def group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median normalised expression per cell type and gene, zeros included."""
    m, groups = _typed_cells(Corpus(spark, root))
    return M.group_stats(m, groups).withColumnRenamed("group", "cell_type")


def expression_atlas(spark: SparkSession, root: str) -> DataFrame:
    """Expression of every gene in every ontology cell type across all studies of a species."""
    c = Corpus(spark, root)
    m = M.normalise(study_matrix(c, rename_libraries=True))
    types = C.cell_type_terms(_matched(c)[0], c.table("ontology_terms"))
    return M.expression_atlas(m, m.select(*ES, "cell").distinct().join(types, ["experiment", "cell"]))


def variable_genes(spark: SparkSession, root: str) -> DataFrame:
    return M.variable_genes(M.normalise(study_matrix(Corpus(spark, root))))


def _fit(raw: DataFrame):
    normed = cut_lineage(M.normalise(raw))
    hvg = M.variable_genes(normed).filter("selected")
    cells, fits = M.regression_fit(normed, raw, hvg)
    return normed, cells, fits


def regress_out(spark: SparkSession, root: str) -> DataFrame:
    """Residuals of log expression on each cell's total, for every cell and selected gene."""
    normed, cells, fits = _fit(study_matrix(Corpus(spark, root)))
    return M.residuals(normed, cells, fits).select(*ES, "cell", "gene_id", "residual")


def scale_genes(spark: SparkSession, root: str, max_value: float | None = None) -> DataFrame:
    normed, cells, fits = _fit(study_matrix(Corpus(spark, root)))
    return M.scale(M.residuals(normed, cells, fits), max_value).select(*ES, "cell", "gene_id", "scaled")


def _cell_metadata_inputs(c: Corpus):
    cells = C.matrix_cells(c.table("library_counts"))
    attrs = C.first_row_attributes(c.sheet, c.runs)
    return cells, attrs


def unit_cells(spark: SparkSession, root: str) -> DataFrame:
    """The labelled cells of every unit, with the batch of their library."""
    c = Corpus(spark, root)
    libraries = C.unit_libraries(c.runs, U.configure_units(R.keep_good_quality(c.runs)))
    return C.unit_cells(C.cell_to_library(c.table("cell_labels")), libraries, c.sheet, c.idf)


def compare_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Genes that differ between a study's conditions within one cell type, with libraries as the samples."""
    c = Corpus(spark, root)
    libraries, attributes = _cell_metadata_inputs(c)
    return conditions.compare_conditions(study_matrix(c), libraries, conditions.one_type_per_cell(c.table("cell_labels")),
                                         conditions.library_conditions(attributes))


def expand_cell_metadata(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    cells, attrs = _cell_metadata_inputs(c)
    return C.expand_cell_metadata(cells, attrs, c.table("cell_labels"))[0]


def cells_without_library(spark: SparkSession, root: str) -> DataFrame:
    """Matrix cells whose library has no sheet row."""
    c = Corpus(spark, root)
    cells, attrs = _cell_metadata_inputs(c)
    return C.expand_cell_metadata(cells, attrs, c.table("cell_labels"))[1]


def condensed_metadata(c: Corpus) -> DataFrame:
    cells, attrs = _cell_metadata_inputs(c)
    return C.condense(cells, attrs, c.table("cell_labels"))


def condense_metadata(spark: SparkSession, root: str) -> DataFrame:
    return condensed_metadata(Corpus(spark, root))


def annotate_ontology(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return C.annotate_ontology(condensed_metadata(c), c.table("ontology_terms"))


def curation_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Metadata values without an ontology term, ranked by the cells they affect."""
    c = Corpus(spark, root)
    terms = c.table("ontology_terms")
    return C.curation_worklist(C.annotate_ontology(condensed_metadata(c), terms), terms)


def unmelt_metadata(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return C.unmelt(C.annotate_ontology(condensed_metadata(c), c.table("ontology_terms")))


def tertiary_view(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return C.tertiary_view(condensed_metadata(c), c.idf)


def pca_scores(spark: SparkSession, root: str, n_components: int = 9) -> DataFrame:
    """First principal component scores per cell of the scaled variable-gene matrix, of every study with stored counts."""
    return reduction.pca_scores(*_fit(cut_lineage(every_study_matrix(Corpus(spark, root)))), n_components)


def coexpressed_genes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """For every gene of a study the genes whose expression follows it most closely across cells."""
    return coexpression.coexpressed_genes(cut_lineage(M.normalise(every_study_matrix(Corpus(spark, root)))), k)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.
STUDY_MATRIX_SQL = """
SELECT experiment, species,
       CASE WHEN barcode IS NULL THEN library ELSE library || '-' || barcode END AS cell,
       gene_id, sum(value) AS value
FROM library_counts
GROUP BY 1, 2, 3, 4
HAVING sum(value) <> 0
"""

CELL_FILTER_SQL = """
WITH m AS (""" + STUDY_MATRIX_SQL + """)
SELECT experiment, species, cell, sum(value) AS total, count(*) FILTER (WHERE value > 0) AS n_genes
FROM m GROUP BY 1, 2, 3
HAVING sum(value) >= 1000 AND count(*) FILTER (WHERE value > 0) >= 4500
"""

GENE_FILTER_SQL = """
WITH m AS (""" + STUDY_MATRIX_SQL + """)
SELECT experiment, species, gene_id, count(*) FILTER (WHERE value > 0) AS n_cells, sum(value) AS total
FROM m GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE value > 0) >= 5
"""

NORMALISED_COUNTS_SQL = """
WITH m AS (""" + STUDY_MATRIX_SQL + """)
SELECT experiment, species, cell, gene_id,
       value * 10000 / sum(value) OVER (PARTITION BY experiment, species, cell) AS value
FROM m
"""

CELL_LIBRARY_SQL = """
SELECT DISTINCT experiment, cell_id, regexp_replace(cell_id, '-[^-]*$', '') AS library
FROM cell_labels
"""

CELL_QUALITY_SQL = """
WITH m AS (""" + STUDY_MATRIX_SQL + """),
mito AS (
  SELECT DISTINCT regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id FROM gtf_rows
  WHERE feature = 'gene' AND (lower(seqname) = 'mt' OR regexp_matches(attributes, 'gene_biotype "(?i:mt_)'))
)
SELECT experiment, species, cell, sum(value) AS total,
       count(*) FILTER (WHERE value > 0 AND NOT starts_with(gene_id, 'ERCC-')) AS n_genes,
       coalesce(sum(value) FILTER (WHERE gene_id IN (SELECT gene_id FROM mito)), 0)
         / nullif(sum(value) FILTER (WHERE NOT starts_with(gene_id, 'ERCC-')), 0) AS mito_share,
       coalesce(sum(value) FILTER (WHERE starts_with(gene_id, 'ERCC-')), 0) / nullif(sum(value), 0) AS spike_share
FROM m GROUP BY 1, 2, 3
"""
