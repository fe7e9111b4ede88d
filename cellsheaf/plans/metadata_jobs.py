"""Corpus jobs over study descriptions and sample sheets.

Each function takes a session and the corpus root and returns the job's
result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.functions.rules import RESOLVED_FIELDS
from cellsheaf.operators import cells as C, checks, runs as R, sheet_views, units
from cellsheaf.operators.fields import resolve_fields
from cellsheaf.plans.corpus import Corpus
from cellsheaf.plans.matrix_jobs import condensed_metadata
from cellsheaf.session import new_folder, publish

UNIT = ("experiment", "species", "protocol")


def read_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Latest sheet revision per study as positioned cells with column names and kinds."""
    return Corpus(spark, root).sheet.select("experiment", "row_no", "col_no", "header", "kind", "name", "value")


def parse_idf(spark: SparkSession, root: str) -> DataFrame:
    """Study description keys and values of the latest revision."""
    return Corpus(spark, root).idf


def resolve_sheet_fields(spark: SparkSession, root: str) -> DataFrame:
    """Leftmost column bound to each logical field of every study."""
    return resolve_fields(Corpus(spark, root).sheet, RESOLVED_FIELDS).select("experiment", "field", "col_no", "header")


def normalise_runs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned run, species, protocol and quality per sheet row."""
    return Corpus(spark, root).runs.select("experiment", "row_no", "run", "species", "protocol", "quality")


def classify_protocols(spark: SparkSession, root: str) -> DataFrame:
    return R.classify_protocols(Corpus(spark, root).runs)


def split_units(spark: SparkSession, root: str, species: str | None = None, out: str | None = None) -> DataFrame:
    """Row and run counts per unit; the sheet rows go to the table ``unit_rows``, parted by experiment and species."""
    runs = Corpus(spark, root).runs
    rows = runs if species is None else runs.filter(F.col("species") == species)
    publish(rows.select("experiment", "species", "protocol", "row_no", "run", "quality"), "unit_rows", out, UNIT[:2])
    return R.split_units(runs, species)


def filter_quality_runs(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_quality_runs(Corpus(spark, root).runs)


def source_uris(spark: SparkSession, root: str) -> DataFrame:
    return R.source_uris(Corpus(spark, root).runs)


def resolve_read_uris(spark: SparkSession, root: str) -> DataFrame:
    return R.resolve_read_uris(Corpus(spark, root).runs)


def barcode_geometry(spark: SparkSession, root: str) -> DataFrame:
    return R.barcode_geometry(Corpus(spark, root).runs)


def files_per_run(spark: SparkSession, root: str) -> DataFrame:
    return R.files_per_run(Corpus(spark, root).runs)


def protocols_per_study(spark: SparkSession, root: str) -> DataFrame:
    return R.protocols_per_study(Corpus(spark, root).runs)


def profile_sheet(spark: SparkSession, root: str) -> DataFrame:
    return sheet_views.profile_sheet(Corpus(spark, root).sheet)


def cluster_range(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return sheet_views.cluster_range(c.runs, c.idf)


def sanitise_metadata_names(spark: SparkSession, root: str) -> DataFrame:
    return sheet_views.sanitise_metadata_names(Corpus(spark, root).sheet)


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_columns(Corpus(spark, root).runs)


def check_header_kinds(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_header_kinds(Corpus(spark, root).sheet)


def check_protocol_mix(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_protocol_mix(Corpus(spark, root).runs)


def check_pairs(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_pairs(Corpus(spark, root).runs).select("experiment", "species", "run", "n_rows")


def check_quality(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_quality(Corpus(spark, root).runs)


def check_spikes_and_techreps(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_spikes_and_techreps(Corpus(spark, root).runs)


def check_file_fields(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_file_fields(Corpus(spark, root).runs)


def check_droplet_reads(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_droplet_reads(Corpus(spark, root).runs)


def check_idf_keys(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return checks.check_idf_keys(c.idf_entries, c.idf)


def check_idf_values(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return checks.check_idf_values(c.idf, c.runs)


def check_factors(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return checks.check_factors(c.idf, c.sheet)


def violations(spark: SparkSession, root: str) -> DataFrame:
    """Every rule finding of the corpus, one row each."""
    return Corpus(spark, root).violations


def validate_studies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check-only run: a verdict and error count per study; the findings go to the table ``violations``."""
    c = Corpus(spark, root)
    publish(c.violations, "violations", out)
    return c.verdicts


def _units(c: Corpus) -> DataFrame:
    runs = c.accepted_runs()
    return units.configure_units(R.keep_good_quality(runs), runs)


def configure_units(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unit properties of accepted studies, from rows not marked ``not ok``; any row can make a study controlled.

    The result is written as the table ``units``; the narrow views of what affects quantification and tertiary
    analysis go to ``quantification_view`` and ``tertiary_view``.
    """
    c = Corpus(spark, root)
    out = out or new_folder(spark, "units")
    publish(units.quant_view(R.keep_good_quality(c.accepted_runs())), "quantification_view", out)
    publish(C.tertiary_view(condensed_metadata(c), c.idf), "tertiary_view", out)
    return publish(_units(c), "units", out)


def quant_view(spark: SparkSession, root: str) -> DataFrame:
    """Per run row of accepted studies: the fields that affect quantification."""
    c = Corpus(spark, root)
    return units.quant_view(R.keep_good_quality(c.accepted_runs()))


def library_metadata(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    unit_table = units.configure_units(R.keep_good_quality(c.runs))
    return sheet_views.library_metadata(sheet_views.library_key(c.runs, unit_table), c.sheet, c.idf)


def ingest_study_metadata(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run table of accepted, non-excluded studies: one row per distinct run of each unit.

    It is written as the table ``runs``, parted by unit, and the findings of every rule as ``violations``.
    """
    c = Corpus(spark, root)
    excluded = c.exclusions.select("experiment")
    kept = (c.accepted_runs()
            .filter(~F.col("experiment").contains("ANND"))
            .join(excluded, "experiment", "left_anti"))
    out = out or new_folder(spark, "metadata")
    publish(c.violations, "violations", out)
    runs = (kept.groupBy("experiment", "species", "protocol", "run")
            .agg(F.min_by(F.when(F.col("is_accepted_droplet"), F.lit("SINGLE"))
                          .otherwise(F.upper("library_layout")), "row_no").alias("layout"),
                 F.bool_or("is_accepted_droplet").alias("is_droplet"),
                 F.count("*").cast("int").alias("n_rows")))
    return publish(runs, "runs", out, UNIT)
