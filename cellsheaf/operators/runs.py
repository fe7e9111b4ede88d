"""Per-row projections of normalised run rows.

Every function takes the output of
:func:`cellsheaf.operators.fields.normalise_runs` and returns a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.functions.rules import barcode_defaults_table
from cellsheaf.functions.text import as_int, basename, is_filled
from cellsheaf.operators.fields import has_field


def classify_protocols(runs: DataFrame) -> DataFrame:
    return runs.select("experiment", "row_no", "protocol", "is_single_cell", "is_droplet", "layout")


def split_units(runs: DataFrame, species: str | None = None) -> DataFrame:
    """One row per experiment-species-protocol unit with its row and run counts."""
    if species is not None:
        runs = runs.filter(F.col("species") == species)
    return (runs.groupBy("experiment", "species", "protocol")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("run").alias("n_runs")))


def protocols_per_study(runs: DataFrame) -> DataFrame:
    """Comma-joined, sorted, distinct protocols per experiment and species."""
    return (runs.groupBy("experiment", "species")
            .agg(F.array_join(F.array_sort(F.collect_set("protocol")), ",").alias("protocols")))


def filter_quality_runs(runs: DataFrame) -> DataFrame:
    """Row counts per quality value per unit; ``kept`` is false only for ``not ok``."""
    return (runs.groupBy("experiment", "species", "protocol", "quality")
            .agg(F.count("*").alias("n_rows"))
            .withColumn("kept", ~F.col("quality").eqNullSafe("not ok")))


def keep_good_quality(runs: DataFrame) -> DataFrame:
    """Run rows not marked ``not ok``."""
    return runs.filter(~F.col("quality").eqNullSafe("not ok"))


def filled_uris(col: str = "fastq_uris"):
    return F.filter(col, lambda u: is_filled(u))


def source_uris(runs: DataFrame) -> DataFrame:
    """Download location per row: archive bundle, else SRA URI, else FASTQ URIs."""
    hca = is_filled("hca_bundle_uuid")
    sra = is_filled("sra_uri")
    read_files = F.filter(F.array("read1_file", "read2_file"), lambda f: is_filled(f))
    hca_files = F.when(F.col("is_droplet") & (F.size(read_files) > 0), read_files).otherwise(
        F.when(F.size(filled_uris()) > 0, F.transform(filled_uris(), lambda u: basename(u)))
        .otherwise(F.array("hca_bundle_uuid")))
    hca_uris = F.transform(hca_files, lambda f: F.concat_ws("/", F.lit("hca"), F.col("hca_bundle_uuid"),
                                                             F.col("hca_bundle_version"), f))
    sra_uris = F.when(F.col("is_droplet"),
                      F.transform(read_files, lambda f: F.concat_ws("/", F.lit("sra"), F.col("sra_uri"), f))
                      ).otherwise(F.array("sra_uri"))
    return runs.select(
        "experiment", "row_no",
        F.when(hca, F.lit("hca")).when(sra, F.lit("sra")).otherwise(F.lit("fastq")).alias("source"),
        F.when(hca, hca_uris).when(sra, sra_uris).otherwise(filled_uris()).alias("uris"))


def _read_file(role: str):
    r = F.lower(F.trim(F.col(role)))
    return (F.when(r == "read1", F.col("read1_file")).when(r == "read2", F.col("read2_file"))
            .when(r == "index1", F.col("index1_file")))


def _uri_of(file_col):
    match = F.filter("fastq_uris", lambda u: is_filled(u) & (basename(u) == file_col))
    return F.when(is_filled(file_col), F.try_element_at(match, F.lit(1)))


def _first_row_per_run(df: DataFrame, cols: list[str]) -> DataFrame:
    return (df.groupBy("experiment", "run")
            .agg(F.min_by(F.struct(*cols), "row_no").alias("r"))
            .select("experiment", "run", *[F.col(f"r.{c}").alias(c) for c in cols]))


def resolve_read_uris(runs: DataFrame) -> DataFrame:
    """URIs holding the cDNA, cell barcode and UMI reads of each droplet run.

    Role value (``read2``) -> its ``readN file`` column -> the FASTQ URI with that
    basename, so the order of the URI columns does not matter.
    """
    uris = (runs.filter("is_droplet")
            .select("experiment", "run", "row_no",
                    _uri_of(_read_file("cdna_read")).alias("cdna_uri"),
                    _uri_of(_read_file("cell_barcode_read")).alias("barcode_uri"),
                    _uri_of(_read_file("umi_barcode_read")).alias("umi_uri")))
    return _first_row_per_run(uris, ["cdna_uri", "barcode_uri", "umi_uri"])


GEOMETRY = [  # output column, sheet field, default column
    ("barcode_offset", "cell barcode offset", "d_barcode_offset"),
    ("barcode_size", "cell barcode size", "d_barcode_size"),
    ("umi_offset", "umi barcode offset", "d_umi_offset"),
    ("umi_size", "umi barcode size", "d_umi_size"),
    ("cdna_offset", "cdna read offset", "d_cdna_offset"),
    ("cdna_size", "cdna read size", None),
    ("end_value", "end", "d_end"),
]


def with_geometry(runs: DataFrame) -> DataFrame:
    """Adds barcode geometry columns; a protocol default applies only when the column is absent."""
    joined = runs.join(barcode_defaults_table(runs.sparkSession), "protocol", "left")
    for out, field, default in GEOMETRY:
        value = as_int(field.replace(" ", "_"))
        fallback = F.col(default) if default else F.lit(None).cast("int")
        joined = joined.withColumn(out, F.when(has_field(field), value).otherwise(fallback))
    return joined


def barcode_geometry(runs: DataFrame) -> DataFrame:
    geo = with_geometry(runs.filter("is_droplet"))
    return _first_row_per_run(geo, [g[0] for g in GEOMETRY])


def files_per_run(runs: DataFrame) -> DataFrame:
    """Distinct, sorted basenames of each run's FASTQ URIs and (droplet) read file fields."""
    droplet_files = F.when(F.col("is_droplet"), F.array("read1_file", "read2_file", "index1_file")) \
        .otherwise(F.array().cast("array<string>"))
    names = F.concat(F.transform(filled_uris(), lambda u: basename(u)),
                     F.transform(F.filter(droplet_files, lambda f: is_filled(f)), lambda f: basename(f)))
    return (runs.select("experiment", "run", F.explode_outer(names).alias("file"))
            .groupBy("experiment", "run")
            .agg(F.array_sort(F.collect_set("file")).alias("files")))
