"""Binding logical sheet fields to columns, and the normalised run rows.

Each study names its columns its own way (``Comment[ENA_RUN]``,
``Comment [ENA_RUN]``, ``Comment[RUN]`` ...).  A field binds to the leftmost
column whose normalised name is the field's name, else its fallback name.  The
bindings table has one row per study and field, so it stays small; the cells
are then tagged by a join on ``(experiment, revision, col_no)`` and folded into
one row per sheet row as a field -> value map (a single shuffle on
``(experiment, revision, row_no)``, which spreads one large study over many
tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.functions.rules import (ACCEPTED_DROPLET_PROTOCOLS, DROPLET_PROTOCOLS, FASTQ_URI, RESOLVED_FIELDS,
                                       SHEET_FIELDS, SINGLE_CELL_PROTOCOLS, field_alias_table)
from cellsheaf.functions.text import protocol_name, quality_value, run_name, species_name
from cellsheaf.sources.sheets import sheet_columns


def column_of(field: str) -> str:
    """DataFrame column holding a logical field's raw value."""
    return field.replace(" ", "_")


def resolve_fields(sheet: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """(experiment, field, col_no, header) for each field that resolves in a study."""
    aliases = field_alias_table(sheet.sparkSession, fields or RESOLVED_FIELDS)
    return (sheet_columns(sheet).join(aliases, "name")
            .groupBy("experiment", "revision", "field")
            .agg(F.min_by(F.struct("col_no", "header"), F.struct("priority", "col_no")).alias("b"))
            .select("experiment", "revision", "field", "b.col_no", "b.header"))


def sheet_rows(sheet: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per (experiment, row_no) with each bound field's raw value.

    Also carries ``fastq_uris`` (the row's FASTQ URI values in column order),
    ``present`` (the fields whose column exists in the study) and
    ``n_uri_columns``.
    """
    fields = fields or list(SHEET_FIELDS)
    bindings = resolve_fields(sheet, fields)
    tagged = sheet.join(bindings.select("experiment", "revision", "col_no", "field"),
                        ["experiment", "revision", "col_no"], "left")
    entries = F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "value")))
    uris = F.array_sort(F.collect_list(F.when(F.col("name") == FASTQ_URI, F.struct("col_no", "value"))))
    folded = (tagged.groupBy("experiment", "revision", "row_no")
              .agg(F.max("modified_at").alias("modified_at"), F.map_from_entries(entries).alias("_fields"),
                   F.transform(uris, lambda s: s["value"]).alias("fastq_uris")))
    rows = folded.select("experiment", "revision", "row_no", "modified_at",
                         *[F.col("_fields")[f].alias(column_of(f)) for f in fields], "fastq_uris")
    columns = sheet_columns(sheet)
    keys = ["experiment", "revision"]
    per_study = (bindings.groupBy(*keys).agg(F.collect_set("field").alias("present"))
                 .join(columns.groupBy(*keys)
                       .agg(F.count_if(F.col("name") == FASTQ_URI).alias("n_uri_columns")), keys, "full"))
    return (rows.join(per_study, keys, "left")
            .withColumn("present", F.coalesce("present", F.array().cast("array<string>")))
            .withColumn("n_uri_columns", F.coalesce("n_uri_columns", F.lit(0))))


def normalise_runs(rows: DataFrame) -> DataFrame:
    """Adds the cleaned run, species, protocol and quality, and the protocol flags.

    ``layout`` is SINGLE for droplet protocols and the sheet value otherwise;
    the decision is made per row.
    """
    protocol = protocol_name("library_construction")
    return (rows
            .withColumn("run", run_name("run"))
            .withColumn("species", species_name("organism"))
            .withColumn("protocol", protocol)
            .withColumn("quality", quality_value("single_cell_quality"))
            .withColumn("is_single_cell", F.coalesce(protocol.isin(*SINGLE_CELL_PROTOCOLS), F.lit(False)))
            .withColumn("is_droplet", F.coalesce(protocol.isin(*DROPLET_PROTOCOLS), F.lit(False)))
            .withColumn("is_accepted_droplet", F.coalesce(protocol.isin(*ACCEPTED_DROPLET_PROTOCOLS), F.lit(False)))
            .withColumn("layout", F.when(F.col("is_droplet"), F.lit("SINGLE")).otherwise(F.col("library_layout"))))


def has_field(field: str):
    """True where the study has a column for ``field``."""
    return F.array_contains("present", field)
