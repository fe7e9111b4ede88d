"""Change detection between sheet revisions, and the change class of each study.

Each sheet revision is reduced to two views per unit (experiment, species,
protocol): what affects quantification and what affects tertiary analysis.
A view is the sequence of its rows' lines in row order; two revisions differ
in a view when the sequences differ.  Lines are JSON renderings of structs,
so a null and an empty value stay different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.operators.runs import GEOMETRY

UNIT = ["experiment", "species", "protocol"]

QUANT_FIELDS = ["raw_run", "library_layout", "read1_file", "read2_file", "index1_file",
                *[g[1].replace(" ", "_") for g in GEOMETRY], "spike_in", "technical_replicate_group",
                "library_strand"]


def view_lines(runs: DataFrame, sheet: DataFrame) -> DataFrame:
    """(experiment, revision, species, protocol, row_no, view, line) for both views of every row.

    Values are compared as the sheet gives them (``raw_run`` is the run before cleaning); moving or renaming a column
    is no change.
    """
    quant = runs.select("experiment", "revision", "species", "protocol", "row_no",
                        F.lit("quantification").alias("view"),
                        F.to_json(F.struct(*QUANT_FIELDS, "fastq_uris")).alias("line"))
    attrs = (sheet.filter(F.col("kind").isin("characteristic", "factor"))
             .groupBy("experiment", "revision", "row_no")
             .agg(F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("col_no", "value"))), lambda v: v["value"]))
                  .alias("line")))
    units = runs.select("experiment", "revision", "row_no", "species", "protocol")
    tert = (units.join(attrs, ["experiment", "revision", "row_no"], "left")
            .select("experiment", "revision", "species", "protocol", "row_no",
                    F.lit("tertiary").alias("view"), F.coalesce("line", F.lit("[]")).alias("line")))
    return quant.unionByName(tert)


def unit_views(lines: DataFrame) -> DataFrame:
    """Per (experiment, revision, unit, view): the lines in row order."""
    return (lines.groupBy("experiment", "revision", *UNIT[1:], "view")
            .agg(F.array_sort(F.collect_list(F.struct("row_no", "line"))).alias("rows"))
            .withColumn("lines", F.transform("rows", lambda r: r["line"])).drop("rows"))


def revision_changes(views: DataFrame) -> DataFrame:
    """(experiment, revision, change_class): what each revision changes against the one before it."""
    def state(view: str):
        unit = F.struct("species", "protocol", F.sha2(F.to_json("lines"), 256).alias("digest"))
        return F.array_sort(F.collect_list(F.when(F.col("view") == view, unit)))
    order = Window.partitionBy("experiment").orderBy("revision")
    states = views.groupBy("experiment", "revision").agg(state("quantification").alias("q"), state("tertiary").alias("t"))
    cls = (F.when(F.lag("q").over(order).isNull() | (F.col("q") != F.lag("q").over(order)), "changed_for_quantification")
           .when(F.col("t") != F.lag("t").over(order), "changed_for_aggregation").otherwise("unchanged"))
    return states.select("experiment", "revision", cls.alias("change_class"))


def diff_snapshots(new_views: DataFrame, old_views: DataFrame) -> DataFrame:
    """Per unit and view whether the new revision differs from the old one.

    A unit present on one side only, or a study without an old revision,
    counts as changed.
    """
    n = new_views.select(*UNIT, "view", F.col("lines").alias("new_lines"))
    o = old_views.select(*UNIT, "view", F.col("lines").alias("old_lines"))
    j = n.join(o, [*UNIT, "view"], "full")
    changed = (F.col("new_lines").isNull() | F.col("old_lines").isNull() |
               (F.col("new_lines") != F.col("old_lines")))
    return j.select(*UNIT, "view", changed.alias("changed"))


def classify_changes(units: DataFrame, diffs: DataFrame, outputs: DataFrame) -> DataFrame:
    """The earliest stage each (experiment, species) must rerun from.

    ``units`` are the latest units; ``outputs`` is the per-species table of
    present stage outputs.  One changed protocol changes the whole species, and so does one that the latest revision
    has no more.
    """
    per_unit = units.select(*UNIT).distinct().withColumn("latest", F.lit(True)).join(diffs, UNIT, "full")
    es = (per_unit.groupBy("experiment", "species")
          .agg(F.bool_or((F.col("view") == "quantification") & F.col("changed")).alias("quant_changed"),
               F.bool_or((F.col("view") == "tertiary") & F.col("changed")).alias("tert_changed"),
               F.collect_set(F.when(F.col("latest"), F.col("protocol"))).alias("protocols"), F.bool_or("latest").alias("latest"))
          .filter("latest"))
    j = es.join(outputs, ["experiment", "species"], "left")

    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))
    quantified = F.coalesce(F.col("quantified_protocols"), F.array().cast("array<string>"))
    missing_quant = F.size(F.array_except("protocols", quantified)) > 0
    cls = (F.when(flag("quant_changed") | missing_quant, F.lit("changed_for_quantification"))
           .when(~flag("aggregated") | ~flag("matched") | (flag("tertiary") & flag("tert_changed")),
                 F.lit("changed_for_aggregation"))
           .when(~flag("tertiary"), F.lit("changed_for_tertiary"))
           .when(~flag("bundled"), F.lit("changed_for_bundling"))
           .otherwise(F.lit("unchanged")))
    return j.select("experiment", "species", cls.alias("change_class"))
