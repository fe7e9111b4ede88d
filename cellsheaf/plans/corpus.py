"""Shared building blocks of the corpus-level jobs.

A :class:`Corpus` reads the tables of one corpus root and derives the common
intermediate tables (latest sheets, normalised runs, verdicts) lazily.  The
small study-level tables that many rules read are persisted, so one job
computes them once; persisted blocks are rebuilt from lineage if an executor
is lost.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.operators import checks
from cellsheaf.operators.fields import normalise_runs, sheet_rows
from cellsheaf.operators.kmers import common_minimisers
from cellsheaf.sources.sheets import idf_entries, parse_idf, read_sheets
from cellsheaf.sources.tables import read_table


class Corpus:
    """The tables of a corpus root.  ``read_runs`` (a table with a ``run`` column), when given, limits
    the raw reads to those runs, so read jobs work only on the runs a caller processes."""

    def __init__(self, spark: SparkSession, root: str, read_runs: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.read_runs = read_runs

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        if name == "fastq_reads" and self.read_runs is not None:
            df = df.join(self.read_runs.select("run").distinct(), "run", "left_semi")
        return df

    @cached_property
    def sheet(self) -> DataFrame:
        """Latest-revision sheet cells with column names and kinds."""
        return read_sheets(self.table("sheet_entries")).persist()

    @cached_property
    def runs(self) -> DataFrame:
        """One normalised row per sheet row of each study's latest revision."""
        return normalise_runs(sheet_rows(self.sheet)).persist()

    @cached_property
    def idf_entries(self) -> DataFrame:
        return idf_entries(self.table("idf_lines")).persist()

    @cached_property
    def idf(self) -> DataFrame:
        return parse_idf(self.table("idf_lines")).persist()

    @cached_property
    def violations(self) -> DataFrame:
        """Findings of every rule; the verdicts and the written table both read them."""
        return checks.violations(self.sheet, self.runs, self.idf_entries, self.idf).persist()

    @cached_property
    def studies(self) -> DataFrame:
        """Experiments with a sheet or a description."""
        return (self.sheet.select("experiment").distinct()
                .unionByName(self.idf_entries.select("experiment").distinct()).distinct())

    @cached_property
    def verdicts(self) -> DataFrame:
        return checks.verdicts(self.studies, self.violations).persist()

    @cached_property
    def accepted(self) -> DataFrame:
        return self.verdicts.filter("accepted").select("experiment")

    def accepted_runs(self) -> DataFrame:
        return self.runs.join(self.accepted, "experiment", "left_semi")

    @cached_property
    def registries(self) -> DataFrame:
        return self.table("registry_lines").dropDuplicates(["file_name", "line_no"])

    @cached_property
    def common_minimisers(self) -> DataFrame:
        """Minimisers that very many of the raw reads have; every matching of reads is dealt by them."""
        return common_minimisers(self.table("fastq_reads"))

    @cached_property
    def exclusions(self) -> DataFrame:
        """(experiment, reason) of the ``excluded_*`` registries; several reasons: the smallest."""
        lines = self.registries.filter(F.regexp_extract("file_name", r"([^/]*)$", 1).startswith("excluded_"))
        fields = F.split("line", "\t", -1)
        return (lines.select(F.trim(fields[0]).alias("experiment"),
                             F.trim(F.try_element_at(fields, F.lit(2))).alias("reason"))
                .filter(F.col("experiment") != "")
                .groupBy("experiment").agg(F.min("reason").alias("reason")))
