"""Streaming jobs: sheet revisions ingested as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellsheaf.streaming import sheet_updates as SU


def _ingested(spark: SparkSession, root: str, workdir: str | None, table: str) -> DataFrame:
    workdir = workdir or SU.new_workdir(spark)
    SU.run_stream(spark, root, workdir, "sheet_entries*.parquet")
    return SU.current(spark, workdir, table)


def ingest_sheet_updates_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Stream the corpus's sheet cells through the state of their studies; the current snapshot per study."""
    return _ingested(spark, root, workdir, "snapshot")


def sheet_revision_verdicts(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Sheet-rule verdict of every revision that arrived on the stream."""
    return _ingested(spark, root, workdir, "verdicts").select("experiment", "revision", "n_errors", "accepted")
