"""Sample sheets and study descriptions in long form.

A sample sheet arrives as one row per cell (``experiment, revision, row_no,
col_no, header, value``), so sheets with different and repeated headers live
in one table and one job covers every study.  Row order is data: ``row_no``
and ``col_no`` carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.functions.rules import REPEATABLE_IDF_KEYS
from cellsheaf.functions.text import header_kind, header_name


def latest_revision(df: DataFrame, keys: tuple[str, ...] = ("experiment",)) -> DataFrame:
    """Rows of the highest revision per key.

    The maximum is a partial (map-side) aggregate, so only one row per key and
    partition is shuffled; the semi join back is broadcast by AQE when the
    revision table is small and shuffled otherwise.
    """
    latest = df.groupBy(*keys).agg(F.max("revision").alias("revision"))
    return df.join(latest, [*keys, "revision"], "left_semi")


def latest_sheet(entries: DataFrame) -> DataFrame:
    """Cells of each study's latest sheet revision, exact copies once."""
    cells = latest_revision(entries.select("entry_key", "experiment", "revision", "modified_at",
                                           "row_no", "col_no", "header", "value"))
    return cells.dropDuplicates(["entry_key"])


def with_names(cells: DataFrame) -> DataFrame:
    return cells.select("experiment", "revision", "modified_at", "row_no", "col_no", "header",
                        header_kind("header").alias("kind"), header_name("header").alias("name"), "value")


def recent_revisions(entries: DataFrame, n: int = 2) -> DataFrame:
    """Cells of each study's ``n`` highest revisions (exact copies once), with ``rev_rank`` 1 for the latest.

    The revision ranking runs over the small table of distinct revisions.
    """
    revs = entries.select("experiment", "revision").distinct()
    ranked = revs.withColumn("rev_rank", F.row_number().over(
        Window.partitionBy("experiment").orderBy(F.desc("revision")))).filter(F.col("rev_rank") <= n)
    cells = entries.select("entry_key", "experiment", "revision", "modified_at", "row_no", "col_no", "header", "value")
    return with_names(cells.join(ranked, ["experiment", "revision"]).dropDuplicates(["entry_key"])) \
        .join(ranked, ["experiment", "revision"])


def read_sheets(entries: DataFrame) -> DataFrame:
    """Positioned, deduplicated cells with normalised column names and kinds."""
    return with_names(latest_sheet(entries))


def sheet_columns(sheet: DataFrame) -> DataFrame:
    """One row per (experiment, revision, col_no): the sheet's header row.  Small: columns per study."""
    return (sheet.select("experiment", "revision", "col_no", "header", "kind", "name")
            .dropDuplicates(["experiment", "revision", "col_no"]))


def idf_key(raw: str = "key"):
    """Normalised description key: ``Comment[x]`` unwrapped, lower case, spaces removed."""
    unwrapped = F.regexp_replace(F.col(raw), r"(?i)^\s*comment\s*\[\s*(.*?)\s*\]\s*$", "$1")
    return F.regexp_replace(F.lower(unwrapped), r"\s+", "")


def idf_entries(idf_lines: DataFrame) -> DataFrame:
    """Latest-revision description lines with normalised keys; blank keys dropped."""
    lines = latest_revision(idf_lines.select("experiment", "revision", "modified_at", "line_no", "key", "vals"))
    return (lines.filter(F.trim("key") != "")
            .select("experiment", "revision", "line_no", F.col("key").alias("raw_key"),
                    idf_key("key").alias("key"), "vals"))


def parse_idf(idf_lines: DataFrame) -> DataFrame:
    """One row per (experiment, key) with its non-empty values, in order.

    Repeatable comment keys are dropped; ``eaexperimenttype`` beats
    ``experimenttype``; a leading ``ea`` is removed from other keys; for a key
    that still repeats the first line counts.
    """
    lines = idf_entries(idf_lines).filter(~F.col("key").isin(*REPEATABLE_IDF_KEYS))
    resolved = F.regexp_replace("key", "^ea", "")
    priority = F.when(F.col("key") == "eaexperimenttype", F.lit(0)).otherwise(F.lit(1))
    return (lines.select("experiment", resolved.alias("key"), priority.alias("priority"), "line_no",
                         F.filter("vals", lambda v: v != "").alias("values"))
            .groupBy("experiment", "key")
            .agg(F.min_by("values", F.struct("priority", "line_no")).alias("values")))
