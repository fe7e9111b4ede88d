"""Corpus jobs over the study store listing and registries: discovery, freshness, changes and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.operators import changes as CH, listing as L
from cellsheaf.operators.fields import normalise_runs, sheet_rows
from cellsheaf.functions.rules import stale_stage_table
from cellsheaf.plans.corpus import Corpus
from cellsheaf.session import new_folder, publish
from cellsheaf.sources.sheets import recent_revisions


def _parsed(c: Corpus) -> DataFrame:
    return L.parse_listing(c.table("file_listing"))


def _studies(c: Corpus) -> DataFrame:
    return L.discover_studies(_parsed(c))


def discover_studies(spark: SparkSession, root: str) -> DataFrame:
    return _studies(Corpus(spark, root))


def drop_excluded(spark: SparkSession, root: str, force: tuple[str, ...] = ()) -> DataFrame:
    c = Corpus(spark, root)
    return L.drop_excluded(_studies(c), L.exclusions(c.registries), force).select("experiment")


def failed_studies(spark: SparkSession, root: str) -> DataFrame:
    return L.failed_studies(Corpus(spark, root).registries)


def study_freshness(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    c = Corpus(spark, root)
    return L.study_freshness(_parsed(c), _studies(c), overwrite)


def study_backlog(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return L.study_backlog(study_freshness(spark, root), n)


def chosen_studies(c: Corpus, batch: int = 10) -> DataFrame:
    """The first ``batch`` new, non-excluded studies by id, ranked."""
    return L.first_by_id(L.sweep_candidates(_parsed(c), _studies(c), c.registries), batch)


def corpus_sweep(spark: SparkSession, root: str, batch: int = 10, out: str | None = None) -> DataFrame:
    """The studies a sweep starts now.

    They go to the table ``started``, from which processing takes its work; the exclusions with the failed studies
    appended go to ``exclusions``.
    """
    c = Corpus(spark, root)
    out = out or new_folder(spark, "sweep")
    publish(L.failed_studies(c.registries), "exclusions", out)
    return publish(chosen_studies(c, batch), "started", out)


def completed_bundles(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return L.completed_bundles(_parsed(c), L.exclusions(c.registries))


def status_report(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    units = c.runs.select("experiment", "species", "protocol")
    return L.status_report(units, _parsed(c), _studies(c), L.exclusions(c.registries))


def _unit_views(c: Corpus) -> tuple[DataFrame, DataFrame]:
    cells = recent_revisions(c.table("sheet_entries"), 2)
    runs = normalise_runs(sheet_rows(cells.drop("rev_rank")).withColumn("raw_run", F.col("run")))
    ranks = cells.select("experiment", "revision", "rev_rank").distinct()
    views = CH.unit_views(CH.view_lines(runs, cells)).join(ranks, ["experiment", "revision"])
    return views.filter("rev_rank = 1"), views.filter("rev_rank = 2")


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and view: did the latest sheet revision change against the previous one?"""
    new, old = _unit_views(Corpus(spark, root))
    return CH.diff_snapshots(new, old)


def _changes(c: Corpus) -> DataFrame:
    new, old = _unit_views(c)
    diffs = CH.diff_snapshots(new, old)
    units = c.runs.select("experiment", "species", "protocol")
    return CH.classify_changes(units, diffs, L.stage_outputs(_parsed(c)))


def detect_study_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The earliest stage that each study must rerun from.

    The latest views go to the table ``snapshot``, and the outputs that the changes make stale to ``stale_outputs``.
    """
    c = Corpus(spark, root)
    out = out or new_folder(spark, "changes")
    changes = publish(_changes(c), "change_classes", out)
    publish(latest_snapshot(spark, root), "snapshot", out)
    publish(L.stale_outputs(changes, _parsed(c)), "stale_outputs", out)
    return changes


def stale_outputs(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return L.stale_outputs(_changes(c), _parsed(c))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest views per unit, to store as the snapshot the next comparison reads."""
    new, _ = _unit_views(Corpus(spark, root))
    return new.select("experiment", "species", "protocol", "view", "revision", "lines")


def studies_to_process(spark: SparkSession, root: str) -> DataFrame:
    """Swept studies with their change class per species."""
    c = Corpus(spark, root)
    chosen = chosen_studies(c)
    return _changes(c).join(chosen, "experiment").select("experiment", "species", "change_class", "rank")




# Stages of a study's processing, in the order they run.
STAGE_ORDER = ["quantification", "aggregation", "scanpy", "bundle"]


def resume_plan(changes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per (experiment, species) and stage: reuse the stored output, or produce it again.

    A stage runs again when the study's change class makes it stale (which
    also covers missing outputs, since a missing stage output moves the class
    to that stage) and is reused otherwise.  File counts say how much of the
    store each decision keeps or replaces; nothing is deleted.
    """
    stages = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"))
                                 for i, s in enumerate(STAGE_ORDER)])).alias("s")
    plan = changes.select("experiment", "species", "change_class", stages).select(
        "experiment", "species", "change_class", "s.stage", "s.stage_order")
    stale = (changes.join(stale_stage_table(changes.sparkSession), "change_class")
             .select("experiment", "species", "stage", F.lit(True).alias("stale")))
    files = (parsed.filter(F.col("area").isin("results", "bundles") & F.col("species").isNotNull())
             .groupBy("experiment", "species", "stage").agg(F.count("*").alias("n_files")))
    j = (plan.join(stale, ["experiment", "species", "stage"], "left")
         .join(files, ["experiment", "species", "stage"], "left")
         .fillna({"stale": False, "n_files": 0}))
    return j.select("experiment", "species", "stage", "stage_order", "change_class",
                    F.when(F.col("stale"), F.lit("run")).otherwise(F.lit("reuse")).alias("action"),
                    F.when(~F.col("stale"), F.col("n_files")).otherwise(F.lit(0)).alias("reused_files"),
                    F.when(F.col("stale"), F.col("n_files")).otherwise(F.lit(0)).alias("replaced_files"))


def restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Resume plan after an interrupted sweep: which stage outputs are reused and which are produced again."""
    c = Corpus(spark, root)
    return resume_plan(_changes(c), _parsed(c))
