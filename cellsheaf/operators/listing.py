"""The study store as a table: discovery, stage outputs, freshness, exclusions and reports.

A listing of the store (``path, modified, bytes``) replaces walking folders
and testing marker files: every path is parsed once into its study, species
and stage, and each question about the store becomes a grouping or a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.functions.indexing import positional_index
from cellsheaf.functions.rules import stale_stage_table

SKIP_MARK = "ANND"
FAILED_RUN_MARK = "Exited with"
FAILED_RUN_REASON = "Failed run"

META = r"^metadata/(?:.*/)?([^/]+)\.(idf|sdrf|cells)\.txt$"
RESULT = r"^results/([^/]+)/([^/]+)/([^/]+)/(.*)$"
BUNDLE = r"^bundles/([^/]+)/([^/]+)/(.*)$"


def parse_listing(listing: DataFrame) -> DataFrame:
    """Adds ``experiment``, ``species``, ``area`` (metadata, results, bundles, logs, reference),
    ``stage`` and ``file`` parsed from each path."""
    p = F.col("path")
    area = F.regexp_extract(p, r"^([^/]+)/", 1)
    exp = (F.when(area == "metadata", F.regexp_extract(p, META, 1))
           .when(area == "results", F.regexp_extract(p, RESULT, 1))
           .when(area == "bundles", F.regexp_extract(p, r"^bundles/([^/]+)/", 1))
           .when(area == "logs", F.regexp_extract(p, r"^logs/(.+)\.log$", 1)))
    species = (F.when(area == "results", F.regexp_extract(p, RESULT, 2))
               .when(area == "bundles", F.regexp_extract(p, BUNDLE, 2)))
    stage = (F.when(area == "results", F.regexp_extract(p, RESULT, 3))
             .when(area == "bundles", F.lit("bundle"))
             .when(area == "metadata", F.regexp_extract(p, META, 2)))
    rest = (F.when(area == "results", F.regexp_extract(p, RESULT, 4))
            .when((area == "bundles") & p.rlike(BUNDLE), F.regexp_extract(p, BUNDLE, 3))
            .when(area == "bundles", F.regexp_extract(p, r"^bundles/[^/]+/(.*)$", 1)))
    return listing.select("path", "modified", "bytes", area.alias("area"),
                          F.when(exp != "", exp).alias("experiment"),
                          F.when(species != "", species).alias("species"),
                          F.when(stage != "", stage).alias("stage"), rest.alias("file"))


def discover_studies(parsed: DataFrame) -> DataFrame:
    """One row per study with a description file, with its sheet and cells files and newest input time."""
    meta = parsed.filter((F.col("area") == "metadata") & F.col("experiment").isNotNull())
    canonical = F.concat(F.lit("metadata/"), F.col("experiment"), F.lit("/"), F.col("experiment"),
                         F.lit("."), F.col("stage"), F.lit(".txt"))
    meta = meta.filter((F.col("stage") == "idf") | (F.col("path") == canonical))
    studies = (meta.groupBy("experiment")
               .agg(F.min(F.when(F.col("stage") == "idf", F.col("path"))).alias("idf_path"),
                    F.max(F.when(F.col("stage") == "sdrf", F.col("path"))).alias("sdrf_path"),
                    F.max(F.when(F.col("stage") == "cells", F.col("path"))).alias("cells_path"),
                    F.max("modified").alias("newest_input"))
               .filter(F.col("idf_path").isNotNull()))
    return studies.withColumn("skipped", F.col("experiment").contains(SKIP_MARK))


def registry_fields(registries: DataFrame, prefix: str) -> DataFrame:
    """Tab-separated fields of the registry files whose name starts with ``prefix``."""
    base = F.regexp_extract("file_name", r"([^/]*)$", 1)
    return (registries.filter(base.startswith(prefix))
            .select("file_name", "line_no", F.split("line", "\t", -1).alias("fields")))


def exclusions(registries: DataFrame) -> DataFrame:
    """(experiment, reason) from the exclusion registries; ids trimmed and matched exactly."""
    f = registry_fields(registries, "excluded_")
    return (f.select(F.trim(F.col("fields")[0]).alias("experiment"),
                     F.trim(F.try_element_at("fields", F.lit(2))).alias("reason"))
            .filter(F.col("experiment") != "")
            .groupBy("experiment").agg(F.min("reason").alias("reason")))


def failed_runs(registries: DataFrame) -> DataFrame:
    """Studies whose run log has a line reporting a failed job."""
    logs = registries.filter(F.col("file_name").rlike(r"^logs/.+\.log$"))
    return (logs.filter(F.col("line").contains(FAILED_RUN_MARK))
            .select(F.regexp_extract("file_name", r"^logs/(.+)\.log$", 1).alias("experiment")).distinct())


def failed_studies(registries: DataFrame) -> DataFrame:
    """Existing exclusions plus studies with a failed run log, the latter with reason ``Failed run``."""
    existing = exclusions(registries)
    failed = (failed_runs(registries).join(existing, "experiment", "left_anti")
              .withColumn("reason", F.lit(FAILED_RUN_REASON)))
    return existing.unionByName(failed)


def drop_excluded(studies: DataFrame, excluded: DataFrame, force: tuple[str, ...] = ()) -> DataFrame:
    kept = studies.join(excluded.select("experiment"), "experiment", "left_anti")
    if force:
        forced = studies.filter(F.col("experiment").isin(*force))
        kept = kept.unionByName(forced).distinct()
    return kept


def manifests(parsed: DataFrame) -> DataFrame:
    """Bundle manifests per (experiment, species)."""
    return (parsed.filter((F.col("area") == "bundles") & (F.col("file") == "bundle/MANIFEST"))
            .select("experiment", "species", "path", "modified"))


def study_freshness(parsed: DataFrame, studies: DataFrame, overwrite: bool = False) -> DataFrame:
    """new or old per study: inputs newer than its oldest manifest, or no manifest, make it new;
    a load lock under its bundles folder keeps it old."""
    bundles = (parsed.filter(F.col("area") == "bundles")
               .groupBy("experiment")
               .agg(F.min(F.when(F.col("path").endswith("/MANIFEST"), F.col("modified"))).alias("oldest_manifest"),
                    F.bool_or(F.col("path").endswith(".load.lock")).alias("locked")))
    j = studies.join(bundles, "experiment", "left")
    locked = F.coalesce(F.col("locked"), F.lit(False))
    is_new = (F.lit(overwrite) | F.col("oldest_manifest").isNull() |
              (F.col("newest_input") > F.col("oldest_manifest")))
    return j.select("experiment", F.when(is_new & ~locked, F.lit("new")).otherwise(F.lit("old")).alias("status"),
                    locked.alias("locked"))


def first_by_id(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest experiment ids with rank from 1 (a distributed top-n, then a tiny ranking)."""
    top = df.select("experiment").orderBy("experiment").limit(n)
    return positional_index(top, [], "experiment", "rank", partitions=1).withColumn("rank", F.col("rank").cast("int"))


def study_backlog(freshness: DataFrame, n: int = 10) -> DataFrame:
    new = freshness.filter((F.col("status") == "new") & ~F.col("experiment").contains(SKIP_MARK))
    return first_by_id(new, n)


def sweep_candidates(parsed: DataFrame, studies: DataFrame, registries: DataFrame) -> DataFrame:
    """Studies a sweep would process: not skipped, not excluded or failed, and new.

    New: a species with results but no manifest, no manifest at all, or a
    metadata file strictly newer than the oldest manifest; a load lock keeps
    a study old.
    """
    excluded = exclusions(registries).select("experiment").unionByName(failed_runs(registries))
    kept = studies.filter(~F.col("experiment").contains(SKIP_MARK)).join(excluded, "experiment", "left_anti")
    per_species = (parsed.filter(F.col("area").isin("results", "bundles") & F.col("species").isNotNull())
                   .groupBy("experiment", "species")
                   .agg(F.bool_or(F.col("area") == "results").alias("has_results"),
                        F.bool_or((F.col("area") == "bundles") & (F.col("file") == "bundle/MANIFEST"))
                        .alias("has_manifest")))
    missing = (per_species.groupBy("experiment")
               .agg(F.bool_or(F.col("has_results") & ~F.col("has_manifest")).alias("unbundled")))
    fresh = study_freshness(parsed, kept).join(missing, "experiment", "left")
    new = (F.col("status") == "new") | (F.coalesce("unbundled", F.lit(False)) & ~F.col("locked"))
    return fresh.filter(new).select("experiment")


def completed_bundles(parsed: DataFrame, excluded: DataFrame) -> DataFrame:
    """Sorted (experiment, species, bundle folder) of every manifest, less excluded studies."""
    m = (manifests(parsed).join(excluded.select("experiment"), "experiment", "left_anti")
         .select("experiment", "species", F.regexp_replace("path", "/MANIFEST$", "").alias("path")))
    return positional_index(m, [], ["experiment", "species"], "ord")


def stage_flags() -> dict:
    """Per listing row: which stage output it is."""
    return {
        "quantified": (F.col("stage") == "quantification") & F.col("file").endswith(".quant.done"),
        "aggregated": (F.col("stage") == "aggregation") & F.col("file").startswith("matrices/"),
        "matched": (F.col("stage") == "aggregation") & F.col("file").startswith("matched_metadata"),
        "tertiary": (F.col("stage") == "scanpy") & F.col("file").startswith("clusters"),
        "bundled": (F.col("stage") == "bundle") & (F.col("file") == "bundle/MANIFEST"),
    }


def stage_outputs(parsed: DataFrame) -> DataFrame:
    """Per (experiment, species): which stage outputs exist, the quantified protocols and the manifest time."""
    outputs = parsed.filter(F.col("area").isin("results", "bundles") & F.col("species").isNotNull())
    flags = stage_flags()
    quant_protocol = F.when(flags["quantified"], F.regexp_extract("file", r"^([^/]+)/", 1))
    return (outputs.groupBy("experiment", "species")
            .agg(*[F.bool_or(c).alias(k) for k, c in flags.items()],
                 F.collect_set(quant_protocol).alias("quantified_protocols"),
                 F.max(F.when(flags["bundled"], F.col("modified"))).alias("completed")))


def stale_outputs(changes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Existing outputs under the stage folders each study's change class makes stale."""
    stale = changes.join(stale_stage_table(changes.sparkSession), "change_class")
    outputs = parsed.filter(F.col("area").isin("results", "bundles") & F.col("species").isNotNull())
    return (outputs.join(stale, ["experiment", "species", "stage"])
            .select("experiment", "species", "stage", "path"))


def status_report(units: DataFrame, parsed: DataFrame, studies: DataFrame, excluded: DataFrame) -> DataFrame:
    """Progress per (experiment, species): metadata time, protocols, exclusion, stage flags and order.

    ``units`` holds (experiment, species, protocol) of the latest sheets.
    """
    es = (units.groupBy("experiment", "species")
          .agg(F.array_join(F.array_sort(F.collect_set("protocol")), ",").alias("protocols")))
    flags = stage_outputs(parsed)
    j = (es.join(studies.select("experiment", F.col("newest_input").alias("metadata_modified")), "experiment", "left")
         .join(excluded.select("experiment", F.col("reason").alias("excluded_reason"), F.lit(True).alias("listed")), "experiment", "left")
         .join(flags, ["experiment", "species"], "left"))
    out = j.select(
        "experiment", "species", "metadata_modified", "protocols",
        F.coalesce("listed", F.lit(False)).alias("excluded"), "excluded_reason",
        *[F.coalesce(F.col(k), F.lit(False)).alias(k) for k in ["quantified", "aggregated", "tertiary", "bundled"]],
        "completed")
    out = out.withColumn("up_to_date", F.col("bundled") & F.coalesce(
        F.col("completed") >= F.col("metadata_modified"), F.lit(False)))
    group = (F.when(F.col("excluded"), F.lit(2)).when(F.col("completed").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
    t = F.when(group == 0, F.col("metadata_modified")).when(group == 1, F.col("completed"))
    keyed = out.withColumn("_g", group).withColumn("_t", F.unix_micros(t.cast("timestamp")))
    return positional_index(keyed, [], [F.col("_g").asc(), F.col("_t").desc_nulls_last(),
                                        F.col("experiment").asc(), F.col("species").asc()], "ord") \
        .drop("_g", "_t")
