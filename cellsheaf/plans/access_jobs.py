"""Corpus jobs on access control, data locations, reference assets, parameters and stage results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.functions.rules import DEFAULT_ACCESS_USER
from cellsheaf.operators import access as A, listing as L, runs as R, units as U
from cellsheaf.plans.corpus import Corpus


def audit_access(spark: SparkSession, root: str, user: str = DEFAULT_ACCESS_USER) -> DataFrame:
    c = Corpus(spark, root)
    return A.audit_access(c.runs, c.registries, user)


def data_locations(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    studies = L.discover_studies(L.parse_listing(c.table("file_listing")))
    return A.data_locations(studies, c.table("privacy_responses"), A.controlled_studies(c.runs))


def resolve_reference(spark: SparkSession, root: str) -> DataFrame:
    """Reference asset folders per unit of accepted studies, with species aliases applied."""
    c = Corpus(spark, root)
    units = U.configure_units(R.keep_good_quality(c.accepted_runs()))
    assets = A.reference_assets(L.parse_listing(c.table("file_listing")))
    return A.resolve_reference(units, A.species_aliases(c.registries), assets)


def effective_params_for(spark: SparkSession, root: str, params: DataFrame) -> DataFrame:
    """Parameters of every unit of the latest sheets, resolved from the caller's layered table."""
    c = Corpus(spark, root)
    units = c.runs.select("experiment", "species", "protocol").distinct()
    return A.effective_params(units, params)


REQUIRED_PARTS = ["quantification", "counts", "matched_metadata", "clusters"]
OPTIONAL_PARTS = ["tpm"]


def stage_parts(parsed: DataFrame) -> DataFrame:
    """(experiment, species, part, path, modified) of stage results in the listing."""
    f = F.col("file")
    part = (F.when((F.col("stage") == "quantification") & f.endswith(".quant.done"), F.lit("quantification"))
            .when((F.col("stage") == "aggregation") & f.startswith("matrices/") & f.contains("tpm"), F.lit("tpm"))
            .when((F.col("stage") == "aggregation") & f.startswith("matrices/"), F.lit("counts"))
            .when((F.col("stage") == "aggregation") & f.startswith("matched_metadata"), F.lit("matched_metadata"))
            .when((F.col("stage") == "scanpy") & f.startswith("clusters"), F.lit("clusters")))
    return (parsed.filter(F.col("area") == "results").withColumn("part", part)
            .filter(F.col("part").isNotNull()).select("experiment", "species", "part", "path", "modified"))


def assemble_results(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per (experiment, species) with every part's paths and whether all required parts (all but TPM) are there.

    A fresh file replaces the stored one at its path; ``fresh_parts`` are the parts that have fresh files.
    """
    kept = stored.join(fresh.select("path"), "path", "left_anti").withColumn("is_fresh", F.lit(False))
    per_es = kept.unionByName(fresh.withColumn("is_fresh", F.lit(True))).groupBy("experiment", "species").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("part") == p, F.col("path")))).alias(p)
          for p in REQUIRED_PARTS + OPTIONAL_PARTS],
        F.array_sort(F.collect_set(F.when(F.col("is_fresh"), F.col("part")))).alias("fresh_parts"))
    complete = F.lit(True)
    for p in REQUIRED_PARTS:
        complete = complete & (F.size(p) > 0)
    return per_es.withColumn("complete", complete)


def bundled_at(parsed: DataFrame) -> DataFrame:
    """(experiment, species, bundled): when the last bundle of each study's species was finished."""
    manifests = parsed.filter((F.col("area") == "bundles") & (F.col("file") == "bundle/MANIFEST"))
    return manifests.groupBy("experiment", "species").agg(F.max("modified").alias("bundled"))


def split_parts(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fresh, stored) stage results of a listing: those newer than the last bundle are fresh."""
    parts = stage_parts(parsed).join(bundled_at(parsed), ["experiment", "species"], "left")
    is_fresh = F.coalesce(F.col("modified") > F.col("bundled"), F.lit(False))
    columns = ["experiment", "species", "part", "path"]
    return parts.filter(is_fresh).select(*columns), parts.filter(~is_fresh).select(*columns)


def assemble_stored_results(spark: SparkSession, root: str) -> DataFrame:
    """Stage results gathered from the store listing, fresh and stored ones together."""
    return assemble_results(*split_parts(L.parse_listing(Corpus(spark, root).table("file_listing"))))
