"""Access, data location, reference assets and parameter layers per study or unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.functions.rules import DEFAULT_ACCESS_USER, DROPLET_PROTOCOLS
from cellsheaf.operators.listing import registry_fields

UNIT = ["experiment", "species", "protocol"]


def controlled_studies(runs: DataFrame) -> DataFrame:
    """Experiments with any latest-revision row whose controlled access is ``yes`` (any case)."""
    return (runs.filter(F.lower(F.trim("controlled_access")) == "yes")
            .select("experiment").distinct())


def access_registry(registries: DataFrame) -> DataFrame:
    f = registry_fields(registries, "controlled_access_")
    return (f.select(F.trim(F.col("fields")[0]).alias("experiment"),
                     F.trim(F.try_element_at("fields", F.lit(2))).alias("directory"),
                     F.trim(F.try_element_at("fields", F.lit(3))).alias("user"))
            .filter(F.col("experiment") != ""))


def audit_access(runs: DataFrame, registries: DataFrame, user: str = DEFAULT_ACCESS_USER) -> DataFrame:
    """Controlled studies with no registry entry (``unregistered``) or none owned by ``user`` (``other_owner``)."""
    reg = (access_registry(registries).groupBy("experiment")
           .agg(F.count("*").alias("n"), F.bool_or(F.coalesce(F.col("user") == user, F.lit(False))).alias("owned")))
    j = controlled_studies(runs).join(reg, "experiment", "left")
    problem = (F.when(F.col("n").isNull(), F.lit("unregistered"))
               .when(~F.col("owned"), F.lit("other_owner")))
    return j.select("experiment", problem.alias("problem")).filter(F.col("problem").isNotNull())


def data_locations(studies: DataFrame, responses: DataFrame, controlled: DataFrame) -> DataFrame:
    """public, private or controlled per study from the latest stored archive answer.

    Ids without ``MTAB`` are public.  Others are public only when the latest
    answer has status 200 and ``hits[0].isPublic`` is true; an empty hit list,
    false or an unreadable body is private, and no answer at all is an error.
    """
    latest = (responses.groupBy("experiment")
              .agg(F.max_by(F.struct("status", "body"), "fetched_at").alias("r")))
    j = (studies.select("experiment").join(latest, "experiment", "left")
         .join(controlled.withColumn("controlled", F.lit(True)), "experiment", "left"))
    is_public = F.get_json_object("r.body", "$.hits[0].isPublic") == "true"
    mtab = F.col("experiment").contains("MTAB")
    no_answer = mtab & F.col("r").isNull()
    base = (F.when(~mtab, F.lit("public"))
            .when(no_answer, F.lit(None).cast("string"))
            .when((F.col("r.status") == 200) & F.coalesce(is_public, F.lit(False)), F.lit("public"))
            .otherwise(F.lit("private")))
    location = F.when(F.coalesce("controlled", F.lit(False)), F.lit("controlled")).otherwise(base)
    return j.select("experiment", location.alias("location"), no_answer.alias("error"))


def species_aliases(registries: DataFrame) -> DataFrame:
    f = registries.filter(F.col("file_name").endswith("species_aliases.txt")).select(
        F.split("line", "\t", -1).alias("fields"))
    return (f.select(F.trim(F.col("fields")[0]).alias("species"),
                     F.trim(F.try_element_at("fields", F.lit(2))).alias("reference_species"))
            .filter((F.col("species") != "") & F.col("reference_species").isNotNull())
            .groupBy("species").agg(F.min("reference_species").alias("reference_species")))


def reference_assets(parsed: DataFrame) -> DataFrame:
    """(reference_species, asset_type, spikes, path) for every asset folder under ``reference/``."""
    folder = F.regexp_extract("path", r"^reference/([^/]+)/", 1)
    pat = r"^(.+?)--(.+?)(?:--spikes_(.+))?$"
    return (parsed.filter(F.col("area") == "reference").select(folder.alias("folder")).distinct()
            .filter(F.col("folder") != "")
            .select(F.regexp_extract("folder", pat, 1).alias("reference_species"),
                    F.regexp_extract("folder", pat, 2).alias("asset_type"),
                    F.regexp_extract("folder", pat, 3).alias("spikes"),
                    F.concat(F.lit("reference/"), F.col("folder")).alias("path")))


def resolve_reference(units: DataFrame, aliases: DataFrame, assets: DataFrame) -> DataFrame:
    """Asset folder per unit and asset type; spiked folders win for units with spikes when they exist.

    Units without any asset get one row with a null path.
    """
    u = (units.select(*UNIT, "spikes").join(aliases, "species", "left")
         .withColumn("reference_species", F.coalesce("reference_species", "species")))
    a = assets.withColumnRenamed("spikes", "asset_spikes")
    j = u.join(a, "reference_species", "left")
    usable = F.col("asset_spikes").isNull() | (F.col("asset_spikes") == "") | \
        (F.col("asset_spikes") == F.col("spikes"))
    j = j.filter(F.col("asset_type").isNull() | usable)
    pref = F.when((F.col("asset_spikes") != "") & F.col("asset_spikes").isNotNull(), F.lit(0)).otherwise(F.lit(1))
    w = Window.partitionBy(*UNIT, "asset_type").orderBy(pref)
    return (j.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select(*UNIT, "asset_type", "path"))


def protocol_family(protocol):
    return F.when(protocol.isin(*DROPLET_PROTOCOLS), F.lit("droplet")).otherwise(F.lit("smart"))


LAYER_RANK = {"study": 0, "protocol": 1, "global": 2}


def effective_params(units: DataFrame, params: DataFrame) -> DataFrame:
    """Per unit and parameter name: the study value, else the protocol family's, else the global one.

    ``params`` has ``layer`` (global, protocol, study), ``scope`` (the family
    ``droplet`` or ``smart`` for protocol, the experiment for study; ignored
    for global), ``name`` and ``value``.  Each unit looks up its three scope
    keys (experiment, family, global) with an equi-join on the small
    parameter table, and the most specific layer wins.
    """
    u = units.select(*UNIT).distinct().withColumn("family", protocol_family(F.col("protocol")))
    keys = u.select(*UNIT, F.explode(F.array(
        F.struct(F.lit("study").alias("layer"), F.col("experiment").alias("scope")),
        F.struct(F.lit("protocol").alias("layer"), F.col("family").alias("scope")),
        F.struct(F.lit("global").alias("layer"), F.lit("*").alias("scope")))).alias("k"))
    keys = keys.select(*UNIT, "k.layer", "k.scope")
    p = params.withColumn("scope", F.when(F.col("layer") == "global", F.lit("*")).otherwise(F.col("scope")))
    rank = F.create_map(*[x for k, v in LAYER_RANK.items() for x in (F.lit(k), F.lit(v))])
    hits = keys.join(p, ["layer", "scope"]).withColumn("rank", F.element_at(rank, F.col("layer")))
    return hits.groupBy(*UNIT, "name").agg(F.min_by("value", "rank").alias("value"))
