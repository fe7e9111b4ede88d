"""Data-quality rules over sample sheets and study descriptions.

Every rule reports all of its findings for the whole corpus at once, instead
of stopping at a study's first error.  Rules over all rows of a study apply per
experiment and species, since studies are split by species before checking.
Each ``check_*`` function returns the rule's own findings table; ``violations``
turns them into one long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.functions.rules import (AE_EXPERIMENT_TYPES, EXPERIMENT_TYPES, FASTQ_URI,
                                       REPEATABLE_IDF_KEYS, REQUIRED_COLUMNS, REQUIRED_DROPLET_FILE_FIELDS,
                                       REQUIRED_IDF_KEYS, REQUIRED_SINGLE_CELL_COLUMNS)
from cellsheaf.functions.text import as_double, basename, is_filled, single_spaced_lower
from cellsheaf.operators.fields import column_of, has_field
from cellsheaf.sources.sheets import sheet_columns

VIOLATION_COLUMNS = ["experiment", "species", "protocol", "rule", "severity", "row_no", "detail"]

SINGLE_CELL_IDENTIFIER = "single cell identifier"


def _violations(df: DataFrame, rule, severity, detail=None, species=None, protocol=None, row_no=None) -> DataFrame:
    def lit_or(c, t):
        if c is None:
            return F.lit(None).cast(t)
        return F.col(c) if isinstance(c, str) else c
    return df.select("experiment", lit_or(species, "string").alias("species"),
                     lit_or(protocol, "string").alias("protocol"),
                     (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
                     (F.lit(severity) if isinstance(severity, str) else severity).alias("severity"),
                     lit_or(row_no, "int").alias("row_no"),
                     lit_or(detail, "string").cast("string").alias("detail"))


# --- sheet rules --------------------------------------------------------------------------------------------


def study_profile(runs: DataFrame) -> DataFrame:
    """Per experiment: present fields, FASTQ URI column count, whether any protocol is single-cell."""
    return runs.groupBy("experiment").agg(F.max("present").alias("present"),
                                          F.max("n_uri_columns").alias("n_uri_columns"),
                                          F.bool_or("is_single_cell").alias("any_single_cell"))


def check_columns(runs: DataFrame) -> DataFrame:
    """(experiment, missing) for each required column absent from a study's latest sheet."""
    prof = study_profile(runs)
    required = F.when(F.col("any_single_cell"),
                      F.array(*[F.lit(c) for c in REQUIRED_COLUMNS + REQUIRED_SINGLE_CELL_COLUMNS])) \
        .otherwise(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]))
    exploded = prof.select("experiment", "present", "n_uri_columns", F.explode(required).alias("missing"))
    present = F.when(F.col("missing") == FASTQ_URI, F.col("n_uri_columns") > 0) \
        .otherwise(F.array_contains("present", F.col("missing")))
    return exploded.filter(~present).select("experiment", "missing")


def check_header_kinds(sheet: DataFrame) -> DataFrame:
    """(experiment, name) used both as a comment and as a characteristic or factor."""
    return (sheet_columns(sheet).groupBy("experiment", "name")
            .agg(F.bool_or(F.col("kind") == "comment").alias("c"),
                 F.bool_or(F.col("kind").isin("characteristic", "factor")).alias("a"))
            .filter("c AND a").select("experiment", "name"))


def check_protocol_mix(runs: DataFrame) -> DataFrame:
    agg = runs.groupBy("experiment", "species").agg(
        F.bool_or("is_single_cell").alias("any_sc"), F.bool_and("is_single_cell").alias("all_sc"),
        F.bool_or("is_droplet").alias("any_droplet"), F.bool_and("is_droplet").alias("all_droplet"))
    findings = F.filter(F.array(
        F.when(F.col("any_sc") & ~F.col("all_sc"), F.struct(F.lit("partly_single_cell").alias("rule"),
                                                             F.lit("error").alias("severity"))),
        F.when(~F.col("any_sc"), F.struct(F.lit("no_single_cell").alias("rule"), F.lit("warning").alias("severity"))),
        F.when(F.col("any_droplet") & ~F.col("all_droplet"),
               F.struct(F.lit("droplet_mixed").alias("rule"), F.lit("error").alias("severity")))),
        lambda x: x.isNotNull())
    return (agg.select("experiment", "species", F.explode(findings).alias("f"))
            .select("experiment", "species", "f.rule", "f.severity"))


def check_pairs(runs: DataFrame) -> DataFrame:
    """Paired runs (layout contains PAIRED, any case) that do not have exactly two rows."""
    paired = F.upper(F.coalesce(F.col("layout"), F.lit(""))).contains("PAIRED")
    return (runs.groupBy("experiment", "species", "run")
            .agg(F.count("*").alias("n_rows"), F.bool_or(paired).alias("paired"),
                 F.collect_list("row_no").alias("rows"))
            .filter(F.col("paired") & (F.col("n_rows") != 2)))


def check_quality(runs: DataFrame) -> DataFrame:
    return (runs.groupBy("experiment", "species", "protocol")
            .agg(F.count("*").alias("n_rows"), F.count_if(F.col("quality") == "not ok").alias("n_not_ok"))
            .withColumn("all_not_ok", F.col("n_rows") == F.col("n_not_ok")))


def check_spikes_and_techreps(runs: DataFrame) -> DataFrame:
    spike = F.when(F.col("spike_in").isNull() | (F.trim("spike_in") == ""), F.lit("")).otherwise(F.col("spike_in"))
    techrep = is_filled("technical_replicate_group")
    agg = runs.groupBy("experiment", "species", "protocol").agg(
        F.count_distinct(spike).alias("n_spikes"), F.bool_or(techrep).alias("some"), F.bool_and(techrep).alias("all"))
    findings = F.filter(F.array(F.when(F.col("n_spikes") > 1, F.lit("spikes")),
                                F.when(F.col("some") & ~F.col("all"), F.lit("techrep_partial"))),
                        lambda x: x.isNotNull())
    return agg.select("experiment", "species", "protocol", F.explode(findings).alias("rule"))


def check_file_fields(runs: DataFrame) -> DataFrame:
    """(experiment, row_no, field) for each required file field a row leaves unfilled."""
    uri_filled = F.exists("fastq_uris", lambda u: is_filled(u))
    checks = [F.when(~uri_filled, F.lit(FASTQ_URI))]
    for field in REQUIRED_DROPLET_FILE_FIELDS:
        filled = has_field(field) & is_filled(column_of(field))
        checks.append(F.when(F.col("is_droplet") & ~filled, F.lit(field)))
    return (runs.select("experiment", "row_no", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull()))
                        .alias("field")))


def check_droplet_reads(runs: DataFrame) -> DataFrame:
    droplet = runs.filter("is_droplet")
    def role(c):
        return F.lower(F.trim(F.col(c)))
    basenames = F.transform(F.filter("fastq_uris", lambda u: is_filled(u)), lambda u: basename(u))

    def unmatched(c):
        return is_filled(c) & ~F.array_contains(basenames, F.col(c))
    agg = droplet.groupBy("experiment", "species").agg(
        F.max("n_uri_columns").alias("n_uri_columns"),
        F.bool_or(~role("umi_barcode_read").eqNullSafe(role("cell_barcode_read"))).alias("umi_diff"),
        F.bool_or(unmatched("read1_file") | unmatched("read2_file")).alias("no_uri"),
        F.bool_and(~has_field("cdna read size")).alias("no_size"))
    findings = F.filter(F.array(F.when(F.col("n_uri_columns") < 2, F.lit("uri_columns")),
                                F.when(F.col("umi_diff"), F.lit("umi_barcode_read")),
                                F.when(F.col("no_uri"), F.lit("file_without_uri")),
                                F.when(F.col("no_size"), F.lit("no_cdna_size"))), lambda x: x.isNotNull())
    return agg.select("experiment", "species", F.explode(findings).alias("rule"))


# --- description rules --------------------------------------------------------------------------------------


def check_idf_keys(entries: DataFrame, parsed: DataFrame) -> DataFrame:
    """Repeated keys, missing required keys and an SDRF file name that does not match the study.

    ``entries`` are normalised description lines (before repeatable keys are
    dropped); ``parsed`` is the resolved one-row-per-key table.
    """
    repeated = (entries.groupBy("experiment", "key").agg(F.count("*").alias("n")).filter("n > 1")
                .select("experiment", F.lit("repeated").alias("rule"), "key",
                        F.when(F.col("key").isin(*REPEATABLE_IDF_KEYS), F.lit("warning"))
                        .otherwise(F.lit("error")).alias("severity")))
    studies = entries.select("experiment").distinct()
    required = studies.select("experiment", F.explode(F.array(*[F.lit(k) for k in REQUIRED_IDF_KEYS])).alias("key"))
    missing = (required.join(parsed.select("experiment", "key"), ["experiment", "key"], "left_anti")
               .select("experiment", F.lit("missing").alias("rule"), "key", F.lit("error").alias("severity")))
    sdrf = (parsed.filter(F.col("key") == "sdrffile")
            .filter(~F.try_element_at("values", F.lit(1)).eqNullSafe(F.concat("experiment", F.lit(".sdrf.txt"))))
            .select("experiment", F.lit("sdrf_name").alias("rule"), "key", F.lit("error").alias("severity")))
    return repeated.unionByName(missing).unionByName(sdrf)


def check_idf_values(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Experiment type vocabularies, expected clusters, and bulk / single-cell agreement."""
    keyed = parsed.groupBy("experiment").agg(F.map_from_entries(F.collect_list(F.struct("key", "values"))).alias("kv"))
    sc = runs.groupBy("experiment").agg(F.bool_or("is_single_cell").alias("any_sc"))

    def vals(k):
        return F.coalesce(F.try_element_at("kv", F.lit(k)), F.array().cast("array<string>"))
    ea = vals("experimenttype")
    ae = F.lower(F.try_element_at(vals("aeexperimenttype"), F.lit(1)))
    ae_kind = F.element_at(F.create_map(*[x for k, v in AE_EXPERIMENT_TYPES.items() for x in (F.lit(k), F.lit(v))]),
                           F.coalesce(ae, F.lit("")))
    clusters = F.try_element_at(vals("expectedclusters"), F.lit(1))
    checks = F.array(
        F.when(F.exists(ea, lambda v: ~v.isin(*EXPERIMENT_TYPES)) | (F.size(ea) == 0),
               F.struct(F.lit("experiment_type").alias("rule"), F.lit("error").alias("severity"))),
        F.when(ae_kind.isNull(), F.struct(F.lit("ae_experiment_type").alias("rule"), F.lit("error").alias("severity"))),
        F.when(clusters.isNotNull() & (F.trim(clusters) != "") &
               F.coalesce(as_double(clusters) < 1, F.lit(True)),
               F.struct(F.lit("expected_clusters").alias("rule"), F.lit("error").alias("severity"))),
        F.when(((ae_kind == "bulk") & F.col("any_sc")) |
               (ae_kind.isin("single_cell", "single_nucleus") & ~F.coalesce(F.col("any_sc"), F.lit(False))),
               F.struct(F.lit("type_mismatch").alias("rule"), F.lit("warning").alias("severity"))))
    return (keyed.join(sc, "experiment", "left")
            .select("experiment", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("f"))
            .select("experiment", "f.rule", "f.severity"))


def check_factors(parsed: DataFrame, sheet: DataFrame) -> DataFrame:
    """Factor names only on one side, and additional attributes missing from the sheet."""
    cols = sheet_columns(sheet)
    idf_factors = (parsed.filter(F.col("key") == "experimentalfactorname")
                   .select("experiment", F.explode("values").alias("v"))
                   .select("experiment", single_spaced_lower("v").alias("name")))
    sdrf_factors = cols.filter(F.col("kind") == "factor").select("experiment", "name")
    idf_factors = idf_factors.filter(F.col("name") != SINGLE_CELL_IDENTIFIER).distinct()
    sdrf_factors = sdrf_factors.filter(F.col("name") != SINGLE_CELL_IDENTIFIER).distinct()
    only_idf = idf_factors.join(sdrf_factors, ["experiment", "name"], "left_anti").withColumn("side", F.lit("idf"))
    only_sdrf = sdrf_factors.join(idf_factors, ["experiment", "name"], "left_anti").withColumn("side", F.lit("sdrf"))
    attrs = (parsed.filter(F.col("key") == "additionalattributes")
             .select("experiment", F.explode("values").alias("v"))
             .select("experiment", F.lower("v").alias("name")).distinct())
    missing_attrs = (attrs.join(cols.select("experiment", "name").distinct(), ["experiment", "name"], "left_anti")
                     .withColumn("side", F.lit("attribute")))
    return only_idf.unionByName(only_sdrf).unionByName(missing_attrs)


# --- verdict ------------------------------------------------------------------------------------------------


def all_runs_not_ok(runs: DataFrame) -> DataFrame:
    """(experiment, species) whose rows have quality values, all of them ``not ok``."""
    return (runs.groupBy("experiment", "species").agg(F.bool_and(F.col("quality") == "not ok").alias("none_ok"))
            .filter("none_ok").select("experiment", "species"))


def _sheet_parts(sheet: DataFrame, runs: DataFrame) -> list[DataFrame]:
    droplet_severity = F.when(F.col("rule") == "no_cdna_size", "error").otherwise("warning")
    return [
        _violations(check_columns(runs), "missing_column", "error", detail="missing"),
        _violations(check_header_kinds(sheet), "header_kind", "error", detail="name"),
        _violations(check_protocol_mix(runs), F.col("rule"), F.col("severity"), species="species"),
        _violations(check_pairs(runs), "pairs", "error", species="species", row_no=F.array_min("rows"), detail="run"),
        _violations(all_runs_not_ok(runs), "all_not_ok", "error", species="species"),
        _violations(check_spikes_and_techreps(runs), F.col("rule"), "error", species="species", protocol="protocol"),
        _violations(check_droplet_reads(runs), F.col("rule"), droplet_severity, species="species"),
        _violations(check_file_fields(runs), "file_field", "warning", row_no="row_no", detail="field"),
    ]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sheet_violations(sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """The sheet rules only, keyed by (experiment, revision): one verdict per revision of a stream.

    The rules key on ``experiment``; here each revision stands as its own study.
    """
    sep = "\u0001"
    key = F.concat_ws(sep, "experiment", F.col("revision").cast("string"))
    s = sheet.withColumn("experiment", key)
    r = runs.withColumn("experiment", key)
    found = _union(_sheet_parts(s, r))
    parts = F.split("experiment", sep)
    return (found.withColumn("revision", parts[1].cast("int"))
            .withColumn("experiment", parts[0]))


def violations(sheet: DataFrame, runs: DataFrame, idf_entries: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every finding of every rule as ``(experiment, species, protocol, rule, severity, row_no, detail)``.

    A finding is one row, and one of severity ``error`` rejects its study. Checks that grade their findings keep their
    grades; unfilled file fields, factors on one side only and doubtful read files are warnings.
    """
    idf_keys = check_idf_keys(idf_entries, parsed)
    key_rule = F.when(F.col("rule") == "missing", "missing_key").otherwise(F.col("rule"))
    return _union([
        *_sheet_parts(sheet, runs),
        _violations(idf_keys, key_rule, F.col("severity"), detail="key"),
        _violations(check_idf_values(parsed, runs), F.col("rule"), F.col("severity")),
        _violations(check_factors(parsed, sheet), F.concat(F.lit("factor_"), F.col("side")), "warning", detail="name"),
    ])


def verdicts(studies: DataFrame, found: DataFrame) -> DataFrame:
    """``accepted`` and ``n_errors`` for each row of ``studies``, whose columns are keys of ``found``.

    Every finding of severity ``error`` counts as one.
    """
    keys = studies.columns
    errors = found.groupBy(*keys).agg(F.count_if(F.col("severity") == "error").alias("n_errors"))
    return (studies.join(errors, keys, "left").withColumn("n_errors", F.coalesce("n_errors", F.lit(0)))
            .select(*keys, (F.col("n_errors") == 0).alias("accepted"), "n_errors"))
