"""Cell identities and cell metadata: libraries, label matching and the long/wide metadata forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.functions.indexing import positional_index
from cellsheaf.functions.rules import CELL_TYPE_FIELDS
from cellsheaf.functions.text import fold_punctuation, header_name, run_name, single_spaced_lower

ES = ["experiment", "species"]
LABEL_NAMES = [("cell_type", "cell type"), ("inferred_cell_type", "inferred cell type")]
# Values that say nothing and so need no ontology term.
NO_TERM_NEEDED = ["", "na", "-1", "not available", "not applicable"]


def cell_to_library(labels: DataFrame, split: str = "last") -> DataFrame:
    """Library of each labelled cell: the id without its last (or first) ``-BARCODE``."""
    if split not in ("last", "first"):
        raise ValueError("split must be 'last' or 'first'")
    pattern = r"-[^-]*$" if split == "last" else r"-.*$"
    return (labels.select("experiment", "cell_id").distinct()
            .withColumn("library", F.regexp_replace("cell_id", pattern, "")))


def clean_cell_type(col: str):
    """Trimmed; null when blank or ``not available`` (any case)."""
    t = F.trim(F.col(col))
    return F.when((t == "") | (F.lower(t) == "not available"), F.lit(None)).otherwise(t)


def _label_pass(cells: DataFrame, labels: DataFrame, cell_key, label_key, tag: str) -> DataFrame:
    c = cells.select("experiment", "cell", cell_key.alias("k"))
    lab = labels.select("experiment", label_key.alias("k"), F.struct("cell_type", "inferred_cell_type").alias("lab"))
    return (c.join(lab, ["experiment", "k"], "left")
            .groupBy("experiment", "cell")
            .agg(F.count("lab").alias(f"n{tag}"), F.first("lab", ignorenulls=True).alias(f"lab{tag}")))


def match_cell_metadata(cells: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One label row per matrix cell, retrying a whole experiment with punctuation folded.

    ``cells`` holds ``(experiment, cell)``.  Returns ``(matched, failures)``:
    ``matched`` has one row per cell of every experiment where each cell found
    exactly one label row, exactly on the first pass or, on the second, with
    every character outside ``[a-zA-Z0-9]`` folded to ``_`` on both sides;
    ``failures`` lists experiments where neither pass worked, with counts.
    """
    cells = cells.select("experiment", "cell").distinct()
    labels = labels.select("experiment", "cell_id", "cell_type", "inferred_cell_type", "annotated_at").distinct()
    first = _label_pass(cells, labels, F.col("cell"), F.col("cell_id"), "1")
    second = _label_pass(cells, labels, fold_punctuation("cell"), fold_punctuation("cell_id"), "2")
    both = first.join(second, ["experiment", "cell"])
    verdict = (both.groupBy("experiment")
               .agg(F.bool_and(F.col("n1") == 1).alias("ok1"), F.bool_and(F.col("n2") == 1).alias("ok2"),
                    F.count_if(F.col("n2") != 1).alias("unmatched_cells")))
    joined = both.join(verdict, "experiment")
    lab = F.when(F.col("ok1"), F.col("lab1")).otherwise(F.col("lab2"))
    matched = (joined.filter(F.col("ok1") | F.col("ok2"))
               .select("experiment", "cell", lab.alias("lab"), (~F.col("ok1")).alias("matched_on_retry"))
               .select("experiment", "cell", clean_cell_type("lab.cell_type").alias("cell_type"),
                       F.col("lab.inferred_cell_type").alias("inferred_cell_type"), "matched_on_retry"))
    failures = verdict.filter(~F.col("ok1") & ~F.col("ok2")).select("experiment", "unmatched_cells")
    return matched, failures


def matrix_cells(counts: DataFrame) -> DataFrame:
    """Distinct cells of stored counts with their raw library and its run name (``#`` as ``_``)."""
    cell = F.when(F.col("barcode").isNull(), F.col("library")).otherwise(
        F.concat("library", F.lit("-"), "barcode"))
    return (counts.select(*ES, cell.alias("cell"), run_name("library").alias("library"))
            .distinct())


def first_row_attributes(sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """(experiment, library, kind, name, value, col_no): characteristics and factors of each run's first row."""
    first = runs.groupBy("experiment", F.col("run").alias("library")).agg(F.min("row_no").alias("row_no"))
    attrs = sheet.filter(F.col("kind").isin("characteristic", "factor")).select(
        "experiment", "row_no", "col_no", "kind", "name", "value")
    return (attrs.join(first, ["experiment", "row_no"])
            .groupBy("experiment", "library", "kind", "name")
            .agg(F.min_by("value", "col_no").alias("value"), F.min("col_no").alias("col_no")))


def unit_libraries(runs: DataFrame, units: DataFrame) -> DataFrame:
    """(experiment, species, protocol, library, key, row_no): each unit's libraries with their first sheet row.

    Technical replicates share a library named by their group where ``units`` says that the unit has them; every other
    run is a library of its own. Libraries whose names differ in punctuation only (``key``) count as one.
    """
    unit = [*ES, "protocol"]
    replicated = units.filter("has_techreps").select(*[F.col(c).alias(f"u_{c}") for c in unit])
    same_unit = [F.col(c).eqNullSafe(F.col(f"u_{c}")) for c in unit]
    group = F.trim("technical_replicate_group")
    grouped = F.col("u_experiment").isNotNull() & ~F.lower(group).isin("", "na", "not applicable")
    return (runs.join(replicated, same_unit, "left")
            .select(*unit, "row_no", F.when(grouped, F.translate(group, "#", "_")).otherwise(F.col("run")).alias("library"))
            .withColumn("key", fold_punctuation("library")).groupBy(*unit, "key")
            .agg(F.min_by("library", "row_no").alias("library"), F.min("row_no").alias("row_no")))


def unit_cells(cells: DataFrame, libraries: DataFrame, sheet: DataFrame, idf: DataFrame) -> DataFrame:
    """The labelled cells of each unit (experiment, species, protocol) with their library's batch.

    ``cells`` are (experiment, cell_id, library). A cell belongs to every unit that has its library, whatever the
    punctuation. The batch is the value on the library's first row in the leftmost column that the study's description
    calls its batch effect; null where it is blank or there is no such column.
    """
    effect = (idf.filter(F.col("key") == "batcheffect")
              .select("experiment", F.try_element_at("values", F.lit(1)).alias("named"))
              .select("experiment", header_name("named").alias("name")))
    column = sheet.join(effect, ["experiment", "name"]).groupBy("experiment").agg(F.min("col_no").alias("col_no"))
    batches = (sheet.join(column, ["experiment", "col_no"])
               .select("experiment", "row_no", F.when(F.trim("value") != "", F.col("value")).alias("batch")))
    return (cells.select("experiment", "cell_id", fold_punctuation("library").alias("key"))
            .join(libraries, ["experiment", "key"]).join(batches, ["experiment", "row_no"], "left")
            .select(*ES, "protocol", "cell_id", "library", "batch"))


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label row per (experiment, cell id): the latest annotation."""
    return (labels.groupBy("experiment", "cell_id")
            .agg(F.max_by(F.struct("cell_type", "inferred_cell_type"), "annotated_at").alias("l"))
            .select("experiment", F.col("cell_id").alias("cell"), "l.cell_type", "l.inferred_cell_type"))


def condense(cells: DataFrame, attributes: DataFrame, labels: DataFrame, drop_blank: bool = True) -> DataFrame:
    """Long cell metadata ``(experiment, cell, kind, name, value)``.

    Library attributes are repeated for every cell of the library (the small
    per-library table is the side Spark broadcasts when it fits); cell labels
    become ``cell type`` and ``inferred cell type`` characteristics.
    """
    lib_rows = (cells.join(attributes, ["experiment", "library"])
                .select("experiment", "cell", "kind", "name", "value"))
    lab = latest_labels(labels).join(cells.select("experiment", "cell").distinct(), ["experiment", "cell"],
                                     "left_semi")
    label_rows = lab.select("experiment", "cell", F.lit("characteristic").alias("kind"), F.explode(F.array(
        *[F.struct(F.lit(n).alias("name"), F.col(c).alias("value")) for c, n in LABEL_NAMES])).alias("x")) \
        .select("experiment", "cell", "kind", "x.name", "x.value").filter("value is not null")
    out = (lib_rows.join(label_rows.select("experiment", "cell", "kind", "name"),
                         ["experiment", "cell", "kind", "name"], "left_anti")
           .unionByName(label_rows))
    if drop_blank:
        out = out.filter(F.col("value").isNotNull() & (F.trim("value") != ""))
    return out


def expand_cell_metadata(cells: DataFrame, attributes: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(experiment, cell, name, value) per matrix cell; cells whose library has no sheet row go to ``missing``.

    A name used by both a characteristic and a factor keeps the leftmost
    column's value; labels of cells without a label row are null.
    """
    known = cells.join(attributes.select("experiment", "library").distinct(), ["experiment", "library"], "left_semi")
    missing = cells.join(attributes.select("experiment", "library").distinct(), ["experiment", "library"],
                         "left_anti")
    lib_rows = (known.join(attributes, ["experiment", "library"])
                .groupBy("experiment", "cell", "name").agg(F.min_by("value", "col_no").alias("value")))
    lab = known.select("experiment", "cell").distinct().join(latest_labels(labels), ["experiment", "cell"], "left")
    label_rows = lab.select("experiment", "cell", F.explode(F.array(
        *[F.struct(F.lit(n).alias("name"), F.col(c).alias("value")) for c, n in LABEL_NAMES])).alias("x")) \
        .select("experiment", "cell", "x.name", "x.value")
    out = (lib_rows.join(label_rows.select("experiment", "cell", "name"), ["experiment", "cell", "name"], "left_anti")
           .unionByName(label_rows))
    return out, missing.select("experiment", "cell", "library")


def term_texts(terms: DataFrame) -> DataFrame:
    """(name, key, term_id): the smallest term of each attribute per label or synonym, trimmed and lower-cased."""
    return (terms.select("term_id", "attribute", F.explode(F.concat(F.array("label"), "synonyms")).alias("text"))
            .select("term_id", F.col("attribute").alias("name"), F.lower(F.trim("text")).alias("key"))
            .groupBy("name", "key").agg(F.min("term_id").alias("term_id")))


def annotate_ontology(condensed: DataFrame, terms: DataFrame) -> DataFrame:
    """Adds ``term_id``: the smallest term of the same attribute whose label or a synonym equals the value
    (trimmed, case ignored)."""
    return (condensed.withColumn("key", F.lower(F.trim("value")))
            .join(term_texts(terms), ["name", "key"], "left")
            .select("experiment", "cell", "kind", "name", "value", "term_id"))


def cell_type_terms(matched: DataFrame, terms: DataFrame) -> DataFrame:
    """(experiment, cell, term_id) of the cells whose matched type is a known cell type."""
    types = term_texts(terms).filter(F.col("name") == "cell type").select("key", "term_id")
    return (matched.withColumn("key", F.lower(F.trim("cell_type"))).join(types, "key")
            .select("experiment", "cell", "term_id"))


def curation_worklist(annotated: DataFrame, terms: DataFrame) -> DataFrame:
    """Values that no ontology term covers, those of most cells first.

    Only attributes that the ontology has are listed. Spellings that differ in case or white space are one value.
    """
    value = single_spaced_lower("value")
    open_values = (annotated.filter(F.col("term_id").isNull())
                   .join(terms.select(F.col("attribute").alias("name")).distinct(), "name", "left_semi")
                   .select("name", value.alias("value"), F.col("value").alias("spelling"), "experiment", "cell")
                   .filter(~F.col("value").isin(*NO_TERM_NEEDED)))
    counted = open_values.groupBy("name", "value").agg(
        F.count_distinct("experiment", "cell").alias("n_cells"), F.count_distinct("experiment").alias("n_experiments"),
        F.count_distinct("spelling").alias("n_spellings"))
    return (positional_index(counted.withColumn("fewest", -F.col("n_cells")), [], ["fewest", "name", "value"], "ord")
            .drop("fewest"))


def wide_name(kind: str, name: str) -> str:
    return ("Factor" if kind == "factor" else "Characteristic") + f"[{name}]"


def unmelt(annotated: DataFrame, names: list[tuple[str, str]] | None = None) -> DataFrame:
    """One wide row per cell: ``Characteristic[x]``, ``Characteristic[x] ontology``, ``Factor[y]`` ...

    ``names`` lists the (kind, name) attributes to lay out; by default they are
    read from the data (a small distinct query: attributes, not cells).
    """
    if names is None:
        names = [(r["kind"], r["name"]) for r in
                 annotated.select("kind", "name").distinct().orderBy("kind", "name").collect()]
    cols = []
    for kind, name in names:
        hit = (F.col("kind") == kind) & (F.col("name") == name)
        base = wide_name(kind, name)
        cols.append(F.max(F.when(hit, F.col("value"))).alias(base))
        cols.append(F.max(F.when(hit, F.col("term_id"))).alias(f"{base} ontology"))
    return annotated.groupBy("experiment", "cell").agg(*cols)


def tertiary_view(condensed: DataFrame, idf: DataFrame) -> DataFrame:
    """Per cell: the first cell-type field found in priority order, the batch field and the analysis fields."""
    batch = (idf.filter(F.col("key") == "batcheffect")
             .select("experiment", F.lower(F.try_element_at("values", F.lit(1))).alias("batch_name")))
    prio = F.create_map(*[x for i, n in enumerate(CELL_TYPE_FIELDS) for x in (F.lit(n), F.lit(i))])
    rows = condensed.join(batch, "experiment", "left").withColumn("prio", F.element_at(prio, F.col("name")))
    return (rows.groupBy("experiment", "cell")
            .agg(F.min_by(F.when(F.col("prio").isNotNull(), F.col("value")),
                          F.coalesce("prio", F.lit(1 << 30))).alias("cell_type"),
                 F.max(F.when(F.col("name") == F.col("batch_name"), F.col("value"))).alias("batch"),
                 F.map_from_entries(F.collect_list(F.when(F.col("kind") == "factor",
                                                          F.struct("name", "value")))).alias("fields")))
