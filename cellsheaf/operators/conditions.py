"""Genes that differ between the conditions of a study, within one cell type and with libraries as the samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.functions.text import fold_punctuation, single_spaced_lower
from cellsheaf.operators.cells import NO_TERM_NEEDED

ES = ["experiment", "species"]


def _said(value: str) -> Column:
    """The value in lower case and single-spaced; null where it says nothing."""
    text = single_spaced_lower(value)
    return F.when(~text.isin(*NO_TERM_NEEDED), text)


def one_type_per_cell(labels: DataFrame) -> DataFrame:
    """(experiment, key, cell_type) of the labelled cells with exactly one type; ``key`` is the id with ``_`` for punctuation."""
    types = labels.select("experiment", fold_punctuation("cell_id").alias("key"), _said("cell_type").alias("cell_type"))
    return (types.filter("cell_type is not null").groupBy("experiment", "key")
            .agg(F.min("cell_type").alias("cell_type"), F.max("cell_type").alias("other"))
            .filter("cell_type = other").drop("other"))


def library_conditions(attributes: DataFrame) -> DataFrame:
    """(experiment, library, factor, condition) from the factor values of each library's sheet row."""
    return (attributes.filter("kind = 'factor'")
            .select("experiment", "library", F.col("name").alias("factor"), _said("value").alias("condition"))
            .filter("condition is not null"))


def compare_conditions(matrix: DataFrame, libraries: DataFrame, types: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each condition of a factor against all others of that factor, per cell type and gene.

    ``libraries`` maps the cells of ``matrix`` to their library.  A gene's level in a library is
    ``log2(1 + counts per million)`` over the library's cells of the type; libraries without the gene count as zero.
    Both sides need two libraries with the type.  ``t`` is null where neither side varies.
    """
    typed = (libraries.withColumn("key", fold_punctuation("cell")).join(types, ["experiment", "key"])
             .select(*ES, "cell", "library", "cell_type"))
    sample = [*ES, "library", "cell_type"]
    counts = matrix.join(typed, [*ES, "cell"]).groupBy(*sample, "gene_id").agg(F.sum("value").alias("value"))
    depth = counts.groupBy(*sample).agg(F.sum("value").alias("depth"))
    levels = (counts.filter("value != 0").join(depth, sample)
              .select(*sample, "gene_id", F.log2(1 + F.try_divide(1e6 * F.col("value"), "depth")).alias("level")))

    factor = [*ES, "cell_type", "factor"]
    sides = (depth.join(conditions, ["experiment", "library"]).groupBy(*factor, "condition").agg(F.count("*").alias("n_with"))
             .withColumn("n_other", F.sum("n_with").over(Window.partitionBy(*factor)) - F.col("n_with")))
    seen = (levels.join(conditions, ["experiment", "library"]).groupBy(*factor, "condition", "gene_id")
            .agg(F.count("*").alias("stored"), F.sum("level").alias("s1"), F.sum(F.col("level") ** 2).alias("s2"),
                 F.min("level").alias("lowest"), F.max("level").alias("highest")))
    # every condition of the factor has a row for each gene that one of them shows
    full = (seen.select(*factor, "gene_id").distinct().join(sides, factor)
            .join(seen, [*factor, "condition", "gene_id"], "left").fillna(0, ["stored", "s1", "s2"]))
    absent = F.col("stored") < F.col("n_with")
    full = (full.withColumn("lowest", F.when(absent, F.least(F.lit(0.0), "lowest")).otherwise(F.col("lowest")))
            .withColumn("highest", F.when(absent, F.greatest(F.lit(0.0), "highest")).otherwise(F.col("highest"))))

    order = Window.partitionBy(*factor, "gene_id").orderBy("condition")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)

    def others_sum(name: str) -> Column:
        return F.coalesce(F.sum(name).over(before), F.lit(0.0)) + F.coalesce(F.sum(name).over(after), F.lit(0.0))
    full = (full.withColumn("o1", others_sum("s1")).withColumn("o2", others_sum("s2"))
            .withColumn("o_lowest", F.least(F.min("lowest").over(before), F.min("lowest").over(after)))
            .withColumn("o_highest", F.greatest(F.max("highest").over(before), F.max("highest").over(after)))
            .filter("n_with >= 2 and n_other >= 2"))

    def error(s1: str, s2: str, n: str, lowest: str, highest: str) -> Column:
        """Variance of a side's mean; exactly 0 where all its levels are equal."""
        var = (F.col(s2) - F.col(s1) ** 2 / F.col(n)) / (F.col(n) - 1)
        return F.when(F.col(lowest) == F.col(highest), F.lit(0.0)).otherwise(F.greatest(var, F.lit(0.0))) / F.col(n)
    fold = F.col("s1") / F.col("n_with") - F.col("o1") / F.col("n_other")
    root = F.sqrt(error("s1", "s2", "n_with", "lowest", "highest") + error("o1", "o2", "n_other", "o_lowest", "o_highest"))
    return (full.withColumn("log2_fold", fold).withColumn("root", root)
            .select(*factor, "condition", "gene_id", "log2_fold",
                    F.when(F.col("root") > 0, F.col("log2_fold") / F.col("root")).alias("t"), "n_with", "n_other"))
