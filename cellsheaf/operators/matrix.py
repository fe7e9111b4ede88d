"""Sparse gene-by-cell matrices and their per-cell and per-gene statistics.

A matrix is a long table ``(experiment, species, cell, gene_id, value)`` with
zeros left out.  Every per-gene statistic counts the implicit zeros: it divides
by the number of cells of the study, never by the number of stored entries.
Statistics are built from sums and sums of squares, which Spark aggregates
partially on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.functions.indexing import positional_index
from cellsheaf.functions.text import run_name
from cellsheaf.operators.reference import SPIKE_PREFIX
from cellsheaf.session import cut_lineage

ES = ["experiment", "species"]
INF = float("inf")


def cell_name(library="library", barcode="barcode"):
    """Plate cells are their library; droplet cells are ``LIBRARY-BARCODE``."""
    lib = F.col(library) if isinstance(library, str) else library
    return F.when(F.col(barcode).isNull(), lib).otherwise(F.concat(lib, F.lit("-"), F.col(barcode)))


def study_matrix(counts: DataFrame, library=None) -> DataFrame:
    """One entry per (experiment, species, cell, gene) with the non-zero sum of all stored rows.

    Libraries of every protocol of a species merge into one matrix; entries
    repeated across lanes add up.
    """
    lib = library if library is not None else F.col("library")
    return (counts.select(*ES, cell_name(lib).alias("cell"), "gene_id", "value")
            .groupBy(*ES, "cell", "gene_id").agg(F.sum("value").alias("value"))
            .filter(F.col("value") != 0))


def updated_matrix(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Study matrices in which newly counted libraries replace their stored rows; ``fresh`` tells which.

    Both tables hold library counts.  Libraries are compared with ``#`` read as ``_``, and fresh cells are named so.
    Only values above 0 are kept, and a library without any fresh one keeps its stored rows.
    """
    counted = fresh.withColumn("library", run_name("library")).filter(F.col("value") > 0)
    replaced = counted.select(*ES, F.col("library").alias("name")).distinct()
    rest = stored.withColumn("name", run_name("library")).join(replaced, [*ES, "name"], "left_anti")
    return (study_matrix(rest).withColumn("fresh", F.lit(False))
            .unionByName(study_matrix(counted).withColumn("fresh", F.lit(True))).filter(F.col("value") > 0))


def axes(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gene and cell axis tables ``(experiment, species, id, idx)`` with 1-based, sorted positions."""
    genes = positional_index(matrix.select(*ES, F.col("gene_id").alias("id")).distinct(), ES, "id")
    cells = positional_index(matrix.select(*ES, F.col("cell").alias("id")).distinct(), ES, "id")
    return genes, cells


def indexed(matrix: DataFrame, genes: DataFrame | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Matrix entries with ``gene_idx`` and ``cell_idx`` as a Matrix Market file gives them; ``genes`` and ``cells`` are
    its :func:`axes` if the caller has them."""
    if genes is None or cells is None:
        genes, cells = axes(matrix)
    return (matrix
            .join(genes.select(*ES, F.col("id").alias("gene_id"), F.col("idx").alias("gene_idx")), [*ES, "gene_id"])
            .join(cells.select(*ES, F.col("id").alias("cell"), F.col("idx").alias("cell_idx")), [*ES, "cell"]))


def cell_stats(matrix: DataFrame) -> DataFrame:
    return (matrix.groupBy(*ES, "cell")
            .agg(F.sum("value").alias("total"), F.count_if(F.col("value") > 0).alias("n_genes")))


def quality_metrics(matrix: DataFrame, annotation: DataFrame) -> DataFrame:
    """Total, detected genes and the shares of mitochondrial and spike-in counts of every cell.

    Spike-ins count neither as genes nor in the total behind the mitochondrial share; a share of nothing is null.
    """
    mito = annotation.filter("mito").select("gene_id", F.lit(True).alias("mito"))
    spike = F.col("gene_id").startswith(SPIKE_PREFIX)
    sums = (matrix.join(mito, "gene_id", "left").groupBy(*ES, "cell")
            .agg(F.sum("value").alias("total"), F.count_if((F.col("value") > 0) & ~spike).alias("n_genes"),
                 F.sum(F.when(spike, F.lit(0.0)).otherwise(F.col("value"))).alias("own"),
                 F.sum(F.when(spike, F.col("value")).otherwise(F.lit(0.0))).alias("spikes"),
                 F.sum(F.when(F.col("mito"), F.col("value")).otherwise(F.lit(0.0))).alias("mito")))
    return sums.select(*ES, "cell", "total", "n_genes", F.try_divide("mito", "own").alias("mito_share"),
                       F.try_divide("spikes", "total").alias("spike_share"))


def filter_cells(matrix: DataFrame, min_counts: float = 1000, min_genes: int = 4500,
                 max_counts: float = INF, max_genes: float = INF) -> DataFrame:
    """Cells whose total and detected gene count lie within the inclusive bounds."""
    s = cell_stats(matrix)
    return s.filter(F.col("total").between(min_counts, max_counts) &
                    F.col("n_genes").between(min_genes, max_genes))


def filter_genes(matrix: DataFrame, min_cells: int = 5, max_cells: float = INF,
                 min_counts: float = -INF, max_counts: float = INF) -> DataFrame:
    """Genes detected in enough cells of their study, with inclusive bounds on cells and total."""
    s = (matrix.groupBy(*ES, "gene_id")
         .agg(F.count_if(F.col("value") > 0).alias("n_cells"), F.sum("value").alias("total")))
    return s.filter(F.col("n_cells").between(min_cells, max_cells) &
                    F.col("total").between(min_counts, max_counts))


def subset_layer(matrix: DataFrame, cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Entries of kept cells and kept genes."""
    return (matrix.join(cells.select(*ES, "cell"), [*ES, "cell"], "left_semi")
            .join(genes.select(*ES, "gene_id"), [*ES, "gene_id"], "left_semi"))


def normalise(matrix: DataFrame, scale: float = 10000.0) -> DataFrame:
    """``value * scale / cell total``.  A cell holds at most one entry per gene, so the
    per-cell window is bounded by the gene count."""
    total = F.sum("value").over(Window.partitionBy(*ES, "cell"))
    return matrix.withColumn("value", F.col("value") * F.lit(scale) / total)


def n_cells(matrix: DataFrame) -> DataFrame:
    """Cells per study (cells that have at least one entry)."""
    return matrix.groupBy(*ES).agg(F.count_distinct("cell").alias("n"))


def gene_moments(values: DataFrame, cells: DataFrame) -> DataFrame:
    """Per gene: mean and sample variance over all cells of the study, zeros included.

    ``cells`` gives ``n`` per study.
    """
    sums = values.groupBy(*ES, "gene_id").agg(F.sum("value").alias("s1"), F.sum(F.col("value") ** 2).alias("s2"))
    j = sums.join(cells, ES)
    mean = F.col("s1") / F.col("n")
    var = F.when(F.col("n") > 1, (F.col("s2") - F.col("n") * mean * mean) / (F.col("n") - 1))
    return j.select(*ES, "gene_id", "n", mean.alias("mean"), F.greatest(var, F.lit(0.0)).alias("var"))


def variable_genes(normalised: DataFrame, n_bins: int = 20, min_mean: float = 0.0125, max_mean: float = 3.0,
                   min_disp: float = 0.5) -> DataFrame:
    """Highly variable genes by binned, standardised dispersion.

    Per study: dispersion ``log(var/mean)`` of the normalised values, ``n_bins``
    equal-width bins of ``log1p(mean)``, and z-scores of the dispersion within
    each bin (a bin of one gene scores 0).
    """
    m = gene_moments(normalised, n_cells(normalised)).filter(F.col("mean") > 0)
    m = m.withColumn("dispersion", F.log(F.col("var") / F.col("mean"))) \
        .withColumn("lm", F.log1p("mean"))
    rng = m.groupBy(*ES).agg(F.min("lm").alias("lo"), F.max("lm").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / n_bins
    bin_no = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("lm") - F.col("lo")) / width) + 1, F.lit(n_bins)))
    binned = m.join(rng, ES).withColumn("bin", bin_no)
    w = Window.partitionBy(*ES, "bin")
    sd = F.stddev_samp("dispersion").over(w)
    z = F.when(sd.isNull() | (sd == 0), F.when(F.col("dispersion").isNotNull(), F.lit(0.0))).otherwise(
        (F.col("dispersion") - F.avg("dispersion").over(w)) / sd)
    out = binned.withColumn("z", z)
    selected = (F.col("mean") > min_mean) & (F.col("mean") < max_mean) & F.coalesce(F.col("z") > min_disp,
                                                                                     F.lit(False))
    return out.select(*ES, "gene_id", "mean", "dispersion", "z", selected.alias("selected"))


def group_moments(log_values: DataFrame, groups: DataFrame) -> DataFrame:
    """Per (study, group, gene) sums over the group's cells; ``groups`` maps cell -> group."""
    return (log_values.join(groups, [*ES, "cell"])
            .groupBy(*ES, "group", "gene_id")
            .agg(F.sum("value").alias("s1"), F.sum(F.col("value") ** 2).alias("s2")))


def alike_cells(groups: DataFrame, within: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Cells that share their groups in all groupings, as one group: (experiment, species, cell, group) and what each
    such group belongs to, (experiment, species, kind, ``within``, group)."""
    belongs = F.array_sort(F.collect_list(F.struct(*within, "group"))).alias("belongs")
    cells = groups.groupBy(*ES, "cell").agg(belongs)
    kinds = cut_lineage(cells.groupBy(*ES, "belongs").agg(F.min("cell").alias("kind")))
    return (cells.join(kinds, [*ES, "belongs"]).select(*ES, "cell", F.col("kind").alias("group")),
            kinds.select(*ES, "kind", F.explode("belongs").alias("b")).select(*ES, "kind", "b.*"))


def find_markers(normalised: DataFrame, groups: DataFrame, n: int = 100, within: tuple[str, ...] = ()) -> DataFrame:
    """Top ``n`` genes per group against all other grouped cells by the overestimated-variance t-score.

    ``t = (m_g - m_r) / sqrt(v_g/n_g + v_r/n_g)`` on ``log1p`` values with zeros
    counted; genes where ``t`` is undefined are skipped.  The rest's sums are the
    study totals minus the group's, so no pair of cells is ever formed.  Columns
    of ``groups`` named in ``within`` (a clustering's resolution, say) part it into
    groupings that are compared each by itself.  Cells that are together in all of
    them are summed once, not once for each grouping.
    """
    keys = [*ES, *within]
    x = normalised.select(*ES, "cell", "gene_id", F.log1p("value").alias("value"))
    sizes = groups.groupBy(*keys, "group").agg(F.count("*").alias("n_g"))
    total_n = sizes.groupBy(*keys).agg(F.sum("n_g").alias("n_all"))
    if within:
        alike, belongs = alike_cells(groups, within)
        sums = group_moments(x, alike).withColumnRenamed("group", "kind")
        per_group = (sums.join(belongs, [*ES, "kind"]).groupBy(*keys, "group", "gene_id")
                     .agg(F.sum("s1").alias("s1"), F.sum("s2").alias("s2")))
    else:
        per_group = group_moments(x, groups)
    per_group = cut_lineage(per_group)  # read twice
    totals = per_group.groupBy(*keys, "gene_id").agg(F.sum("s1").alias("t1"), F.sum("s2").alias("t2"))
    pairs = (totals.join(sizes.join(total_n, keys), keys)
             .join(per_group, [*keys, "group", "gene_id"], "left")
             .fillna(0.0, ["s1", "s2"]))
    n_g = F.col("n_g")
    n_r = F.col("n_all") - n_g
    m_g = F.col("s1") / n_g
    m_r = (F.col("t1") - F.col("s1")) / n_r
    v_g = (F.col("s2") - n_g * m_g * m_g) / (n_g - 1)
    v_r = ((F.col("t2") - F.col("s2")) - n_r * m_r * m_r) / (n_r - 1)
    denom = F.sqrt(F.greatest(v_g, F.lit(0.0)) / n_g + F.greatest(v_r, F.lit(0.0)) / n_g)
    scored = (pairs.filter((n_g > 1) & (n_r > 1))
              .withColumn("t", (m_g - m_r) / denom)
              .filter((denom > 0) & F.col("t").isNotNull() & ~F.isnan("t")))
    rank = F.row_number().over(Window.partitionBy(*keys, "group").orderBy(F.desc("t"), "gene_id"))
    return (scored.withColumn("rank", rank).filter(F.col("rank") <= n)
            .select(*keys, "group", "gene_id", "t", F.col("rank").cast("int").alias("rank")))


def group_stats(normalised: DataFrame, groups: DataFrame) -> DataFrame:
    """Mean and median per (study, group, gene) over all of the group's cells, zeros included.

    The median is an order statistic over the stored values, shifted by the number of zeros.  Values get their
    positions from one sort of the whole table by ranges, so a gene that millions of cells of a group show is spread
    over many tasks.
    """
    key = [*ES, "group", "gene_id"]
    vals = normalised.join(groups, [*ES, "cell"])
    ranked = positional_index(vals, key, ["value", "cell"], "pos")
    sizes = groups.groupBy(*ES, "group").agg(F.count("*").alias("n_cells"))
    stored = ranked.groupBy(*key).agg(F.count("*").alias("nnz")).join(sizes, [*ES, "group"])
    return _median_and_mean(ranked.join(stored, key))


def expression_atlas(normalised: DataFrame, cells: DataFrame) -> DataFrame:
    """Mean expression per species, cell-type term and gene over all studies, cells without the gene as zero.

    ``cells`` gives the ``term_id`` of each cell. Genes that no cell of a term shows have no row.
    """
    sizes = cells.groupBy("species", "term_id").agg(F.count_distinct("experiment").alias("n_studies"),
                                                    F.count("*").alias("n_cells"))
    sums = (normalised.join(cells, [*ES, "cell"]).groupBy("species", "term_id", "gene_id")
            .agg(F.count_if(F.col("value") > 0).alias("n_detected"), F.sum("value").alias("total")))
    return (sums.join(sizes, ["species", "term_id"])
            .select("species", "term_id", "gene_id", "n_studies", "n_cells", "n_detected",
                    (F.col("total") / F.col("n_cells")).alias("mean")))


def _median_and_mean(ranked: DataFrame) -> DataFrame:
    """A value at overall rank r is 0 while r is within the zeros, else the (r - zeros)-th non-zero."""
    zeros = F.col("n_cells") - F.col("nnz")
    lo = F.floor((F.col("n_cells") + 1) / 2) - zeros
    hi = F.floor(F.col("n_cells") / 2) + 1 - zeros
    agg = (ranked.groupBy(*ES, "group", "gene_id")
           .agg(F.sum("value").alias("s"), F.first("n_cells").alias("n_cells"),
                F.max(F.when(F.col("pos") == lo, F.col("value"))).alias("v_lo"),
                F.max(F.when(F.col("pos") == hi, F.col("value"))).alias("v_hi")))
    return agg.select(*ES, "group", "gene_id", (F.col("s") / F.col("n_cells")).alias("mean"),
                      ((F.coalesce("v_lo", F.lit(0.0)) + F.coalesce("v_hi", F.lit(0.0))) / 2).alias("median"),
                      F.col("n_cells").cast("bigint").alias("n_cells"))


def regression_fit(normalised: DataFrame, raw: DataFrame, genes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Least-squares fit of ``log1p`` expression on each cell's raw total, per selected gene.

    Returns ``(cells, fits)``: ``cells`` is ``(experiment, species, cell, t)``
    and ``fits`` holds per gene ``a``, ``b`` and the mean and sample standard
    deviation of the residuals over all cells.  Everything comes from sums
    over stored entries and per-study sums over cells, in closed form, so the
    dense residual matrix is never needed to fit or to scale.
    """
    cells = raw.groupBy(*ES, "cell").agg(F.sum("value").alias("t"))
    per_study = cells.groupBy(*ES).agg(F.count("*").alias("n"), F.sum("t").alias("st"),
                                       F.sum(F.col("t") * F.col("t")).alias("stt"))
    y = (normalised.join(genes.select(*ES, "gene_id"), [*ES, "gene_id"], "left_semi")
         .select(*ES, "cell", "gene_id", F.log1p("value").alias("y"))
         .join(cells, [*ES, "cell"]))
    sums = y.groupBy(*ES, "gene_id").agg(F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"),
                                         F.sum(F.col("y") * F.col("t")).alias("syt"))
    g = (genes.select(*ES, "gene_id").join(sums, [*ES, "gene_id"], "left").fillna(0.0, ["sy", "syy", "syt"])
         .join(per_study, ES))
    n, st, stt, sy, syy, syt = (F.col(c) for c in ["n", "st", "stt", "sy", "syy", "syt"])
    den = n * stt - st * st
    b = F.when(den != 0, (n * syt - st * sy) / den).otherwise(F.lit(0.0))
    fits = g.withColumn("b", b).withColumn("a", (sy - F.col("b") * st) / n)
    a, b = F.col("a"), F.col("b")
    sr = sy - n * a - b * st
    srr = syy + n * a * a + b * b * stt - 2 * a * sy - 2 * b * syt + 2 * a * b * st
    mean_r = sr / n
    var_r = F.when(n > 1, (srr - n * mean_r * mean_r) / (n - 1))
    fits = fits.select(*ES, "gene_id", "a", "b", mean_r.alias("mean_r"),
                       F.sqrt(F.greatest(var_r, F.lit(0.0))).alias("sd_r"))
    return cells, fits


def residuals(normalised: DataFrame, cells: DataFrame, fits: DataFrame) -> DataFrame:
    """Dense residuals ``y - (a + b t)`` for every (cell, selected gene) of a study, zeros included.

    The dense table is formed by joining all cells with the per-study table of
    selected genes (bounded by the gene count) and then the stored entries.
    """
    grid = cells.join(fits, ES)
    y = normalised.select(*ES, "cell", "gene_id", F.log1p("value").alias("y"))
    return (grid.join(y, [*ES, "cell", "gene_id"], "left")
            .withColumn("residual", F.coalesce("y", F.lit(0.0)) - F.col("a") - F.col("b") * F.col("t")))


def scale(resid: DataFrame, max_value: float | None = None) -> DataFrame:
    """Per-gene z-score of residuals (sample sd); a gene with sd 0 gives 0; optional clip to ±max_value."""
    z = F.when(F.col("sd_r") > 0, (F.col("residual") - F.col("mean_r")) / F.col("sd_r")).otherwise(F.lit(0.0))
    if max_value is not None:
        z = F.least(F.greatest(z, F.lit(-float(max_value))), F.lit(float(max_value)))
    return resid.withColumn("scaled", z)
