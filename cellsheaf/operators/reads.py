"""Read cleaning: quality filters and trimming on FASTQ records, mates kept or dropped together.

A pair is the records of one ``(run, record_no)``.  Decisions that apply to
a pair use a window over that key, which holds at most the mates of one read,
so the hot run that holds a large share of reads is still spread over many
tasks by ``record_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.functions.text import run_name

PHRED_OFFSET = 33
PAIR = ["run", "record_no"]


def unique_records(reads: DataFrame) -> DataFrame:
    """Exact repeats once (copies share their ``read_key``)."""
    return reads.dropDuplicates(["read_key"])


def _char_class(lo: int, hi: int) -> str:
    return f"[\\x{lo:02X}-\\x{hi:02X}]"


def count_quality_at_least(qual, q: int, offset: int = PHRED_OFFSET):
    """Number of bases whose quality (code minus offset) is at least ``q``."""
    low = _char_class(0x00, offset + q - 1) if offset + q - 1 >= 0 else None
    return F.length(F.regexp_replace(qual, low, "")) if low else F.length(qual)


def pair_all(flag) -> F.Column:
    """True when ``flag`` holds for every mate of the record's pair."""
    return F.bool_and(flag).over(Window.partitionBy(*PAIR))


def passes_quality(q: int = 10, p: float = 50.0) -> F.Column:
    """Whether at least ``p`` percent of a record's bases have quality ``q`` or more."""
    return count_quality_at_least(F.col("qual"), q) * 100 >= F.lit(p) * F.length("qual")


def filter_read_quality(reads: DataFrame, q: int = 10, p: float = 50.0) -> DataFrame:
    """Records with at least ``p`` percent of bases at quality >= ``q``; a pair is kept only if every mate passes."""
    r = unique_records(reads)
    return r.withColumn("ok", passes_quality(q, p)).withColumn("pair_ok", pair_all(F.col("ok"))).filter("pair_ok").drop("ok", "pair_ok")


def trim_read_quality(reads: DataFrame, t: int = 10, min_len: int = 33) -> DataFrame:
    """Cut the longest suffix of bases below quality ``t``; drop pairs with a mate shorter than ``min_len``."""
    r = unique_records(reads)
    tail = F.regexp_extract("qual", _char_class(0x21, PHRED_OFFSET + t - 1) + "*$", 0)
    keep = F.length("qual") - F.length(tail)
    trimmed = (r.withColumn("n", keep)
               .withColumn("seq", F.substring("seq", F.lit(1), F.col("n")))
               .withColumn("qual", F.substring("qual", F.lit(1), F.col("n"))))
    return (trimmed.withColumn("pair_ok", pair_all(F.col("n") >= min_len)).filter("pair_ok")
            .drop("n", "pair_ok"))


def trim_poly_at(cdna: DataFrame, min_run: int = 8, min_len: int = 33) -> DataFrame:
    """Cut a trailing run of at least ``min_run`` A and a leading run of T (case-sensitive), with their
    quality characters; drop pairs with a mate shorter than ``min_len``."""
    head = F.length(F.regexp_extract("seq", f"^T{{{min_run},}}", 0))
    tail = F.length(F.regexp_extract("seq", f"A{{{min_run},}}$", 0))
    r = (cdna.withColumn("h", head).withColumn("t", tail)
         .withColumn("n", F.greatest(F.length("seq") - F.col("h") - F.col("t"), F.lit(0))))
    cut = (r.withColumn("seq", F.substring("seq", F.col("h") + 1, F.col("n")))
           .withColumn("qual", F.substring("qual", F.col("h") + 1, F.col("n"))))
    return cut.withColumn("pair_ok", pair_all(F.col("n") >= min_len)).filter("pair_ok").drop("h", "t", "n", "pair_ok")


BASES = ["A", "C", "G", "T", "N"]


def commonest_base() -> F.Column:
    """A record's commonest base, as a struct of its count ``n`` and the ``base``."""
    return F.greatest(*[F.struct((F.length("seq") - F.length(F.regexp_replace("seq", b, ""))).alias("n"), F.lit(b).alias("base"))
                        for b in BASES])


def is_artifact(tolerance: int = 3) -> F.Column:
    return (F.length("seq") > 0) & (commonest_base()["n"] >= F.length("seq") - tolerance)


def artifact_reads(cdna: DataFrame, tolerance: int = 3) -> DataFrame:
    """Records made of one base apart from at most ``tolerance`` others, with that base."""
    return cdna.filter(is_artifact(tolerance)).select("read_key", "run", "record_no", commonest_base()["base"].alias("base"))


def uncalled_fraction() -> F.Column:
    n = F.length("seq") - F.length(F.regexp_replace("seq", "N", ""))
    return F.try_divide(n.cast("double"), F.length("seq").cast("double"))


def uncalled_reads(reads: DataFrame, max_fraction: float = 0.05) -> DataFrame:
    """Records whose fraction of ``N`` bases exceeds ``max_fraction``."""
    return (unique_records(reads).withColumn("n_fraction", uncalled_fraction())
            .filter(F.col("n_fraction") > max_fraction)
            .select("read_key", "run", "record_no", "n_fraction"))


def judged_pairs(reads: DataFrame, droplet_runs: DataFrame, max_fraction: float = 0.05) -> DataFrame:
    """(run, record_no, clean) of every read or pair, from one pass over the records.

    A pair is clean if all of its mates pass the quality filter, none has too many uncalled bases, and no cDNA mate is
    made of one base. Barcodes of droplet runs may be.
    """
    droplet = droplet_runs.select("run").distinct().withColumn("droplet", F.lit(True))
    carries_cdna = F.col("droplet").isNull() | (F.col("mate") == 2)
    fine = (passes_quality() & ~F.coalesce(uncalled_fraction() > max_fraction, F.lit(False)) & ~(carries_cdna & is_artifact()))
    return reads.join(droplet, "run", "left").groupBy(*PAIR).agg(F.bool_and(fine).alias("clean"))


def cdna_records(reads: DataFrame, droplet_runs: DataFrame) -> DataFrame:
    """The records that carry cDNA: every plate record and mate 2 of droplet runs.

    ``droplet_runs`` lists run ids of droplet protocols (a small table).
    """
    r = unique_records(reads)
    flagged = r.join(droplet_runs.select("run").distinct().withColumn("droplet", F.lit(True)), "run", "left")
    return flagged.filter(~F.coalesce("droplet", F.lit(False)) | (F.col("mate") == 2)).drop("droplet")


def pair_barcodes(reads: DataFrame, geometry: DataFrame) -> DataFrame:
    """Cell barcode and UMI sliced from mate 1 at 0-based offsets, paired with mate 2's cDNA.

    ``geometry`` has one row per run with the offsets and sizes.  Unpaired
    records are dropped.
    """
    r = unique_records(reads)
    m1 = r.filter(F.col("mate") == 1).select("run", "record_no", F.col("seq").alias("seq1"))
    m2 = r.filter(F.col("mate") == 2).select("run", "record_no", F.col("seq").alias("cdna"),
                                             F.col("read_key").alias("cdna_key"))
    g = geometry.select("run", "barcode_offset", "barcode_size", "umi_offset", "umi_size")
    pairs = m1.join(m2, PAIR).join(g, "run")
    return pairs.select(
        "run", "record_no",
        F.substring("seq1", F.col("barcode_offset") + 1, F.col("barcode_size")).alias("barcode"),
        F.substring("seq1", F.col("umi_offset") + 1, F.col("umi_size")).alias("umi"),
        "cdna", "cdna_key")


def reconcile(reads: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run of the sheets or the reads, telling whether its delivered records are complete.

    ``n_unpaired`` counts records with one mate only (0 for single-end runs) and ``n_gaps`` the record numbers
    below the run's highest that are missing. Records are folded per record number first, so repeated rows count
    once and a run with most of the reads is spread over many tasks.
    """
    named = F.trim("run") != ""
    paired = F.col("is_droplet") | F.coalesce(F.upper("layout").contains("PAIRED"), F.lit(False))
    sheet = runs.filter(named).groupBy("run").agg(F.bool_or(paired).alias("paired")).withColumn("in_sheet", F.lit(True))
    records = (reads.withColumn("run", run_name("run")).filter(named).groupBy(*PAIR)
               .agg(F.bool_or(F.col("mate") == 1).alias("first"), F.bool_or(F.col("mate") == 2).alias("second")))
    delivered = records.groupBy("run").agg(
        F.count("*").alias("n_records"), F.count_if(F.col("first") != F.col("second")).alias("n_single"),
        (F.greatest(F.max("record_no"), F.lit(0)) - F.count_if(F.col("record_no") >= 1)).alias("n_gaps"))
    both = (sheet.join(delivered, "run", "full")
            .fillna(False, ["in_sheet", "paired"]).fillna(0, ["n_records", "n_single", "n_gaps"])
            .withColumn("n_unpaired", F.when(F.col("paired"), F.col("n_single")).otherwise(F.lit(0))))
    status = (F.when(F.col("n_records") == 0, "no_reads").when(~F.col("in_sheet"), "not_in_sheet")
              .when((F.col("n_unpaired") > 0) | (F.col("n_gaps") > 0), "incomplete").otherwise("complete"))
    return both.select("run", "in_sheet", "paired", "n_records", "n_unpaired", "n_gaps", status.alias("status"))
