"""Corpus jobs over raw reads and the reference: cleaning, k-mer index, classes, UMI counts, abundance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.operators import quant as Q, reads as RD, reference as REF, runs as R, units
from cellsheaf.operators.kmers import shared_kmers
from cellsheaf.plans.corpus import Corpus
from cellsheaf.session import cut_lineage, new_folder, publish


def _reads(c: Corpus) -> DataFrame:
    return RD.unique_records(c.table("fastq_reads"))


def _run_species(c: Corpus) -> DataFrame:
    """One species and droplet flag per run of the latest sheets (runs are named as in the reads)."""
    return (c.runs.filter(F.col("run").isNotNull())
            .groupBy("run").agg(F.min("species").alias("species"), F.bool_or("is_droplet").alias("droplet")))


def _droplet_runs(c: Corpus) -> DataFrame:
    return _run_species(c).filter("droplet").select("run")


def _cdna(c: Corpus) -> DataFrame:
    return RD.cdna_records(_reads(c), _droplet_runs(c))


def _transcriptome(c: Corpus) -> DataFrame:
    """Species transcript records keyed by species name."""
    recs = c.table("cdna_records")
    return (recs.withColumn("reference", REF.species_of_file()).filter(F.col("reference").isNotNull())
            .select("reference", "record_id", "seq"))


def _t2g_from_headers(c: Corpus) -> DataFrame:
    seqs = REF.read_sequences(c.table("cdna_records")).filter(REF.species_of_file().isNotNull())
    return (seqs.filter(F.col("gene_id").isNotNull())
            .select(F.col("id").alias("transcript_id"), "gene_id").distinct())


def filter_read_quality(spark: SparkSession, root: str, q: int = 10, p: float = 50.0) -> DataFrame:
    return RD.filter_read_quality(Corpus(spark, root).table("fastq_reads"), q, p).select("read_key", "run", "mate")


def trim_read_quality(spark: SparkSession, root: str, t: int = 10, min_len: int = 33) -> DataFrame:
    return RD.trim_read_quality(Corpus(spark, root).table("fastq_reads"), t, min_len).select("read_key", "seq", "qual")


def trim_poly_at(spark: SparkSession, root: str, min_run: int = 8, min_len: int = 33) -> DataFrame:
    return RD.trim_poly_at(_cdna(Corpus(spark, root)), min_run, min_len).select("read_key", "seq", "qual")


def filter_artifact_reads(spark: SparkSession, root: str) -> DataFrame:
    return RD.artifact_reads(_cdna(Corpus(spark, root))).select("read_key", "base")


def filter_uncalled_reads(spark: SparkSession, root: str, max_fraction: float = 0.05) -> DataFrame:
    return RD.uncalled_reads(Corpus(spark, root).table("fastq_reads"), max_fraction).select("read_key", "n_fraction")


def _contaminant_hits(c: Corpus) -> DataFrame:
    contaminants = (c.table("cdna_records").filter(F.col("file_name") == REF.CONTAMINANT_FILE)
                    .select(F.col("file_name").alias("reference"), "record_id", "seq"))
    reads = _cdna(c).withColumn("reference", F.lit(REF.CONTAMINANT_FILE))
    return shared_kmers(reads, contaminants, ["read_key", "run", "record_no"], c.common_minimisers).drop("transcripts")


def filter_contaminant_reads(spark: SparkSession, root: str) -> DataFrame:
    """cDNA records sharing a 31-mer with a contaminant sequence."""
    return _contaminant_hits(Corpus(spark, root)).select("read_key", "run")


def kmer_index(spark: SparkSession, root: str) -> DataFrame:
    """Canonical 31-mer -> transcript set over each species transcriptome and the spike-ins."""
    recs = Corpus(spark, root).table("cdna_records").filter(F.col("file_name") != REF.CONTAMINANT_FILE)
    return (Q.kmer_index(recs.withColumnRenamed("file_name", "reference"))
            .withColumnRenamed("reference", "file_name"))


def _geometry(c: Corpus) -> DataFrame:
    return R.barcode_geometry(c.runs).groupBy("run").agg(
        *[F.min(x).alias(x) for x in ["barcode_offset", "barcode_size", "umi_offset", "umi_size"]])


def _barcoded(c: Corpus) -> DataFrame:
    reads = _reads(c).join(_droplet_runs(c), "run", "left_semi")
    return RD.pair_barcodes(reads, _geometry(c))


def extract_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return _barcoded(Corpus(spark, root)).select("run", "record_no", "barcode", "umi", "cdna")


def _classes(c: Corpus, cdna: DataFrame | None = None) -> DataFrame:
    cdna = cdna if cdna is not None else _cdna(c)
    with_ref = cdna.join(_run_species(c).select("run", F.col("species").alias("reference")), "run")
    return Q.read_classes(with_ref, _transcriptome(c), c.common_minimisers)


def count_umis(spark: SparkSession, root: str, cell_count: int | None = None) -> DataFrame:
    return droplet_counts(Corpus(spark, root), cell_count)


def droplet_counts(c: Corpus, cell_count: int | None = None, classes: DataFrame | None = None) -> DataFrame:
    """Distinct UMIs per droplet run, cell barcode and gene, over the reads of ``c``; ``classes`` if they are known."""
    barcoded = _barcoded(c)
    if classes is None:
        classes = _classes(c, barcoded.select("run", "record_no", F.col("cdna").alias("seq")))
    assigned = Q.single_gene_reads(classes, _t2g_from_headers(c))
    return Q.count_umis(barcoded, assigned, cell_count)


def quantify_droplet_reads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct UMIs per droplet cell barcode and gene; reads in and assigned per run go to the table ``run_statistics``."""
    c = Corpus(spark, root)
    classes = cut_lineage(_classes(c))
    publish(run_statistics(c, classes), "run_statistics", out)
    return droplet_counts(c, classes=classes)


def assign_reads(spark: SparkSession, root: str) -> DataFrame:
    """Equivalence classes per run with their read (or pair) counts."""
    return Q.equivalence_classes(_classes(Corpus(spark, root)))


def pool_technical_replicates(spark: SparkSession, root: str) -> DataFrame:
    """Read classes of all plate libraries, those of technical replicates pooled."""
    c = Corpus(spark, root)
    return Q.pool_classes(Q.equivalence_classes(_classes(c)), units.plate_libraries(c.runs))


def reconcile_reads(spark: SparkSession, root: str) -> DataFrame:
    """Delivered reads against the sample sheets: missing runs, unknown runs, missing mates and gaps."""
    c = Corpus(spark, root)
    return RD.reconcile(c.table("fastq_reads"), c.runs)


def _kept_pairs(c: Corpus) -> DataFrame:
    """(run, record_no) of the reads that cleaning keeps."""
    clean = RD.judged_pairs(_reads(c), _droplet_runs(c)).filter("clean").drop("clean")
    return clean.join(_contaminant_hits(c), ["run", "record_no"], "left_anti")


def run_statistics(c: Corpus, classes: DataFrame) -> DataFrame:
    """Reads in, kept after cleaning and assigned per run, given the reads' classes."""
    pair = ["run", "record_no"]
    judged = RD.judged_pairs(_reads(c), _droplet_runs(c))
    contaminated = _contaminant_hits(c).select(*pair).distinct().withColumn("contaminated", F.lit(True))
    assigned = classes.filter(F.size("transcripts") > 0).select(*pair, F.lit(True).alias("assigned"))
    kept = F.col("clean") & F.col("contaminated").isNull()
    return (judged.join(contaminated, pair, "left").join(assigned, pair, "left").groupBy("run")
            .agg(F.count("record_no").alias("reads_in"), F.count_if(kept).alias("kept"),
                 F.count_if(kept & F.col("assigned").isNotNull()).alias("assigned"))
            .withColumn("assigned_rate", F.try_divide(F.col("assigned").cast("double"), F.col("reads_in").cast("double"))))


def quantification_stats(spark: SparkSession, root: str) -> DataFrame:
    """Reads in, kept after cleaning and assigned per run."""
    c = Corpus(spark, root)
    return run_statistics(c, _classes(c))


def approx_barcodes_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Distinct barcodes and molecules (barcode with UMI) per droplet run.

    Counted exactly: molecules are made distinct and counted per barcode first, so a run's rows spread over many tasks.
    """
    molecules = _barcoded(Corpus(spark, root)).select("run", "barcode", "umi").distinct()
    per_barcode = molecules.groupBy("run", "barcode").agg(F.count("*").alias("molecules"))
    return per_barcode.groupBy("run").agg(F.count("barcode").alias("barcodes"), F.sum("molecules").alias("molecules"))


def _plate_cdna(c: Corpus) -> DataFrame:
    """Cleaned plate-run records: quality-filtered pairs, trimmed, without artifacts or contaminants."""
    reads = _reads(c).join(_droplet_runs(c), "run", "left_anti")
    kept = _kept_pairs(c)
    trimmed = RD.trim_poly_at(RD.trim_read_quality(reads))
    return trimmed.join(kept, ["run", "record_no"], "left_semi")


def estimate_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Estimated counts and TPM per plate library (run) and transcript."""
    return transcript_abundance(Corpus(spark, root))


def transcript_abundance(c: Corpus) -> DataFrame:
    """Estimated counts and TPM per plate run and transcript, over the reads of ``c``."""
    return Q.estimate_abundance(Q.equivalence_classes(_classes(c, _plate_cdna(c))), _lengths(c))


def _lengths(c: Corpus) -> DataFrame:
    return (REF.read_sequences(c.table("cdna_records")).filter(REF.species_of_file().isNotNull())
            .groupBy(F.col("id").alias("transcript_id")).agg(F.max("length").alias("length")))


def pooled_gene_abundance(c: Corpus) -> DataFrame:
    """Estimated counts and TPM per plate library and gene, technical replicates pooled."""
    classes = Q.pool_classes(Q.equivalence_classes(_classes(c)), units.plate_libraries(c.runs))
    t2g = REF.transcript_to_gene(REF.read_features(c.table("gtf_rows")), REF.read_sequences(c.table("cdna_records")))
    return (Q.estimate_abundance(classes, _lengths(c), Q.LIBRARY).join(t2g, "transcript_id", "left")
            .groupBy(*Q.LIBRARY, F.coalesce("gene_id", "transcript_id").alias("gene_id"))
            .agg(F.sum("est_counts").alias("est_count"), F.sum("tpm").alias("tpm")))


def quantify_plate_reads(spark: SparkSession, root: str) -> DataFrame:
    """Per plate cell (run): transcript and gene estimated counts and TPM after read cleaning."""
    return plate_counts(Corpus(spark, root))


def plate_counts(c: Corpus) -> DataFrame:
    """Transcript and gene estimated counts and TPM per plate run, over the reads of ``c``."""
    tx = cut_lineage(transcript_abundance(c))  # read twice
    t2g = REF.transcript_to_gene(REF.read_features(c.table("gtf_rows")), REF.read_sequences(c.table("cdna_records")))
    genes = (tx.join(t2g, "transcript_id", "left").withColumn("gene_id", F.coalesce("gene_id", "transcript_id"))
             .groupBy("run", "gene_id").agg(F.sum("est_counts").alias("est_counts"), F.sum("tpm").alias("tpm")))
    return (tx.select("run", F.lit("transcript").alias("level"), F.col("transcript_id").alias("feature_id"),
                      "est_counts", "tpm")
            .unionByName(genes.select("run", F.lit("gene").alias("level"), F.col("gene_id").alias("feature_id"),
                                      "est_counts", "tpm")))


def read_features(spark: SparkSession, root: str) -> DataFrame:
    return REF.read_features(Corpus(spark, root).table("gtf_rows")).drop("file_name")


def read_sequences(spark: SparkSession, root: str) -> DataFrame:
    return REF.read_sequences(Corpus(spark, root).table("cdna_records"))


def build_reference_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each transcript with its gene's annotation; the tables ``transcript_to_gene`` and ``gene_annotation`` are written."""
    c = Corpus(spark, root)
    features, sequences = REF.read_features(c.table("gtf_rows")), REF.read_sequences(c.table("cdna_records"))
    out = out or new_folder(spark, "reference")
    publish(REF.transcript_to_gene(features, sequences), "transcript_to_gene", out)
    publish(REF.gene_annotation(features), "gene_annotation", out)
    return REF.reference_tables(features, sequences)


def gene_annotation(spark: SparkSession, root: str) -> DataFrame:
    return REF.gene_annotation(REF.read_features(Corpus(spark, root).table("gtf_rows")))


def add_spikes(spark: SparkSession, root: str) -> DataFrame:
    return REF.add_spikes(REF.read_sequences(Corpus(spark, root).table("cdna_records")))


def spliced_intronic_reference(spark: SparkSession, root: str) -> DataFrame:
    """Spliced transcripts with their exons, and the introns of every gene."""
    c = Corpus(spark, root)
    return REF.spliced_intronic_reference(REF.read_features(c.table("gtf_rows")), c.table("cdna_records"))
