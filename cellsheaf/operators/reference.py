"""Reference annotation: GTF features, transcript records, transcript-to-gene map and gene table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPIKE_FILE = "ercc.fa"
CONTAMINANT_FILE = "contaminants.fa"
SPIKE_PREFIX = "ERCC-"


def attribute_map(attributes):
    """``key "value";`` pairs as a map; the first of repeated keys (such as ``tag``) wins."""
    parts = F.filter(F.transform(F.split(attributes, ";"), lambda x: F.trim(x)), lambda x: x != "")
    pairs = F.transform(parts, lambda x: F.struct(
        F.regexp_extract(x, r"^(\S+)", 1).alias("k"),
        F.regexp_replace(F.regexp_replace(x, r"^\S+\s*", ""), r'^"|"$', "").alias("v")))
    keys = F.transform(pairs, lambda p: p["k"])
    first = F.filter(pairs, lambda p, i: F.array_position(keys, p["k"]) == i + 1)
    return F.map_from_entries(first)


def read_features(gtf: DataFrame) -> DataFrame:
    """Typed GTF rows with an attribute map and the gene and transcript ids copied out."""
    rows = gtf.withColumn("attrs", attribute_map(F.col("attributes")))
    return rows.select("feature_key", "file_name", "seqname", "feature", "start", "end", "strand",
                       F.try_element_at("attrs", F.lit("gene_id")).alias("gene_id"),
                       F.try_element_at("attrs", F.lit("transcript_id")).alias("transcript_id"), "attrs")


def _header_field(name: str):
    v = F.regexp_extract("header", rf"(?:^|\s){name}:(\S+)", 1)
    return F.when(v != "", v)


def read_sequences(cdna: DataFrame) -> DataFrame:
    """Id, gene (version removed), biotype, symbol and length of each transcript record."""
    gene = F.regexp_replace(_header_field("gene"), r"\.\d+$", "")
    return cdna.select(F.regexp_extract("header", r"^(\S+)", 1).alias("id"), "file_name",
                       gene.alias("gene_id"), _header_field("gene_biotype").alias("biotype"),
                       _header_field("gene_symbol").alias("symbol"), F.length("seq").cast("bigint").alias("length"))


def species_of_file(col: str = "file_name"):
    """``homo_sapiens.cdna.fa.gz`` -> ``homo_sapiens``; null for spike-in and contaminant files."""
    s = F.regexp_extract(col, r"^([^.]+)\.(?:cdna|annotation)\.", 1)
    return F.when(s != "", s)


def is_mito(chrom, biotype):
    return (F.coalesce(F.lower(chrom).isin("mt"), F.lit(False)) |
            F.coalesce(F.lower(biotype).startswith("mt_"), F.lit(False)))


def gene_annotation(features: DataFrame) -> DataFrame:
    """One row per gene from the gene lines: name (null when the attribute is missing), biotype,
    chromosome and mitochondrial flag."""
    genes = features.filter(F.col("feature") == "gene")
    first = (genes.groupBy("gene_id")
             .agg(F.min_by(F.struct(F.try_element_at("attrs", F.lit("gene_name")).alias("gene_name"),
                                    F.try_element_at("attrs", F.lit("gene_biotype")).alias("biotype"),
                                    F.col("seqname").alias("chrom")), "feature_key").alias("g")))
    return (first.select("gene_id", "g.gene_name", "g.biotype", "g.chrom")
            .withColumn("mito", is_mito(F.col("chrom"), F.col("biotype")))
            .filter(F.col("gene_id").isNotNull()))


def transcript_to_gene(features: DataFrame, sequences: DataFrame) -> DataFrame:
    """Versioned transcript -> gene from the annotation, plus transcripts known only from
    species FASTA headers; the annotation wins, and a transcript without a gene maps to itself."""
    tx = features.filter(F.col("feature") == "transcript")
    version = F.try_element_at("attrs", F.lit("transcript_version"))
    annotated = (tx.select(F.when(version.isNotNull(), F.concat_ws(".", "transcript_id", version))
                           .otherwise(F.col("transcript_id")).alias("transcript_id"),
                           F.col("gene_id").alias("gtf_gene"), "feature_key")
                 .filter(F.col("transcript_id").isNotNull())
                 .groupBy("transcript_id").agg(F.min_by("gtf_gene", "feature_key").alias("gtf_gene")))
    fasta = (sequences.filter(species_of_file().isNotNull())
             .groupBy(F.col("id").alias("transcript_id")).agg(F.min("gene_id").alias("fasta_gene")))
    both = annotated.join(fasta, "transcript_id", "full")
    return both.select("transcript_id", F.coalesce("gtf_gene", "fasta_gene", "transcript_id").alias("gene_id"))


def reference_tables(features: DataFrame, sequences: DataFrame) -> DataFrame:
    """Transcript -> gene with the gene's annotation attached."""
    return (transcript_to_gene(features, sequences)
            .join(gene_annotation(features), "gene_id", "left")
            .select("transcript_id", "gene_id", "gene_name", "biotype", "chrom",
                    F.coalesce("mito", F.lit(False)).alias("mito")))


def add_spikes(sequences: DataFrame) -> DataFrame:
    """Each species' records plus every spike-in record, tagged with the species.

    Species references join the spike-in set by its name, so each species
    gets one copy of the (fixed-size) spike-in records.
    """
    species_rows = sequences.select(species_of_file().alias("species"), F.col("id").alias("record_id"),
                                    F.lit(False).alias("is_spike"), "length").filter(F.col("species").isNotNull())
    sets = species_rows.select("species").distinct().withColumn("spike_set", F.lit(SPIKE_FILE))
    spikes = sequences.filter(F.col("file_name") == SPIKE_FILE).select(
        F.lit(SPIKE_FILE).alias("spike_set"), F.col("id").alias("record_id"), F.lit(True).alias("is_spike"), "length")
    spiked = sets.join(spikes, "spike_set").drop("spike_set")
    return species_rows.unionByName(spiked)


EXON = "struct<offset:bigint,start:bigint,end:bigint>"


def exon_structure(features: DataFrame) -> DataFrame:
    """Exons with the transcript, gene, chromosome and strand, and where they begin in the transcript.

    ``offset`` counts the transcript's bases before the exon, in the direction in which it is read.
    """
    ex = features.filter(F.col("feature") == "exon")
    version = F.try_element_at("attrs", F.lit("transcript_version"))
    along = F.when(F.col("strand") == "-", -F.col("end")).otherwise(F.col("start"))
    before = Window.partitionBy("transcript_id").orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
    return (ex.select("seqname", "strand", "gene_id", "start", "end",
                      F.when(version.isNotNull(), F.concat_ws(".", "transcript_id", version))
                      .otherwise(F.col("transcript_id")).alias("transcript_id"))
            .withColumn("offset", F.coalesce(F.sum(F.col("end") - F.col("start") + 1).over(before), F.lit(0))))


def genome_position(exons: Column, strand: Column, position: Column) -> Column:
    """The genome's position of a transcript's base, counted from 0; null past its end."""
    holds = lambda e: (position >= e["offset"]) & (position <= e["offset"] + e["end"] - e["start"])
    exon = F.get(F.filter(exons, holds), 0)
    into = position - exon["offset"]
    return F.when(strand == "-", exon["end"] - into).otherwise(exon["start"] + into)


def transcript_position(exons: Column, strand: Column, position: Column) -> Column:
    """The base of a transcript, counted from 0, at a position of the genome; null outside its exons."""
    exon = F.get(F.filter(exons, lambda e: (position >= e["start"]) & (position <= e["end"])), 0)
    return exon["offset"] + F.when(strand == "-", exon["end"] - position).otherwise(position - exon["start"])


def merged_introns(exons: DataFrame, flank: int) -> DataFrame:
    """(gene_id, block, seqname, strand, start, end): introns of each gene with ``flank`` bases on either side, those that
    overlap as one."""
    w = Window.partitionBy("transcript_id").orderBy("start")
    introns = (exons.withColumn("next_start", F.lead("start").over(w))
               .filter(F.col("next_start").isNotNull() & (F.col("next_start") > F.col("end") + 1))
               .select("seqname", "strand", "gene_id",
                       F.greatest(F.col("end") + 1 - flank, F.lit(1)).alias("start"),
                       (F.col("next_start") - 1 + flank).alias("end")))
    g = Window.partitionBy("gene_id").orderBy("start", "end")
    running = g.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (introns.withColumn("prev_end", F.max("end").over(running))
              .withColumn("new_block", F.coalesce(F.col("start") > F.col("prev_end"), F.lit(True)).cast("int"))
              .withColumn("block", F.sum("new_block").over(g.rowsBetween(Window.unboundedPreceding, 0))))
    return (blocks.groupBy("gene_id", "block")
            .agg(F.first("seqname").alias("seqname"), F.first("strand").alias("strand"),
                 F.min("start").alias("start"), F.max("end").alias("end")))


def spliced_intronic_reference(features: DataFrame, cdna: DataFrame, flank: int = 90) -> DataFrame:
    """What reads of a gene may come from: its spliced transcripts, and its introns with flanks.

    ``spliced`` rows list the transcript's exons in reading order with their offsets, and have its sequence where
    ``cdna`` holds one of that length. ``unspliced`` rows are one stretch of the genome each; their sequence is null, as
    it needs the genome. ``start`` and ``end`` are the outermost positions, ``length`` counts the bases of the exons.
    """
    exons = exon_structure(features)
    spliced = (exons.groupBy("transcript_id")
               .agg(F.first("gene_id").alias("gene_id"), F.first("seqname").alias("seqname"), F.first("strand").alias("strand"),
                    F.min("start").alias("start"), F.max("end").alias("end"), F.sum(F.col("end") - F.col("start") + 1).alias("length"),
                    F.array_sort(F.collect_list(F.struct("offset", "start", "end"))).cast(f"array<{EXON}>").alias("exons")))
    records = (cdna.select(F.regexp_extract("header", r"^(\S+)", 1).alias("transcript_id"), F.upper("seq").alias("seq"))
               .withColumn("length", F.length("seq").cast("bigint")).groupBy("transcript_id", "length").agg(F.min("seq").alias("seq")))
    columns = ["gene_id", "feature_id", "kind", "seqname", "strand", "start", "end", "length", "exons", "seq"]
    whole = F.array(F.struct(F.lit(0).alias("offset"), "start", "end")).cast(f"array<{EXON}>")
    introns = merged_introns(exons, flank).select(
        "gene_id", F.concat("gene_id", F.lit("-I"), F.col("block").cast("string")).alias("feature_id"), F.lit("unspliced").alias("kind"),
        "seqname", "strand", "start", "end", (F.col("end") - F.col("start") + 1).alias("length"), whole.alias("exons"),
        F.lit(None).cast("string").alias("seq"))
    return (spliced.join(records, ["transcript_id", "length"], "left").withColumn("kind", F.lit("spliced"))
            .withColumnRenamed("transcript_id", "feature_id").select(*columns).unionByName(introns))
