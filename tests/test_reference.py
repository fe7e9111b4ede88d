"""Exons, positions and introns of the reference annotation."""

import os

from pyspark.sql import functions as F

from cellsheaf.operators import reference as REF
from cellsheaf.plans import read_jobs

GTF = "feature_key bigint, file_name string, seqname string, feature string, start bigint, end bigint, strand string, attributes string"


def features(spark, transcripts):
    """``transcripts``: {(gene, transcript, strand): [(start, end), ...]}."""
    rows = [(i, "f", "1", "exon", s, e, strand, f'gene_id "{g}"; transcript_id "{t}";')
            for (g, t, strand), exons in transcripts.items() for i, (s, e) in enumerate(exons)]
    return REF.read_features(spark.createDataFrame(rows, GTF))


def test_exons_have_their_place_in_the_transcript(spark):
    exons = [(101, 110), (201, 205), (301, 330)]
    made_up = features(spark, {("g", "plus", "+"): exons, ("g", "minus", "-"): exons[::-1]})
    cdna = spark.createDataFrame([("plus cdna", "acgt" * 11 + "A"), ("minus cdna", "ACGT")], "header string, seq string")
    ref = REF.spliced_intronic_reference(made_up, cdna, flank=5).cache()
    got = {r["feature_id"]: r for r in ref.collect()}
    assert [tuple(e) for e in got["plus"]["exons"]] == [(0, 101, 110), (10, 201, 205), (15, 301, 330)]
    assert [tuple(e) for e in got["minus"]["exons"]] == [(0, 301, 330), (30, 201, 205), (35, 101, 110)]
    assert got["plus"]["length"] == got["minus"]["length"] == 45 and got["plus"]["seq"] == "ACGT" * 11 + "A" and got["minus"]["seq"] is None
    # the introns of both transcripts are the same two, and their flanks meet over the short exon
    introns = [r for r in got.values() if r["kind"] == "unspliced"]
    assert [(r["start"], r["end"], r["length"]) for r in introns] == [(106, 305, 200)]
    # positions lead to the genome and back
    spots = (ref.filter("kind = 'spliced'").select("exons", "strand", "length", F.explode(F.sequence(F.lit(0), F.lit(45))).alias("p"))
             .withColumn("g", REF.genome_position(F.col("exons"), F.col("strand"), F.col("p"))))
    back = spots.select("p", "g", REF.transcript_position(F.col("exons"), F.col("strand"), F.col("g")).alias("q")).collect()
    assert all(r["q"] == r["p"] if r["p"] < 45 else r["g"] is None for r in back) and len({r["g"] for r in back}) == 46


def test_exons_add_up_to_the_sequences(spark, data_dir):
    ref = read_jobs.spliced_intronic_reference(spark, os.path.join(data_dir, "sf0.001"))
    spliced = ref.filter("kind = 'spliced'").select("length", F.length("seq").alias("n"), F.aggregate(
        "exons", F.lit(0).cast("bigint"), lambda s, e: s + e["end"] - e["start"] + 1).alias("sum"))
    assert spliced.filter("length <> sum").count() == 0
    assert spliced.filter("n = length").count() > 0.9 * spliced.count()
