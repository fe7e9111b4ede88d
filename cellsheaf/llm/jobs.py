"""The operators applied to the tables of a corpus folder, whole and with production settings.

Each job is ``job(spark, root) -> DataFrame``; ``root`` holds ``documents``, ``embeddings``, ``pages`` and ``labels``
as Parquet. Tokenizer files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.llm import bpe, importance, kdtree, lattice, license_scan, packing, secret_scan, simhash, suffix_dedup, toxicity, warc
from cellsheaf.llm.common import read_table, tokenizer_file

WORD_VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"
#: A source owns what it publishes; its texts in one language are a repository of its own.
OWNER, REPOSITORY = "source", ("source", "lang")
#: Phrases that are counted wherever they stand, with the licence that each one names.
LICENCE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, root, "documents"), tokenizer_file(WORD_VOCABULARY))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return lattice.near_duplicates(read_table(spark, root, "embeddings").select("vec_id", "embedding"), 0.95)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What web archives of all pages give back for each of them."""
    return warc.archive_round_trip(read_table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest inner product, in steps of 1/64, for every twentieth embedding."""
    fine = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = read_table(spark, root, "embeddings").where(fine).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("v"))
    return kdtree.top_k(rows, F.col("vec_id") % 20 == 0, 20)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, those that only their owner has told apart from copied examples."""
    return secret_scan.secret_spans(read_table(spark, root, "documents"), F.concat_ws("/", *REPOSITORY), F.col(OWNER))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model fitted to the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    return toxicity.toxicity_scores(docs, toxicity.fit(docs, read_table(spark, root, "labels")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file(BYTE_VOCABULARY))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A sample of documents weighted towards those labelled as good, as large a share of all as good ones have of the labels."""
    labels = read_table(spark, root, "labels")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    return importance.resample(read_table(spark, root, "documents"), labels.where("quality = 1"), 1.0 if share is None else share)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document in passages of 50 bytes or more that an earlier document has."""
    return suffix_dedup.repeated_bytes(read_table(spark, root, "documents"), 50)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, two bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=2)


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names, quotes or carries a notice of."""
    return license_scan.licence_report(read_table(spark, root, "documents"), LICENCE_PHRASES)
