"""From raw documents to packed training sequences.

``STAGES`` are applied in order, each to all that the one before has kept. Every stage's result is a Parquet table in
the shared folder that ``spark.checkpoint.dir`` names, so a lost executor costs no finished stage. All stages but the
last return the columns of ``documents``. Null texts count as empty, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.llm import packing, secret_scan, simhash, suffix_dedup, toxicity
from cellsheaf.llm.common import read_table, tokenizer_file
from cellsheaf.llm.jobs import BYTE_VOCABULARY, OWNER, REPOSITORY
from cellsheaf.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below one half by a model fitted to the labelled ones; all of them without usable labels."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, root, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates; rows that share it all stay, and so do
    all rows without a doc_id."""
    kept = simhash.near_duplicates(docs, shingle=3, radius=2).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier one has; ``n_chars`` follows the text."""
    cut = suffix_dedup.drop_repeats(docs, 50)
    return cut.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with live credentials masked; ``n_chars`` follows the text. Owners are counted over all documents, as the
    stages before have taken out most copies of an example."""
    masked = secret_scan.mask_live_secrets(docs, F.concat_ws("/", *REPOSITORY), F.col(OWNER), read_table(spark, root, "documents"))
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
