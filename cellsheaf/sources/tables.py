"""Reading the corpus tables.

Each table of a corpus is one Parquet dataset under a root folder.  Reading
goes through ``spark.read.parquet`` so column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["sheet_entries", "idf_lines", "fastq_reads", "library_counts", "deep_counts", "cell_labels", "cdna_records",
          "gtf_rows", "file_listing", "registry_lines", "privacy_responses", "ontology_terms"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the corpus stored under ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
