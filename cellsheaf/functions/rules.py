"""Fixed rule tables of the study format.

These are small, constant-size tables (a few dozen rows at most), so they are
the only tables the library broadcasts by explicit hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Library construction protocols accepted as single-cell.
SINGLE_CELL_PROTOCOLS = ["smart-seq", "smart-seq2", "smarter", "smart-like",
                         "10xv2", "10xv3", "drop-seq", "seq-well", "10x5prime"]

# Protocols whose libraries hold many cells told apart by a barcode.
DROPLET_PROTOCOLS = ["10xv2", "10xv3", "drop-seq", "seq-well", "10x5prime",
                     "10xv1", "10xv1a", "10xv1i"]

# Accepted droplet protocols (droplet and single-cell).
ACCEPTED_DROPLET_PROTOCOLS = [p for p in SINGLE_CELL_PROTOCOLS if p in DROPLET_PROTOCOLS]

# Barcode layout defaults per droplet protocol:
# protocol -> (cell barcode size, UMI offset, UMI size); cell barcode and cDNA offsets are 0, end is 5.
BARCODE_DEFAULTS = {
    "10xv2": (16, 16, 10),
    "10x5prime": (16, 16, 10),
    "10x 3' v2": (16, 16, 10),
    "10xv3": (16, 16, 12),
    "10x 3' v3": (16, 16, 12),
    "10x 5' v1": (16, 16, 12),
    "10x 5' v2": (16, 16, 12),
    "drop-seq": (12, 12, 8),
    "seq-well": (12, 12, 8),
    # only the offsets and the end have defaults
    "10xv1": (None, None, None),
    "10xv1a": (None, None, None),
    "10xv1i": (None, None, None),
}
DEFAULT_BARCODE_OFFSET = 0
DEFAULT_CDNA_OFFSET = 0
DEFAULT_END = 5

# Logical sheet fields: field -> (normalised column name, fallback name or None).
SHEET_FIELDS = {
    "run": ("ena run", "run"),
    "organism": ("organism", None),
    "library construction": ("library construction", "library preparation"),
    "library layout": ("library layout", None),
    "single cell quality": ("single cell quality", None),
    "spike in": ("spike in", None),
    "technical replicate group": ("technical replicate group", None),
    "cdna read size": ("cdna read size", None),
    "library strand": ("library strand", None),
    "controlled access": ("controlled access", None),
    "source name": ("source name", None),
    "material type": ("material type", None),
    "single cell isolation": ("single cell isolation", None),
    "library strategy": ("library strategy", None),
    "library source": ("library source", None),
    "library selection": ("library selection", None),
    "read1 file": ("read1 file", None),
    "read2 file": ("read2 file", None),
    "index1 file": ("index1 file", None),
    "cdna read": ("cdna read", None),
    "cell barcode read": ("cell barcode read", None),
    "umi barcode read": ("umi barcode read", None),
    "cdna read offset": ("cdna read offset", None),
    "cell barcode offset": ("cell barcode offset", None),
    "cell barcode size": ("cell barcode size", None),
    "umi barcode offset": ("umi barcode offset", None),
    "umi barcode size": ("umi barcode size", None),
    "end": ("end", None),
    "hca bundle uuid": ("hca bundle uuid", None),
    "hca bundle version": ("hca bundle version", None),
    "sra uri": ("sra uri", None),
    "cell count": ("cell count", None),
    "sample": ("ena sample", None),
}

# The fields a caller of the field resolver sees by default.
RESOLVED_FIELDS = ["run", "organism", "library construction", "library layout", "single cell quality",
                   "spike in", "technical replicate group", "cdna read size"]

# The column that may repeat and carries download locations.
FASTQ_URI = "fastq uri"

# Sheet columns every study needs (logical field names; run resolves through its fallback).
REQUIRED_COLUMNS = ["run", "organism", "source name", "library strategy", "library source",
                    "library selection", "library layout", "library construction", FASTQ_URI]
# Extra columns when any protocol of the study is single-cell.
REQUIRED_SINGLE_CELL_COLUMNS = ["material type", "single cell isolation", "library strand"]

# File fields each row must fill: all protocols, then the extra ones of accepted droplet protocols.
REQUIRED_FILE_FIELDS = [FASTQ_URI]
REQUIRED_DROPLET_FILE_FIELDS = ["read1 file", "read2 file", "cdna read", "umi barcode read", "cell barcode read"]

# Values meaning "not filled" once trimmed.
MISSING_VALUES = ["", "-1", "NA"]

# Study description keys (normalised) that must be present.
REQUIRED_IDF_KEYS = ["sdrffile", "experimenttype", "experimentalfactorname", "protocolname"]
# Comment keys that may repeat; they only warn and are discarded.
REPEATABLE_IDF_KEYS = ["relatedexperiment", "additionalfile:txt", "sequencedatauri", "secondaryaccession"]
# Experiment type vocabulary (case-sensitive).
EXPERIMENT_TYPES = ["baseline", "differential", "trajectory"]
# Archive experiment types (any case) and the kind of study each names.
AE_EXPERIMENT_TYPES = {
    "rna-seq of coding rna from single cells": "single_cell",
    "single nucleus rna sequencing": "single_nucleus",
    "rna-seq of coding rna": "bulk",
}

# Cell type fields looked up, in priority order, for the tertiary view.
CELL_TYPE_FIELDS = ["inferred cell type - authors labels", "inferred cell type - ontology labels",
                    "authors inferred cell type", "cell type", "inferred cell type"]

# Change classes, most work first, and the stages each one makes stale.
CHANGE_CLASSES = ["changed_for_quantification", "changed_for_aggregation", "changed_for_tertiary",
                  "changed_for_bundling", "unchanged"]
STALE_STAGES = {
    "changed_for_quantification": ["quantification", "aggregation", "scanpy", "bundle"],
    "changed_for_aggregation": ["aggregation", "scanpy", "bundle"],
    "changed_for_tertiary": ["scanpy", "bundle"],
    "changed_for_bundling": ["bundle"],
    "unchanged": [],
}

# Chromosome names and biotype prefix marking mitochondrial genes (case ignored).
MITO_CHROMOSOMES = ["mt"]
MITO_BIOTYPE_PREFIX = "mt_"

# Louvain resolutions and t-SNE perplexities of the tertiary analysis.
CLUSTER_RESOLUTIONS = [0.1, 0.3, 0.5, 0.7, 1.0, 2.0, 3.0, 4.0, 5.0]
TSNE_PERPLEXITIES = [1, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50]

# The user that owns controlled-access data folders by default.
DEFAULT_ACCESS_USER = "svc_ingest"


def protocol_table(spark: SparkSession) -> DataFrame:
    """protocol -> is_single_cell, is_droplet, accepted droplet flag (broadcast)."""
    names = sorted(set(SINGLE_CELL_PROTOCOLS) | set(DROPLET_PROTOCOLS))
    rows = [(p, p in SINGLE_CELL_PROTOCOLS, p in DROPLET_PROTOCOLS) for p in names]
    return F.broadcast(spark.createDataFrame(rows, "protocol string, is_single_cell boolean, is_droplet boolean"))


def field_alias_table(spark: SparkSession, fields: list[str] | None = None) -> DataFrame:
    """field -> (name, priority) rows: priority 0 for the first name, 1 for the fallback."""
    rows = []
    for field in fields or list(SHEET_FIELDS):
        first, fallback = SHEET_FIELDS[field]
        rows.append((field, first, 0))
        if fallback:
            rows.append((field, fallback, 1))
    return F.broadcast(spark.createDataFrame(rows, "field string, name string, priority int"))


def barcode_defaults_table(spark: SparkSession) -> DataFrame:
    rows = [(p, DEFAULT_BARCODE_OFFSET, s, uo, us, DEFAULT_CDNA_OFFSET, DEFAULT_END)
            for p, (s, uo, us) in BARCODE_DEFAULTS.items()]
    return F.broadcast(spark.createDataFrame(
        rows, "protocol string, d_barcode_offset int, d_barcode_size int, d_umi_offset int, d_umi_size int, "
              "d_cdna_offset int, d_end int"))


def stale_stage_table(spark: SparkSession) -> DataFrame:
    rows = [(c, s) for c, stages in STALE_STAGES.items() for s in stages]
    return F.broadcast(spark.createDataFrame(rows, "change_class string, stage string"))
