"""Streaming ingest of arriving sample-sheet revisions.

Sheet cells arrive as a stream (a folder of Parquet files). What has been seen of each study is keyed state in Spark's
state store (:mod:`cellsheaf.streaming.study_state`), so a micro-batch reads no earlier cells. The revisions that a
micro-batch changes are validated and compared with the ones before them, and the results go to tables with one folder
for each micro-batch, which a replay after a restart overwrites. Offsets and state lie in the stream's checkpoint.

The highest revision counts: a late older one never replaces it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsheaf.operators import changes as CH, checks
from cellsheaf.operators.fields import normalise_runs, sheet_rows
from cellsheaf.session import checkpoint_dir, delete_folder
from cellsheaf.sources.sheets import with_names
from cellsheaf.streaming import study_state as ST

#: Keyed state with several values to a key needs this store.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

#: Bytes of arriving files that one micro-batch takes at most; a larger file is a micro-batch of its own.
BATCH_BYTES = 256 << 20

#: Tables of the stream, and the key of which the last micro-batch's rows count.
TABLES = {"snapshot": ["experiment"], "verdicts": ["experiment", "revision"], "revision_changes": ["experiment", "revision"],
          "violations": ["experiment", "revision"]}


def _write_batch(workdir: str) -> Callable[[DataFrame, int], None]:
    """Writes the results of the revisions that a micro-batch changes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        def put(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(os.path.join(workdir, name, f"batch={batch_id}"))

        spark = batch.sparkSession
        # several tables follow from the batch, and computing it twice would update the state twice
        sent = os.path.join(workdir, f"sent-{uuid.uuid4().hex}")
        batch.write.parquet(sent)
        rows = spark.read.parquet(sent).withColumn("modified_at", F.timestamp_micros("modified_us"))
        put(rows.filter("part is null").select("experiment", F.col("revision").alias("current_revision"), "modified_at", "n_rows",
                                               "n_columns", "revisions_seen"), "snapshot")
        cells = rows.filter("part is not null")
        # every rule reads these two
        named = with_names(cells).persist()
        runs = normalise_runs(sheet_rows(named).withColumn("raw_run", F.col("run"))).persist()
        changed = cells.filter(F.col("part") == ST.CHANGED).select("experiment", "revision").distinct()
        keys = ["experiment", "revision"]
        found = checks.sheet_violations(named, runs).join(changed, keys, "left_semi").persist()
        put(found, "violations")
        put(checks.verdicts(changed, found), "verdicts")
        compared = cells.filter(F.col("part") != ST.BEFORE).select(*keys).distinct()
        put(CH.revision_changes(CH.unit_views(CH.view_lines(runs, named))).join(compared, keys, "left_semi"), "revision_changes")
        for table in (named, runs, found):
            table.unpersist()
        delete_folder(spark, sent)
    return write


def current(spark: SparkSession, workdir: str, name: str) -> DataFrame:
    """One of ``TABLES`` as it stands: each key's rows come from the last micro-batch that wrote it."""
    keys = TABLES[name]
    rows = spark.read.parquet(os.path.join(workdir, name))
    # a revision that has been mended has a verdict and no violations
    written = spark.read.parquet(os.path.join(workdir, "verdicts")) if name == "violations" else rows
    return rows.join(written.groupBy(*keys).agg(F.max("batch").alias("batch")), [*keys, "batch"], "left_semi").drop("batch")


def run_stream(spark: SparkSession, source_dir: str, workdir: str, name_glob: str = "*.parquet",
               batch_bytes: int = BATCH_BYTES) -> None:
    """Ingest every file, or folder of files, of ``source_dir`` that matches ``name_glob``.

    Files that wait together are taken together, up to ``batch_bytes``. A revision that lies in many files is then judged
    once and not once for each file.

    ``workdir`` holds the stream's checkpoint and its tables; running again with the same ``workdir`` resumes from the
    checkpoint and processes only new files.
    """
    source = os.path.join(source_dir, name_glob)
    schema = spark.read.parquet(source).schema
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    # each partition keeps a store of its own, so more of them than cores only cost time; a restart keeps the first number
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    cells = (session.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(source)
             .select("experiment", "revision", "entry_key", F.unix_micros(F.col("modified_at").cast("timestamp")).alias("modified_us"), "row_no",
                     "col_no", "header", "value"))
    (cells.groupBy("experiment").transformWithStateInPandas(ST.StudyRevisions(), ST.OUTPUT, "Update", "None")
     .writeStream.outputMode("update").foreachBatch(_write_batch(workdir))
     .option("checkpointLocation", os.path.join(workdir, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


def new_workdir(spark: SparkSession) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"sheet-updates-{uuid.uuid4().hex}")
