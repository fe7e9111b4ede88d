"""Session defaults and lineage checkpoints.

The defaults keep adaptive query execution on, so shuffle partitions are
coalesced for small inputs, skewed join partitions are split, and joins whose
small side turns out below ``autoBroadcastJoinThreshold`` at run time are
switched to broadcast joins.  Broadcasts of data-derived tables are left to
that runtime check; explicit broadcast hints are only placed on the fixed
rule tables in :mod:`cellsheaf.functions.rules`.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "cellsheaf", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage checkpoints.

    Taken from ``spark.checkpoint.dir`` when the cluster names one.  Only a
    local-mode session without that setting (tests, a laptop) gets a fresh
    folder of its own; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    folder = tempfile.mkdtemp(prefix="cellsheaf-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared checkpoint folder and read back.

    Iterative jobs call this once per pass: the plan of the next pass starts
    from files (which survive the loss of executors), and the optimizer sizes
    them from their bytes on disk instead of multiplying estimates of the
    earlier passes.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller has written, in whichever store it lies."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class PassTables:
    """The tables of an iterative job, of which only the last one stays.

    ``cut`` writes a pass as :func:`cut_lineage` does and then deletes the table of the pass before, which nothing
    reads any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = os.path.join(checkpoint_dir(spark), f"passes-{uuid.uuid4().hex}")
        self.passes = 0

    def cut(self, df: DataFrame) -> DataFrame:
        path = os.path.join(self.folder, str(self.passes))
        df.write.parquet(path)
        if self.passes:
            delete_folder(self.spark, os.path.join(self.folder, str(self.passes - 1)))
        self.passes += 1
        return self.spark.read.parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared one that nothing uses yet."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def publish(df: DataFrame, name: str, out: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written as the table ``name`` under the folder ``out`` and read back from there.

    Without ``out`` the table goes to a new folder in the shared one. An existing table is never overwritten.
    """
    spark = df.sparkSession
    path = os.path.join(out or new_folder(spark, "tables"), name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
