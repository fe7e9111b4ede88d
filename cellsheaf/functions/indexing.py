"""Distributed 1-based positions within groups.

A window ``row_number().over(partitionBy(group).orderBy(key))`` would sort a
whole group inside one task, and one study may hold a large share of all
cells.  Instead the keys are range-partitioned over the cluster, numbered
inside each partition, and shifted by the sizes of the earlier partitions of
the same group (a table of partitions x groups, which is small).

The numbered rows are written once and read from there: a range partitioning that
Spark computes a second time may draw its borders elsewhere, and the sizes of one
must not be added to the numbers of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsheaf.session import cut_lineage


def positional_index(df: DataFrame, group: list[str], order, name: str = "idx",
                     partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position by ``order`` (a column name or a list of sort
    columns) within ``group``; the sort keys must be distinct within a group."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [order] if isinstance(order, str) else list(order)
    ranged = (df.repartitionByRange(n, *group, *order_cols)
              .withColumn("_pid", F.spark_partition_id()))
    local = cut_lineage(ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid", *group).orderBy(*order_cols))))
    sizes = local.groupBy("_pid", *group).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (local.join(offsets, ["_pid", *group])
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))
