"""Dense record ids without a global single-partition window.

Rows are range-partitioned and sorted by the id order and tagged with their
(partition, position) by ``monotonically_increasing_id``; that tagged table
is written once to the shared checkpoint folder, so a retried task can never
see a different layout, and each row's id is its partition's offset plus its
position inside the partition.  The offsets come from a table with one row per
(partition, group), whose size is bounded by the number of partitions and is
therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def assign_dense_ids(df: DataFrame, order: list[str], by: str | None = None,
                     id_col: str = "id") -> DataFrame:
    """Number rows 1..n in ``order`` (ascending, NULLs first), restarting per ``by``."""
    keys = ([by] if by else []) + list(order)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys]
    ordered = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered, "ids")
    group = [F.col(by)] if by else []
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_pid"), *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = offsets.select("_pid", *([by] if by else []), "_offset", "_first")
    joined = ordered.withColumn("_pid", part).join(F.broadcast(offsets), ["_pid"] + ([by] if by else []))
    return joined.withColumn(id_col, F.col("_offset") + F.col("_mid") - F.col("_first") + 1) \
        .drop("_pid", "_offset", "_first", "_mid")
