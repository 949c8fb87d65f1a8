"""Numbering rows in a global order without a window over the whole data.

Rows are range-partitioned on the order, sorted within each partition and
counted per partition; each partition then adds the counts of the partitions
before it. Partition and position of each row are stored before they are counted:
computed twice, adaptive execution could cut the partitions differently each time.
Only the per-partition counts (one row per partition) are
broadcast, so the work spreads over every task however the keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import materialize


def number_in_order(df: DataFrame, order: list[str], offset: Column) -> DataFrame:
    """``message_id`` = offset + 1-based position of each row in ascending ``order`` (NULL first).

    ``order`` must identify rows uniquely, so the numbering is deterministic.
    """
    sort = [F.col(c).asc_nulls_first() for c in order]
    ordered = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    marked = materialize(
        ordered.select(
            *order,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's position within the sorted partition in the lower 33.
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = marked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before")
    )
    numbered = marked.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        *order, (offset + F.col("_before") + local + 1).cast("bigint").alias("message_id")
    )
