"""Global 1-based positions in a total order, without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single partition. Here the rows are range-partitioned and sorted by Spark,
each row learns its index inside its partition from
``monotonically_increasing_id`` (partition index in the upper bits, row index
in the lower 33 bits), and the offset of each partition comes from the row
counts of the earlier partitions: a table with one row per partition, small
by construction and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmpulse.sources.tables import store_table


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``df`` plus ``name`` = 1-based rank in ``order``, which must be a total order."""
    sorted_rows = store_table(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)),
        "sorted-rows",
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_index") + 1).cast("bigint"))
        .drop("_part", "_index", "_offset")
    )
