"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.session import cut_lineage


def numbered(rows: DataFrame, group: str, order: list[Column | str], name: str = "position") -> DataFrame:
    """``rows`` with their places 1, 2, 3, ... in ``order`` within each ``group``, which may not be null.

    A window over the group would sort a hot one in a single task. Here all rows are sorted together,
    by range, so that any number of tasks may share a group, and each task's part starts where those before it end.
    """
    keys = [F.col(group), *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    placed = cut_lineage(placed, "sorted").withColumn("_part", F.shiftright("_row", 33))
    parts = placed.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return placed.join(starts, [group, "_part"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(name))
