"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.session import cut_lineage


def byte_shards(docs: DataFrame, size: Column, shards: int, keep: dict[str, Column]) -> DataFrame:
    """Cut ``docs``, in stored order, into ``shards`` contiguous runs of near-equal total size.

    Only ``keep`` (narrow columns by output name) and the size travel; texts are read once
    and never shuffled. Every input partition is summed, the totals are turned into
    prefix sums, and a row goes to the shard in which the middle of its bytes falls, so a
    shard misses its target by less than one row's size at either end.

    Returns the ``keep`` columns, ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (the
    row's place in its shard, from 0 without gaps). A null size counts as 0; an empty input
    gives an empty result; equal rows each get a slot; if all sizes are 0, all rows go to
    shard 0. Other columns of ``docs`` are not looked at, whatever their names.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = cut_lineage(
        docs.select(
            *(c.alias(n) for n, c in zip(names, keep.values())),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-sizes",
    )
    # One row per input partition: small enough for one task at any corpus size.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
        )
    )
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        rows.withColumns({"through": F.sum("size").over(within), "nth": F.row_number().over(within)})
        .join(parts, "part")
        .withColumns(
            {
                "middle": (2 * (F.col("bytes_before") + F.col("through")) - F.col("size")).cast("decimal(38,0)"),
                "place": F.col("rows_before") + F.col("nth") - 1,
            }
        )
        .withColumn("shard", F.coalesce(F.least(F.lit(shards - 1), F.floor(F.try_divide(F.col("middle") * shards, 2 * F.col("total")))), F.lit(0)).cast("int"))
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    # ``starts`` has one row per shard, so its size is set by the caller, not the data.
    return placed.join(F.broadcast(starts), "shard").select(
        *(F.col(n).alias(out) for n, out in zip(names, keep)), "size", "shard", (F.col("place") - F.col("start")).alias("slot")
    )
