"""The progress ledger: one row per post id with two done flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAGS = {"post": "post_fetched", "comment": "comment_fetched"}


def ledger_seed(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Existing rows unchanged plus every new distinct listed id with both flags false."""
    new = (
        ids.select("post_id").distinct()
        .join(ledger.select("post_id"), "post_id", "left_anti")
        .select("post_id", F.lit(False).alias("post_fetched"), F.lit(False).alias("comment_fetched"))
    )
    return ledger.select("post_id", "post_fetched", "comment_fetched").unionByName(new)


def ledger_pending(ledger: DataFrame, kind: str | None = None, limit: int | None = None) -> DataFrame:
    """(kind, post_id) for every pending flag; optionally the ``limit`` smallest ids per kind."""
    kinds = [kind] if kind is not None else list(FLAGS)
    for k in kinds:
        if k not in FLAGS:
            raise ValueError(f"unknown ledger flag kind: {k!r} (expected one of {sorted(FLAGS)})")
    parts = [ledger.where(~F.col(FLAGS[k])).select(F.lit(k).alias("kind"), "post_id") for k in kinds]
    if limit is not None:
        parts = [p.orderBy("post_id").limit(limit) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_mark(ledger: DataFrame, done_ids: DataFrame, kind: str) -> DataFrame:
    """Set one flag for the ids in ``done_ids`` (column post_id); unknown ids add nothing."""
    flag = FLAGS[kind]
    done = done_ids.select(F.col("post_id").alias("_done")).where(F.col("_done").isNotNull()).distinct()
    marked = ledger.join(done, ledger["post_id"] == done["_done"], "left")
    return marked.select(
        "post_id",
        *[
            (F.col(f) | F.col("_done").isNotNull()).alias(f) if f == flag else F.col(f)
            for f in ("post_fetched", "comment_fetched")
        ],
    )


def ledger_reopen(ledger: DataFrame, lost_ids: DataFrame, kind: str) -> DataFrame:
    """Clear one flag for the ids in ``lost_ids`` (column post_id), so that they are fetched again."""
    flag = FLAGS[kind]
    lost = lost_ids.select(F.col("post_id").alias("_lost")).where(F.col("_lost").isNotNull()).distinct()
    return ledger.join(lost, ledger["post_id"] == lost["_lost"], "left").withColumn(flag, F.col(flag) & F.col("_lost").isNull()).drop("_lost")
