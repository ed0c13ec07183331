"""Deletion filters, the post-to-comment time window and author removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.times import TWO_DAYS_US, instant_micros
from threadloom.operators.payloads import AUTHOR_COLUMNS, author_deleted, conform_author
from threadloom.operators.snapshots import pick_per_key


def drop_deleted(df: DataFrame, flag: str = "deleted") -> DataFrame:
    return df.where(~F.col(flag))


def latest_authors(rows: DataFrame, container_col: str, author_col: str = "author") -> DataFrame:
    """Latest conformed snapshot per author id, with its ``deleted`` state.

    The latest is the greatest ``fetch_at``, ties to the larger container id as text, then
    the snapshot's own values. A null or missing author object is one null-id group.
    """
    flat = rows.select(
        *conform_author(F.col(author_col), F.col("fetch_at")),
        F.col(container_col).alias("_container"),
    )
    values = [c for c in AUTHOR_COLUMNS if c not in ("fetch_at", "id")]
    latest = pick_per_key(flat, "id", ["fetch_at", "_container"], ["fetch_at", *values])
    return latest.select(*AUTHOR_COLUMNS).withColumn("deleted", author_deleted(F.col("deleted_at")))


def drop_rows_by_deleted_authors(rows: DataFrame, authors: DataFrame, author_id_col: str = "author_id") -> DataFrame:
    """Rows whose top-level author id is not a deleted author; a null author id stays.

    The deleted-id side is usually small; adaptive execution broadcasts it when its
    measured size allows, else the anti join shuffles both sides by id.
    """
    deleted_ids = authors.where(F.col("deleted") & F.col("id").isNotNull()).select(F.col("id").alias("_deleted_id"))
    return rows.join(deleted_ids, rows[author_id_col] == deleted_ids["_deleted_id"], "left_anti")


def window_offsets(
    comments: DataFrame,
    posts: DataFrame,
    strict: bool = True,
    how: str = "inner",
) -> DataFrame:
    """Comments joined to their post with ``offset_us`` and ``in_window``.

    Times are instants (texts carry offsets), so the window is exactly 48 elapsed hours
    whatever the session time zone. In strict mode a non-null time that does not parse
    fails the job, but only for comments that meet a post; lenient mode treats it as null.
    ``how='left'`` keeps comments without a post (their post columns are null).
    """
    p = posts.select(
        F.col("id").alias("_post_id"),
        F.col("created_at").alias("_post_created_at"),
        instant_micros(F.col("created_at")).alias("_post_us"),
    )
    c = comments.withColumn("_comment_us", instant_micros(F.col("created_at")))
    joined = c.join(p, c["post_id"] == p["_post_id"], how)
    raw_offset = F.col("_comment_us") - F.col("_post_us")
    if strict:
        bad = (F.col("created_at").isNotNull() & F.col("_comment_us").isNull()) | (
            F.col("_post_created_at").isNotNull() & F.col("_post_us").isNull()
        )
        offset = F.when(
            F.col("_post_id").isNotNull() & bad,
            F.raise_error(
                F.concat(
                    F.lit("created_at is not a valid time: "),
                    F.coalesce(F.when(F.col("_comment_us").isNull(), F.col("created_at")), F.col("_post_created_at")),
                )
            ),
        ).otherwise(raw_offset)
    else:
        offset = raw_offset
    return joined.withColumn("offset_us", offset.cast("long")).withColumn(
        "in_window", F.col("offset_us").between(F.lit(0), F.lit(TWO_DAYS_US))
    )


def keep_ids_with_window_copy(live: DataFrame, in_window: DataFrame) -> DataFrame:
    """Every live occurrence whose id has some in-window copy; a null id is judged alone.

    The id set is reduced with a map-side-combining aggregate and semi-joined back, so a
    heavily repeated id is split by adaptive skew handling instead of landing in one task.
    """
    ids = in_window.where(F.col("id").isNotNull()).select("id").distinct()
    with_id = live.where(F.col("id").isNotNull()).join(ids, "id", "left_semi")
    null_ids = in_window.where(F.col("id").isNull()).select(*live.columns)
    return with_id.select(*live.columns).unionByName(null_ids)

