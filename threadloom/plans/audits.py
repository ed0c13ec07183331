"""Counts of what each cleaning step kept and dropped, returned as small DataFrames.

Every count is an aggregate over the shared intermediates of ``ReadyBuild``; labels that
must always appear (five window groups, the funnel stages) are joined onto the counts so
that an empty group reports 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.times import TWO_DAYS_US
from threadloom.plans.ready import ReadyBuild, build_from_store

WINDOW_GROUPS = ["orphan", "no_time", "too_early", "inside", "too_late"]


def _labels(spark: SparkSession, name: str, values: list[str]) -> DataFrame:
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{name} string, _order int")


def window_group(df: DataFrame) -> DataFrame:
    """Classify live occurrences joined (left) to retained posts into the five window groups."""
    g = (
        F.when(F.col("post_id").isNull() | F.col("_post_id").isNull(), "orphan")
        .when(F.col("offset_us").isNull(), "no_time")
        .when(F.col("offset_us") < 0, "too_early")
        .when(F.col("offset_us") <= TWO_DAYS_US, "inside")
        .otherwise("too_late")
    )
    return df.withColumn("group_name", g)


def window_audit_of(b: ReadyBuild) -> DataFrame:
    spark = b.raw_comments.sparkSession
    counts = window_group(b.live_with_post).groupBy("group_name").agg(F.count(F.lit(1)).alias("comments"))
    labels = _labels(spark, "group_name", WINDOW_GROUPS)
    return (
        labels.join(counts, "group_name", "left")
        .select("group_name", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def deletion_audit_of(b: ReadyBuild) -> DataFrame:
    def counts(df: DataFrame, kind: str) -> DataFrame:
        return df.agg(
            F.count_if(F.col("deleted")).alias("excluded"),
            F.count_if(~F.col("deleted")).alias("retained"),
        ).select(F.lit(kind).alias("kind"), "excluded", "retained")

    return counts(b.wrapped_posts, "post").unionByName(counts(b.flat_comments, "comment"))


def _removal_counts(rows: DataFrame, authors: DataFrame, kind: str) -> DataFrame:
    """One row of author and row counts for one kind, from a single aggregate.

    Snapshot rows and content rows are tagged and unioned, then counted together with
    ``count_if``, so both sides are scanned once and no join of results is needed.
    """
    flagged = authors.withColumn("_x", F.col("deleted") & F.col("id").isNotNull())
    deleted_ids = flagged.where("_x").select(F.col("id").alias("_did"), F.lit(True).alias("_hit"))
    marked = rows.join(deleted_ids, rows["author_id"] == deleted_ids["_did"], "left")
    tagged = flagged.select(F.lit(True).alias("_author"), F.col("_x").alias("_flag")).unionByName(
        marked.select(F.lit(False).alias("_author"), F.col("_hit").isNotNull().alias("_flag"))
    )
    a, fl = F.col("_author"), F.col("_flag")
    return tagged.agg(
        F.count_if(a & fl).alias("authors_excluded"),
        F.count_if(a & ~fl).alias("authors_retained"),
        F.count_if(~a & fl).alias("rows_excluded"),
        F.count_if(~a & ~fl).alias("rows_retained"),
    ).select(F.lit(kind).alias("kind"), "authors_excluded", "authors_retained", "rows_excluded", "rows_retained")


def author_removal_audit_of(b: ReadyBuild) -> DataFrame:
    return _removal_counts(b.live_posts, b.post_author_snapshots, "post").unionByName(
        _removal_counts(b.window_kept, b.comment_author_snapshots, "comment")
    )


FUNNEL_STAGES = [
    "raw_posts", "wrapped_posts", "live_posts", "deleted_post_authors", "ready_posts", "ready_post_authors",
    "ready_post_communities", "raw_comments", "comments_any_depth", "comments_depth_0_5", "live_comments",
    "dropped_orphan", "dropped_no_time", "dropped_too_early", "dropped_too_late", "in_window", "at_0h",
    "at_48h", "deleted_comment_authors", "ready_comments", "ready_comment_authors",
]


def cleaning_funnel_of(b: ReadyBuild) -> DataFrame:
    """Row counts at every stage from the raw store to the ready tables. ``b`` must read comments at every depth.

    Stages that share an input are counted in one aggregate (``count_if`` per stage);
    each one-row result is unpivoted into (stage, row_count) rows and the parts are
    unioned, so all aggregates run as branches of one job.
    """
    n = F.count(F.lit(1))
    grouped = window_group(b.live_with_post)
    removal = author_removal_audit_of(b)
    one_row = [
        b.raw_posts.agg(n.alias("raw_posts")),
        b.wrapped_posts.agg(n.alias("wrapped_posts"), F.count_if(~F.col("deleted")).alias("live_posts")),
        removal.agg(
            F.max(F.when(F.col("kind") == "post", F.col("authors_excluded"))).alias("deleted_post_authors"),
            F.max(F.when(F.col("kind") == "comment", F.col("authors_excluded"))).alias("deleted_comment_authors"),
        ),
        b.ready_posts.agg(n.alias("ready_posts")),
        b.ready_post_authors.agg(n.alias("ready_post_authors")),
        b.ready_post_communities.agg(n.alias("ready_post_communities")),
        b.raw_comments.agg(n.alias("raw_comments")),
        b.all_comments.agg(n.alias("comments_any_depth")),
        b.flat_comments.agg(n.alias("comments_depth_0_5"), F.count_if(~F.col("deleted")).alias("live_comments")),
        grouped.agg(
            F.count_if(F.col("group_name") == "orphan").alias("dropped_orphan"),
            F.count_if(F.col("group_name") == "no_time").alias("dropped_no_time"),
            F.count_if(F.col("group_name") == "too_early").alias("dropped_too_early"),
            F.count_if(F.col("group_name") == "too_late").alias("dropped_too_late"),
            F.count_if(F.col("group_name") == "inside").alias("in_window"),
            F.count_if((F.col("group_name") == "inside") & (F.col("offset_us") == 0)).alias("at_0h"),
            F.count_if((F.col("group_name") == "inside") & (F.col("offset_us") == TWO_DAYS_US)).alias("at_48h"),
        ),
        b.ready_comments.agg(n.alias("ready_comments")),
        b.ready_comment_authors.agg(n.alias("ready_comment_authors")),
    ]
    def unpivot(agg: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{c}', cast(coalesce({c}, 0) as bigint)" for c in agg.columns)
        return agg.selectExpr(f"stack({len(agg.columns)}, {pairs}) as (stage, row_count)")

    counts = reduce(DataFrame.unionByName, [unpivot(a) for a in one_row])
    spark = b.raw_posts.sparkSession
    return (
        _labels(spark, "stage", FUNNEL_STAGES)
        .join(counts, "stage", "left")
        .select("stage", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


# ---- jobs over a store folder ------------------------------------------------------


def window_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Live comments by fate at the two-day window: inside, too early, too late, orphan, no time."""
    return window_audit_of(build_from_store(spark, store_dir))


def deletion_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows removed and kept by the deleted-flag filter, for posts and for comments."""
    return deletion_audit_of(build_from_store(spark, store_dir))


def author_removal_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Authors and rows removed because an author's latest snapshot is deleted."""
    return author_removal_audit_of(build_from_store(spark, store_dir, materialize=True))


def cleaning_funnel(spark: SparkSession, store_dir: str) -> DataFrame:
    """Row count at every step from the raw store to the ready tables."""
    return cleaning_funnel_of(build_from_store(spark, store_dir, materialize=True, every_depth=True))


def comment_window_join_of(b: ReadyBuild) -> DataFrame:
    return b.window_pairs.select(
        F.col("id").alias("comment_id"), "post_id", F.col("depth").cast("int"), "offset_us", "in_window"
    )


def orphan_comments_of(b: ReadyBuild) -> DataFrame:
    orphans = window_group(b.live_with_post).where(F.col("group_name") == "orphan")
    counts = orphans.groupBy("post_id").agg(F.count(F.lit(1)).alias("comments"))
    stored = b.raw_posts.select(F.col("post_id").alias("_sp")).distinct()
    return counts.join(stored, counts["post_id"] == stored["_sp"], "left").select(
        "post_id", F.col("comments").cast("long"), F.col("_sp").isNotNull().alias("post_stored")
    )


def comment_window_join(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each live comment paired with its retained post: offset from the post and window flag."""
    return comment_window_join_of(build_from_store(spark, store_dir))


def orphan_comments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Live comments whose post is not retained, grouped by the post ID they point to."""
    return orphan_comments_of(build_from_store(spark, store_dir))
