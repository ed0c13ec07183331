"""Engagement reports over the ready tables: per post, community and author.

All are aggregates keyed by post, community or author. Per-post reports combine comments
before joining them to their posts, so a hot thread is combined where its rows are read.
Distinct counts aggregate on (group, author) pairs first, so a large
community never collects its authors in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.functions.times import TWO_DAYS_US, instant_micros
from threadloom.plans.ready import ReadyBuild, build_from_store

US_PER_MINUTE = 60 * 1_000_000
US_PER_HOUR = 3600 * 1_000_000


def _comments_with_post(b: ReadyBuild, post_cols: list[str]) -> DataFrame:
    posts = b.ready_posts.select(F.col("id").alias("_pid"), *post_cols)
    c = b.ready_comments
    return c.join(posts, c["post_id"] == posts["_pid"], "inner")


def post_engagement_of(b: ReadyBuild) -> DataFrame:
    # comments are counted before they meet their posts, so a hot thread is combined where it is read
    us = instant_micros(F.col("created_at"))
    per_post = b.ready_comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author_id").alias("commenters"),
        F.min(us).alias("_first"),
        F.max(us).alias("_last"),
    )
    posts = b.ready_posts.select(F.col("id").alias("post_id"), "submolt_name", us.alias("_post_us"))
    return posts.join(per_post, "post_id", "left").select(
        "post_id",
        "submolt_name",
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("commenters", F.lit(0)).cast("long").alias("commenters"),
        ((F.col("_first") - F.col("_post_us")) / US_PER_MINUTE).alias("first_reply_minutes"),
        ((F.col("_last") - F.col("_post_us")) / US_PER_MINUTE).alias("last_reply_minutes"),
    )


def _community_rows(b: ReadyBuild) -> tuple[DataFrame, DataFrame]:
    posts = b.ready_posts.select("submolt_id", "author_id")
    comments = _comments_with_post(b, ["submolt_id"]).select("submolt_id", "author_id")
    return posts, comments


def community_activity_of(b: ReadyBuild) -> DataFrame:
    posts, comments = _community_rows(b)
    post_counts = posts.groupBy("submolt_id").agg(F.count(F.lit(1)).alias("posts"))
    comment_counts = comments.groupBy("submolt_id").agg(F.count(F.lit(1)).alias("comments"))
    authors = (
        posts.unionByName(comments)
        .where(F.col("author_id").isNotNull())
        .groupBy("submolt_id")
        .agg(F.count_distinct("author_id").alias("authors"))
    )
    names = b.ready_post_communities.select(F.col("id").alias("_sid"), F.col("name").alias("submolt_name"))
    out = (
        post_counts.join(comment_counts, post_counts["submolt_id"].eqNullSafe(comment_counts["submolt_id"]), "left")
        .select(post_counts["submolt_id"], "posts", "comments")
        .alias("pc")
    )
    out = out.join(authors.alias("a"), F.col("pc.submolt_id").eqNullSafe(F.col("a.submolt_id")), "left").select(
        "pc.submolt_id", "posts", "comments", "authors"
    )
    out = out.join(names, out["submolt_id"] == names["_sid"], "left")
    return out.select(
        "submolt_id",
        "submolt_name",
        F.col("posts").cast("long"),
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
    )


def author_activity_of(b: ReadyBuild) -> DataFrame:
    posts = b.ready_posts.select("author_id", F.lit(1).alias("_p"), F.lit(0).alias("_c"), instant_micros(F.col("created_at")).alias("_us"))
    comments = b.ready_comments.select(
        "author_id", F.lit(0).alias("_p"), F.lit(1).alias("_c"), instant_micros(F.col("created_at")).alias("_us")
    )
    both = posts.unionByName(comments).where(F.col("author_id").isNotNull())
    return both.groupBy("author_id").agg(
        F.sum("_p").cast("long").alias("posts"),
        F.sum("_c").cast("long").alias("comments"),
        F.timestamp_micros(F.min("_us")).alias("first_at"),
        F.timestamp_micros(F.max("_us")).alias("last_at"),
    )


def top_threads_of(b: ReadyBuild, n: int = 10) -> DataFrame:
    counts = b.ready_comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("comments"))
    posts = b.ready_posts.select(F.col("id").alias("post_id"), "title")
    ranked = (
        posts.join(counts, "post_id", "left")
        .select("post_id", "title", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"))
        .orderBy(F.col("comments").desc(), F.col("post_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("comments").desc(), F.col("post_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("thread_rank"), "post_id", "title", "comments")


def _delays(b: ReadyBuild) -> DataFrame:
    c = _comments_with_post(b, [instant_micros(F.col("created_at")).alias("_post_us"), "submolt_id"])
    return c.withColumn("delay_us", instant_micros(F.col("created_at")) - F.col("_post_us"))


def comment_delay_histogram_of(b: ReadyBuild) -> DataFrame:
    spark = b.raw_posts.sparkSession
    # a kept comment may have copies outside the window; they are no in-window delays
    d = _delays(b).where(F.col("delay_us").between(0, TWO_DAYS_US)).withColumn("delay_hour", F.floor(F.col("delay_us") / US_PER_HOUR).cast("int"))
    counts = d.groupBy("delay_hour").agg(F.count(F.lit(1)).alias("comments"))
    hours = spark.range(0, 49).select(F.col("id").cast("int").alias("delay_hour"))
    return (
        hours.join(counts, "delay_hour", "left")
        .select("delay_hour", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"))
        .orderBy("delay_hour")
    )


def incomplete_window_posts_of(b: ReadyBuild) -> DataFrame:
    first = b.raw_comments.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.min("fetch_at").alias("first_comment_fetch")
    )
    p = b.ready_posts.select(F.col("id").alias("post_id"), "created_at", instant_micros(F.col("created_at")).alias("_us"))
    j = p.join(first, "post_id", "inner")
    close_us = F.col("_us") + F.lit(TWO_DAYS_US)
    short = close_us - F.unix_micros(F.col("first_comment_fetch"))
    return j.where(short > 0).select(
        "post_id", "created_at", "first_comment_fetch", (short / US_PER_HOUR).cast("double").alias("hours_short")
    )


def author_status_conflicts_of(b: ReadyBuild) -> DataFrame:
    p = b.post_author_snapshots.where(F.col("id").isNotNull()).select(
        "id", F.col("deleted").alias("deleted_in_posts"), F.col("fetch_at").alias("post_fetch_at")
    )
    c = b.comment_author_snapshots.where(F.col("id").isNotNull()).select(
        "id", F.col("deleted").alias("deleted_in_comments"), F.col("fetch_at").alias("comment_fetch_at")
    )
    return (
        p.join(c, "id", "inner")
        .where(F.col("deleted_in_posts") != F.col("deleted_in_comments"))
        .select("id", "deleted_in_posts", "deleted_in_comments", "post_fetch_at", "comment_fetch_at")
    )


# ---- estimates for ranking at scale -------------------------------------------------

# Size of the distinct-count sketches (log2 of their slots): small groups are counted nearly
# exactly, and large ones stay well inside a 5% error bound.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch (relative rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_commenters_of(b: ReadyBuild) -> DataFrame:
    est = b.ready_comments.groupBy("post_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", DISTINCT_LG_K)).alias("commenters_est")
    )
    posts = b.ready_posts.select(F.col("id").alias("post_id"))
    return posts.join(est, "post_id", "left").select(
        "post_id", F.coalesce("commenters_est", F.lit(0)).cast("double").alias("commenters_est")
    )


def approx_community_authors_of(b: ReadyBuild) -> DataFrame:
    posts, comments = _community_rows(b)
    groups = posts.select("submolt_id").distinct()
    est = (
        posts.unionByName(comments)
        .groupBy("submolt_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", DISTINCT_LG_K)).alias("authors_est"))
    )
    return groups.join(est, groups["submolt_id"].eqNullSafe(est["submolt_id"]), "left").select(
        groups["submolt_id"], F.coalesce("authors_est", F.lit(0)).cast("double").alias("authors_est")
    )


def approx_comment_delay_quantiles_of(b: ReadyBuild) -> DataFrame:
    d = _delays(b).withColumn("delay_min", F.col("delay_us") / US_PER_MINUTE)
    q = F.percentile_approx("delay_min", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = d.groupBy("submolt_id").agg(F.count(F.lit(1)).alias("comments"), q.alias("_q"))
    return agg.select(
        "submolt_id",
        F.col("comments").cast("long"),
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_commenters_of(b: ReadyBuild, share: float = 0.01) -> DataFrame:
    """Authors with more than ``share`` of the in-window comments.

    Per-author counts combine map-side before the shuffle, so the reduced table holds one
    row per author; the threshold comes from the total row count, a single number. Counts
    are exact, which is within any counting-error bound.
    """
    rows = b.ready_comments.where(F.col("author_id").isNotNull())
    total = rows.count()
    counts = rows.groupBy("author_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > F.lit(total * share)).select(
        "author_id", F.col("n").cast("double").alias("comments_est")
    )


# ---- jobs over a store folder ------------------------------------------------------


def post_engagement(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per retained post: in-window comments, distinct commenters, first and last reply minutes."""
    return post_engagement_of(build_from_store(spark, store_dir, materialize=True))


def community_activity(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per community: retained posts, their in-window comments and distinct authors."""
    return community_activity_of(build_from_store(spark, store_dir, materialize=True))


def author_activity(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per author: retained posts, in-window comments, first and last activity."""
    return author_activity_of(build_from_store(spark, store_dir, materialize=True))


def top_threads(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ten retained posts with the most in-window comments."""
    return top_threads_of(build_from_store(spark, store_dir, materialize=True))


def comment_delay_histogram(spark: SparkSession, store_dir: str) -> DataFrame:
    """In-window comments by whole hours since their post was created (0..48)."""
    return comment_delay_histogram_of(build_from_store(spark, store_dir, materialize=True))


def incomplete_window_posts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Retained posts whose comments were first stored before their 48-hour window closed."""
    return incomplete_window_posts_of(build_from_store(spark, store_dir))


def author_status_conflicts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Authors deleted per post snapshots but live per comment snapshots, or the reverse."""
    return author_status_conflicts_of(build_from_store(spark, store_dir, materialize=True))


def approx_distinct_commenters(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated distinct commenters per retained post."""
    return approx_distinct_commenters_of(build_from_store(spark, store_dir, materialize=True))


def approx_community_authors(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated distinct authors per community over retained posts and in-window comments."""
    return approx_community_authors_of(build_from_store(spark, store_dir, materialize=True))


def approx_comment_delay_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of comment delay (minutes) per community."""
    return approx_comment_delay_quantiles_of(build_from_store(spark, store_dir, materialize=True))


def approx_top_commenters(spark: SparkSession, store_dir: str) -> DataFrame:
    """Authors holding more than 1% of the in-window comments."""
    return approx_top_commenters_of(build_from_store(spark, store_dir, materialize=True))


def _utc_day(created_at: Column) -> Column:
    return F.date_from_unix_date(F.floor(instant_micros(created_at) / F.lit(86_400 * 1_000_000)).cast("int"))


def author_activity_daily_of(b: ReadyBuild) -> DataFrame:
    """Per author and UTC day with any: retained posts and in-window comments written."""
    kinds = [
        table.select("author_id", _utc_day(F.col("created_at")).alias("activity_day"), F.lit(kind).alias("kind"))
        for kind, table in (("post", b.ready_posts), ("comment", b.ready_comments))
    ]
    rows = kinds[0].unionByName(kinds[1]).where("author_id IS NOT NULL AND activity_day IS NOT NULL")
    return rows.groupBy("author_id", "activity_day").agg(
        F.count_if(F.col("kind") == "post").alias("posts"), F.count_if(F.col("kind") == "comment").alias("comments")
    )


def author_activity_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per author and UTC day: retained posts and in-window comments written that day."""
    return author_activity_daily_of(build_from_store(spark, store_dir, materialize=True))


def comment_activity_daily_of(b: ReadyBuild) -> DataFrame:
    """Per UTC day of comment creation: in-window comments, distinct commenters, posts commented."""
    c = b.ready_comments.withColumn("day", _utc_day(F.col("created_at"))).where(F.col("day").isNotNull())
    return c.groupBy("day").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author_id").alias("commenters"),
        F.count_distinct("post_id").alias("posts"),
    )


def comment_activity_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per UTC day: in-window comments written that day, distinct commenters, posts commented on."""
    return comment_activity_daily_of(build_from_store(spark, store_dir, materialize=True))


def thread_depth_profile_of(b: ReadyBuild) -> DataFrame:
    """Per retained post and reply depth: its in-window comment rows at that depth."""
    posts = b.ready_posts.select(F.col("id").alias("_pid"))
    c = b.comments_by_live_authors.groupBy("post_id", "depth").agg(F.count(F.lit(1)).alias("comments"))
    return c.join(posts, c["post_id"] == posts["_pid"], "left_semi")


def thread_depth_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per retained post and reply depth (0-5): in-window comments at that depth."""
    return thread_depth_profile_of(build_from_store(spark, store_dir, materialize=True))
