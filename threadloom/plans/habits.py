"""When authors are active: whether they come back, and how regular they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.times import instant_micros
from threadloom.operators.ranks import numbered
from threadloom.plans.ready import ReadyBuild, build_from_store
from threadloom.plans.reports import author_activity_daily_of


def author_retention_of(b: ReadyBuild) -> DataFrame:
    """Per week in which authors began and week since then: how many of them were active."""
    weeks = author_activity_daily_of(b).select("author_id", F.trunc("activity_day", "week").cast("date").alias("week")).distinct()
    begun = weeks.groupBy("author_id").agg(F.min("week").alias("cohort_week"))
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    active = weeks.join(begun, "author_id").groupBy("cohort_week", week_no).agg(F.count(F.lit(1)).alias("authors"))
    sizes = begun.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_no", "authors", (F.col("authors") / F.col("size")).alias("share"))


def author_rhythm_of(b: ReadyBuild) -> DataFrame:
    """Per author with two gaps or more: their number, median and variation.

    Neighbours in time, and then the middle gaps, are found by number, so an author's activities never need to meet in one task.
    """
    us = instant_micros(F.col("created_at")).alias("us")
    comments = b.ready_comments.select("author_id", "id", us).where("author_id IS NOT NULL AND us IS NOT NULL")
    once = comments.where("id IS NOT NULL").groupBy("author_id", "id").agg(F.min("us").alias("us")).select("author_id", "us")
    posts = b.ready_posts.select("author_id", us).where("author_id IS NOT NULL AND us IS NOT NULL")
    acts = numbered(posts.union(once).union(comments.where("id IS NULL").select("author_id", "us")), "author_id", ["us"], "n")
    after = acts.select("author_id", (F.col("n") - 1).alias("n"), F.col("us").alias("next_us"))
    gaps = numbered(acts.join(after, ["author_id", "n"]).select("author_id", (F.col("next_us") - F.col("us")).alias("gap")), "author_id", ["gap"], "n")
    spread = gaps.groupBy("author_id").agg(F.count(F.lit(1)).alias("gaps"), F.stddev_pop("gap").alias("deviation"), F.avg("gap").alias("mean")).where("gaps >= 2")
    middle = F.col("n").isin((F.floor((F.col("gaps") + 1) / 2)), F.floor(F.col("gaps") / 2) + 1)
    medians = gaps.join(spread.select("author_id", "gaps"), "author_id").where(middle).groupBy("author_id").agg((F.avg("gap") / 1_000_000).alias("median_gap_seconds"))
    return spread.join(medians, "author_id").select("author_id", "gaps", "median_gap_seconds", F.try_divide("deviation", "mean").alias("variation"))


def author_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per week in which authors first became active, how many of them were active again in each later week."""
    return author_retention_of(build_from_store(spark, store_dir, materialize=True))


def author_rhythm(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per author, how regular the gaps between posts and comments are; accounts that run on a schedule vary little."""
    return author_rhythm_of(build_from_store(spark, store_dir, materialize=True))
