"""What communities write about, who they share, and texts that several authors posted alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.times import instant_micros
from threadloom.plans.ready import ReadyBuild, build_from_store

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _community_comments(b: ReadyBuild) -> DataFrame:
    """Ready comments with the community of their post; posts without one are left out."""
    posts = b.ready_posts.where("submolt_id IS NOT NULL").select(F.col("id").alias("post_id"), "submolt_id").distinct()
    return b.ready_comments.join(posts, "post_id")


def community_overlap_of(b: ReadyBuild) -> DataFrame:
    """Per two communities with an author in common: how many, and their share of all authors of both."""
    both = b.ready_posts.select("submolt_id", "author_id").union(_community_comments(b).select("submolt_id", "author_id"))
    members = both.where("submolt_id IS NOT NULL AND author_id IS NOT NULL").distinct()
    sizes = members.groupBy("submolt_id").agg(F.count(F.lit(1)).alias("size"))
    a, b_ = (members.select("author_id", F.col("submolt_id").alias(f"community_{x}")) for x in "ab")
    shared = a.join(b_, "author_id").where("community_a < community_b").groupBy("community_a", "community_b").agg(F.count(F.lit(1)).alias("shared_authors"))
    for x in "ab":
        shared = shared.join(sizes.select(F.col("submolt_id").alias(f"community_{x}"), F.col("size").alias(f"size_{x}")), f"community_{x}")
    either = F.col("size_a") + F.col("size_b") - F.col("shared_authors")
    return shared.select("community_a", "community_b", "shared_authors", (F.col("shared_authors") / either).alias("overlap"))


def community_keywords_of(b: ReadyBuild) -> DataFrame:
    """Per community and word: how often it occurs there, in how many communities, and how much it sets this one apart."""
    posts = b.ready_posts.where("submolt_id IS NOT NULL")
    texts = posts.select("submolt_id", F.explode(F.array("title", "content")).alias("text")).union(_community_comments(b).select("submolt_id", "content"))
    words = texts.select("submolt_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("word")).withColumn("word", F.lower("word"))
    counts = words.groupBy("submolt_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    totals = counts.groupBy("submolt_id").agg(F.sum("occurrences").alias("total"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("communities"))
    n = posts.select("submolt_id").distinct().count()
    score = F.col("occurrences") / F.col("total") * F.log(F.lit(n) / F.col("communities"))
    return counts.join(totals, "submolt_id").join(spread, "word").select("submolt_id", "word", "occurrences", "communities", score.alias("score"))


def copied_texts_of(b: ReadyBuild) -> DataFrame:
    """Texts that two authors or more posted, whatever their case and white space, and who was first."""
    text = F.btrim(F.regexp_replace(F.lower("content"), r"(?U)\s+", " ")).alias("text")
    kinds = [t.select(text, "author_id", instant_micros(F.col("created_at")).alias("us"), F.lit(kind).alias("kind")) for kind, t in (("post", b.ready_posts), ("comment", b.ready_comments))]
    rows = kinds[0].union(kinds[1]).where("author_id IS NOT NULL AND text <> ''")
    # each author's copies are combined first, so a text that everyone posts is no hot key
    per_author = rows.groupBy("text", "author_id").agg(F.count_if(F.col("kind") == "post").alias("posts"), F.count_if(F.col("kind") == "comment").alias("comments"), F.min("us").alias("us"))
    first = F.min(F.when(F.col("us").isNotNull(), F.struct("us", "author_id"))).alias("first")
    found = per_author.groupBy("text").agg(F.count(F.lit(1)).alias("authors"), F.sum("posts").alias("posts"), F.sum("comments").alias("comments"), first)
    return found.where("authors >= 2").select("text", "authors", "posts", "comments", F.timestamp_micros("first.us").alias("first_at"), F.col("first.author_id").alias("first_author"))


def community_overlap(spark: SparkSession, store_dir: str) -> DataFrame:
    """For every two communities, how many active authors they share."""
    return community_overlap_of(build_from_store(spark, store_dir, materialize=True))


def community_keywords(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each word of a community's posts and comments, scored by how distinctive it is."""
    return community_keywords_of(build_from_store(spark, store_dir, materialize=True))


def copied_texts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Texts that several authors posted alike, as spam and accounts that act together do."""
    return copied_texts_of(build_from_store(spark, store_dir, materialize=True))
