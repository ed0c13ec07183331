"""Stored versus landed versions: what the first-wins raw store keeps and what it misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.flags import deleted_flag
from threadloom.functions.jsontext import json_valid, parse_json
from threadloom.functions.times import instant_micros
from threadloom.operators.landed import comment_page_explode, keyed_post, listed_comments
from threadloom.operators.payloads import envelope_struct, post_struct
from threadloom.operators.threads import flatten_trees, tree_nodes
from threadloom.operators.payloads import comment_struct
from threadloom.sources.store import read_table

US_PER_DAY = 86_400 * 1_000_000


def _post_fields(payload: Column) -> Column:
    """The post object of a payload: the ``post`` value, or the whole object without a wrapper."""
    has_wrapper = parse_json(payload, "struct<post: variant>")["post"].isNotNull()
    wrapped = parse_json(payload, envelope_struct())["post"]
    bare = parse_json(payload, post_struct())
    return F.when(has_wrapper, wrapped).otherwise(bare)


def post_versions(raw_posts: DataFrame, responses: DataFrame) -> DataFrame:
    stored = raw_posts.select("post_id", "fetch_at", F.lit("raw_posts").alias("source"), F.col("raw_data").alias("payload"))
    keyed = responses.select(
        keyed_post(F.col("body")).alias("post_id"), "fetch_at", F.lit("post_responses").alias("source"),
        F.col("body").alias("payload"),
    ).where(F.col("post_id").isNotNull())
    both = stored.unionByName(keyed)
    p = _post_fields(F.col("payload"))
    return both.select(
        "post_id", "fetch_at", "source", "payload",
        p["title"].alias("title"), p["content"].alias("content"), p["created_at"].alias("created_at"),
        p["author_id"].alias("author_id"), p["author"].alias("author"), deleted_flag(p["is_deleted"]).alias("deleted"),
    )


def latest_post_version_of(versions: DataFrame) -> DataFrame:
    """Greatest fetch_at per post; ties prefer the stored row, then the smaller payload."""
    key = F.struct(
        (-F.unix_micros("fetch_at")).alias("_t"),
        F.when(F.col("source") == "raw_posts", 0).otherwise(1).alias("_s"),
        F.col("payload"),
        "fetch_at", "source", "title", "content", "created_at", "author_id", "deleted",
    )
    best = versions.groupBy("post_id").agg(F.min(key).alias("_w"))
    return best.select(
        "post_id", *[F.col(f"_w.{c}").alias(c) for c in ["fetch_at", "source", "title", "content", "created_at", "author_id", "deleted"]]
    )


def _changed(c: str) -> Column:
    """True when the versions do not all agree on ``c`` (a null and a value differ)."""
    n = F.count(F.lit(1))
    some_null = F.count(F.col(c)) < n
    some_value = F.count(F.col(c)) > 0
    return (F.min(c) != F.max(c)) | (some_null & some_value)


def post_version_conflicts_of(versions: DataFrame) -> DataFrame:
    v = versions.withColumn("deleted", F.col("deleted").cast("int"))
    agg = v.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("fetch_at").alias("first_fetch_at"),
        F.max("fetch_at").alias("last_fetch_at"),
        F.coalesce(_changed("title"), F.lit(False)).alias("title_changed"),
        F.coalesce(_changed("content"), F.lit(False)).alias("content_changed"),
        F.coalesce(_changed("deleted"), F.lit(False)).alias("deleted_changed"),
    )
    return agg.where((F.col("versions") >= 2) & (F.col("title_changed") | F.col("content_changed") | F.col("deleted_changed")))


def _tree_size(raw: Column) -> Column:
    return F.size(tree_nodes(raw, comment_struct(fields=[]), None))


def comment_version_changes_of(raw_comments: DataFrame, pages: DataFrame) -> DataFrame:
    landed = comment_page_explode(pages)
    stored = raw_comments.select(
        "comment_id", F.col("fetch_at").alias("stored_fetch_at"), F.col("raw_data").alias("_stored")
    )
    later = landed.join(stored.select("comment_id", "stored_fetch_at"), "comment_id").where(
        F.col("fetch_at") > F.col("stored_fetch_at")
    )
    key = F.struct(
        (-F.unix_micros("fetch_at")).alias("_t"), "requested_id", "page_cursor", "list_index", "fetch_at", "raw_data"
    )
    latest = later.groupBy("comment_id").agg(F.min(key).alias("_w")).select(
        "comment_id", F.col("_w.fetch_at").alias("latest_fetch_at"), F.col("_w.raw_data").alias("_latest")
    )
    j = stored.join(latest, "comment_id")
    fields = "struct<content: string, is_deleted: variant>"
    s = parse_json("_stored", fields)
    n = parse_json("_latest", fields)
    out = j.select(
        "comment_id",
        "stored_fetch_at",
        "latest_fetch_at",
        (~deleted_flag(s["is_deleted"]) & deleted_flag(n["is_deleted"])).alias("deleted_since"),
        (~s["content"].eqNullSafe(n["content"])).alias("content_changed"),
        (_tree_size(F.col("_latest")) - _tree_size(F.col("_stored"))).cast("long").alias("reply_delta"),
    )
    return out.where(F.col("deleted_since") | F.col("content_changed") | (F.col("reply_delta") != 0))


def landing_quality_daily_of(responses: DataFrame, pages: DataFrame) -> DataFrame:
    def day(c: str) -> Column:
        return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / F.lit(US_PER_DAY)).cast("int"))

    body = F.col("body")
    posts = responses.select(
        F.lit("post_responses").alias("table_name"),
        day("fetch_at").alias("fetch_day"),
        F.when(body.isNull(), "null_body")
        .when(~json_valid(body), "malformed")
        .when(keyed_post(body).isNull(), "no_id")
        .otherwise("ok")
        .alias("outcome"),
    )
    pgs = pages.select(
        F.lit("comment_pages").alias("table_name"),
        day("fetch_at").alias("fetch_day"),
        F.when(body.isNull(), "null_body")
        .when(~json_valid(body), "malformed")
        .when(~body.rlike(r"^\s*\{"), "not_object")
        .otherwise("ok")
        .alias("outcome"),
    )
    return posts.unionByName(pgs).groupBy("table_name", "fetch_day", "outcome").agg(F.count(F.lit(1)).alias("row_count"))


def comment_sightings(raw_comments: DataFrame, pages: DataFrame, fields: list[str]) -> DataFrame:
    """Every comment and reply at any depth, stored or landed, with its response's ``fetch_at``."""
    listed = pages.where(json_valid(F.col("body"))).select("fetch_at", F.explode(listed_comments(F.col("body"))).alias("c"))
    trees = raw_comments.select("fetch_at", "raw_data").union(listed.select("fetch_at", "c.text"))
    return flatten_trees(trees, carry=["fetch_at"], max_depth=None, fields=fields)


def content_availability_of(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per kind and age in days when fetched: versions seen, and how many of them were deleted already."""
    flagged = comments.select(F.lit("comment").alias("kind"), "id", "fetch_at", "created_at", deleted_flag(F.col("is_deleted")).alias("deleted"))
    both = posts.select(F.lit("post").alias("kind"), F.col("post_id").alias("id"), "fetch_at", "created_at", "deleted").union(flagged)
    age = F.floor((F.unix_micros("fetch_at") - instant_micros(F.col("created_at"))) / F.lit(US_PER_DAY)).alias("age_days")
    known = both.select("kind", "id", "fetch_at", age, "deleted").where("id <> '' AND age_days IS NOT NULL")
    once = known.groupBy("kind", "id", "fetch_at", "age_days").agg(F.max("deleted").alias("deleted"))
    counts = once.groupBy("kind", "age_days").agg(F.count(F.lit(1)).alias("versions"), F.count_if("deleted").alias("deleted"))
    return counts.withColumn("deleted_share", F.col("deleted") / F.col("versions"))


# ---- jobs over a store folder ------------------------------------------------------


def latest_post_version(spark: SparkSession, store_dir: str) -> DataFrame:
    """The most recently fetched version of every post across stored and landed responses."""
    return latest_post_version_of(post_versions(read_table(spark, store_dir, "raw_posts"), read_table(spark, store_dir, "post_responses")))


def post_version_conflicts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Posts whose stored and landed versions disagree in title, content or deletion."""
    return post_version_conflicts_of(post_versions(read_table(spark, store_dir, "raw_posts"), read_table(spark, store_dir, "post_responses")))


def comment_version_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored top-level comments whose later landed version was deleted, edited or re-threaded."""
    return comment_version_changes_of(read_table(spark, store_dir, "raw_comments"), read_table(spark, store_dir, "comment_pages"))


def landing_quality_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per UTC day and landed table: responses by outcome (ok or why unusable)."""
    return landing_quality_daily_of(read_table(spark, store_dir, "post_responses"), read_table(spark, store_dir, "comment_pages"))


def content_availability(spark: SparkSession, store_dir: str) -> DataFrame:
    """How much content is already deleted when it is fetched, by its age."""
    tables = {name: read_table(spark, store_dir, name) for name in ("raw_posts", "raw_comments", "post_responses", "comment_pages")}
    posts = post_versions(tables["raw_posts"], tables["post_responses"])
    return content_availability_of(posts, comment_sightings(tables["raw_comments"], tables["comment_pages"], ["created_at", "is_deleted"]))
