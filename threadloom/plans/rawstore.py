"""Inspection jobs over the raw store: payload expansion, tree shape, flags, keys, authors.

None of these filter by deletion or window unless stated; they describe what was stored.
Per-tree measures are computed inside each raw row (no shuffle); per-key measures use
map-side-combining aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.functions.deepjson import is_deep, read_member, read_tree
from threadloom.functions.flags import deleted_flag
from threadloom.functions.jsontext import json_kind, json_preview, json_string, json_valid, let, parse_json
from threadloom.functions.times import instant_micros
from threadloom.operators.payloads import (
    AUTHOR_COLUMNS,
    author_deleted,
    comment_struct,
    conform_author,
    expand_posts,
    variant_json,
)
from threadloom.operators.snapshots import pick_per_key
from threadloom.operators.threads import flatten_trees, tree_nodes
from threadloom.session import new_run_dir
from threadloom.sources.store import RAW_REQUIRED_COLUMNS, raw_store_check as _raw_store_check
from threadloom.sources.store import read_table, try_read_table

READY_DEPTH = 5


def _raw(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return read_table(spark, store_dir, name)


# ---- payload expansion -------------------------------------------------------------


def _object_fields(texts: list[str], counts: list[str], flags: list[str], nested: list[str]) -> T.StructType:
    """Texts are read as variants, since a value of any type can be read as text."""
    kinds = [(texts, T.VariantType()), (counts, T.LongType()), (flags, T.BooleanType()), (nested, T.VariantType())]
    return T.StructType([T.StructField(name, kind) for names, kind in kinds for name in names])


_POST_TEXTS = ["id", "title", "content", "created_at", "author_id"]
_POST_JSON = _object_fields(_POST_TEXTS, ["upvotes", "downvotes"], ["is_pinned"], ["is_deleted", "author", "submolt"])
_COMMENT_TEXTS = ["id", "post_id", "content", "created_at", "author_id"]
_COMMENT_JSON = _object_fields(_COMMENT_TEXTS, ["upvotes", "downvotes"], [], ["is_deleted", "author", "replies"])


def expand_post_json_of(raw_posts: DataFrame) -> DataFrame:
    envelope = T.StructType([T.StructField("post", _POST_JSON)])
    p = raw_posts.select("fetch_at", parse_json("raw_data", envelope)["post"].alias("p")).where("p IS NOT NULL")
    return p.select(
        "fetch_at",
        *(json_string(F.col(f"p.{c}")).alias(c) for c in ("id", "title", "content")),
        "p.upvotes",
        "p.downvotes",
        *(json_string(F.col(f"p.{c}")).alias(c) for c in ("created_at", "author_id")),
        "p.is_pinned",
        *(variant_json(F.col(f"p.{c}")).alias(c) for c in ("is_deleted", "author", "submolt")),
    )


def expand_comment_json_of(raw_comments: DataFrame) -> DataFrame:
    """A deep tree's ``replies`` are given as they are written; its other fields need no copy of them."""
    raw = F.col("raw_data")
    others = T.StructType([f for f in _COMMENT_JSON if f.name != "replies"])
    whole = F.when(is_deep(raw), parse_json(raw, others).withField("replies", F.lit(None).cast("variant"))).otherwise(parse_json(raw, _COMMENT_JSON))
    deep_replies = F.nullif(read_member(F.when(is_deep(raw), raw), "replies"), F.lit("null"))
    c = raw_comments.select("fetch_at", whole.alias("c"), deep_replies.alias("deep_replies"))
    return c.select(
        "fetch_at",
        *(json_string(F.col(f"c.{n}")).alias(n) for n in ("id", "post_id", "content")),
        "c.upvotes",
        "c.downvotes",
        *(json_string(F.col(f"c.{n}")).alias(n) for n in ("created_at", "author_id")),
        *(variant_json(F.col(f"c.{n}")).alias(n) for n in ("is_deleted", "author")),
        F.coalesce("deep_replies", variant_json(F.col("c.replies"))).alias("replies"),
    )


# ---- reply trees -------------------------------------------------------------------


def flatten_reply_tree_of(raw_comments: DataFrame, max_depth: int | None = READY_DEPTH) -> DataFrame:
    flat = flatten_trees(
        raw_comments,
        carry=["fetch_at"],
        max_depth=max_depth,
        fields=["post_id", "content", "created_at", "author_id", "is_deleted"],
    )
    return flat.select(
        "fetch_at", "depth", "id", "post_id", "content", "created_at", "author_id",
        deleted_flag(F.col("is_deleted")).alias("deleted"),
    )


def direct_replies_of(raw_comments: DataFrame) -> DataFrame:
    flat = flatten_trees(
        raw_comments.select(F.col("comment_id").alias("_row_id"), "fetch_at", "raw_data"),
        carry=["_row_id", "fetch_at"],
        max_depth=1,
        fields=["post_id", "created_at", "author_id"],
        count_replies=True,
    )
    return flat.where(F.col("depth") == 1).select(
        F.col("_row_id").alias("parent_id"), "list_index", "fetch_at", "id", "post_id", "created_at", "author_id",
        "reply_count",
    )


def reply_lineage_of(raw_comments: DataFrame) -> DataFrame:
    flat = flatten_trees(
        raw_comments.select(F.col("post_id").alias("thread_post_id"), "fetch_at", "raw_data"),
        carry=["thread_post_id", "fetch_at"],
        max_depth=None,
        fields=[],
    )
    return flat.select("id", "parent_id", "root_id", "depth", "thread_post_id", "fetch_at")


def reply_depth_counts_of(raw_comments: DataFrame) -> DataFrame:
    flat = flatten_trees(raw_comments, carry=[], max_depth=None, fields=[])
    return flat.groupBy("depth").agg(F.count(F.lit(1)).alias("comments")).orderBy("depth")


def _tree_array(raw_comments: DataFrame, fields: list[str]) -> Column:
    return tree_nodes(F.col("raw_data"), comment_struct(fields=fields), None)


def thread_sizes_of(raw_comments: DataFrame) -> DataFrame:
    nodes = _tree_array(raw_comments, [])
    t = raw_comments.select("comment_id", "post_id", nodes.alias("_t"))
    return t.select(
        "comment_id",
        "post_id",
        F.size(F.filter("_t", lambda o: o["depth"] == 1)).cast("long").alias("direct_replies"),
        (F.size("_t") - 1).cast("long").alias("replies_total"),
        F.array_max(F.transform("_t", lambda o: o["depth"])).cast("int").alias("max_depth"),
    )


def subtree_sizes_of(raw_comments: DataFrame) -> DataFrame:
    """Descendants and height of every occurrence, counted within each row: no shuffle, however large a thread is."""

    def own_id(text: Column) -> Column:
        return parse_json(text, "id string")["id"]

    def with_root(nodes: Column) -> Column:
        return let(own_id(F.get(nodes, F.lit(0))["text"]), lambda root: F.transform(nodes, lambda n: F.struct(n.alias("n"), root.alias("root_id"))))

    rows = raw_comments.select(F.explode(let(read_tree(F.col("raw_data")), with_root)).alias("o"))
    return rows.select(
        own_id(F.col("o.n.text")).alias("id"),
        "o.root_id",
        "o.n.depth",
        F.col("o.n.below").cast("long").alias("descendants"),
        "o.n.height",
    )


def post_thread_stats_of(raw_comments: DataFrame) -> DataFrame:
    nodes = _tree_array(raw_comments, ["is_deleted"])
    per_row = raw_comments.select("post_id", nodes.alias("_t")).select(
        "post_id",
        F.size("_t").alias("_n"),
        F.array_max(F.transform("_t", lambda o: o["depth"])).alias("_d"),
        F.size(F.filter("_t", lambda o: deleted_flag(o["n"]["is_deleted"]))).alias("_del"),
        F.size(F.filter("_t", lambda o: o["depth"] > READY_DEPTH)).alias("_deep"),
    )
    return per_row.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("top_level"),
        F.sum("_n").cast("long").alias("comments"),
        F.max("_d").cast("int").alias("max_depth"),
        F.sum("_del").cast("long").alias("deleted"),
        F.sum("_deep").cast("long").alias("beyond_depth_5"),
    )


def duplicate_comment_ids_of(raw_comments: DataFrame) -> DataFrame:
    flat = flatten_trees(raw_comments, carry=["fetch_at"], max_depth=None, fields=[])
    return (
        flat.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.array_sort(F.collect_set("depth")).alias("depths"),
            F.count_distinct("fetch_at").alias("fetch_times"),
        )
        .where(F.col("occurrences") >= 2)
    )


def live_replies_under_deleted_of(raw_comments: DataFrame) -> DataFrame:
    flat = flatten_trees(
        raw_comments.select(F.col("post_id").alias("thread_post_id"), "raw_data"),
        carry=["thread_post_id"],
        max_depth=READY_DEPTH,
        fields=["is_deleted"],
        parent_fields=["is_deleted"],
    )
    return flat.where(
        (F.col("depth") >= 1) & ~deleted_flag(F.col("is_deleted")) & deleted_flag(F.col("parent_is_deleted"))
    ).select("id", "parent_id", "depth", "thread_post_id")


def reply_author_pairs_of(raw_comments: DataFrame) -> DataFrame:
    flat = flatten_trees(
        raw_comments,
        carry=[],
        max_depth=READY_DEPTH,
        fields=["author_id", "is_deleted"],
        parent_fields=["author_id"],
    )
    pairs = flat.where(
        (F.col("depth") >= 1)
        & ~deleted_flag(F.col("is_deleted"))
        & F.col("author_id").isNotNull()
        & F.col("parent_author_id").isNotNull()
    )
    return pairs.groupBy(F.col("author_id").alias("from_author"), F.col("parent_author_id").alias("to_author")).agg(
        F.count(F.lit(1)).alias("replies")
    )


# ---- deletion flags and keys -------------------------------------------------------


def deleted_flag_values_of(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Numbers are shown by the characters of the payload, as Spark's parser would write ``1e2`` as ``100.0``."""
    flag = "is_deleted"
    posts = (
        raw_posts.select("raw_data", parse_json("raw_data", "post struct<is_deleted variant>")["post"].alias("p"))
        .where(F.col("p").isNotNull())
        .select(F.lit("post").alias("kind"), F.col("p.is_deleted").alias("v"), read_member(F.when(json_kind(F.col("p.is_deleted")) == "number", F.col("raw_data")), "post").alias("text"))
    )
    nodes = raw_comments.select(F.explode(read_tree(F.col("raw_data"))).alias("n")).select(F.col("n.text").alias("text"))
    comments = nodes.select(F.lit("comment").alias("kind"), parse_json("text", "is_deleted variant")[flag].alias("v"), "text")
    both = posts.unionByName(comments)
    kind = json_kind(F.col("v"))
    number = read_member(F.when(kind == "number", F.col("text")), flag)
    shown = both.select("kind", F.when(kind == "number", number).when(kind == "null", "null").otherwise(F.to_json("v")).alias("raw_value"), deleted_flag(F.col("v")).alias("deleted"))
    return shown.groupBy("kind", "raw_value").agg(F.first("deleted").alias("deleted"), F.count(F.lit(1)).alias("occurrences"))


_KEY_ENTRY = "array<struct<kind:string,key_name:string,t:string>>"


def _object_keys(kind: str, text: Column, when: Column | None = None) -> Column:
    """(kind, key, json type) for each top-level key of a JSON object text; empty if not wanted."""
    m = parse_json(text, "map<string,variant>")
    keys = F.transform(
        F.map_entries(m),
        lambda e: F.struct(F.lit(kind).alias("kind"), e["key"].alias("key_name"), json_kind(e["value"]).alias("t")),
    )
    if when is not None:
        keys = F.when(when, keys)
    return F.coalesce(keys, F.array().cast(_KEY_ENTRY))


def payload_key_inventory_of(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    env = parse_json("raw_data", "post variant")
    posts = raw_posts.select(env.post.alias("p")).where(json_kind(F.col("p")) == "object")
    author = F.variant_get("p", "$.author", "variant")
    submolt = F.variant_get("p", "$.submolt", "variant")
    post_keys = posts.select(
        F.concat(
            _object_keys("post", F.to_json("p")),
            _object_keys("author", F.to_json(author), json_kind(author) == "object"),
            _object_keys("submolt", F.to_json(submolt), json_kind(submolt) == "object"),
        ).alias("k")
    )
    flat = flatten_trees(raw_comments, carry=[], max_depth=None, fields=[], keep_text=True)
    node = parse_json("node_json", "author variant")
    comment_keys = flat.select(
        F.concat(
            _object_keys("comment", F.col("node_json"), F.col("depth") == 0),
            _object_keys("reply", F.col("node_json"), F.col("depth") > 0),
            _object_keys("author", F.to_json(node.author), json_kind(node.author) == "object"),
        ).alias("k")
    )
    keys = post_keys.unionByName(comment_keys).select(F.explode_outer("k").alias("e")).where(F.col("e").isNotNull())
    return keys.groupBy(F.col("e.kind").alias("kind"), F.col("e.key_name").alias("key_name")).agg(
        F.count(F.lit(1)).alias("objects"), F.array_sort(F.collect_set("e.t")).alias("json_types")
    )


# ---- authors -----------------------------------------------------------------------


def author_occurrences(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Every embedded author: posts (wrapped) and comments and replies at every depth."""
    posts = expand_posts(raw_posts.select("fetch_at", "raw_data")).select(
        F.lit("post").alias("source"), F.col("id").alias("container_id"), *conform_author(F.col("author"), F.col("fetch_at"))
    )
    flat = flatten_trees(raw_comments, carry=["fetch_at"], max_depth=None, fields=["author"])
    comments = flat.select(
        F.lit("comment").alias("source"), F.col("id").alias("container_id"), *conform_author(F.col("author"), F.col("fetch_at"))
    )
    return posts.unionByName(comments)


def latest_author_snapshot_of(occ: DataFrame) -> DataFrame:
    ranked = occ.withColumn("_src", F.when(F.col("source") == "post", 1).otherwise(0))
    values = [c for c in AUTHOR_COLUMNS if c not in ("id",)]
    latest = pick_per_key(ranked, "id", ["fetch_at", "container_id", "_src"], values)
    return latest.select(*AUTHOR_COLUMNS).withColumn("deleted", author_deleted(F.col("deleted_at")))


def deleted_authors_of(occ: DataFrame) -> DataFrame:
    o = occ.where(F.col("id").isNotNull()).withColumn("_k", F.struct("source", "id"))
    latest = pick_per_key(o, "_k", ["fetch_at", "container_id"], ["fetch_at", "deleted_at"])
    return latest.where(author_deleted(F.col("deleted_at"))).select(
        F.col("_k.source").alias("source"), F.col("_k.id").alias("id"), "deleted_at", "fetch_at"
    )


def author_karma_change_of(occ: DataFrame) -> DataFrame:
    o = occ.where(F.col("id").isNotNull())
    snap = F.struct("fetch_at", "container_id", "karma")
    agg = o.groupBy("id").agg(F.count(F.lit(1)).alias("snapshots"), F.min(snap).alias("_f"), F.max(snap).alias("_l"))
    return agg.select(
        "id",
        "snapshots",
        F.col("_f.fetch_at").alias("first_fetch_at"),
        F.col("_l.fetch_at").alias("last_fetch_at"),
        F.col("_f.karma").alias("karma_first"),
        F.col("_l.karma").alias("karma_last"),
        (F.col("_l.karma") - F.col("_f.karma")).alias("karma_change"),
    )


def author_first_seen_of(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Per author id: first snapshot fetch, earliest own post or comment, and their counts."""
    occ = author_occurrences(raw_posts, raw_comments).where(F.col("id").isNotNull())
    seen = occ.groupBy("id").agg(F.min("fetch_at").alias("first_fetch_at"))
    posts = expand_posts(raw_posts.select("fetch_at", "raw_data")).select(
        F.col("author_id").alias("id"), F.lit(1).alias("_p"), F.lit(0).alias("_c"), instant_micros(F.col("created_at")).alias("_us")
    )
    flat = flatten_trees(raw_comments, carry=[], max_depth=None, fields=["author_id", "created_at"])
    comments = flat.select(
        F.col("author_id").alias("id"), F.lit(0).alias("_p"), F.lit(1).alias("_c"), instant_micros(F.col("created_at")).alias("_us")
    )
    written = (
        posts.unionByName(comments)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.timestamp_micros(F.min("_us")).alias("first_content_at"),
            F.sum("_p").cast("long").alias("posts"),
            F.sum("_c").cast("long").alias("comments"),
        )
    )
    both = seen.join(written, "id", "full")
    return both.select(
        "id",
        "first_fetch_at",
        "first_content_at",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
    )


def community_renames_of(raw_posts: DataFrame) -> DataFrame:
    p = expand_posts(raw_posts.select("fetch_at", "raw_data")).where(F.col("submolt.id").isNotNull())
    s = p.select("fetch_at", F.col("submolt.id").alias("id"), F.col("submolt.display_name").alias("display_name"))
    span = s.groupBy("id").agg(F.min("fetch_at").alias("first_seen"), F.max("fetch_at").alias("last_seen"))
    names = (
        s.where(F.col("display_name").isNotNull())
        .groupBy("id", "display_name")
        .agg(F.min("fetch_at").alias("_first"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("_first", "display_name"))).alias("_names"))
        .where(F.size("_names") >= 2)
    )
    return names.join(span, "id").select(
        "id", F.transform("_names", lambda x: x["display_name"]).alias("display_names"), "first_seen", "last_seen"
    )


# ---- validity and the raw-store schema ------------------------------------------------

# Payload column and row key of each table whose payloads are validated.
PAYLOAD_TABLES = {
    "raw_posts": ("raw_data", "post_id"),
    "raw_comments": ("raw_data", "comment_id"),
    "post_responses": ("body", "requested_id"),
    "comment_pages": ("body", "requested_id"),
}


def split_payloads(df: DataFrame, table: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows with valid and with rejected payloads apart, in one scan, and return both, unchanged."""
    payload, _ = PAYLOAD_TABLES[table]
    path, flag = f"{out_dir}/{table}", "payload_valid"
    df.withColumn(flag, json_valid(F.col(payload))).write.partitionBy(flag).parquet(path)
    stored = df.sparkSession.read.schema(T.StructType([*df.schema.fields, T.StructField(flag, T.BooleanType())])).parquet(path)
    return stored.where(F.col(flag)).drop(flag), stored.where(~F.col(flag)).drop(flag)


def describe_rejected(rejected: DataFrame, table: str) -> DataFrame:
    """Where each rejected row comes from, why it was rejected, and how its payload begins."""
    payload, key = PAYLOAD_TABLES[table]
    return rejected.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_id"),
        "fetch_at",
        F.when(F.col(payload).isNull(), "null").otherwise("malformed").alias("reason"),
        json_preview(F.col(payload)).alias("preview"),
    )


def raw_json_validate_of(tables: dict[str, DataFrame], out_dir: str, strict: bool = False) -> DataFrame:
    """Split each table's rows into valid and rejected ones under ``out_dir``; returns what was rejected.

    ``strict`` fails on the first rejected row instead, quoting how it begins.
    """
    found = []
    for name, df in tables.items():
        _, rejected = split_payloads(df, name, out_dir)
        found.append(describe_rejected(rejected, name))
        first = found[-1].first() if strict else None
        if first:
            raise ValueError(f"{name} holds a payload that is not valid JSON: {first.preview!r}")
    return reduce(DataFrame.unionByName, found)


# ---- jobs over a store folder ------------------------------------------------------


def expand_post_json(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each wrapped raw post as one row of its top-level fields beside its fetch time."""
    return expand_post_json_of(_raw(spark, store_dir, "raw_posts"))


def expand_comment_json(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each raw top-level comment as one row of its own fields beside its fetch time."""
    return expand_comment_json_of(_raw(spark, store_dir, "raw_comments"))


def flatten_reply_tree(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stored comment tree flattened to depth 5, one row per occurrence."""
    return flatten_reply_tree_of(_raw(spark, store_dir, "raw_comments"))


def direct_replies(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per direct reply of each stored top-level comment."""
    return direct_replies_of(_raw(spark, store_dir, "raw_comments"))


def reply_lineage(spark: SparkSession, store_dir: str) -> DataFrame:
    """Parent, top-level ancestor, depth and thread post of every stored comment."""
    return reply_lineage_of(_raw(spark, store_dir, "raw_comments"))


def reply_depth_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored comments per reply level, before any filtering."""
    return reply_depth_counts_of(_raw(spark, store_dir, "raw_comments"))


def thread_sizes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per stored top-level comment: direct replies, all replies and depth of its tree."""
    return thread_sizes_of(_raw(spark, store_dir, "raw_comments"))


def subtree_sizes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per stored comment occurrence: comments beneath it and levels below it."""
    return subtree_sizes_of(_raw(spark, store_dir, "raw_comments"))


def post_thread_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per stored post ID: top-level comments, all comments, deepest level, deleted ones."""
    return post_thread_stats_of(_raw(spark, store_dir, "raw_comments"))


def duplicate_comment_ids(spark: SparkSession, store_dir: str) -> DataFrame:
    """Comment IDs that occur more than once in the flattened stored trees."""
    return duplicate_comment_ids_of(_raw(spark, store_dir, "raw_comments"))


def live_replies_under_deleted(spark: SparkSession, store_dir: str) -> DataFrame:
    """Live replies (depth 1-5) whose parent comment is deleted."""
    return live_replies_under_deleted_of(_raw(spark, store_dir, "raw_comments"))


def reply_author_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Counts of live replies between (reply author, parent author) pairs, depth 1-5."""
    return reply_author_pairs_of(_raw(spark, store_dir, "raw_comments"))


def deleted_flag_values(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each distinct stored is_deleted value, how it decodes, and how often it occurs."""
    return deleted_flag_values_of(_raw(spark, store_dir, "raw_posts"), _raw(spark, store_dir, "raw_comments"))


def payload_key_inventory(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every top-level key of stored posts, comments, replies, authors and communities."""
    return payload_key_inventory_of(_raw(spark, store_dir, "raw_posts"), _raw(spark, store_dir, "raw_comments"))


def author_snapshots(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every embedded author occurrence, conformed to the thirteen author columns."""
    return author_occurrences(_raw(spark, store_dir, "raw_posts"), _raw(spark, store_dir, "raw_comments"))


def latest_author_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest snapshot of every author seen anywhere in the store, with its deletion state."""
    occ = author_occurrences(_raw(spark, store_dir, "raw_posts"), _raw(spark, store_dir, "raw_comments"))
    return latest_author_snapshot_of(occ)


def deleted_authors(spark: SparkSession, store_dir: str) -> DataFrame:
    """Authors whose latest snapshot among posts, or among comments, marks them deleted."""
    occ = author_occurrences(_raw(spark, store_dir, "raw_posts"), _raw(spark, store_dir, "raw_comments"))
    return deleted_authors_of(occ)


def author_karma_change(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per author: karma at the first and latest stored snapshot and the change."""
    occ = author_occurrences(_raw(spark, store_dir, "raw_posts"), _raw(spark, store_dir, "raw_comments"))
    return author_karma_change_of(occ)


def author_first_seen(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per author: first stored snapshot, earliest own post or comment, and how many of each."""
    return author_first_seen_of(_raw(spark, store_dir, "raw_posts"), _raw(spark, store_dir, "raw_comments"))


def community_renames(spark: SparkSession, store_dir: str) -> DataFrame:
    """Communities whose display name changed across stored post snapshots."""
    return community_renames_of(_raw(spark, store_dir, "raw_posts"))


def raw_json_validate(spark: SparkSession, store_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Split the raw and landed tables into rows with valid payloads and rejected ones; returns the latter."""
    tables = {name: _raw(spark, store_dir, name) for name in PAYLOAD_TABLES}
    return raw_json_validate_of(tables, out_dir or new_run_dir(spark, "validated"), strict=strict)


def raw_store_check(spark: SparkSession, store_dir: str, strict: bool = False) -> DataFrame:
    """Problems of the raw store: missing tables, missing columns, empty tables."""
    tables = {name: try_read_table(spark, store_dir, name) for name in RAW_REQUIRED_COLUMNS}
    return _raw_store_check(spark, tables, strict=strict)

