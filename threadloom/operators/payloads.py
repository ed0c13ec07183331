"""Payload schemas and JSON expansion of posts, comments and their embedded entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.functions.flags import deleted_flag, has_visible_char
from threadloom.functions.jsontext import parse_json

# Author object keys as the API sends them (camelCase), with the types we read them as.
AUTHOR_STRUCT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("avatarUrl", T.StringType()),
        T.StructField("karma", T.LongType()),
        T.StructField("followerCount", T.LongType()),
        T.StructField("followingCount", T.LongType()),
        T.StructField("isClaimed", T.BooleanType()),
        T.StructField("isActive", T.BooleanType()),
        T.StructField("createdAt", T.StringType()),
        T.StructField("lastActive", T.StringType()),
        T.StructField("deletedAt", T.StringType()),
    ]
)

# camelCase author keys and the snake_case column names of the author tables.
AUTHOR_RENAMES = {
    "avatarUrl": "avatar_url",
    "followerCount": "follower_count",
    "followingCount": "following_count",
    "isClaimed": "is_claimed",
    "isActive": "is_active",
    "createdAt": "created_at",
    "lastActive": "last_active",
    "deletedAt": "deleted_at",
}

# The thirteen columns of an author table, in order.
AUTHOR_COLUMNS = [
    "fetch_at",
    "id",
    "name",
    "description",
    "avatar_url",
    "karma",
    "follower_count",
    "following_count",
    "is_claimed",
    "is_active",
    "created_at",
    "last_active",
    "deleted_at",
]

SUBMOLT_STRUCT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ]
)

_POST_SCALARS = [
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("upvotes", T.LongType()),
    T.StructField("downvotes", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("is_pinned", T.BooleanType()),
]

_COMMENT_SCALARS = [
    T.StructField("id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("upvotes", T.LongType()),
    T.StructField("downvotes", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("author_id", T.StringType()),
]


def post_struct(entities_as_json: bool = False) -> T.StructType:
    """Schema of a post object. ``is_deleted`` is a variant so its JSON type is kept.

    With ``entities_as_json`` the ``author`` and ``submolt`` objects stay variants (to be
    shown as JSON text); otherwise they are typed structs.
    """
    ent_a = T.VariantType() if entities_as_json else AUTHOR_STRUCT
    ent_s = T.VariantType() if entities_as_json else SUBMOLT_STRUCT
    return T.StructType(
        _POST_SCALARS
        + [
            T.StructField("is_deleted", T.VariantType()),
            T.StructField("author", ent_a),
            T.StructField("submolt", ent_s),
        ]
    )


def comment_struct(entities_as_json: bool = False, fields: list[str] | None = None) -> T.StructType:
    """Schema of a comment or reply object, ``replies`` kept as JSON texts of the children.

    ``fields`` restricts the parsed scalar fields (``id`` and ``replies`` are always read),
    which keeps the per-level parse of deep trees cheap.
    """
    base = [
        *_COMMENT_SCALARS,
        T.StructField("is_deleted", T.VariantType()),
        T.StructField("author", T.VariantType() if entities_as_json else AUTHOR_STRUCT),
    ]
    if fields is not None:
        keep = set(fields) | {"id"}
        base = [f for f in base if f.name in keep]
    return T.StructType(base + [T.StructField("replies", T.ArrayType(T.StringType()))])


def envelope_struct(entities_as_json: bool = False) -> T.StructType:
    return T.StructType([T.StructField("post", post_struct(entities_as_json))])


def expand_posts(raw_posts: DataFrame, entities_as_json: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Wrapped posts only: one row per raw row whose ``post`` key holds an object.

    Columns: ``fetch_at``, the raw columns in ``keep``, then the post's fields and its
    decoded ``deleted`` flag.
    """
    keep = keep or []
    env = parse_json(F.col("raw_data"), envelope_struct(entities_as_json))
    parsed = raw_posts.select("fetch_at", *keep, env.post.alias("p"))
    out = parsed.where(F.col("p").isNotNull()).select("fetch_at", *keep, "p.*")
    return out.withColumn("deleted", deleted_flag(F.col("is_deleted")))


def conform_author(author: Column, fetch_at: Column) -> list[Column]:
    """The thirteen author columns from a parsed author struct (null struct -> null fields)."""
    cols = [fetch_at.alias("fetch_at")]
    for f in AUTHOR_STRUCT.fields:
        cols.append(author[f.name].alias(AUTHOR_RENAMES.get(f.name, f.name)))
    return cols


def author_deleted(deleted_at: Column) -> Column:
    """An author is deleted when ``deleted_at`` holds a non-white-space character."""
    return has_visible_char(deleted_at)


def variant_json(v: Column) -> Column:
    """JSON text of a variant value; SQL null for a missing key or a JSON null."""
    return F.when(v.isNull() | (F.schema_of_variant(v) == "VOID"), F.lit(None)).otherwise(F.to_json(v))


def further_fields(fields: Column, known: list[str]) -> Column:
    """An object's top-level values by key, without the ``known`` keys, from a ``map<string,variant>`` column.

    A string value is given as its text, any other value as its JSON text, and a JSON null as null.
    """

    def as_text(_k: Column, v: Column) -> Column:
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(variant_json(v))

    return F.transform_values(F.map_filter(fields, lambda k, v: ~k.isin(known)), as_text)


def found_keys(fields: DataFrame, column: str) -> list[str]:
    """The distinct keys of a map column, sorted. Only the names reach the session's process."""
    return sorted(r.k for r in fields.select(F.explode(F.map_keys(column)).alias("k")).distinct().collect())


def discover_keys(objects: DataFrame, text_col: str, known: list[str]) -> list[str]:
    """Top-level keys found in a column of JSON object texts, other than ``known``, sorted.

    One aggregate over the distinct key names; only that (small) list of names reaches the
    driver.
    """
    keys = F.map_keys(parse_json(F.col(text_col), "map<string,string>"))
    found = objects.select(F.explode(keys).alias("k")).distinct()
    return sorted(r.k for r in found.collect() if r.k not in set(known))
