"""Landed API responses -> raw store rows.

* ``post_response_rows`` keys each post response by the post id inside it;
* ``comment_page_explode`` turns a comments page into one raw row per top-level comment;
* ``first_versions`` keeps one candidate per key and drops keys already stored, so raw
  tables are append-only and the first version of a record is never replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.deepjson import is_deep, read_elements
from threadloom.functions.jsontext import MISFIT, json_kind, json_valid, parse_fitting, parse_json
from threadloom.operators.snapshots import pick_per_key


# Which sighting of a comment is the first.
SIGHTING_ORDER = ["fetch_at", "requested_id", "page_cursor", "list_index"]

# What tells whose comment a page lists, read together with the page.
COMMENT_IDS = "comments array<struct<id: variant, post_id: variant>>"


def _nonempty_string(v: Column) -> Column:
    return (json_kind(v) == "string") & (F.try_variant_get(v, "$", "string") != "")


def keyed_post(body: Column) -> Column:
    """The post id a response is stored under, or null when it carries no usable id.

    The post is the value of a top-level ``post`` key when present (even when null),
    else the whole object; it must be an object with a non-empty string ``id``.
    """
    # only the id is read as a variant, which refuses objects that repeat a key
    parsed = parse_json(body, "struct<id: variant, post: struct<id: variant>>")
    keys = F.json_object_keys(body)  # null unless the text is an object
    pid = F.when(F.array_contains(keys, "post"), parsed["post"]["id"]).when(keys.isNotNull(), parsed["id"])
    return F.when(json_valid(body) & _nonempty_string(pid), F.try_variant_get(pid, "$", "string"))


def post_response_rows(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    keyed = responses.withColumn("post_id", keyed_post(F.col("body")))
    cols = [
        "requested_id",
        "fetch_at",
        "post_id",
        F.col("post_id").isNotNull().alias("ok"),
        F.coalesce(F.col("post_id") != F.col("requested_id"), F.lit(False)).alias("id_differs"),
    ]
    if keep_body:
        cols.append("body")
    return keyed.select(*cols)


def listed_comments(body: Column, read: Column | None = None) -> Column:
    """The elements of a page's ``comments`` list as structs of ``list_index`` and ``text``; null without such a list.

    Read natively, an element that is a string looks like the object it may spell out, and a deep
    tree can't be copied. Pages where either may be so go through a reader that returns objects only.
    ``read`` is the page as ``parse_fitting`` reads it with ``COMMENT_IDS``: if it fits, no element is a string.
    """
    strings = body.rlike(r'[\[,]\s*"\s*\{')
    odd = is_deep(body) | (strings if read is None else read[MISFIT].isNotNull() & strings)
    texts = parse_json(body, "struct<comments: array<string>>")["comments"]
    native = F.transform(texts, lambda t, i: F.struct(i.alias("list_index"), t.alias("text")))
    # the reader gives null for null only, so each text is searched once and parsed once
    return F.coalesce(read_elements(F.when(odd, body), "comments"), native)


def page_comments(body: Column, read: Column) -> Column:
    """The raw rows that a page lists: its objects with a non-empty string id, subtree kept as JSON text; null without a list.

    ``read`` is the page as ``parse_fitting`` reads it with ``COMMENT_IDS``.
    """

    def raw_row(c: Column) -> Column:
        post_id = c["ids"]["post_id"]
        as_text = F.when(json_kind(post_id) == "string", F.try_variant_get(post_id, "$", "string")).otherwise(
            F.when(json_kind(post_id).isin("number", "boolean"), F.to_json(post_id))
        )
        return F.struct(
            c["list_index"].cast("int").alias("list_index"),
            F.try_variant_get(c["ids"]["id"], "$", "string").alias("comment_id"),
            as_text.alias("post_id"),
            c["text"].alias("raw_data"),
        )

    def ids(c: Column) -> Column:
        known = F.get(read["comments"], c["list_index"])
        return F.when(read[MISFIT].isNull(), known).otherwise(parse_json(c["text"], "struct<id: variant, post_id: variant>"))

    listed = F.transform(listed_comments(body, read), lambda c: c.withField("ids", ids(c)))
    return F.transform(F.filter(listed, lambda c: _nonempty_string(c["ids"]["id"])), raw_row)


def comment_page_explode(pages: DataFrame) -> DataFrame:
    """One row per list element that is an object with a non-empty string id, subtree kept as JSON text."""
    valid = pages.where(json_valid(F.col("body"))).withColumn("_read", parse_fitting("body", COMMENT_IDS))
    return listed_rows(valid.select("requested_id", "page_cursor", "fetch_at", page_comments(F.col("body"), F.col("_read")).alias("listed")))


def listed_rows(pages: DataFrame) -> DataFrame:
    """One row per comment of pages whose comments are read already, as ``listed``."""
    return pages.select("requested_id", "page_cursor", "fetch_at", F.inline("listed"))


def first_versions(candidates: DataFrame, stored: DataFrame, key: str, order: list, values: list[str]) -> DataFrame:
    """One candidate per ``key`` (smallest ``order``) whose key is not already stored."""
    best = pick_per_key(candidates, key, order, values, latest=False)
    existing = stored.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    return best.join(existing, best[key] == existing["_k"], "left_anti")


def new_raw_posts(keyed: DataFrame, stored: DataFrame) -> DataFrame:
    """Raw post rows to append: first response per post id (earliest, then smaller body)."""
    ok = keyed.where(F.col("ok")).select("post_id", "fetch_at", F.col("body").alias("raw_data"))
    return first_versions(ok, stored, "post_id", ["fetch_at", "raw_data"], ["fetch_at", "raw_data"]).select(
        "post_id", "fetch_at", "raw_data"
    )


def new_raw_comments(exploded: DataFrame, stored: DataFrame) -> DataFrame:
    """Raw comment rows to append: first sighting per id (earliest, then request, cursor, index)."""
    cand = exploded.select("comment_id", "post_id", "raw_data", *SIGHTING_ORDER)
    return first_versions(cand, stored, "comment_id", SIGHTING_ORDER, ["post_id", "fetch_at", "raw_data"]).select(
        "comment_id", "post_id", "fetch_at", "raw_data"
    )
