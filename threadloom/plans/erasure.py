"""Erasure: what people have deleted since it was stored is blanked in the raw store, texts and authors alike.

The raw store keeps the first version of every record, so it still holds texts that later
responses show as deleted. Here the latest known state of every post, comment and author is
looked up, and each stored object that is gone loses its text and author. Its place in the thread stays,
and so do the replies below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.deepjson import blank_members
from threadloom.functions.flags import deleted_flag
from threadloom.functions.jsontext import json_valid, parse_json
from threadloom.operators.payloads import author_deleted, comment_struct
from threadloom.operators.threads import flatten_trees, tree_nodes
from threadloom.plans.versions import comment_sightings, post_versions
from threadloom.session import cut_lineage, new_run_dir, scratch
from threadloom.sources.appendonly import mark_committed
from threadloom.sources.store import carry_over, new_version, newest_version, read_table, write_table

#: What is blanked in an erased object, where present.
PERSONAL = ["title", "content", "url", "author_id", "author"]


def deleted_by_now(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``kind`` and ``id`` of every post, comment and author that is deleted in its latest known state.

    ``posts`` are post versions and ``comments`` sightings with ``is_deleted``; the author objects in both are the authors'
    snapshots. If several versions are the latest, one deleted is enough.
    """

    def states(rows: DataFrame, kind: str, key: str, deleted: Column) -> DataFrame:
        author = F.struct(F.lit("author").alias("kind"), F.col("author.id").alias("id"), author_deleted(F.col("author.deletedAt")).alias("deleted"))
        own = F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"), deleted.alias("deleted"))
        return rows.select("fetch_at", F.explode(F.array(own, author)).alias("s")).select("fetch_at", "s.*")

    every = states(posts, "post", "post_id", F.col("deleted")).union(states(comments, "comment", "id", deleted_flag(F.col("is_deleted"))))
    latest = every.where("id <> ''").groupBy("kind", "id").agg(F.max(F.struct("fetch_at", "deleted")).alias("latest"))
    return latest.where("latest.deleted").select("kind", "id")


def _marked(objects: DataFrame, gone: DataFrame, kind: str, key: str) -> DataFrame:
    """``objects`` with ``own_gone`` and ``author_gone``: the id of the object, and that of its author, if deleted by now."""
    for name, of, column in (("own_gone", kind, key), ("author_gone", "author", "author_id")):
        ids = gone.where(F.col("kind") == of).select(F.col("id").alias(name))
        objects = objects.join(ids, F.col(column) == F.col(name), "left")
    return objects


def erase_posts(raw_posts: DataFrame, gone: DataFrame) -> DataFrame:
    """Stored posts, the deleted ones blanked, with ``erased``: 1 for these, else 0."""
    fields = "id string, author_id string, is_deleted variant"
    text = F.when(json_valid("raw_data") & F.col("raw_data").rlike(r"^\s*\{"), F.col("raw_data"))
    wrapped = parse_json(text, f"post struct<{fields}>")["post"]
    bare = F.when(~F.array_contains(F.json_object_keys(text), "post"), parse_json(text, fields))
    rows = raw_posts.select(F.struct("*").alias("row"), "post_id", wrapped.isNotNull().alias("is_wrapped"), F.coalesce(wrapped, bare).alias("post"))
    known = _marked(rows.withColumn("author_id", F.col("post.author_id")), gone, "post", "post_id")
    alone = (F.coalesce("post_id", F.lit("")) == "") & deleted_flag(F.col("post.is_deleted"))
    erase = F.col("post").isNotNull() & (F.col("own_gone").isNotNull() | F.col("author_gone").isNotNull() | alone)
    marks = F.when(erase, F.when(F.col("is_wrapped"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True))))
    blank = blank_members(F.when(erase, F.col("row.raw_data")), marks, PERSONAL, "post", single=True)
    return _rewritten(known, raw_posts.columns, blank, F.when(erase, 1).otherwise(0))


def erase_comments(raw_comments: DataFrame, gone: DataFrame) -> DataFrame:
    """Stored comments, the deleted ones among them and their replies blanked, with ``erased``: how many these are.

    ``raw_comments`` must be a table read from files: a row is known by its file and its place there.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    rows = raw_comments.select(F.struct(*raw_comments.columns).alias("row"), place.alias("place"))
    fields = ["author_id", "is_deleted"]
    valid = rows.where(json_valid(F.col("row.raw_data"))).select("place", F.col("row.raw_data").alias("raw_data"))
    objects = flatten_trees(valid, carry=["place"], max_depth=None, fields=fields)
    objects = objects.select("place", "id", "author_id", _deleted_alone(F.col("id"), F.col("is_deleted")).alias("alone"))
    hits = _marked(objects, gone, "comment", "id").where("own_gone IS NOT NULL OR author_gone IS NOT NULL OR alone")
    # at most the ids of one stored tree for each row
    hits = hits.groupBy(F.col("place").alias("hit")).agg(F.collect_set("own_gone").alias("ids"), F.collect_set("author_gone").alias("authors"))

    def erased(node: Column) -> Column:
        named = F.array_contains("ids", node["id"]) | F.coalesce(F.array_contains("authors", node["author_id"]), F.lit(False))
        return F.coalesce(named, F.lit(False)) | _deleted_alone(node["id"], node["is_deleted"])

    # only rows that change go through the reader that keeps the objects' order; what it finds is stored apart from the texts
    nodes = tree_nodes(F.col("raw_data"), comment_struct(fields=fields), None, keep_text=True)
    marks = valid.join(hits, F.col("place") == F.col("hit")).select("hit", F.transform(nodes, lambda o: erased(o["n"])).alias("marks"))
    marked = rows.join(cut_lineage(marks, "marks"), F.col("place") == F.col("hit"), "left")
    count = F.when(F.col("hit").isNotNull(), F.size(F.filter("marks", lambda m: m))).otherwise(0)
    blank = blank_members(F.when(F.col("hit").isNotNull(), F.col("row.raw_data")), F.col("marks"), PERSONAL)
    return _rewritten(marked, raw_comments.columns, blank, count)


def _deleted_alone(key: Column, flag: Column) -> Column:
    """Whether an object without an id, of which no other version can be known, is deleted."""
    return (F.coalesce(key, F.lit("")) == "") & deleted_flag(flag)


def _rewritten(rows: DataFrame, columns: list[str], blank: Column, erased: Column) -> DataFrame:
    kept = {"raw_data": F.coalesce(blank, F.col("row.raw_data"))}
    return rows.select(*(kept.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns), erased.cast("long").alias("erased"))


def erase_deleted_content(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blank the texts and authors of all stored content that is deleted by now; returns the rows that hold any.

    Landed responses count as well as stored ones, so a deletion is followed even though the raw store keeps first versions.
    Both raw tables are written to ``out_dir`` as one new version, beside ``erasures``, the result. ``out_dir`` may be
    ``store_dir`` itself: later runs then find the erased tables. Earlier versions and the landed responses still hold the texts;
    whoever runs the store deletes them. Payloads that are no valid JSON stay as they are.
    """
    out_dir = out_dir or new_run_dir(spark, "erased")
    raw = {name: read_table(spark, store_dir, name) for name in ("raw_posts", "raw_comments")}
    valid = raw["raw_comments"].where(json_valid("raw_data"))
    last, version = newest_version(spark, out_dir), new_version(spark, out_dir)
    with scratch(spark):
        comments = comment_sightings(valid, read_table(spark, store_dir, "comment_pages"), ["is_deleted", "author"])
        gone = cut_lineage(deleted_by_now(post_versions(raw["raw_posts"], read_table(spark, store_dir, "post_responses")), comments), "deleted")
        reports = []
        for name, key, erase in (("raw_posts", "post_id", erase_posts), ("raw_comments", "comment_id", erase_comments)):
            rows = cut_lineage(erase(raw[name], gone), "erased")
            write_table(rows.drop("erased"), version, name)
            reports.append(rows.where("erased > 0").select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "erased", "raw_data"))
        write_table(reduce(DataFrame.union, reports), version, "erasures")
        carry_over(spark, last, version, {*raw, "erasures"})
        mark_committed(spark, version)
    return read_table(spark, version, "erasures")
