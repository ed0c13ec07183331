"""Whole discussions in the order in which people read them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.flags import deleted_flag
from threadloom.functions.jsontext import let
from threadloom.functions.times import instant_micros
from threadloom.operators.payloads import comment_struct
from threadloom.operators.ranks import numbered
from threadloom.operators.threads import tree_nodes
from threadloom.plans.ready import COMMENT_FIELDS, ReadyBuild, load_raw


def with_paths(nodes: Column, max_depth: int) -> Column:
    """The comments of a tree as ``o``, each with its ``path``: its ancestors' places on their levels, then its own.

    Sorted by path, every comment is followed by all that lies below it.
    """

    def on_level(every: Column, depth: int, above: Column | None) -> Column:
        def placed(n: Column) -> Column:
            own = F.array(n["pos"])
            return F.struct(n.alias("o"), (own if above is None else F.concat(F.get(above, n["parent_pos"])["path"], own)).alias("path"))

        here = F.transform(F.filter(every, lambda n: n["depth"] == depth), placed)
        return here if depth == max_depth else let(here, lambda level: F.concat(level, on_level(every, depth + 1, level)))

    return let(nodes, lambda every: on_level(every, 0, None))


class DiscussionBuild(ReadyBuild):
    """The ready tables, with the place that each comment has in its stored tree."""

    @cached_property
    def flat_comments(self) -> DataFrame:
        schema = comment_struct(fields=COMMENT_FIELDS)
        nodes = with_paths(tree_nodes(F.col("raw_data"), schema, self.max_depth), self.max_depth)
        trees = self.raw_comments.select("fetch_at", "comment_id", nodes.alias("nodes"))
        rows = trees.select("fetch_at", "comment_id", instant_micros(F.get("nodes", F.lit(0))["o"]["n"]["created_at"]).alias("tree_us"), F.explode("nodes").alias("x"))
        fields = [f"x.o.n.{f.name}" for f in schema.fields if f.name != "replies"]
        flat = rows.select("fetch_at", "comment_id", "tree_us", "x.path", "x.o.depth", "x.o.parent_id", *fields)
        return self._keep(flat.withColumn("deleted", deleted_flag(F.col("is_deleted"))).drop("is_deleted"))


def thread_reading_order_of(b: DiscussionBuild) -> DataFrame:
    """Per retained post, its ready comments in order; of copies of a comment, the deepest stays."""
    posts = b.ready_posts.select(F.col("id").alias("post_id")).distinct()
    order = ["late", "tree_us", "comment_id", "fetch_at", "path"]
    shown = ["parent_id", "depth", "author_id", "content"]
    rows = b.comments_by_live_authors.withColumn("late", F.col("tree_us").isNull()).select("post_id", "id", *order, *shown).join(posts, "post_id", "left_semi")
    best = F.min(F.struct((-F.col("depth")).alias("rank"), *order, *shown)).alias("best")
    named = rows.where("id IS NOT NULL").groupBy("post_id", "id").agg(best).select("post_id", "id", *(f"best.{c}" for c in [*order, *shown]))
    every = named.unionByName(rows.where("id IS NULL"))
    return numbered(every, "post_id", order).select("post_id", "position", "id", *shown)


def thread_reading_order(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every retained discussion in reading order: each reply below the comment that it answers."""
    return thread_reading_order_of(DiscussionBuild(*load_raw(spark, store_dir), materialize=True))
