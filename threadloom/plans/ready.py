"""Raw store -> the five ready tables: posts, comments, post authors, comment authors, communities.

The order of the steps is part of the result:

* trees are flattened before the deletion filter, so a live reply under a deleted comment stays;
* comments are matched against the *retained* posts, so removing a post or its author
  removes all of its comments;
* author snapshots come only from rows that survived so far, and the post-side and
  comment-side author tables are independent;
* the *latest* snapshot decides whether an author is deleted.

``ReadyBuild`` builds each intermediate once. The parsed posts and the flattened comment
occurrences are the expensive parts (JSON parsing); with ``materialize=True`` they are
written once to the shared checkpoint folder and every output reads them from there, as are
the other intermediates that feed more than one output (retained posts, window-kept
comments, both author snapshot tables), so no join or aggregate runs twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.jsontext import json_preview, json_valid, parse_json
from threadloom.operators.cleaning import (
    drop_rows_by_deleted_authors,
    keep_ids_with_window_copy,
    latest_authors,
    window_offsets,
)
from threadloom.operators.payloads import AUTHOR_COLUMNS, expand_posts, found_keys, further_fields
from threadloom.operators.snapshots import pick_per_key
from threadloom.operators.threads import flatten_trees
from threadloom.functions.flags import deleted_flag
from threadloom.session import cut_lineage
from threadloom.sources.store import read_table, require_raw_store, try_read_table

READY_DEPTH = 5

READY_POST_COLUMNS = [
    "fetch_at",
    "id",
    "title",
    "content",
    "created_at",
    "author_id",
    "submolt_id",
    "submolt_name",
    "submolt_display_name",
]
READY_COMMENT_COLUMNS = ["fetch_at", "id", "post_id", "content", "created_at", "author_id"]
READY_COMMUNITY_COLUMNS = ["fetch_at", "id", "name", "display_name"]

# Fields read from every comment and reply for the ready tables.
COMMENT_FIELDS = ["post_id", "content", "created_at", "author_id", "is_deleted", "author"]


def _excluded():
    """An author snapshot row that author removal excludes: a non-null id whose latest is deleted."""
    return F.col("deleted") & F.col("id").isNotNull()


def _require_valid_json(raw: DataFrame, table: str) -> DataFrame:
    """Filter that passes every row and fails the job on a null or malformed payload."""
    msg = F.concat(
        F.lit(f"{table} holds a payload that is not valid JSON: "),
        F.coalesce(json_preview(F.col("raw_data")), F.lit("<null>")),
    )
    return raw.where(F.when(json_valid(F.col("raw_data")), F.lit(True)).otherwise(F.raise_error(msg)))


class ReadyBuild:
    """Lazily built intermediates and outputs of the raw -> ready job."""

    def __init__(
        self,
        raw_posts: DataFrame,
        raw_comments: DataFrame,
        max_depth: int = READY_DEPTH,
        strict: bool = True,
        validate_json: bool = False,
        materialize: bool = False,
        post_extra: list[str] | None = None,
        comment_extra: list[str] | None = None,
        all_fields: bool = False,
        every_depth: bool = False,
    ):
        """``post_extra`` / ``comment_extra`` name further payload keys to carry as text columns after the declared
        ones. ``all_fields`` carries every key that any payload has, those of communities too. As keys may differ in case
        only, it needs a session that tells names apart by case (``session.exact_names``). ``every_depth`` reads the comments
        below ``max_depth`` too, for ``all_comments``; nothing else changes."""
        self.every_depth = every_depth
        self.all_fields = all_fields
        self._post_extra = list(post_extra or [])
        self._comment_extra = list(comment_extra or [])
        self.raw_posts = raw_posts
        self.raw_comments = raw_comments
        self.max_depth = max_depth
        self.strict = strict
        self.validate_json = validate_json
        self.materialize = materialize

    def with_more(self, raw_posts: DataFrame, raw_comments: DataFrame) -> ReadyBuild:
        """The build for a raw store that has got these rows too. What this build has parsed is not parsed again."""
        options = {"max_depth": self.max_depth, "strict": self.strict, "validate_json": self.validate_json, "materialize": self.materialize}
        options |= {"post_extra": self._post_extra, "comment_extra": self._comment_extra, "all_fields": self.all_fields, "every_depth": self.every_depth}
        more = ReadyBuild(raw_posts, raw_comments, **options)
        both = ReadyBuild(self.raw_posts.unionByName(raw_posts), self.raw_comments.unionByName(raw_comments), **options)
        both.wrapped_posts = self.wrapped_posts.unionByName(more.wrapped_posts)
        both.all_comments = self.all_comments.unionByName(more.all_comments)
        return both

    def _keep(self, df: DataFrame, label: str = "ready") -> DataFrame:
        return cut_lineage(df, label) if self.materialize else df

    @cached_property
    def post_extra(self) -> list[str]:
        return found_keys(self.wrapped_posts, "further") if self.all_fields else self._post_extra

    @cached_property
    def comment_extra(self) -> list[str]:
        return found_keys(self.flat_comments, "further") if self.all_fields else self._comment_extra

    @cached_property
    def community_extra(self) -> list[str]:
        return found_keys(self.retained_posts, "of_community") if self.all_fields else []

    # ---- posts -------------------------------------------------------------------
    @cached_property
    def wrapped_posts(self) -> DataFrame:
        raw = self.raw_posts
        if self.validate_json:
            raw = _require_valid_json(raw, "raw_posts")
        more = self.all_fields or self._post_extra
        posts = expand_posts(raw.select("fetch_at", "raw_data"), keep=["raw_data"] if more else None)
        if more:
            fields = parse_json("raw_data", "post map<string,variant>")["post"]
            community = parse_json("raw_data", "post struct<submolt: map<string,variant>>")["post"]["submolt"]
            posts = posts.select(
                "*",
                further_fields(fields, [*READY_POST_COLUMNS, "author", "submolt"]).alias("further"),
                further_fields(community, READY_COMMUNITY_COLUMNS).alias("of_community"),
            ).drop("raw_data")
        return self._keep(posts)

    @cached_property
    def live_posts(self) -> DataFrame:
        return self.wrapped_posts.where(~F.col("deleted"))

    @cached_property
    def post_author_snapshots(self) -> DataFrame:
        """Latest author snapshot per id over live posts, before removal, with ``deleted``."""
        return self._keep(latest_authors(self.live_posts, "id"), "post-authors")

    @cached_property
    def retained_posts(self) -> DataFrame:
        return self._keep(drop_rows_by_deleted_authors(self.live_posts, self.post_author_snapshots), "retained-posts")

    @cached_property
    def ready_posts(self) -> DataFrame:
        p = self.retained_posts
        return p.select(
            "fetch_at",
            "id",
            "title",
            "content",
            "created_at",
            "author_id",
            F.col("submolt.id").alias("submolt_id"),
            F.col("submolt.name").alias("submolt_name"),
            F.col("submolt.display_name").alias("submolt_display_name"),
            *[F.col("further")[k].alias(k) for k in self.post_extra],
        )

    @cached_property
    def ready_post_authors(self) -> DataFrame:
        return self.post_author_snapshots.where(~_excluded()).select(*AUTHOR_COLUMNS)

    @cached_property
    def ready_post_communities(self) -> DataFrame:
        rows = self.retained_posts.select(
            "fetch_at",
            F.col("id").alias("_post"),
            F.col("submolt.id").alias("sid"),
            F.col("submolt.name").alias("name"),
            F.col("submolt.display_name").alias("display_name"),
            *[F.col("of_community")[k].alias(f"x_{i}") for i, k in enumerate(self.community_extra)],
        )
        values = [c for c in rows.columns if c not in ("_post", "sid")]
        latest = pick_per_key(rows, "sid", ["fetch_at", "_post"], values)
        more = [F.col(f"x_{i}").alias(k) for i, k in enumerate(self.community_extra)]
        return latest.select("fetch_at", F.col("sid").alias("id"), "name", "display_name", *more)

    # ---- comments ----------------------------------------------------------------
    @cached_property
    def flat_comments(self) -> DataFrame:
        """Comment occurrences at depths 0..max_depth with ``deleted`` decoded."""
        return self.all_comments.where(F.col("depth") <= self.max_depth) if self.every_depth else self.all_comments

    @cached_property
    def all_comments(self) -> DataFrame:
        """Comment occurrences as deep as they are read: see ``every_depth``."""
        raw = self.raw_comments
        if self.validate_json:
            raw = _require_valid_json(raw, "raw_comments")
        more = bool(self.all_fields or self._comment_extra)
        flat = flatten_trees(
            raw.select("fetch_at", "raw_data"),
            carry=["fetch_at"],
            max_depth=None if self.every_depth else self.max_depth,
            fields=COMMENT_FIELDS,
            keep_text=more,
        )
        if more:
            fields = parse_json("node_json", "map<string,variant>")
            flat = flat.withColumn("further", further_fields(fields, [*READY_COMMENT_COLUMNS, "author", "replies"])).drop("node_json")
        flat = flat.withColumn("deleted", deleted_flag(F.col("is_deleted"))).drop("is_deleted")
        return self._keep(flat)

    @cached_property
    def live_comments(self) -> DataFrame:
        return self.flat_comments.where(~F.col("deleted"))

    @cached_property
    def window_pairs(self) -> DataFrame:
        """Live comment occurrences that meet a retained post, with offset and window flag."""
        return window_offsets(self.live_comments, self.ready_posts, strict=self.strict)

    @cached_property
    def live_with_post(self) -> DataFrame:
        """Every live occurrence with its retained post's columns (null when orphaned)."""
        return window_offsets(self.live_comments, self.ready_posts, strict=self.strict, how="left")

    @cached_property
    def in_window(self) -> DataFrame:
        return self.window_pairs.where(F.col("in_window")).select(*self.live_comments.columns)

    @cached_property
    def window_kept(self) -> DataFrame:
        """Live occurrences kept by the window rule (an id with any in-window copy)."""
        return self._keep(keep_ids_with_window_copy(self.live_comments, self.in_window), "window-kept")

    @cached_property
    def comment_author_snapshots(self) -> DataFrame:
        return self._keep(latest_authors(self.window_kept, "id"), "comment-authors")

    @cached_property
    def comments_by_live_authors(self) -> DataFrame:
        """Window-kept occurrences whose author is not deleted, with all their columns."""
        return drop_rows_by_deleted_authors(self.window_kept, self.comment_author_snapshots)

    @cached_property
    def ready_comments(self) -> DataFrame:
        kept = self.comments_by_live_authors
        return kept.select(*READY_COMMENT_COLUMNS, *[F.col("further")[k].alias(k) for k in self.comment_extra])

    @cached_property
    def ready_comment_authors(self) -> DataFrame:
        return self.comment_author_snapshots.where(~_excluded()).select(*AUTHOR_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "posts": self.ready_posts,
            "comments": self.ready_comments,
            "post_authors": self.ready_post_authors,
            "comment_authors": self.ready_comment_authors,
            "post_submolts": self.ready_post_communities,
        }


def load_raw(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, store_dir, "raw_posts"), read_table(spark, store_dir, "raw_comments")


def build_from_store(spark: SparkSession, store_dir: str, **kw) -> ReadyBuild:
    posts, comments = load_raw(spark, store_dir)
    return ReadyBuild(posts, comments, **kw)


def checked_build(spark: SparkSession, store_dir: str, **kw) -> ReadyBuild:
    """Build over a store after checking tables, required columns and emptiness."""
    tables = {
        "raw_posts": try_read_table(spark, store_dir, "raw_posts"),
        "raw_comments": try_read_table(spark, store_dir, "raw_comments"),
    }
    require_raw_store(tables)
    return ReadyBuild(tables["raw_posts"], tables["raw_comments"], **kw)


# ---- jobs over a store folder ------------------------------------------------------


def ready_posts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Live posts by live authors, one row per post with its community fields."""
    return build_from_store(spark, store_dir).ready_posts


def ready_post_authors(spark: SparkSession, store_dir: str) -> DataFrame:
    """Latest live snapshot of each author seen on live posts (13 conformed columns)."""
    return build_from_store(spark, store_dir).ready_post_authors


def ready_post_communities(spark: SparkSession, store_dir: str) -> DataFrame:
    """Latest snapshot of each community referenced by the retained posts."""
    return build_from_store(spark, store_dir).ready_post_communities


def ready_comments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Live comments and replies to depth 5, within two days of a retained post, by live authors."""
    return build_from_store(spark, store_dir, materialize=True).ready_comments


def ready_comment_authors(spark: SparkSession, store_dir: str) -> DataFrame:
    """Latest live snapshot of each author seen on in-window comments."""
    return build_from_store(spark, store_dir, materialize=True).ready_comment_authors
