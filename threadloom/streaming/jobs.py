"""Incremental jobs over landing folders, built on Structured Streaming.

Every job runs with ``trigger(availableNow=True)``: it processes the files landed since
its last run and stops; its checkpoint folder records which files were done, so a
restart resumes where it stopped. Outputs are append-only folders or snapshot series
(see ``threadloom.sources.appendonly``), so replaying a batch after a failure changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.operators.chains import choose_pages, page_facts, resolve_chains
from threadloom.operators.cleaning import window_offsets
from threadloom.operators.landed import keyed_post, listed_comments
from threadloom.operators.ledger import ledger_pending, ledger_seed
from threadloom.operators.payloads import AUTHOR_COLUMNS, AUTHOR_STRUCT, author_deleted, conform_author
from threadloom.operators.threads import flatten_trees
from threadloom.functions.flags import deleted_flag
from threadloom.functions.jsontext import json_valid, parse_json
from threadloom.plans.ingest import IngestRun
from threadloom.plans.ready import ReadyBuild
from threadloom.session import scratch
from threadloom.sources.appendonly import ChangeLog, LandedLog
from threadloom.sources.store import read_table, write_table
from threadloom.streaming.landing import COMMENT_PAGES_SCHEMA, POST_RESPONSES_SCHEMA, read_landing

MODES = ("comments", "posts", "both")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def resumable_ingest(
    spark: SparkSession,
    store_dir: str,
    work_dir: str,
    landing_pages: str | None,
    landing_posts: str | None,
    mode: str = "both",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest newly landed comment pages and/or post responses into the raw store and ledger.

    Each micro-batch first keeps the landed rows, by post, then runs the batch ingest for the posts it
    touches, over all that has landed for them: a comment chain may span batches, and resolving it
    against all of its pages finds the same chain whatever the split. Posts that a batch does not touch
    are neither read nor resolved again. A touched post counts as pending if it was so before the first
    batch: a later answer may carry another post, which a single run over everything would store. Raw rows
    are appended before the ledger's changes. Returns the current ledger.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    run = IngestRun(spark, store_dir, work_dir)
    landed_pages = LandedLog(spark, f"{work_dir}/landed/comment_pages", COMMENT_PAGES_SCHEMA)
    landed_posts = LandedLog(spark, f"{work_dir}/landed/post_responses", POST_RESPONSES_SCHEMA)

    def touched(batch: DataFrame, kind: str) -> DataFrame:
        first = ledger_seed(read_table(spark, store_dir, "fetch_status"), run.listed_ids())
        return ledger_pending(first, kind).join(batch.select(F.col("requested_id").alias("post_id")), "post_id", "left_semi")

    def on_pages(batch: DataFrame, batch_id: int) -> None:
        landed_pages.append(batch)
        run.ingest_comments(landed_pages.of_posts(batch), touched(batch, "comment"))

    def on_posts(batch: DataFrame, batch_id: int) -> None:
        landed_posts.append(batch)
        run.ingest_posts(landed_posts.of_posts(batch), touched(batch, "post"))

    if mode in ("comments", "both") and landing_pages:
        _run(read_landing(spark, landing_pages, "comment_pages", files_per_batch), on_pages, f"{work_dir}/checkpoints/pages")
    if mode in ("posts", "both") and landing_posts:
        _run(read_landing(spark, landing_posts, "post_responses", files_per_batch), on_posts, f"{work_dir}/checkpoints/posts")
    return run.ledger.current()


def stream_page_chain_status(
    spark: SparkSession, work_dir: str, landing_pages: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep every post's comment-chain status current as pages land.

    A batch resolves only the posts it touches again, against all their landed pages, and stores only
    their status. The final table equals a batch resolve over everything landed.
    """
    landed = LandedLog(spark, f"{work_dir}/landed/comment_pages", COMMENT_PAGES_SCHEMA)
    statuses = ChangeLog(spark, f"{work_dir}/chain_status", "requested_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        landed.append(batch)
        with scratch(spark):
            statuses.append(resolve_chains(page_facts(choose_pages(landed.of_posts(batch))))[1])

    _run(read_landing(spark, landing_pages, "comment_pages", files_per_batch), on_batch, f"{work_dir}/checkpoints/chains")
    return statuses.current()


def _author_occurrences_of_posts(responses: DataFrame) -> DataFrame:
    """Authors of keyed post responses (the post object, or the whole unwrapped object)."""
    pid = keyed_post(F.col("body"))
    wrapped = parse_json(F.col("body"), "struct<post: variant>")["post"]
    post_text = F.when(wrapped.isNotNull(), F.to_json(wrapped)).otherwise(F.col("body"))
    author = parse_json(post_text, f"struct<author: {AUTHOR_STRUCT.simpleString()}>")["author"]
    keyed = responses.select("fetch_at", pid.alias("container_id"), author.alias("author")).where(
        F.col("container_id").isNotNull()
    )
    return keyed.select(F.col("container_id"), *conform_author(F.col("author"), F.col("fetch_at")))


def _author_occurrences_of_pages(pages: DataFrame) -> DataFrame:
    comments = pages.where(json_valid(F.col("body"))).select(
        "fetch_at", F.explode(listed_comments(F.col("body"))).alias("c")
    ).select("fetch_at", F.col("c.text").alias("raw_data"))
    flat = flatten_trees(comments, carry=["fetch_at"], max_depth=None, fields=["author"])
    return flat.select(F.col("id").alias("container_id"), *conform_author(F.col("author"), F.col("fetch_at")))


def stream_latest_authors(
    spark: SparkSession,
    work_dir: str,
    landing_posts: str,
    landing_pages: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Latest snapshot of every author (non-null id) as responses and pages land.

    Each batch picks its latest snapshot per author (``max(struct(fetch_at, container, fields))``, exact in any
    arrival order) and stores those that are later than what is known, so a batch that is repeated after a stop
    stores nothing twice. The stored changes are all the state there is; the current table is the newest row per author.
    """
    posts = _author_occurrences_of_posts(read_landing(spark, landing_posts, "post_responses", files_per_batch))
    pages = _author_occurrences_of_pages(read_landing(spark, landing_pages, "comment_pages", files_per_batch))
    occ = posts.unionByName(pages).where(F.col("id").isNotNull())
    values = [c for c in AUTHOR_COLUMNS if c not in ("id", "fetch_at")]
    snapshots = occ.select("id", F.struct("fetch_at", "container_id", *values).alias("_w"))
    log = ChangeLog(spark, f"{work_dir}/author_updates", "id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        latest, known = batch.groupBy("id").agg(F.max("_w").alias("_w")), log.current()
        if known is not None:
            before = latest.join(known.withColumnRenamed("_w", "_known"), "id", "left")
            latest = before.where(F.col("_known").isNull() | (F.col("_w") > F.col("_known"))).select("id", "_w")
        log.append(latest)

    _run(snapshots, on_batch, f"{work_dir}/checkpoints/authors")
    current = log.current()
    if current is None:  # nothing has landed yet
        current = spark.createDataFrame([], snapshots.schema)
    return current.select(
        F.col("_w.fetch_at").alias("fetch_at"), "id", *[F.col(f"_w.{c}").alias(c) for c in values]
    ).withColumn("deleted", author_deleted(F.col("deleted_at")))


def stream_window_comments(
    spark: SparkSession,
    store_dir: str,
    work_dir: str,
    landing_comments: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit live flattened comments within two days of their retained post as raw rows land.

    The retained posts are built once from the store's raw posts and written to the work
    folder; each arriving raw comment row is flattened to depth 5, filtered to live
    comments and joined to that fixed table (a stream-static join: no state is kept).
    """
    posts_dir = f"{work_dir}/retained_posts"
    build = ReadyBuild(read_table(spark, store_dir, "raw_posts"), read_table(spark, store_dir, "raw_comments"))
    write_table(build.ready_posts.select("id", "created_at"), posts_dir, "posts")
    posts = read_table(spark, posts_dir, "posts")

    rows = read_landing(spark, landing_comments, "raw_comments", files_per_batch)
    flat = flatten_trees(
        rows.select("fetch_at", "raw_data"),
        carry=["fetch_at"],
        max_depth=5,
        fields=["post_id", "created_at", "author_id", "is_deleted"],
    )
    live = flat.where(~deleted_flag(F.col("is_deleted")))
    inside = window_offsets(live, posts, strict=False).where(F.col("in_window"))
    out = inside.select("fetch_at", "id", "post_id", "created_at", "author_id", "offset_us")
    path = f"{work_dir}/window_comments"
    q = (
        out.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{work_dir}/checkpoints/window")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(out.schema).parquet(path)
