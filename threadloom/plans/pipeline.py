"""Whole pipelines: raw store -> five ready tables, and landed responses -> raw -> ready."""

from __future__ import annotations

from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.plans.ingest import IngestRun
from threadloom.plans.rawstore import describe_rejected, split_payloads
from threadloom.plans.ready import ReadyBuild
from threadloom.session import exact_names, new_run_dir, scratch
from threadloom.sources.appendonly import mark_committed
from threadloom.sources.store import new_version, newest_version, read_table, require_raw_store, try_read_table, write_table

READY_TABLES = [
    "ready_posts",
    "ready_post_authors",
    "ready_post_communities",
    "ready_comments",
    "ready_comment_authors",
]

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def table_changes(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """The ids (null is one) of which a table has other rows than before: more, fewer, or fetched at another time."""

    def groups(table: DataFrame, when: str) -> DataFrame:
        return table.groupBy("id").agg(F.count(F.lit(1)).alias(f"rows_{when}"), F.max("fetch_at").alias(f"fetched_{when}")).withColumnRenamed("id", f"id_{when}")

    both = groups(before, "before").join(groups(after, "after"), F.col("id_before").eqNullSafe(F.col("id_after")), "full")
    same = F.col("rows_before").eqNullSafe(F.col("rows_after")) & F.col("fetched_before").eqNullSafe(F.col("fetched_after"))
    change = F.when(F.col("rows_before").isNull(), "added").when(F.col("rows_after").isNull(), "removed").otherwise("updated")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")]
    return both.where(~same).select(F.lit(name).alias("table_name"), F.coalesce("id_before", "id_after").alias("id"), change.alias("change"), *counts)


def write_ready(build: ReadyBuild, out_dir: str, others: dict[str, DataFrame] | None = None) -> DataFrame:
    """Replace the five ready tables (and ``others``) in ``out_dir``; returns (table_name, row_count) as written.

    They are written as a new version, which readers see once all tables are complete, so nobody reads tables of
    two runs, and a run that fails part-way changes nothing. A stage emptied by filtering is written as an
    empty table with its columns. From the second version on, ``ready_changes`` lists what changed since the one before.
    """
    spark = build.raw_posts.sparkSession
    last = newest_version(spark, out_dir)
    version = new_version(spark, out_dir)
    counts = []
    for name, df in ({name: getattr(build, name) for name in READY_TABLES} | (others or {})).items():
        write_table(df, version, name)
        counts.append((name, read_table(spark, version, name).count()))
    if last:
        changes = [table_changes(read_table(spark, last, name), read_table(spark, version, name), name) for name in READY_TABLES]
        write_table(reduce(DataFrame.unionByName, changes), version, "ready_changes")
    mark_committed(spark, version)
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def raw_to_ready_tables(
    spark: SparkSession, raw_posts: DataFrame | None, raw_comments: DataFrame | None, out_dir: str, all_fields: bool = False
) -> DataFrame:
    """Strict build: checks tables, columns, emptiness, JSON validity and compared times."""
    require_raw_store({"raw_posts": raw_posts, "raw_comments": raw_comments})
    with scratch(spark), exact_names(spark) if all_fields else nullcontext():
        build = ReadyBuild(raw_posts, raw_comments, strict=True, validate_json=True, materialize=True, all_fields=all_fields)
        return write_ready(build, out_dir)


def raw_to_ready(spark: SparkSession, store_dir: str, out_dir: str | None = None, all_fields: bool = False) -> DataFrame:
    """Turn the raw store into the five ready tables; fails on a malformed store or payload.

    ``all_fields`` keeps every further payload field, as text. A field first seen in a later run gets its column then.
    """
    out_dir = out_dir or new_run_dir(spark, "ready")
    posts = try_read_table(spark, store_dir, "raw_posts")
    comments = try_read_table(spark, store_dir, "raw_comments")
    return raw_to_ready_tables(spark, posts, comments, out_dir, all_fields)


def ready_all_fields(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the ready tables with every payload field; returns each table's columns and how many rows fill them."""
    out_dir = out_dir or new_run_dir(spark, "ready-all-fields")
    raw_to_ready(spark, store_dir, out_dir, all_fields=True)
    filled = []
    with exact_names(spark):
        for name in READY_TABLES:
            table = read_table(spark, out_dir, name)
            counts = table.agg(*(F.count(table[f"`{c.replace('`', '``')}`"]) for c in table.columns)).first()
            filled += [(name, c, n) for c, n in zip(table.columns, counts)]
    return spark.createDataFrame(filled, "table_name string, column_name string, filled long")


def raw_to_ready_lenient(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the ready tables, quarantining malformed payloads and unparseable times.

    Rows whose payload is null or not valid JSON are written to ``quarantine_payloads``
    and left out; unparseable times count as missing (such comments fall outside the
    window). Returns the five ready tables' counts plus the quarantine count.
    """
    out_dir = out_dir or new_run_dir(spark, "ready-lenient")
    raw = {name: read_table(spark, store_dir, name) for name in ("raw_posts", "raw_comments")}
    require_raw_store(raw)
    work = new_run_dir(spark, "validated")
    (posts, bad_posts), (comments, bad_comments) = (split_payloads(df, name, work) for name, df in raw.items())
    rejected = describe_rejected(bad_posts, "raw_posts").unionByName(describe_rejected(bad_comments, "raw_comments"))
    with scratch(spark):
        build = ReadyBuild(posts, comments, strict=False, materialize=True)
        return write_ready(build, out_dir, {"quarantine_payloads": rejected})


def ingest_landed(spark: SparkSession, store_dir: str, work_dir: str | None) -> IngestRun:
    """Ingest landed comment pages, then post responses, into the raw tables and ledger of a work folder."""
    run = IngestRun(spark, store_dir, work_dir)
    run.ingest_comments(read_table(spark, store_dir, "comment_pages"))
    run.ingest_posts(read_table(spark, store_dir, "post_responses"))
    return run


def landed_to_ready(spark: SparkSession, store_dir: str, work_dir: str | None = None, all_fields: bool = False) -> DataFrame:
    """Ingest landed comment pages then post responses, then rebuild the ready tables.

    The updated raw tables and ledger live in the run's work folder; the ready tables are
    written to ``<work>/ready``. Rerunning with the same work folder stores nothing twice
    and rewrites the same ready tables.
    """
    run = ingest_landed(spark, store_dir, work_dir)
    return raw_to_ready_tables(spark, run.posts.read(), run.comments.read(), f"{run.work_dir}/ready", all_fields)


def ready_table_changes(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest landed responses and rebuild the ready tables; returns which of their rows are new, gone or updated.

    The tables before the ingest are those that an earlier run left in the work folder, else they are built first; the
    new tables then go on from what was parsed for them.
    The changes become visible together with the new tables, so a run that stops and starts again misses none.
    """
    work_dir = work_dir or new_run_dir(spark, "ready-changes")
    ready_dir = f"{work_dir}/ready"
    if newest_version(spark, ready_dir) is not None:
        landed_to_ready(spark, store_dir, work_dir)
        return read_table(spark, ready_dir, "ready_changes")
    raw = {name: try_read_table(spark, store_dir, name) for name in ("raw_posts", "raw_comments")}
    require_raw_store(raw)
    with scratch(spark):
        before = ReadyBuild(raw["raw_posts"], raw["raw_comments"], strict=True, validate_json=True, materialize=True)
        write_ready(before, ready_dir)
        run = ingest_landed(spark, store_dir, work_dir)
        write_ready(before.with_more(run.posts.appended(), run.comments.appended()), ready_dir)
    return read_table(spark, ready_dir, "ready_changes")
