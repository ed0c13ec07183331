"""The store: a folder holding one Parquet table per name (``<folder>/<name>.parquet``).

Raw tables are keyed and append-only (first version wins). Tables that belong together, like the
ready tables, are replaced all at once: each run writes them to a version folder of their own
and then marks it as complete, and readers take the newest complete version.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threadloom.sources.appendonly import committed_folders, path_exists

# Columns each raw table must have; extra columns are allowed.
RAW_REQUIRED_COLUMNS = {
    "raw_posts": ["post_id", "fetch_at", "raw_data"],
    "raw_comments": ["comment_id", "post_id", "fetch_at", "raw_data"],
}

PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
    ]
)


def table_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}.parquet"


def newest_version(spark: SparkSession, store_dir: str) -> str | None:
    """The folder of the newest complete version of the store's tables, if any was written."""
    versions = committed_folders(spark, f"{store_dir.rstrip('/')}/versions")
    return versions[-1] if versions else None


def stored_path(spark: SparkSession, store_dir: str, name: str) -> str:
    """Where a table lies: in the newest complete version of the store, or in the store's own folder."""
    version = newest_version(spark, store_dir)
    newest = table_path(version, name) if version else None
    return newest if newest and path_exists(spark, newest) else table_path(store_dir, name)


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(stored_path(spark, store_dir, name))


def new_version(spark: SparkSession, store_dir: str) -> str:
    """A folder for the next version of a store's tables. Readers see it once ``appendonly.mark_committed`` is called on it.

    Earlier versions stay, as someone may be reading them; whoever runs the store deletes old ones.
    """
    parent = f"{store_dir.rstrip('/')}/versions"
    return f"{parent}/{len(committed_folders(spark, parent)):06d}-{uuid.uuid4().hex[:8]}"


def carry_over(spark: SparkSession, last: str | None, version: str, written: set[str]) -> None:
    """Copy the tables of the ``last`` version that the next one does not write itself, so that none goes back to an older state."""
    for path in committed_folders(spark, last) if last else []:
        name = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
        if name not in written:
            write_table(spark.read.parquet(path), version, name)


def try_read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, store_dir, name)
    except AnalysisException:
        return None


def write_table(df: DataFrame, store_dir: str, name: str, mode: str = "overwrite") -> str:
    path = table_path(store_dir, name)
    df.write.mode(mode).parquet(path)
    return path


def raw_store_problems(tables: dict[str, DataFrame | None]) -> list[tuple[str, str, str | None]]:
    """Every problem of the raw store, in the order a strict run reports them.

    Missing tables first, then missing columns (sorted), then empty tables, posts before
    comments. Emptiness is only tested for tables that have all required columns.
    """
    order = list(RAW_REQUIRED_COLUMNS)
    missing_tables = [(("missing_table", t, None)) for t in order if tables.get(t) is None]
    missing_columns = []
    complete = []
    for t in order:
        df = tables.get(t)
        if df is None:
            continue
        have = set(df.columns)
        gaps = sorted(c for c in RAW_REQUIRED_COLUMNS[t] if c not in have)
        missing_columns += [("missing_column", t, c) for c in gaps]
        if not gaps:
            complete.append(t)
    empty = [("empty_table", t, None) for t in complete if tables[t].isEmpty()]
    return missing_tables + missing_columns + empty


def raw_store_check(spark: SparkSession, tables: dict[str, DataFrame | None], strict: bool = False) -> DataFrame:
    """Problems of the raw store as rows (kind, table_name, column_name); raise when strict."""
    problems = raw_store_problems(tables)
    if strict and problems:
        kind, table, column = problems[0]
        where = f"{table}.{column}" if column else table
        raise ValueError(f"raw store check failed: {kind} {where}")
    return spark.createDataFrame(problems, PROBLEM_SCHEMA)


def require_raw_store(tables: dict[str, DataFrame | None]) -> None:
    problems = raw_store_problems(tables)
    if problems:
        text = "; ".join(f"{k} {t}{'.' + c if c else ''}" for k, t, c in problems)
        raise ValueError(f"raw store is not usable: {text}")
