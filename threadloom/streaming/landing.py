"""Schemas of the landing folders that collectors fill with response files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POST_RESPONSES_SCHEMA = "requested_id string, fetch_at timestamp, body string"
COMMENT_PAGES_SCHEMA = "requested_id string, page_cursor string, fetch_at timestamp, body string"
RAW_COMMENTS_SCHEMA = "comment_id string, post_id string, fetch_at timestamp, raw_data string"

SCHEMAS = {
    "post_responses": POST_RESPONSES_SCHEMA,
    "comment_pages": COMMENT_PAGES_SCHEMA,
    "raw_comments": RAW_COMMENTS_SCHEMA,
}


def read_landing(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a landing folder of Parquet files holding rows of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
