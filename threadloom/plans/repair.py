"""Repair of the raw store: payloads that nothing can be built from make way for landed ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.jsontext import json_valid, parse_json
from threadloom.operators.landed import SIGHTING_ORDER, comment_page_explode, post_response_rows
from threadloom.operators.ledger import ledger_reopen
from threadloom.operators.snapshots import pick_per_key
from threadloom.session import cut_lineage, new_run_dir, scratch
from threadloom.sources.appendonly import mark_committed
from threadloom.sources.store import new_version, read_table, try_read_table, write_table

KEYS = {"raw_posts": "post_id", "raw_comments": "comment_id"}
FLAG_KINDS = {"raw_posts": "post", "raw_comments": "comment"}


def _holds_post(payload: Column) -> Column:
    return parse_json(payload, "struct<post: struct<id: string>>")["post"].isNotNull()


def usable(table: str) -> Column:
    """Whether the ready tables can be built from a stored row: an object in valid JSON, for posts with one under ``post``."""
    payload = F.col("raw_data")
    is_object = json_valid(payload) & payload.rlike(r"^\s*\{")
    return F.coalesce(is_object & _holds_post(payload) if table == "raw_posts" else is_object, F.lit(False))


def _replacements(table: str, landed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The first landed version of each wanted row: its key and the columns that it brings."""
    key = KEYS[table]
    if table == "raw_posts":
        rows = post_response_rows(landed, keep_body=True).where(F.col("ok") & _holds_post(F.col("body"))).withColumnRenamed("body", "raw_data")
        order, brings = ["fetch_at", "raw_data"], ["fetch_at", "raw_data"]
    else:
        rows, order, brings = comment_page_explode(landed), SIGHTING_ORDER, ["post_id", "fetch_at", "raw_data"]
    found = rows.join(wanted.select(key).distinct(), key, "left_semi")
    return pick_per_key(found, key, order, brings, latest=False).select(F.col(key).alias("_key"), F.struct(*brings).alias("_new"))


def repair_raw_store(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace unusable stored payloads by landed ones, or remove them and have them fetched again.

    Both raw tables, the ledger and ``quarantine_raw`` (every unusable row as it was, with what became of it) are written to
    ``out_dir`` as one new version. Readers see all of it at once, so no row is gone while the ledger still calls it
    fetched, and a run that stops part-way has changed nothing. ``out_dir`` may be ``store_dir`` itself; later
    runs there find the repaired tables. Returns what became of each unusable row.
    """
    out_dir = out_dir or new_run_dir(spark, "repaired")
    landed = {"raw_posts": read_table(spark, store_dir, "post_responses"), "raw_comments": read_table(spark, store_dir, "comment_pages")}
    ledger = read_table(spark, store_dir, "fetch_status")
    earlier = try_read_table(spark, store_dir, "quarantine_raw")
    version = new_version(spark, out_dir)
    with scratch(spark):
        reports, quarantined = [], [] if earlier is None else [earlier]
        for table, key in KEYS.items():
            raw = read_table(spark, store_dir, table)
            bad = cut_lineage(raw.where(~usable(table)), "unusable")
            judged = bad.join(_replacements(table, landed[table], bad), F.col(key) == F.col("_key"), "left")
            judged = cut_lineage(judged.withColumn("_outcome", F.when(F.col("_new").isNull(), "removed").otherwise("replaced")), "judged")
            brought = judged.schema["_new"].dataType.names
            mended = judged.where("_outcome = 'replaced'").select(*(F.col(f"_new.{c}") if c in brought else F.col(c) for c in raw.columns))
            write_table(raw.where(usable(table)).union(mended), version, table)
            ledger = ledger_reopen(ledger, judged.where("_outcome = 'removed'"), FLAG_KINDS[table])
            names = [F.lit(table).alias("table_name"), F.col(key).alias("row_id")]
            quarantined.append(judged.select(*names, "post_id", "fetch_at", "raw_data", F.col("_outcome").alias("outcome")))
            reports.append(judged.select(*names, F.col("_outcome").alias("outcome"), F.col("_new.fetch_at").alias("fetch_at")))
        write_table(ledger, version, "fetch_status")
        write_table(reduce(DataFrame.unionByName, quarantined), version, "quarantine_raw")
        write_table(reduce(DataFrame.unionByName, reports), version, "repairs")
        mark_committed(spark, version)
    return read_table(spark, version, "repairs")
