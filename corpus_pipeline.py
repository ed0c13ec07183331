"""A corpus from raw documents to token ids: filter, deduplicate, mask, mix and encode.

``STAGES`` run in order. Each takes the documents that the stage before it kept and, but for
the last, returns documents with the same columns. ``run`` writes every stage's result as a
Parquet table, so a stage reads a table, never the plan of all stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm import bpe, mixing, quality, secrets, simhash
from threadloom.session import cut_lineage


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs, "text")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any if no id is known.

    Ids may be null or repeated, so every row gets a number of its own, stored with it."""
    rows = cut_lineage(docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), F.col("row").alias("row"))
    groups = simhash.near_duplicates(rows.select(order.alias("place"), F.col("doc.text").alias("text")), "place", "text", shingle=3, radius=2)
    firsts = groups.where("place.row = component_id.row").select("place.row")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, its secrets masked; ``n_chars`` follows the text."""
    masked = secrets.find_secrets(docs, "text").withColumn("text", secrets.mask(F.col("doc.text"), F.col("secrets")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)}
    return masked.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or dropped so that small sources weigh more, in random order."""
    return mixing.mix(docs, "source", "text", mixing.source_rates(docs, "source", "text", power=0.5))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document; a document that was repeated has as many rows."""
    return bpe.encode(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_texts),
    ("SimHash near-dedup", one_of_each),
    ("secret scans", without_secrets),
    ("mixing sources", mixed_sources),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
