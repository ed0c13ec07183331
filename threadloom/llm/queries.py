"""The operators with production settings over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm import bpe, clusters, embeddings, licences, merkle, mixing, quality, repeats, secrets, sharding, simhash


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known format, a digest of their places, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), "text").select("doc.doc_id", "secrets")
    kinds = [kind for kind, *_ in secrets.FORMATS]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(_listed(F.filter("secrets", lambda s: s["rank"] < len(kinds))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of near-equal bytes (each text's, plus one for its end)."""
    docs = _table(spark, folder, "documents")
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = sharding.byte_shards(docs, F.octet_length(raw) + 1, 8, {"doc_id": F.col("doc_id"), "text_crc32": F.crc32(raw)})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measures behind the base rules, whether it fails them, and whether it is kept."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge(_table(spark, folder, "documents"), "text", report=report)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc.doc_id", *report, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text", shingle=3, radius=2)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated or dropped so that each source's share goes with the root of its bytes."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs, "source", "text", mixing.source_rates(docs, "source", "text", power=0.5))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens, and digests of their ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(_table(spark, folder, "documents"), "doc_id", "text", tokenizer, decoded=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in passages of 35 words found elsewhere too, and a digest of the rest."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"), "doc_id", "text", window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the places of licence phrases, and the labels of phrases and longer wordings."""
    found = licences.scan_licences(_table(spark, folder, "documents"), "doc_id", "text")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    words, named = F.col("places.word"), F.col("places.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.col("spans.label"))).alias("labels"),
        "score",
        "spans",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links at a cosine of 0.95 or more, its group, and whether it stands for the group."""
    linked = embeddings.near_duplicates(_table(spark, folder, "embeddings"), "vec_id", "embedding", threshold=0.95)
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its hash, its source's and the dataset's, a digest of its proof, and whether the document still verifies.

    To show that proofs catch changes, about a fifth of the documents are verified in lower case, so those with capitals fail.
    """
    docs = _table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, merkle.record_hash(*map(F.col, fields), F.translate("text", capitals, capitals.lower())))
    manifest = merkle.build_manifest(docs, F.col("source"), F.col("doc_id"), merkle.record_hash(*map(F.col, fields), F.col("text")), {"doc_id": F.col("doc_id"), "changed": changed})
    root = F.lit(manifest.root)
    proved = merkle.prove(manifest, manifest.leaves).withColumn("folded_root", merkle.folded(F.coalesce("changed", "hash"), F.col("proof")))
    return proved.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", root.alias("root"), F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, in steps of 1/64: its cluster of 16, how far it is from the centre, and how tight clusters are."""
    vectors = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double")))
    dealt = clusters.cluster(vectors.select("vec_id", F.when(finite, steps).alias("steps")), "vec_id", "steps", dims=64, k=16, rounds=3)
    centre = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return dealt.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centre.alias("centroid_sha256"))
