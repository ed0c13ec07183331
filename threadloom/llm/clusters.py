"""K-means over integer vectors, exact, on dictionaries of short pieces of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import cut_lineage

WIDEST = 1 << 27  # larger components could give squared distances that no long holds
WIDTH = 2  # components in a piece


class _Pieces:
    """A batch of vectors as codes into the distinct pieces that occur at each place."""

    def __init__(self, row: dict):
        self.keys: pa.Array = row["keys"]
        self.codes = row["codes"].reshape(-1, len(self.keys))
        self.entries = np.split(row["entries"].reshape(-1, WIDTH), np.cumsum(row["sizes"])[:-1])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's centroid (the first of equally near ones) and squared distance."""
        total = np.zeros((len(self.keys), len(centroids)), np.int64)
        for n, (codes, entries) in enumerate(zip(self.codes, self.entries)):
            apart = entries[:, None] - centroids[None, :, n * WIDTH : (n + 1) * WIDTH]
            total += (apart * apart).sum(2)[codes]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Per cluster the number of its vectors, then the sum of each component."""
        parts = [np.bincount(cluster, minlength=k)[:, None]]
        for codes, entries in zip(self.codes, self.entries):
            times = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
            parts.append(times @ entries)
        return np.hstack(parts)


def _encode(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in it:
        if not len(batch):
            continue
        rows = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
        rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % WIDTH)))
        split = [np.unique(rows[:, i : i + WIDTH], axis=0, return_inverse=True) for i in range(0, rows.shape[1], WIDTH)]
        lists = [
            batch.column(0),
            pa.array(np.concatenate([codes.ravel() for _, codes in split]).astype(np.int32)),
            pa.array(np.concatenate([entries.ravel() for entries, _ in split])),
            pa.array([len(entries) for entries, _ in split], pa.int32()),
        ]
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists], ["keys", "codes", "entries", "sizes"])


def _decode(it: Iterator[pa.RecordBatch]) -> Iterator[_Pieces]:
    for batch in it:
        for i in range(len(batch)):
            yield _Pieces({c: batch[c][i].values if c == "keys" else batch[c][i].values.to_numpy() for c in batch.schema.names})


def cluster(vectors: DataFrame, key: str, vector: str, dims: int, k: int, rounds: int, seed: int = 1) -> DataFrame:
    """Deal integer vectors to ``k`` clusters in ``rounds`` rounds of Lloyd's algorithm, in exact integers.

    The vectors are cut into pieces of ``WIDTH`` components, and each batch of vectors is stored once as its distinct pieces
    and codes into them. A round works out how far every distinct piece is from every centroid and adds these partial
    distances up by code. Only sums per cluster leave the tasks, and only the centroids reach the session's process.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<key>``. Equally near centroids go by the smaller
    number; a new centroid is the mean of its vectors, each component rounded down; an empty cluster keeps its centroid.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all; null beyond a long) and ``centroid``. Vectors that are null, hold a null, have other than ``dims`` components
    or one beyond ``WIDEST`` are left out. Equal vectors share a cluster; fewer than ``k`` vectors make as many clusters; none
    give an empty result. Other columns are ignored.
    """
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].cast("array<long>").alias("vector"))
    rows = rows.where((F.size("vector") == dims) & F.forall("vector", lambda x: F.coalesce(x.between(-WIDEST, WIDEST), F.lit(False))))
    key_type = rows.schema["key"].dataType.simpleString()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = [r["vector"] for r in rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], f"`{key}` {key_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    k, wide = len(first), dims + -dims % WIDTH
    centroids = np.pad(np.array(first, np.int64), ((0, 0), (0, wide - dims)))
    pieces = cut_lineage(rows.mapInArrow(_encode, f"keys array<{key_type}>, codes array<int>, entries array<long>, sizes array<int>"), "vector-pieces")

    for _ in range(rounds):

        def add_up(it: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k, 1 + wide), np.int64)
            for part in _decode(it):
                total += part.sums(part.nearest(centroids)[0], k)
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

        found = pieces.mapInArrow(add_up, "place int, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        sums = np.array([int(r["total"]) for r in found.orderBy("place").collect()], object).reshape(k, 1 + wide)
        centroids = np.array([[x // n for x in s] if n else c for (n, *s), c in zip(sums, centroids)], np.int64)

    def assign(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _decode(it):
            number, distance = part.nearest(centroids)
            yield pa.RecordBatch.from_arrays([part.keys, pa.array(number.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    dealt = cut_lineage(pieces.mapInArrow(assign, f"key {key_type}, cluster int, distance long"), "clusters")
    spread = {r["cluster"]: int(r["total"]) for r in dealt.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = {c: t if t < 1 << 63 else None for c, t in [*spread.items(), (None, sum(spread.values()))]}
    about = [(c, fits[c], fits[None], centroids[c, :dims].tolist()) for c in spread]
    named = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # one row for each cluster, so the caller sets its size
    return dealt.join(F.broadcast(named), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
