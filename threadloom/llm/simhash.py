"""Near-duplicate texts by SimHash fingerprints at a small bit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.llm.components import group_names, thinned
from threadloom.session import cut_lineage

TILE = 2048  # fingerprints on either side of one comparison: 4 million at a time
PART_BITS = 16  # a fingerprint's bits are counted in four parts
SLICE_WORDS = 1 << 16  # words of a long text hashed at a time


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed long.

    Words are runs without ASCII white space, A-Z lower-cased; a bit is set if it is set in
    over half of the shingles' XXH64 hashes (seed 42), repeats counted. A text with fewer
    words is one shingle; a text without words, and null, have fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, n, SLICE_WORDS):
        end = min(n, start + SLICE_WORDS)
        runs = map(b" ".join, zip(*(words[start + k : end + k] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), ">u8", end - start)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``print`` (long) of every row."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["key", "print"])

    kind = docs.select(docs[key]).schema[0].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].cast("binary").alias("text")).mapInArrow(batches, f"key {kind}, print long")


def _parts(value: Column) -> list[Column]:
    mask = (1 << PART_BITS) - 1
    return [F.bit_count(F.shiftrightunsigned(value, PART_BITS * i).bitwiseAND(F.lit(mask))).alias(f"p{i}") for i in range(64 // PART_BITS)]


def close_pairs(a: np.ndarray, b: np.ndarray | None, radius: int) -> np.ndarray:
    """Fingerprints of ``a`` and ``b`` (None: of ``a`` alone) at most ``radius`` bits apart, as a 2-row array.

    If there are more links than fingerprints, they are replaced by fewer that join the same ones.
    """
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ (a if b is None else b)[None, :]) <= radius)
    if b is None:
        i, j, every = i[i < j], j[i < j], a
    else:
        j, every = j + len(a), np.concatenate([a, b])
    i, j = thinned(i, j, len(every))
    return np.stack([every[i], every[j]])


def print_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join all distinct fingerprints at most ``radius`` bits apart: an exact comparison in tiles.

    Two fingerprints within the radius differ by no more than it in the set bits of their
    four parts, summed. So fingerprints are grouped by those four counts (at most 17^4
    groups), groups are cut into tiles, and only tile pairs whose counts are near enough
    meet. Each pair of tiles is a row of its own, however full its groups are.
    """
    near = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    group = [f"p{i}" for i in range(4)]
    cells = cut_lineage(prints.groupBy(*_parts(F.col("print"))).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")), "print-groups")
    tiles = cut_lineage(
        prints.select("print", *_parts(F.col("print")))
        .join(F.broadcast(cells), group)
        .groupBy(*group, F.pmod(F.xxhash64("print"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("print").alias("prints")),
        "print-tiles",
    )
    steps = F.array(*(F.struct(*(F.lit(x).alias(f"d{i}") for i, x in enumerate(d))) for d in near))
    left = (
        tiles.select(F.col("prints").alias("left"), F.col("tile").alias("from"), *group, F.explode(steps).alias("step"))
        .select("left", "from", (F.expr("step.d0 = 0 AND step.d1 = 0 AND step.d2 = 0 AND step.d3 = 0")).alias("same"), *((F.col(p) + F.col(f"step.d{i}")).cast("int").alias(p) for i, p in enumerate(group)))
        .join(F.broadcast(cells), group)
        .withColumn("tile", F.explode(F.sequence(F.when(F.col("same"), F.col("from")).otherwise(0), F.col("tiles") - 1)))
    )
    pairs = left.join(tiles, [*group, "tile"]).select("left", F.col("prints").alias("right"), (F.col("same") & (F.col("from") == F.col("tile"))).alias("same"))

    def compare(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = [np.empty((2, 0), np.uint64)]
            for left, right, same in zip(*batch.columns):
                a, b = (np.asarray(x.values).view(np.uint64) for x in (left, right))
                found.append(close_pairs(a, None if same.as_py() else b, radius))
            a, b = np.concatenate(found, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by steps of at most ``radius`` bits.

    Returns, for each row, ``key`` under its own name, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key reachable. Null and empty texts have fingerprint 0 and
    link like any other; null keys keep their row and never name a group (a group with no
    other key has a null ``component_id``); repeated rows are kept; an empty table gives an
    empty result. Other columns are ignored.
    """
    rows = cut_lineage(fingerprints(docs, key, text, shingle), "fingerprints")
    prints = cut_lineage(rows.groupBy("print").agg(F.min("key").alias("first")), "distinct-fingerprints")
    owner = group_names(prints.withColumnRenamed("print", "node"), print_links(prints, radius)).withColumnRenamed("node", "print")
    return rows.join(owner, "print").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
