"""Document lengths in flat token files without an index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.session import cut_lineage


def document_lengths(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 20) -> DataFrame:
    """Find where each document of flat token files ends, and how many tokens it has.

    Files hold token ids of NumPy type ``dtype`` and nothing else; ``separator`` ends a document.
    Blocks are searched apart from each other. Only the number of separators in a block and the
    last one's place then pass through a prefix scan, which numbers the documents and finds the start
    of those that begin in an earlier block.

    Returns ``file``, ``document`` (from 0 in each file), ``start`` (token offset), ``n_tokens``
    (without the separator) and ``closed`` (false: the file ends before a separator). Two
    separators in a row enclose a document of 0 tokens; an empty file has none; a torn last token
    is not counted. Spark reads a file as one value, so files must be under 2 GB.
    """
    width = np.dtype(dtype).itemsize
    size = block_tokens * width
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("content") - 1, F.lit(0)), F.lit(size))
    blocks = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.posexplode(F.transform(starts, lambda s: F.substring("content", s + 1, F.lit(size)))).alias("block", "bytes"))

    def search(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found, sizes = [], []
            for block, value in zip(batch.column("block").to_pylist(), batch.column("bytes")):
                tokens = np.frombuffer(value.as_buffer(), dtype, len(value.as_buffer()) // width)
                found.append(np.flatnonzero(tokens == separator) + block * block_tokens)
                sizes.append(len(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["file", "block", "tokens", "ends"]
            )

    searched = cut_lineage(blocks.mapInArrow(search, "file string, block int, tokens long, ends array<long>"), "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = searched.select("file", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("begun")
    )
    closed = (
        searched.join(scanned, ["file", "block"])
        .select("file", "before", "begun", "ends", F.posexplode("ends").alias("i", "end"))
        .withColumn("start", F.when(F.col("i") == 0, F.col("begun")).otherwise(F.get("ends", F.col("i") - 1) + 1))
        .select("file", (F.col("before") + F.col("i")).alias("document"), "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("closed"))
    )
    whole = searched.groupBy("file").agg(F.sum("tokens").alias("tokens"), F.sum(F.size("ends")).alias("document"), F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))) + 1, F.lit(0)).alias("start"))
    rest = whole.where("tokens > start").select("file", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.union(rest)
