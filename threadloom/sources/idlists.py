"""Post-ID list files, one line per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.functions.text import strip_unicode


def first_csv_field(line: Column) -> Column:
    """The first field of a CSV record: comma separated, double-quote quoted.

    A field that starts with a quote runs to the closing quote (``""`` is a literal quote);
    any text after the closing quote up to the next comma is kept, as the common CSV
    readers do. An unquoted field runs to the first comma.
    """
    quoted_body = F.regexp_extract(line, r'^"((?:[^"]++|"")*+)', 1)
    closed = line.rlike(r'^"(?:[^"]++|"")*+"')
    after_close = F.regexp_extract(line, r'^"(?:[^"]++|"")*+"([^,]*)', 1)
    quoted = F.concat(F.replace(quoted_body, F.lit('""'), F.lit('"')), F.when(closed, after_close).otherwise(F.lit("")))
    return F.when(line.startswith('"'), quoted).otherwise(F.substring_index(line, ",", 1))


def id_list_scan(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """ID list lines -> one row per line with a non-empty ID, order and repeats kept.

    The ID is the first CSV field with Unicode white space stripped. A header line is not
    recognised (it becomes an ID) and case is kept.
    """
    ids = lines.withColumn("post_id", strip_unicode(first_csv_field(F.col(line_col))))
    return ids.where(F.col("post_id") != "").drop(line_col)


def read_id_list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Post-ID list files (CSV, one record per line) as rows (line_id, list_name, line_no, line).

    Lines are numbered without gathering a file into one task: every row takes an id at
    the scan, a small table of per-block counts (one row per file block) gives each block
    its line offset within its file and each file its offset among all files, and rows
    join back to it. ``list_name`` is the file's base name; ``line_id`` numbers all lines
    of all files in file-name order.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    file_sizes = blocks.groupBy("_file").agg(F.sum("_n").alias("_lines"))
    file_offsets = file_sizes.select("_file", F.coalesce(F.sum("_lines").over(files), F.lit(0)).alias("_file_off"))
    block_offsets = blocks.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_block_off")
    ).join(file_offsets, "_file")
    numbered = raw.join(block_offsets, ["_file", "_block"]).withColumn(
        "line_no", F.col("_row") - F.col("_first") + F.col("_block_off") + 1
    )
    return numbered.select(
        (F.col("_file_off") + F.col("line_no")).alias("line_id"),
        F.regexp_extract(F.col("_file"), r"([^/]+)$", 1).alias("list_name"),
        "line_no",
        "line",
    )
