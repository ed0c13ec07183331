"""Append-only tables and ledger snapshots on plain Parquet folders.

Parquet has no MERGE, and overwriting a path that is being read fails, so:

* an append-only table is its base path(s) plus committed *part* folders; appending
  writes one new part folder (keys already present are filtered out beforehand, so the
  first version of a record is never replaced);
* a table whose rows change, like the ledger, is a base and the *changes* since, each in its
  own folder; readers take the newest row of every key, and now and then a new base is written.

A folder counts as committed once Spark's ``_SUCCESS`` marker is in it, so a job that
died part-way leaves nothing a reader would pick up, and a rerun repeats the work.
One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Sub-folders of ``parent`` holding a ``_SUCCESS`` marker, sorted by name."""
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, parent)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(st.getPath().toString())
    return sorted(out)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Make a folder of finished tables visible to ``committed_folders``, in one step."""
    p, fs = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(p, False).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


class AppendOnlyTable:
    """A keyed table that only ever grows: base paths plus committed part folders."""

    def __init__(self, spark: SparkSession, base_paths: list[str], parts_dir: str, columns: list[str]):
        self.spark = spark
        self.base_paths = [p for p in base_paths if path_exists(spark, p)]
        self.parts_dir = parts_dir
        self.columns = columns

    def paths(self) -> list[str]:
        return self.base_paths + committed_folders(self.spark, self.parts_dir)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self.paths()).select(*self.columns)

    def appended(self) -> DataFrame:
        """The rows of all parts, without those of the base paths."""
        parts = committed_folders(self.spark, self.parts_dir)
        return self.spark.read.parquet(*parts).select(*self.columns) if parts else self.read().limit(0)

    def append(self, rows: DataFrame) -> str:
        n = len(committed_folders(self.spark, self.parts_dir))
        path = f"{self.parts_dir.rstrip('/')}/part-{n:06d}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.columns).write.mode("errorifexists").parquet(path)
        return path


class ChangeLog:
    """A keyed table kept as a base and the changes since; the newest row of a key counts.

    A change writes only its own rows. After ``COMPACT_AFTER`` changes the whole table is written once, as the next base.
    Folders before it stay, as someone may be reading them; whoever runs the store deletes old ones.
    """

    COMPACT_AFTER = 16
    NUMBER = "change_number"

    def __init__(self, spark: SparkSession, folder: str, key: str, initial_path: str | None = None):
        self.spark, self.folder, self.key, self.initial_path = spark, folder.rstrip("/"), key, initial_path

    def _since_base(self) -> tuple[str | None, list[str]]:
        base, changes = self.initial_path, []
        for path in committed_folders(self.spark, self.folder):
            if "-base-" in path.rsplit("/", 1)[-1]:
                base, changes = path, []
            else:
                changes.append(path)
        return base, changes

    def current(self) -> DataFrame | None:
        """One row for each key; null if nothing was ever written."""
        base, changes = self._since_base()
        if not changes:
            return self.spark.read.parquet(base).drop(self.NUMBER) if base else None
        rows = self.spark.read.parquet(*changes)
        columns = [c for c in rows.columns if c != self.NUMBER]
        if base:
            rows = rows.unionByName(self.spark.read.parquet(base).select(*columns, F.lit(-1).alias(self.NUMBER)))
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*(c for c in columns if c != self.key)), self.NUMBER).alias("newest"))
        return newest.select(self.key, "newest.*").select(*columns)

    def _write(self, rows: DataFrame, what: str) -> None:
        n = len(committed_folders(self.spark, self.folder))
        path = f"{self.folder}/{n:06d}-{what}-{uuid.uuid4().hex[:8]}"
        rows.withColumn(self.NUMBER, F.lit(n)).write.mode("errorifexists").parquet(path)

    def append(self, rows: DataFrame) -> None:
        """Store new and changed rows, at most one for each key."""
        self._write(rows, "change")
        if len(self._since_base()[1]) >= self.COMPACT_AFTER:
            self._write(self.current(), "base")


class LedgerSnapshots(ChangeLog):
    """The progress ledger, of which each run stores what it changed."""

    COLUMNS = ["post_id", "post_fetched", "comment_fetched"]

    def __init__(self, spark: SparkSession, initial_path: str, snapshots_dir: str):
        super().__init__(spark, snapshots_dir, "post_id", initial_path)

    def current(self) -> DataFrame:
        return super().current().select(*self.COLUMNS)

    def publish(self, ledger: DataFrame) -> DataFrame:
        """Store the rows of ``ledger`` that are new or differ from the current ones; returns the ledger."""
        flags = F.struct(*self.COLUMNS[1:])
        before = self.current().select("post_id", flags.alias("before"))
        rows = ledger.select("post_id", flags.alias("now")).join(before, "post_id", "left")
        self.append(rows.where(~F.col("now").eqNullSafe(F.col("before"))).select("post_id", "now.*"))
        return self.current()


class LandedLog:
    """Landed responses kept by post, so that a batch reads back only those of the posts it touches.

    A post's rows share one of ``buckets`` folders; only the folders of those asked for are read.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, buckets: int = 64):
        self.spark, self.folder, self.schema, self.buckets = spark, folder.rstrip("/"), schema, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("requested_id"), F.lit(self.buckets)).cast("int")

    def append(self, rows: DataFrame) -> None:
        n = len(committed_folders(self.spark, self.folder))
        path = f"{self.folder}/landing={n:06d}-{uuid.uuid4().hex[:8]}"
        # few files for each bucket, and several tasks for one that holds a very long thread
        dealt = rows.withColumn("bucket", self._bucket()).repartition("bucket", F.pmod(F.xxhash64("body"), F.lit(4)))
        dealt.write.partitionBy("bucket").parquet(path)

    def of_posts(self, posts: DataFrame) -> DataFrame:
        """All rows landed so far for the posts in ``posts`` (``requested_id``)."""
        wanted = [r[0] for r in posts.select(self._bucket()).distinct().collect()]  # at most one for each bucket
        stored = self.spark.read.schema(f"{self.schema}, landing string, bucket int").option("basePath", self.folder)
        rows = stored.parquet(*committed_folders(self.spark, self.folder)).where(F.col("bucket").isin(wanted))
        return rows.join(posts.select("requested_id").distinct(), "requested_id", "left_semi").drop("landing", "bucket")
