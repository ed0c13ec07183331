"""Session helpers: where jobs may write their intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Intermediate tables written inside ``scratch``, while one is open.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete at the end the intermediate tables that ``cut_lineage`` writes inside, also after a failure.

    For jobs that store what they return: nothing lazy that still reads an intermediate may leave the block.
    """
    made: list[str] = []
    token = _intermediates.set(made)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Tell column names apart by case for a while, as JSON keys are."""
    setting = "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor can reach).
    In local mode, when unset, a fresh local folder is made and registered so that
    ``DataFrame.checkpoint`` works.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="threadloom-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df, label: str = "stage", by: str | None = None):
    """Write ``df`` once as a Parquet table in the shared folder and return a scan of it.

    Used where one expensive intermediate (parsed JSON, flattened trees) feeds several
    outputs, and to keep iterative plans short. The data is computed exactly once (an
    eager ``checkpoint`` would compute it twice unless cached), later reads prune columns
    and push filters into the files, and the table survives executor loss, unlike a local
    checkpoint. ``by`` names a column by which the table is split, so that reading some of its values reads only their rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"materialized-{label}")
    made = _intermediates.get()
    if made is not None:
        made.append(path)
    if by:
        # few files for each value, and several tasks for one that has many rows
        df.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
