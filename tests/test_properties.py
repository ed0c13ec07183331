"""Properties of the jobs over the small tables: idempotence, recovery, conservation, invariance."""

import pytest

from threadloom.plans import audits, ready
from threadloom.plans.ingest import IngestRun
from threadloom.sources.appendonly import LedgerSnapshots
from threadloom.sources.store import read_table


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


RAW_COMMENT = ["comment_id", "post_id", "fetch_at", "raw_data"]
RAW_POST = ["post_id", "fetch_at", "raw_data"]
LEDGER = ["post_id", "post_fetched", "comment_fetched"]


def _ingest(spark, store, work):
    run = IngestRun(spark, store, work)
    run.ingest_comments(read_table(spark, store, "comment_pages"))
    run.ingest_posts(read_table(spark, store, "post_responses"))
    return run


def test_ingesting_twice_changes_nothing(spark, small_dir, tmp_path):
    once = _ingest(spark, small_dir, str(tmp_path / "once"))
    twice = _ingest(spark, small_dir, str(tmp_path / "twice"))
    _ingest(spark, small_dir, str(tmp_path / "twice"))
    assert _rows(twice.comments.read(), RAW_COMMENT) == _rows(once.comments.read(), RAW_COMMENT)
    assert _rows(twice.posts.read(), RAW_POST) == _rows(once.posts.read(), RAW_POST)
    assert _rows(twice.ledger.current(), LEDGER) == _rows(once.ledger.current(), LEDGER)


def test_stop_between_data_and_ledger_then_rerun(spark, small_dir, tmp_path, monkeypatch):
    clean = _ingest(spark, small_dir, str(tmp_path / "clean"))
    work = str(tmp_path / "stopped")

    def stop(self, ledger):
        raise RuntimeError("stopped before the ledger was published")

    with monkeypatch.context() as m:
        m.setattr(LedgerSnapshots, "publish", stop)
        with pytest.raises(RuntimeError):
            IngestRun(spark, small_dir, work).ingest_comments(read_table(spark, small_dir, "comment_pages"))
    resumed = _ingest(spark, small_dir, work)
    assert _rows(resumed.comments.read(), RAW_COMMENT) == _rows(clean.comments.read(), RAW_COMMENT)
    assert _rows(resumed.ledger.current(), LEDGER) == _rows(clean.ledger.current(), LEDGER)
    assert resumed.comments.read().groupBy("comment_id").count().where("count > 1").count() == 0


def test_kept_plus_dropped_equals_input(spark, odd_dir):
    b = ready.build_from_store(spark, odd_dir)
    deletion = {r.kind: r for r in audits.deletion_audit_of(b).collect()}
    assert deletion["post"].excluded + deletion["post"].retained == b.wrapped_posts.count()
    assert deletion["comment"].excluded + deletion["comment"].retained == b.flat_comments.count()
    groups = {r.group_name: r.comments for r in audits.window_audit_of(b).collect()}
    assert sum(groups.values()) == b.live_comments.count()
    removal = {r.kind: r for r in audits.author_removal_audit_of(b).collect()}
    assert removal["post"].rows_excluded + removal["post"].rows_retained == b.live_posts.count()
    assert removal["post"].rows_retained == b.ready_posts.count()
    assert removal["comment"].rows_retained == b.ready_comments.count()


def test_results_ignore_partitions_and_time_zone(spark, odd_dir):
    cols = ["fetch_at", "id", "post_id", "content", "created_at", "author_id"]
    base = _rows(ready.build_from_store(spark, odd_dir).ready_comments, cols)
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _rows(ready.build_from_store(spark, odd_dir).ready_comments, cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base
