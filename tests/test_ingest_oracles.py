"""Ingest, ledger, chain and version jobs against independent DuckDB SQL."""

import pytest

from threadloom.plans import ingest, ingest_sql, pipeline, versions
from tests.compare import assert_same_rows, duck

CASES = [
    ("id_list_scan", ingest.id_list_scan_job, ingest_sql.ID_LIST_SCAN_SQL, ()),
    ("ledger_seed", ingest.ledger_seed_job, ingest_sql.LEDGER_SEED_SQL, ()),
    ("ledger_pending", ingest.ledger_pending_job, ingest_sql.LEDGER_PENDING_SQL, ()),
    ("ledger_mark_complete", ingest.ledger_mark_complete_job, ingest_sql.LEDGER_MARK_COMPLETE_SQL, ()),
    ("ledger_consistency", ingest.ledger_consistency, ingest_sql.LEDGER_CONSISTENCY_SQL, ()),
    ("post_response_rows", ingest.post_response_rows_job, ingest_sql.POST_RESPONSE_ROWS_SQL, ()),
    ("response_id_mismatch", ingest.response_id_mismatch, ingest_sql.RESPONSE_ID_MISMATCH_SQL, ()),
    ("comment_page_explode", ingest.comment_page_explode_job, ingest_sql.COMMENT_PAGE_EXPLODE_SQL, ("raw_data",)),
    ("merge_raw_posts", ingest.merge_raw_posts, ingest_sql.MERGE_RAW_POSTS_SQL, ("raw_data",)),
    ("merge_raw_comments", ingest.merge_raw_comments, ingest_sql.MERGE_RAW_COMMENTS_SQL, ("raw_data",)),
    ("page_chain_resolve", ingest.page_chain_resolve, ingest_sql.PAGE_CHAIN_RESOLVE_SQL, ()),
    ("page_ingest_counts", ingest.page_ingest_counts, ingest_sql.PAGE_INGEST_COUNTS_SQL, ()),
    ("unreachable_pages", ingest.unreachable_pages, ingest_sql.UNREACHABLE_PAGES_SQL, ()),
    ("ingest_posts", ingest.ingest_posts, ingest_sql.INGEST_POSTS_SQL, ("raw_data",)),
    ("ingest_comments", ingest.ingest_comments, ingest_sql.INGEST_COMMENTS_SQL, ("raw_data",)),
    ("next_page_requests", ingest.next_page_requests, ingest_sql.NEXT_PAGE_REQUESTS_SQL, ()),
    ("latest_post_version", versions.latest_post_version, ingest_sql.LATEST_POST_VERSION_SQL, ()),
    ("post_version_conflicts", versions.post_version_conflicts, ingest_sql.POST_VERSION_CONFLICTS_SQL, ()),
    ("landing_quality_daily", versions.landing_quality_daily, ingest_sql.LANDING_QUALITY_DAILY_SQL, ()),
    ("content_availability", versions.content_availability, ingest_sql.CONTENT_AVAILABILITY_SQL, ()),
    ("comment_version_changes", versions.comment_version_changes, ingest_sql.COMMENT_VERSION_CHANGES_SQL, ()),
    ("landed_to_ready", pipeline.landed_to_ready, ingest_sql.LANDED_TO_READY_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, job, sql, json_cols, which):
    store = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, store), duck(store), sql, json_cols)


def test_id_list_scan_matches_python_csv(spark, odd_dir):
    """The first CSV field of every odd line, as Python's csv reader splits it."""
    import csv

    lines = spark.read.parquet(f"{odd_dir}/id_lines.parquet").collect()
    want = []
    for r in lines:
        fields = next(csv.reader([r.line]), [])
        if fields and fields[0].strip():
            want.append((r.line_id, fields[0].strip()))
    got = [(r.line_id, r.post_id) for r in ingest.id_list_scan_job(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)
