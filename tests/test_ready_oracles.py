"""Ready tables, audits and reports against independent DuckDB SQL over the same tables."""

import pytest

from threadloom.plans import audits, discussions, pipeline, ready, ready_sql, reports, reports_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("ready_posts", ready.ready_posts, ready_sql.READY_POSTS_SQL),
    ("ready_post_authors", ready.ready_post_authors, ready_sql.READY_POST_AUTHORS_SQL),
    ("ready_post_communities", ready.ready_post_communities, ready_sql.READY_POST_COMMUNITIES_SQL),
    ("ready_comments", ready.ready_comments, ready_sql.READY_COMMENTS_SQL),
    ("ready_comment_authors", ready.ready_comment_authors, ready_sql.READY_COMMENT_AUTHORS_SQL),
    ("window_audit", audits.window_audit, reports_sql.WINDOW_AUDIT_SQL),
    ("deletion_audit", audits.deletion_audit, reports_sql.DELETION_AUDIT_SQL),
    ("author_removal_audit", audits.author_removal_audit, reports_sql.AUTHOR_REMOVAL_AUDIT_SQL),
    ("cleaning_funnel", audits.cleaning_funnel, reports_sql.CLEANING_FUNNEL_SQL),
    ("comment_window_join", audits.comment_window_join, reports_sql.COMMENT_WINDOW_JOIN_SQL),
    ("orphan_comments", audits.orphan_comments, reports_sql.ORPHAN_COMMENTS_SQL),
    ("post_engagement", reports.post_engagement, reports_sql.POST_ENGAGEMENT_SQL),
    ("community_activity", reports.community_activity, reports_sql.COMMUNITY_ACTIVITY_SQL),
    ("author_activity", reports.author_activity, reports_sql.AUTHOR_ACTIVITY_SQL),
    ("top_threads", reports.top_threads, reports_sql.TOP_THREADS_SQL),
    ("comment_delay_histogram", reports.comment_delay_histogram, reports_sql.COMMENT_DELAY_HISTOGRAM_SQL),
    ("incomplete_window_posts", reports.incomplete_window_posts, reports_sql.INCOMPLETE_WINDOW_POSTS_SQL),
    ("author_status_conflicts", reports.author_status_conflicts, reports_sql.AUTHOR_STATUS_CONFLICTS_SQL),
    ("raw_to_ready", pipeline.raw_to_ready, reports_sql.RAW_TO_READY_SQL),
    ("comment_activity_daily", reports.comment_activity_daily, reports_sql.COMMENT_ACTIVITY_DAILY_SQL),
    ("thread_depth_profile", reports.thread_depth_profile, reports_sql.THREAD_DEPTH_PROFILE_SQL),
    ("thread_reading_order", discussions.thread_reading_order, reports_sql.THREAD_READING_ORDER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, job, sql, which):
    store = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, store), duck(store), sql)
