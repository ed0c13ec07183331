"""Raw-store inspection jobs against independent DuckDB SQL over the same tables."""

import pytest

from threadloom.plans import rawstore, rawstore_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("expand_post_json", rawstore.expand_post_json, rawstore_sql.EXPAND_POST_JSON_SQL, ("is_deleted", "author", "submolt")),
    ("expand_comment_json", rawstore.expand_comment_json, rawstore_sql.EXPAND_COMMENT_JSON_SQL, ("is_deleted", "author", "replies")),
    ("flatten_reply_tree", rawstore.flatten_reply_tree, rawstore_sql.FLATTEN_REPLY_TREE_SQL, ()),
    ("direct_replies", rawstore.direct_replies, rawstore_sql.DIRECT_REPLIES_SQL, ()),
    ("reply_lineage", rawstore.reply_lineage, rawstore_sql.REPLY_LINEAGE_SQL, ()),
    ("reply_depth_counts", rawstore.reply_depth_counts, rawstore_sql.REPLY_DEPTH_COUNTS_SQL, ()),
    ("thread_sizes", rawstore.thread_sizes, rawstore_sql.THREAD_SIZES_SQL, ()),
    ("subtree_sizes", rawstore.subtree_sizes, rawstore_sql.SUBTREE_SIZES_SQL, ()),
    ("post_thread_stats", rawstore.post_thread_stats, rawstore_sql.POST_THREAD_STATS_SQL, ()),
    ("duplicate_comment_ids", rawstore.duplicate_comment_ids, rawstore_sql.DUPLICATE_COMMENT_IDS_SQL, ()),
    ("live_replies_under_deleted", rawstore.live_replies_under_deleted, rawstore_sql.LIVE_REPLIES_UNDER_DELETED_SQL, ()),
    ("reply_author_pairs", rawstore.reply_author_pairs, rawstore_sql.REPLY_AUTHOR_PAIRS_SQL, ()),
    ("deleted_flag_values", rawstore.deleted_flag_values, rawstore_sql.DELETED_FLAG_VALUES_SQL, ()),
    ("payload_key_inventory", rawstore.payload_key_inventory, rawstore_sql.PAYLOAD_KEY_INVENTORY_SQL, ()),
    ("author_snapshots", rawstore.author_snapshots, rawstore_sql.AUTHOR_SNAPSHOTS_SQL, ()),
    ("latest_author_snapshot", rawstore.latest_author_snapshot, rawstore_sql.LATEST_AUTHOR_SNAPSHOT_SQL, ()),
    ("deleted_authors", rawstore.deleted_authors, rawstore_sql.DELETED_AUTHORS_SQL, ()),
    ("author_karma_change", rawstore.author_karma_change, rawstore_sql.AUTHOR_KARMA_CHANGE_SQL, ()),
    ("community_renames", rawstore.community_renames, rawstore_sql.COMMUNITY_RENAMES_SQL, ()),
    ("author_first_seen", rawstore.author_first_seen, rawstore_sql.AUTHOR_FIRST_SEEN_SQL, ()),
    ("raw_json_validate", rawstore.raw_json_validate, rawstore_sql.RAW_JSON_VALIDATE_SQL, ()),
    ("raw_store_check", rawstore.raw_store_check, rawstore_sql.RAW_STORE_CHECK_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, job, sql, json_cols, which):
    store = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, store), duck(store), sql, json_cols)
