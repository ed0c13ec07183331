"""DataFrame building blocks that the jobs in ``threadloom.plans`` compose."""

from threadloom.operators.chains import choose_pages, page_facts, resolve_chains
from threadloom.operators.cleaning import (
    drop_deleted,
    drop_rows_by_deleted_authors,
    keep_ids_with_window_copy,
    latest_authors,
    window_offsets,
)
from threadloom.operators.landed import (
    comment_page_explode,
    first_versions,
    keyed_post,
    new_raw_comments,
    new_raw_posts,
    post_response_rows,
)
from threadloom.operators.ledger import ledger_mark, ledger_pending, ledger_seed
from threadloom.operators.payloads import (
    AUTHOR_COLUMNS,
    conform_author,
    discover_keys,
    expand_posts,
    found_keys,
    further_fields,
)
from threadloom.operators.snapshots import pick_per_key
from threadloom.operators.threads import flatten_trees, tree_nodes

__all__ = [
    "AUTHOR_COLUMNS",
    "choose_pages",
    "comment_page_explode",
    "conform_author",
    "discover_keys",
    "drop_deleted",
    "drop_rows_by_deleted_authors",
    "expand_posts",
    "found_keys",
    "further_fields",
    "first_versions",
    "flatten_trees",
    "keep_ids_with_window_copy",
    "keyed_post",
    "latest_authors",
    "ledger_mark",
    "ledger_pending",
    "ledger_seed",
    "new_raw_comments",
    "new_raw_posts",
    "page_facts",
    "pick_per_key",
    "post_response_rows",
    "resolve_chains",
    "tree_nodes",
    "window_offsets",
]
