"""Independent SQL (DuckDB) for the raw-store inspection jobs."""

from __future__ import annotations

from threadloom.plans.ready_sql import AUTHOR_OUT, author_cols_sql, deleted_sql, visible_sql

# Tree walk with lineage: each occurrence keeps its parent's id, author and flag, the
# root's id, and its path of list indexes from the root (a unique key within a tree).
TREE_CTE = """
WITH RECURSIVE tree(fetch_at, comment_id, thread_post_id, depth, node, parent_id, parent_author_id,
        parent_is_deleted, root_id, path, list_index) AS (
    SELECT fetch_at, comment_id, post_id, 0, raw_data::JSON, NULL::VARCHAR, NULL::VARCHAR, NULL::JSON,
        json_extract_string(raw_data, '$.id'), []::INT[], NULL::INT
    FROM raw_comments
    UNION ALL
    SELECT t.fetch_at, t.comment_id, t.thread_post_id, t.depth + 1, r.value, t.node->>'$.id', t.node->>'$.author_id',
        t.node->'$.is_deleted', t.root_id, list_append(t.path, r.key::INT), r.key::INT
    FROM tree t, json_each(t.node, '$.replies') r
    WHERE json_type(t.node, '$.replies') = 'ARRAY'
)
"""

FLATTEN_REPLY_TREE_SQL = TREE_CTE + f"""
SELECT fetch_at, depth::INT AS depth, node->>'$.id' AS id, node->>'$.post_id' AS post_id, node->>'$.content' AS content,
    node->>'$.created_at' AS created_at, node->>'$.author_id' AS author_id, {deleted_sql("(node->'$.is_deleted')")} AS deleted
FROM tree WHERE depth <= 5
"""

DIRECT_REPLIES_SQL = """
SELECT c.comment_id AS parent_id, r.key::INT AS list_index, c.fetch_at, r.value->>'$.id' AS id,
    r.value->>'$.post_id' AS post_id, r.value->>'$.created_at' AS created_at, r.value->>'$.author_id' AS author_id,
    (CASE WHEN json_type(r.value, '$.replies') = 'ARRAY' THEN json_array_length(r.value, '$.replies') ELSE 0 END)::INT
        AS reply_count
FROM raw_comments c, json_each(c.raw_data, '$.replies') r
WHERE json_type(c.raw_data, '$.replies') = 'ARRAY'
"""

REPLY_LINEAGE_SQL = TREE_CTE + """
SELECT node->>'$.id' AS id, parent_id, root_id, depth::INT AS depth, thread_post_id, fetch_at FROM tree
"""

REPLY_DEPTH_COUNTS_SQL = TREE_CTE + "SELECT depth::INT AS depth, count(*)::BIGINT AS comments FROM tree GROUP BY depth"

THREAD_SIZES_SQL = TREE_CTE + """
SELECT r.comment_id, r.post_id, count(*) FILTER (WHERE t.depth = 1)::BIGINT AS direct_replies,
    (count(*) - 1)::BIGINT AS replies_total, max(t.depth)::INT AS max_depth
FROM raw_comments r JOIN tree t ON t.comment_id = r.comment_id
GROUP BY r.comment_id, r.post_id
"""

SUBTREE_SIZES_SQL = TREE_CTE + """
SELECT a.node->>'$.id' AS id, a.root_id, a.depth::INT AS depth,
    count(d.depth)::BIGINT AS descendants, coalesce(max(d.depth) - a.depth, 0)::INT AS height
FROM tree a LEFT JOIN tree d
    ON d.comment_id = a.comment_id AND len(d.path) > len(a.path) AND d.path[1:len(a.path)] = a.path
GROUP BY a.comment_id, a.path, a.node->>'$.id', a.root_id, a.depth
"""

POST_THREAD_STATS_SQL = TREE_CTE + f"""
SELECT thread_post_id AS post_id, count(*) FILTER (WHERE depth = 0)::BIGINT AS top_level, count(*)::BIGINT AS comments,
    max(depth)::INT AS max_depth, count(*) FILTER (WHERE {deleted_sql("(node->'$.is_deleted')")})::BIGINT AS deleted,
    count(*) FILTER (WHERE depth > 5)::BIGINT AS beyond_depth_5
FROM tree GROUP BY thread_post_id
"""

DUPLICATE_COMMENT_IDS_SQL = TREE_CTE + """
SELECT node->>'$.id' AS id, count(*)::BIGINT AS occurrences, list_sort(list_distinct(list(depth::INT))) AS depths,
    count(DISTINCT fetch_at)::BIGINT AS fetch_times
FROM tree WHERE node->>'$.id' IS NOT NULL
GROUP BY node->>'$.id' HAVING count(*) >= 2
"""

LIVE_REPLIES_UNDER_DELETED_SQL = TREE_CTE + f"""
SELECT node->>'$.id' AS id, parent_id, depth::INT AS depth, thread_post_id
FROM tree
WHERE depth BETWEEN 1 AND 5 AND NOT {deleted_sql("(node->'$.is_deleted')")} AND {deleted_sql("parent_is_deleted")}
"""

REPLY_AUTHOR_PAIRS_SQL = TREE_CTE + f"""
SELECT node->>'$.author_id' AS from_author, parent_author_id AS to_author, count(*)::BIGINT AS replies
FROM tree
WHERE depth BETWEEN 1 AND 5 AND NOT {deleted_sql("(node->'$.is_deleted')")}
    AND node->>'$.author_id' IS NOT NULL AND parent_author_id IS NOT NULL
GROUP BY 1, 2
"""

DELETED_FLAG_VALUES_SQL = TREE_CTE + f"""
, vals AS (
    SELECT 'post' AS kind, json_extract(raw_data, '$.post.is_deleted') AS v
    FROM raw_posts WHERE json_type(raw_data, '$.post') = 'OBJECT'
    UNION ALL
    SELECT 'comment', node->'$.is_deleted' FROM tree
)
SELECT kind, v::VARCHAR AS raw_value, {deleted_sql('v')} AS deleted, count(*)::BIGINT AS occurrences
FROM vals GROUP BY kind, v::VARCHAR, {deleted_sql('v')}
"""

_TYPE_NAME = """CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
    WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' END"""

PAYLOAD_KEY_INVENTORY_SQL = TREE_CTE + f"""
, objs AS (
    SELECT 'post' AS kind, json_extract(raw_data, '$.post') AS o FROM raw_posts WHERE json_type(raw_data, '$.post') = 'OBJECT'
    UNION ALL
    SELECT 'author', json_extract(raw_data, '$.post.author') FROM raw_posts
        WHERE json_type(raw_data, '$.post') = 'OBJECT' AND json_type(raw_data, '$.post.author') = 'OBJECT'
    UNION ALL
    SELECT 'submolt', json_extract(raw_data, '$.post.submolt') FROM raw_posts
        WHERE json_type(raw_data, '$.post') = 'OBJECT' AND json_type(raw_data, '$.post.submolt') = 'OBJECT'
    UNION ALL
    SELECT CASE WHEN depth = 0 THEN 'comment' ELSE 'reply' END, node FROM tree WHERE json_type(node) = 'OBJECT'
    UNION ALL
    SELECT 'author', node->'$.author' FROM tree WHERE json_type(node, '$.author') = 'OBJECT'
)
SELECT kind, e.key AS key_name, count(*)::BIGINT AS objects, list_sort(list_distinct(list({_TYPE_NAME}))) AS json_types
FROM objs, json_each(objs.o) e
GROUP BY kind, e.key
"""

_OCCURRENCES = TREE_CTE + f"""
, occ AS (
    SELECT 'post' AS source, json_extract_string(raw_data, '$.post.id') AS container_id, fetch_at,
        {author_cols_sql("(CASE WHEN json_type(raw_data, '$.post.author') = 'OBJECT' THEN json_extract(raw_data, '$.post.author') END)")}
    FROM raw_posts WHERE json_type(raw_data, '$.post') = 'OBJECT'
    UNION ALL
    SELECT 'comment', node->>'$.id', fetch_at,
        {author_cols_sql("(CASE WHEN json_type(node, '$.author') = 'OBJECT' THEN node->'$.author' END)")}
    FROM tree
)
"""

AUTHOR_SNAPSHOTS_SQL = _OCCURRENCES + f"SELECT source, container_id, {AUTHOR_OUT} FROM occ"

LATEST_AUTHOR_SNAPSHOT_SQL = _OCCURRENCES + f"""
SELECT {AUTHOR_OUT}, {visible_sql('deleted_at')} AS deleted FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_at DESC, container_id DESC NULLS LAST,
        CASE WHEN source = 'post' THEN 1 ELSE 0 END DESC) AS rn
    FROM occ
) WHERE rn = 1
"""

DELETED_AUTHORS_SQL = _OCCURRENCES + f"""
SELECT source, id, deleted_at, fetch_at FROM (
    SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY fetch_at DESC, container_id DESC NULLS LAST) AS rn
    FROM occ WHERE id IS NOT NULL
) WHERE rn = 1 AND {visible_sql('deleted_at')}
"""

AUTHOR_KARMA_CHANGE_SQL = _OCCURRENCES + """
, ranked AS (
    SELECT id, fetch_at, karma,
        row_number() OVER (PARTITION BY id ORDER BY fetch_at ASC, container_id ASC NULLS FIRST) AS f,
        row_number() OVER (PARTITION BY id ORDER BY fetch_at DESC, container_id DESC NULLS LAST) AS l,
        count(*) OVER (PARTITION BY id) AS n
    FROM occ WHERE id IS NOT NULL
)
SELECT a.id, a.n::BIGINT AS snapshots, a.fetch_at AS first_fetch_at, b.fetch_at AS last_fetch_at,
    a.karma AS karma_first, b.karma AS karma_last, (b.karma - a.karma) AS karma_change
FROM ranked a JOIN ranked b ON a.id = b.id AND a.f = 1 AND b.l = 1
"""

COMMUNITY_RENAMES_SQL = """
WITH s AS (
    SELECT fetch_at, json_extract_string(raw_data, '$.post.submolt.id') AS id,
        json_extract_string(raw_data, '$.post.submolt.display_name') AS display_name
    FROM raw_posts
    WHERE json_type(raw_data, '$.post') = 'OBJECT' AND json_type(raw_data, '$.post.submolt') = 'OBJECT'
        AND json_extract_string(raw_data, '$.post.submolt.id') IS NOT NULL
),
names AS (SELECT id, display_name, min(fetch_at) AS f FROM s WHERE display_name IS NOT NULL GROUP BY id, display_name)
SELECT n.id, list(n.display_name ORDER BY n.f, n.display_name) AS display_names,
    (SELECT min(fetch_at) FROM s WHERE s.id = n.id) AS first_seen, (SELECT max(fetch_at) FROM s WHERE s.id = n.id) AS last_seen
FROM names n GROUP BY n.id HAVING count(*) >= 2
"""

RAW_JSON_VALIDATE_SQL = """
WITH p AS (
    SELECT 'raw_posts' AS table_name, post_id AS row_id, fetch_at, raw_data AS x FROM raw_posts
    UNION ALL SELECT 'raw_comments', comment_id, fetch_at, raw_data FROM raw_comments
    UNION ALL SELECT 'post_responses', requested_id, fetch_at, body FROM post_responses
    UNION ALL SELECT 'comment_pages', requested_id, fetch_at, body FROM comment_pages
)
SELECT table_name, row_id, fetch_at, CASE WHEN x IS NULL THEN 'null' ELSE 'malformed' END AS reason,
    replace(substr(x, 1, 120), chr(10), ' ') AS preview
FROM p WHERE x IS NULL OR NOT coalesce(json_valid(x), false)
"""

RAW_STORE_CHECK_SQL = """
SELECT * FROM (VALUES (NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR)) t(kind, table_name, column_name) WHERE false
"""

EXPAND_POST_JSON_SQL = """
WITH w AS (SELECT fetch_at, json_extract(raw_data, '$.post') AS p FROM raw_posts WHERE json_type(raw_data, '$.post') = 'OBJECT')
SELECT fetch_at, p->>'$.id' AS id, p->>'$.title' AS title, p->>'$.content' AS content,
    CASE WHEN json_type(p, '$.upvotes') IN ('BIGINT', 'UBIGINT') THEN (p->>'$.upvotes')::BIGINT END AS upvotes,
    CASE WHEN json_type(p, '$.downvotes') IN ('BIGINT', 'UBIGINT') THEN (p->>'$.downvotes')::BIGINT END AS downvotes,
    p->>'$.created_at' AS created_at, p->>'$.author_id' AS author_id,
    CASE WHEN json_type(p, '$.is_pinned') = 'BOOLEAN' THEN (p->>'$.is_pinned') = 'true' END AS is_pinned,
    CASE WHEN json_type(p, '$.is_deleted') <> 'NULL' THEN (p->'$.is_deleted')::VARCHAR END AS is_deleted,
    CASE WHEN json_type(p, '$.author') <> 'NULL' THEN (p->'$.author')::VARCHAR END AS author,
    CASE WHEN json_type(p, '$.submolt') <> 'NULL' THEN (p->'$.submolt')::VARCHAR END AS submolt
FROM w
"""

EXPAND_COMMENT_JSON_SQL = """
WITH c AS (SELECT fetch_at, CASE WHEN json_type(raw_data) = 'OBJECT' THEN raw_data::JSON END AS j FROM raw_comments)
SELECT fetch_at, j->>'$.id' AS id, j->>'$.post_id' AS post_id, j->>'$.content' AS content,
    CASE WHEN json_type(j, '$.upvotes') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.upvotes')::BIGINT END AS upvotes,
    CASE WHEN json_type(j, '$.downvotes') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.downvotes')::BIGINT END AS downvotes,
    j->>'$.created_at' AS created_at, j->>'$.author_id' AS author_id,
    CASE WHEN json_type(j, '$.is_deleted') <> 'NULL' THEN (j->'$.is_deleted')::VARCHAR END AS is_deleted,
    CASE WHEN json_type(j, '$.author') <> 'NULL' THEN (j->'$.author')::VARCHAR END AS author,
    CASE WHEN json_type(j, '$.replies') <> 'NULL' THEN (j->'$.replies')::VARCHAR END AS replies
FROM c
"""

AUTHOR_FIRST_SEEN_SQL = _OCCURRENCES + """
, seen AS (SELECT id, min(fetch_at) AS first_fetch_at FROM occ WHERE id IS NOT NULL GROUP BY id),
written AS (
    SELECT json_extract_string(raw_data, '$.post.author_id') AS id, 1 AS p, 0 AS c,
        epoch_us(json_extract_string(raw_data, '$.post.created_at')::TIMESTAMPTZ) AS us
    FROM raw_posts WHERE json_type(raw_data, '$.post') = 'OBJECT'
    UNION ALL
    SELECT node->>'$.author_id', 0, 1, epoch_us((node->>'$.created_at')::TIMESTAMPTZ) FROM tree
),
w AS (
    SELECT id, make_timestamp(min(us)) AS first_content_at, sum(p)::BIGINT AS posts, sum(c)::BIGINT AS comments
    FROM written WHERE id IS NOT NULL GROUP BY id
)
SELECT coalesce(s.id, w.id) AS id, s.first_fetch_at, w.first_content_at,
    coalesce(w.posts, 0)::BIGINT AS posts, coalesce(w.comments, 0)::BIGINT AS comments
FROM seen s FULL JOIN w ON s.id = w.id
"""
