"""Independent SQL (DuckDB) for the audits and reports, built on the ready-table CTEs."""

from __future__ import annotations

from threadloom.plans.ready_sql import READY_CTES, deleted_sql, visible_sql

_LIVE_JOINED = """
live_joined AS (
    SELECT c.*, p.id AS pid,
        epoch_us(c.created_at::TIMESTAMPTZ) - epoch_us(p.created_at::TIMESTAMPTZ) AS offset_us
    FROM live_comments c LEFT JOIN ready_posts p ON c.post_id = p.id
),
grouped AS (
    SELECT *, CASE WHEN post_id IS NULL OR pid IS NULL THEN 'orphan'
        WHEN offset_us IS NULL THEN 'no_time'
        WHEN offset_us < 0 THEN 'too_early'
        WHEN offset_us <= 172800000000 THEN 'inside'
        ELSE 'too_late' END AS group_name
    FROM live_joined
)
"""

WINDOW_AUDIT_SQL = READY_CTES + "," + _LIVE_JOINED + """
SELECT g.group_name, count(x.group_name)::BIGINT AS comments
FROM (VALUES ('orphan'), ('no_time'), ('too_early'), ('inside'), ('too_late')) g(group_name)
LEFT JOIN grouped x ON x.group_name = g.group_name
GROUP BY g.group_name
"""

DELETION_AUDIT_SQL = READY_CTES + """
SELECT 'post' AS kind, count(*) FILTER (WHERE deleted)::BIGINT AS excluded, count(*) FILTER (WHERE NOT deleted)::BIGINT AS retained FROM posts
UNION ALL
SELECT 'comment', count(*) FILTER (WHERE deleted)::BIGINT, count(*) FILTER (WHERE NOT deleted)::BIGINT FROM flat
"""

COMMENT_WINDOW_JOIN_SQL = READY_CTES + """
SELECT id AS comment_id, post_id, depth::INT AS depth, offset_us::BIGINT AS offset_us,
    offset_us BETWEEN 0 AND 172800000000 AS in_window
FROM pairs
"""

ORPHAN_COMMENTS_SQL = READY_CTES + "," + _LIVE_JOINED + """
SELECT g.post_id, count(*)::BIGINT AS comments,
    coalesce(g.post_id IN (SELECT post_id FROM raw_posts), false) AS post_stored
FROM grouped g WHERE group_name = 'orphan'
GROUP BY g.post_id
"""

POST_ENGAGEMENT_SQL = READY_CTES + """
SELECT p.id AS post_id, p.submolt_name, count(c.post_id)::BIGINT AS comments,
    count(DISTINCT c.author_id)::BIGINT AS commenters,
    (min(epoch_us(c.created_at::TIMESTAMPTZ)) - epoch_us(p.created_at::TIMESTAMPTZ)) / 60000000.0 AS first_reply_minutes,
    (max(epoch_us(c.created_at::TIMESTAMPTZ)) - epoch_us(p.created_at::TIMESTAMPTZ)) / 60000000.0 AS last_reply_minutes
FROM ready_posts p LEFT JOIN ready_comments c ON c.post_id = p.id
GROUP BY p.id, p.submolt_name, p.created_at
"""

_COMMUNITY = """
community_names AS (
    SELECT * FROM (
        SELECT r.s->>'$.id' AS sid, r.s->>'$.name' AS name,
            row_number() OVER (PARTITION BY r.s->>'$.id' ORDER BY r.fetch_at DESC, r.id DESC NULLS LAST) AS rn
        FROM retained_posts r
    ) WHERE rn = 1 AND sid IS NOT NULL
),
community_authors AS (
    SELECT submolt_id, author_id FROM ready_posts
    UNION ALL
    SELECT p.submolt_id, c.author_id FROM ready_comments c JOIN ready_posts p ON c.post_id = p.id
)
"""

COMMUNITY_ACTIVITY_SQL = READY_CTES + "," + _COMMUNITY + """
SELECT g.submolt_id, n.name AS submolt_name, g.posts::BIGINT AS posts,
    (SELECT count(*) FROM ready_comments c JOIN ready_posts p ON c.post_id = p.id
        WHERE p.submolt_id IS NOT DISTINCT FROM g.submolt_id)::BIGINT AS comments,
    (SELECT count(DISTINCT author_id) FROM community_authors a
        WHERE a.submolt_id IS NOT DISTINCT FROM g.submolt_id)::BIGINT AS authors
FROM (SELECT submolt_id, count(*) AS posts FROM ready_posts GROUP BY submolt_id) g
LEFT JOIN community_names n ON n.sid = g.submolt_id
"""

AUTHOR_ACTIVITY_SQL = READY_CTES + """
, acts AS (
    SELECT author_id, 1 AS p, 0 AS c, created_at FROM ready_posts
    UNION ALL
    SELECT author_id, 0, 1, created_at FROM ready_comments
)
SELECT author_id, sum(p)::BIGINT AS posts, sum(c)::BIGINT AS comments,
    make_timestamp(min(epoch_us(created_at::TIMESTAMPTZ))) AS first_at,
    make_timestamp(max(epoch_us(created_at::TIMESTAMPTZ))) AS last_at
FROM acts WHERE author_id IS NOT NULL GROUP BY author_id
"""

TOP_THREADS_SQL = READY_CTES + """
SELECT (row_number() OVER (ORDER BY comments DESC, post_id ASC))::INT AS thread_rank, post_id, title, comments
FROM (
    SELECT p.id AS post_id, p.title, count(c.post_id)::BIGINT AS comments
    FROM ready_posts p LEFT JOIN ready_comments c ON c.post_id = p.id
    GROUP BY p.id, p.title
)
ORDER BY comments DESC, post_id ASC
LIMIT 10
"""

COMMENT_DELAY_HISTOGRAM_SQL = READY_CTES + """
, d AS (
    SELECT floor((epoch_us(c.created_at::TIMESTAMPTZ) - epoch_us(p.created_at::TIMESTAMPTZ)) / 3600000000.0)::INT AS h
    FROM ready_comments c JOIN ready_posts p ON c.post_id = p.id
    WHERE epoch_us(c.created_at::TIMESTAMPTZ) - epoch_us(p.created_at::TIMESTAMPTZ) BETWEEN 0 AND 172800000000
)
SELECT hours.h::INT AS delay_hour, count(d.h)::BIGINT AS comments
FROM range(0, 49) hours(h) LEFT JOIN d ON d.h = hours.h
GROUP BY hours.h
"""

INCOMPLETE_WINDOW_POSTS_SQL = READY_CTES + """
, first_fetch AS (SELECT post_id, min(fetch_at) AS f FROM raw_comments WHERE post_id IS NOT NULL GROUP BY post_id)
SELECT p.id AS post_id, p.created_at, f.f AS first_comment_fetch,
    (epoch_us(p.created_at::TIMESTAMPTZ) + 172800000000 - epoch_us(f.f)) / 3600000000.0 AS hours_short
FROM ready_posts p JOIN first_fetch f ON f.post_id = p.id
WHERE epoch_us(f.f) < epoch_us(p.created_at::TIMESTAMPTZ) + 172800000000
"""

AUTHOR_STATUS_CONFLICTS_SQL = READY_CTES + f"""
SELECT p.id, p.del AS deleted_in_posts, c.del AS deleted_in_comments, p.fetch_at AS post_fetch_at, c.fetch_at AS comment_fetch_at
FROM (SELECT id, fetch_at, {visible_sql('deleted_at')} AS del FROM post_latest WHERE id IS NOT NULL) p
JOIN (SELECT id, fetch_at, {visible_sql('deleted_at')} AS del FROM comment_latest WHERE id IS NOT NULL) c ON c.id = p.id
WHERE p.del <> c.del
"""

AUTHOR_REMOVAL_AUDIT_SQL = READY_CTES + f"""
SELECT 'post' AS kind,
    (SELECT count(*) FROM post_latest WHERE id IS NOT NULL AND {visible_sql('deleted_at')})::BIGINT AS authors_excluded,
    (SELECT count(*) FROM post_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')}))::BIGINT AS authors_retained,
    (SELECT count(*) FROM live_posts WHERE author_id IN (SELECT id FROM post_deleted))::BIGINT AS rows_excluded,
    (SELECT count(*) FROM live_posts WHERE author_id IS NULL OR author_id NOT IN (SELECT id FROM post_deleted))::BIGINT
        AS rows_retained
UNION ALL
SELECT 'comment',
    (SELECT count(*) FROM comment_latest WHERE id IS NOT NULL AND {visible_sql('deleted_at')})::BIGINT,
    (SELECT count(*) FROM comment_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')}))::BIGINT,
    (SELECT count(*) FROM kept WHERE author_id IN (SELECT id FROM comment_deleted))::BIGINT,
    (SELECT count(*) FROM kept WHERE author_id IS NULL OR author_id NOT IN (SELECT id FROM comment_deleted))::BIGINT
"""

CLEANING_FUNNEL_SQL = READY_CTES.replace(
    "WITH RECURSIVE\n", "WITH RECURSIVE\nall_nodes(node) AS (\n    SELECT raw_data::JSON FROM raw_comments\n    UNION ALL\n"
    "    SELECT r.value FROM all_nodes t, json_each(t.node, '$.replies') r WHERE json_type(t.node, '$.replies') = 'ARRAY'\n),\n", 1
) + "," + _LIVE_JOINED + f"""
SELECT 'raw_posts' AS stage, (SELECT count(*) FROM raw_posts)::BIGINT AS row_count
UNION ALL SELECT 'wrapped_posts', (SELECT count(*) FROM posts)::BIGINT
UNION ALL SELECT 'live_posts', (SELECT count(*) FROM live_posts)::BIGINT
UNION ALL SELECT 'deleted_post_authors', (SELECT count(*) FROM post_deleted)::BIGINT
UNION ALL SELECT 'ready_posts', (SELECT count(*) FROM ready_posts)::BIGINT
UNION ALL SELECT 'ready_post_authors',
    (SELECT count(*) FROM post_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')}))::BIGINT
UNION ALL SELECT 'ready_post_communities', (SELECT count(DISTINCT coalesce(s->>'$.id', chr(0))) FROM retained_posts)::BIGINT
UNION ALL SELECT 'raw_comments', (SELECT count(*) FROM raw_comments)::BIGINT
UNION ALL SELECT 'comments_any_depth', (SELECT count(*) FROM all_nodes)::BIGINT
UNION ALL SELECT 'comments_depth_0_5', (SELECT count(*) FROM flat)::BIGINT
UNION ALL SELECT 'live_comments', (SELECT count(*) FROM live_comments)::BIGINT
UNION ALL SELECT 'dropped_orphan', (SELECT count(*) FROM grouped WHERE group_name = 'orphan')::BIGINT
UNION ALL SELECT 'dropped_no_time', (SELECT count(*) FROM grouped WHERE group_name = 'no_time')::BIGINT
UNION ALL SELECT 'dropped_too_early', (SELECT count(*) FROM grouped WHERE group_name = 'too_early')::BIGINT
UNION ALL SELECT 'dropped_too_late', (SELECT count(*) FROM grouped WHERE group_name = 'too_late')::BIGINT
UNION ALL SELECT 'in_window', (SELECT count(*) FROM grouped WHERE group_name = 'inside')::BIGINT
UNION ALL SELECT 'at_0h', (SELECT count(*) FROM grouped WHERE group_name = 'inside' AND offset_us = 0)::BIGINT
UNION ALL SELECT 'at_48h', (SELECT count(*) FROM grouped WHERE group_name = 'inside' AND offset_us = 172800000000)::BIGINT
UNION ALL SELECT 'deleted_comment_authors', (SELECT count(*) FROM comment_deleted)::BIGINT
UNION ALL SELECT 'ready_comments', (SELECT count(*) FROM ready_comments)::BIGINT
UNION ALL SELECT 'ready_comment_authors',
    (SELECT count(*) FROM comment_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')}))::BIGINT
"""

RAW_TO_READY_SQL = READY_CTES + f"""
SELECT 'ready_posts' AS table_name, (SELECT count(*) FROM ready_posts)::BIGINT AS row_count
UNION ALL SELECT 'ready_post_authors',
    (SELECT count(*) FROM post_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')}))::BIGINT
UNION ALL SELECT 'ready_post_communities', (SELECT count(DISTINCT coalesce(s->>'$.id', chr(0))) FROM retained_posts)::BIGINT
UNION ALL SELECT 'ready_comments', (SELECT count(*) FROM ready_comments)::BIGINT
UNION ALL SELECT 'ready_comment_authors',
    (SELECT count(*) FROM comment_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')}))::BIGINT
"""

STREAM_WINDOW_COMMENTS_SQL = READY_CTES + """
SELECT fetch_at, id, post_id, created_at, author_id, offset_us FROM in_window
"""

COMMENT_ACTIVITY_DAILY_SQL = READY_CTES + """
SELECT (created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS comments,
    count(DISTINCT author_id)::BIGINT AS commenters, count(DISTINCT post_id)::BIGINT AS posts
FROM ready_comments WHERE created_at IS NOT NULL
GROUP BY 1
"""

THREAD_DEPTH_PROFILE_SQL = READY_CTES + """
SELECT k.post_id, k.depth::INT AS depth, count(*)::BIGINT AS comments
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM comment_deleted d WHERE d.id = k.author_id)
    AND k.post_id IN (SELECT id FROM ready_posts)
GROUP BY k.post_id, k.depth
"""

THREAD_READING_ORDER_SQL = READY_CTES + f""",
walk(fetch_at, comment_id, tree_us, depth, path, parent_id, node) AS (
    SELECT fetch_at, comment_id, epoch_us(TRY_CAST(raw_data::JSON->>'$.created_at' AS TIMESTAMPTZ)), 0, []::INT[], NULL::VARCHAR, raw_data::JSON FROM raw_comments
    UNION ALL
    SELECT t.fetch_at, t.comment_id, t.tree_us, t.depth + 1, list_append(t.path, r.key::INT), t.node->>'$.id', r.value
    FROM walk t, json_each(t.node, '$.replies') r WHERE json_type(t.node, '$.replies') = 'ARRAY' AND t.depth < 5
),
placed AS (
    SELECT *, node->>'$.id' AS id, node->>'$.post_id' AS post_id, node->>'$.author_id' AS author_id, node->>'$.content' AS content,
        row_number() OVER (ORDER BY tree_us NULLS LAST, comment_id, fetch_at, path) AS place
    FROM walk WHERE NOT {deleted_sql("(node->'$.is_deleted')")}
),
shown AS (
    SELECT * FROM placed w
    WHERE post_id IN (SELECT id FROM ready_posts) AND NOT EXISTS (SELECT 1 FROM comment_deleted d WHERE d.id = w.author_id)
        AND (id IN (SELECT id FROM in_window) OR id IS NULL AND EXISTS (
            SELECT 1 FROM in_window i WHERE i.id IS NULL AND i.post_id = w.post_id AND i.created_at = w.node->>'$.created_at'))
),
single AS (
    SELECT *, row_number() OVER (PARTITION BY post_id, coalesce(id, 'row ' || place) ORDER BY depth DESC, place) AS copy FROM shown
)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY place) AS position, id, parent_id, depth::INT AS depth, author_id, content
FROM single WHERE copy = 1
"""
