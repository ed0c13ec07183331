"""Independent SQL (DuckDB dialect) stating what the ready tables hold; the tests compare the jobs with it.

The tables ``raw_posts`` and ``raw_comments`` are registered as views. The SQL walks the
JSON with DuckDB's own functions and a recursive CTE, so it shares no parsing code with
the Spark jobs.
"""

from __future__ import annotations

# Unicode white space: a deleted_at made only of these characters is blank.
WHITE_SPACE_CLASS = r"\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def deleted_sql(v: str) -> str:
    """SQL decoding a JSON value expression ``v`` into the deleted flag."""
    return f"""(CASE json_type({v})
        WHEN 'BOOLEAN' THEN ({v}->>'$') = 'true'
        WHEN 'BIGINT' THEN trunc(({v}->>'$')::DOUBLE) <> 0
        WHEN 'UBIGINT' THEN trunc(({v}->>'$')::DOUBLE) <> 0
        WHEN 'DOUBLE' THEN trunc(({v}->>'$')::DOUBLE) <> 0
        WHEN 'VARCHAR' THEN lower({v}->>'$') IN ('true', '1', 't', 'yes')
        ELSE false END)"""


def visible_sql(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '[^{WHITE_SPACE_CLASS}]'), false)"


def author_cols_sql(a: str) -> str:
    def big(k: str) -> str:
        return f"CASE WHEN json_type({a}, '$.{k}') IN ('BIGINT', 'UBIGINT') THEN ({a}->>'$.{k}')::BIGINT END"

    def boo(k: str) -> str:
        return f"CASE WHEN json_type({a}, '$.{k}') = 'BOOLEAN' THEN ({a}->>'$.{k}') = 'true' END"

    return f"""{a}->>'$.id' AS id, {a}->>'$.name' AS name, {a}->>'$.description' AS description,
        {a}->>'$.avatarUrl' AS avatar_url, {big('karma')} AS karma, {big('followerCount')} AS follower_count,
        {big('followingCount')} AS following_count, {boo('isClaimed')} AS is_claimed, {boo('isActive')} AS is_active,
        {a}->>'$.createdAt' AS created_at, {a}->>'$.lastActive' AS last_active, {a}->>'$.deletedAt' AS deleted_at"""


AUTHOR_OUT = (
    "fetch_at, id, name, description, avatar_url, karma, follower_count, following_count, "
    "is_claimed, is_active, created_at, last_active, deleted_at"
)


def comment_nodes_cte(max_depth: int | None = 5) -> str:
    """Recursive CTE ``nodes(fetch_at, comment_id, thread_post_id, depth, node)``."""
    limit = "" if max_depth is None else f"AND t.depth < {int(max_depth)}"
    return f"""nodes(fetch_at, comment_id, thread_post_id, depth, node) AS (
        SELECT fetch_at, comment_id, post_id, 0, raw_data::JSON FROM raw_comments
        UNION ALL
        SELECT t.fetch_at, t.comment_id, t.thread_post_id, t.depth + 1, r.value
        FROM nodes t, json_each(t.node, '$.replies') r
        WHERE json_type(t.node, '$.replies') = 'ARRAY' {limit}
    )"""


READY_CTES = f"""
WITH RECURSIVE
wrapped AS (
    SELECT fetch_at, json_extract(raw_data, '$.post') AS p
    FROM raw_posts WHERE json_type(raw_data, '$.post') = 'OBJECT'
),
posts AS (
    SELECT fetch_at, p->>'$.id' AS id, p->>'$.title' AS title, p->>'$.content' AS content,
        p->>'$.created_at' AS created_at, p->>'$.author_id' AS author_id,
        {deleted_sql("(p->'$.is_deleted')")} AS deleted,
        CASE WHEN json_type(p, '$.author') = 'OBJECT' THEN p->'$.author' END AS a,
        CASE WHEN json_type(p, '$.submolt') = 'OBJECT' THEN p->'$.submolt' END AS s
    FROM wrapped
),
live_posts AS (SELECT * FROM posts WHERE NOT deleted),
post_snap AS (SELECT fetch_at, id AS container, {author_cols_sql('a')} FROM live_posts),
post_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_at DESC, container DESC NULLS LAST) AS rn
        FROM post_snap
    ) WHERE rn = 1
),
post_deleted AS (SELECT id FROM post_latest WHERE id IS NOT NULL AND {visible_sql('deleted_at')}),
retained_posts AS (
    SELECT * FROM live_posts lp WHERE NOT EXISTS (SELECT 1 FROM post_deleted d WHERE d.id = lp.author_id)
),
ready_posts AS (
    SELECT fetch_at, id, title, content, created_at, author_id,
        s->>'$.id' AS submolt_id, s->>'$.name' AS submolt_name, s->>'$.display_name' AS submolt_display_name
    FROM retained_posts
),
{comment_nodes_cte(5)},
flat AS (
    SELECT fetch_at, depth, node->>'$.id' AS id, node->>'$.post_id' AS post_id, node->>'$.content' AS content,
        node->>'$.created_at' AS created_at, node->>'$.author_id' AS author_id,
        {deleted_sql("(node->'$.is_deleted')")} AS deleted,
        CASE WHEN json_type(node, '$.author') = 'OBJECT' THEN node->'$.author' END AS a
    FROM nodes
),
live_comments AS (SELECT * FROM flat WHERE NOT deleted),
pairs AS (
    SELECT c.*, p.created_at AS post_created_at,
        epoch_us(c.created_at::TIMESTAMPTZ) - epoch_us(p.created_at::TIMESTAMPTZ) AS offset_us
    FROM live_comments c JOIN ready_posts p ON c.post_id = p.id
),
in_window AS (SELECT * FROM pairs WHERE offset_us BETWEEN 0 AND 172800000000),
kept AS (
    SELECT * FROM live_comments c
    WHERE c.id IS NOT NULL AND c.id IN (SELECT id FROM in_window WHERE id IS NOT NULL)
    UNION ALL
    SELECT fetch_at, depth, id, post_id, content, created_at, author_id, deleted, a FROM in_window WHERE id IS NULL
),
comment_snap AS (SELECT fetch_at, id AS container, {author_cols_sql('a')} FROM kept),
comment_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_at DESC, container DESC NULLS LAST) AS rn
        FROM comment_snap
    ) WHERE rn = 1
),
comment_deleted AS (SELECT id FROM comment_latest WHERE id IS NOT NULL AND {visible_sql('deleted_at')}),
ready_comments AS (
    SELECT fetch_at, id, post_id, content, created_at, author_id FROM kept k
    WHERE NOT EXISTS (SELECT 1 FROM comment_deleted d WHERE d.id = k.author_id)
)
"""

READY_POSTS_SQL = READY_CTES + "SELECT * FROM ready_posts"

READY_POST_AUTHORS_SQL = READY_CTES + (
    f"SELECT {AUTHOR_OUT} FROM post_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')})"
)

READY_POST_COMMUNITIES_SQL = READY_CTES + """
SELECT fetch_at, id, name, display_name FROM (
    SELECT r.fetch_at, r.s->>'$.id' AS id, r.s->>'$.name' AS name, r.s->>'$.display_name' AS display_name,
        row_number() OVER (PARTITION BY r.s->>'$.id' ORDER BY r.fetch_at DESC, r.id DESC NULLS LAST) AS rn
    FROM retained_posts r
) WHERE rn = 1
"""

READY_COMMENTS_SQL = READY_CTES + "SELECT * FROM ready_comments"

READY_COMMENT_AUTHORS_SQL = READY_CTES + (
    f"SELECT {AUTHOR_OUT} FROM comment_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')})"
)
