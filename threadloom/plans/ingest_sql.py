"""Independent SQL (DuckDB) for the ingest, ledger, chain and version jobs.

Landed tables ``post_responses`` and ``comment_pages``, the ledger ``fetch_status`` and
``id_lines`` are registered as views beside the raw tables. Chains are followed with a
recursive CTE that carries the cursors already visited.
"""

from __future__ import annotations

from threadloom.plans.ready_sql import AUTHOR_OUT, READY_CTES, WHITE_SPACE_CLASS, author_cols_sql, deleted_sql, visible_sql

_WS = f"[{WHITE_SPACE_CLASS}]"

ID_LIST_SCAN_SQL = f"""
WITH f AS (
    SELECT line_id, list_name, line_no,
        CASE WHEN starts_with(line, '"') THEN
            replace(regexp_extract(line, '^"((?:[^"]|"")*)', 1), '""', '"')
            || CASE WHEN regexp_matches(line, '^"(?:[^"]|"")*"') THEN regexp_extract(line, '^"(?:[^"]|"")*"([^,]*)', 1) ELSE '' END
        ELSE split_part(line, ',', 1) END AS field
    FROM id_lines
),
s AS (SELECT line_id, list_name, line_no, regexp_replace(field, '^{_WS}+|{_WS}+$', '', 'g') AS post_id FROM f)
SELECT * FROM s WHERE post_id <> ''
"""

_SEEDED = f"""
WITH ids AS ({ID_LIST_SCAN_SQL}),
seeded AS (
    SELECT post_id, post_fetched, comment_fetched FROM fetch_status
    UNION ALL
    SELECT DISTINCT post_id, false, false FROM ids WHERE post_id NOT IN (SELECT post_id FROM fetch_status WHERE post_id IS NOT NULL)
)
"""

LEDGER_SEED_SQL = _SEEDED + "SELECT * FROM seeded"

LEDGER_PENDING_SQL = _SEEDED + """
SELECT 'post' AS kind, post_id FROM seeded WHERE NOT post_fetched
UNION ALL
SELECT 'comment', post_id FROM seeded WHERE NOT comment_fetched
"""

LEDGER_MARK_COMPLETE_SQL = """
SELECT l.post_id,
    l.post_fetched OR l.post_id IN (SELECT post_id FROM raw_posts WHERE post_id IS NOT NULL) AS post_fetched,
    l.comment_fetched OR l.post_id IN (SELECT post_id FROM raw_comments WHERE post_id IS NOT NULL) AS comment_fetched
FROM fetch_status l
"""

LEDGER_CONSISTENCY_SQL = """
SELECT * FROM (
    SELECT l.post_id, l.post_fetched, l.comment_fetched,
        EXISTS (SELECT 1 FROM raw_posts p WHERE p.post_id = l.post_id) AS post_stored,
        (SELECT count(*) FROM raw_comments c WHERE c.post_id = l.post_id)::BIGINT AS comments_stored
    FROM fetch_status l
) WHERE post_fetched <> post_stored OR (comments_stored > 0 AND NOT comment_fetched)
"""


def keyed_sql(b: str) -> str:
    """DuckDB expression: the post id a response body is stored under, or NULL."""
    return f"""(CASE WHEN coalesce(json_valid({b}), false) AND json_type({b}) = 'OBJECT' THEN
        CASE WHEN json_exists({b}, '$.post') THEN
            CASE WHEN json_type({b}, '$.post') = 'OBJECT' AND json_type({b}, '$.post.id') = 'VARCHAR'
                AND json_extract_string({b}, '$.post.id') <> '' THEN json_extract_string({b}, '$.post.id') END
        ELSE
            CASE WHEN json_type({b}, '$.id') = 'VARCHAR' AND json_extract_string({b}, '$.id') <> ''
                THEN json_extract_string({b}, '$.id') END
        END END)"""


POST_RESPONSE_ROWS_SQL = f"""
SELECT requested_id, fetch_at, {keyed_sql('body')} AS post_id, {keyed_sql('body')} IS NOT NULL AS ok,
    coalesce({keyed_sql('body')} <> requested_id, false) AS id_differs
FROM post_responses
"""

RESPONSE_ID_MISMATCH_SQL = f"""
SELECT requested_id, post_id, count(*)::BIGINT AS responses, min(fetch_at) AS first_fetch_at, max(fetch_at) AS last_fetch_at
FROM ({POST_RESPONSE_ROWS_SQL}) WHERE ok AND id_differs GROUP BY requested_id, post_id
"""

COMMENT_PAGE_EXPLODE_SQL = """
SELECT p.requested_id, p.page_cursor, p.fetch_at, e.key::INT AS list_index, e.value->>'$.id' AS comment_id,
    e.value->>'$.post_id' AS post_id, e.value::VARCHAR AS raw_data
FROM comment_pages p, json_each(p.body, '$.comments') e
WHERE coalesce(json_valid(p.body), false) AND json_type(p.body, '$.comments') = 'ARRAY'
    AND json_type(e.value, '$.id') = 'VARCHAR' AND e.value->>'$.id' <> ''
"""

MERGE_RAW_POSTS_SQL = f"""
WITH keyed AS (SELECT {keyed_sql('body')} AS post_id, fetch_at, body FROM post_responses),
cand AS (
    SELECT post_id, fetch_at, body, row_number() OVER (PARTITION BY post_id ORDER BY fetch_at, body) AS rn
    FROM keyed WHERE post_id IS NOT NULL
)
SELECT post_id, fetch_at, raw_data FROM raw_posts
UNION ALL
SELECT post_id, fetch_at, body FROM cand WHERE rn = 1 AND post_id NOT IN (SELECT post_id FROM raw_posts)
"""

MERGE_RAW_COMMENTS_SQL = f"""
WITH ex AS ({COMMENT_PAGE_EXPLODE_SQL}),
cand AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetch_at, requested_id, page_cursor NULLS FIRST, list_index) AS rn
    FROM ex
)
SELECT comment_id, post_id, fetch_at, raw_data FROM raw_comments
UNION ALL
SELECT comment_id, post_id, fetch_at, raw_data FROM cand WHERE rn = 1 AND comment_id NOT IN (SELECT comment_id FROM raw_comments)
"""


def chain_ctes(pages: str = "comment_pages") -> str:
    return f"""
pg AS (
    SELECT *, row_number() OVER (PARTITION BY requested_id, page_cursor ORDER BY fetch_at, body NULLS FIRST) AS rn
    FROM {pages}
),
facts AS (
    SELECT requested_id, page_cursor, fetch_at,
        jb IS NOT NULL AND json_type(jb) = 'OBJECT' AS valid,
        coalesce(json_type(jb, '$.has_more') = 'BOOLEAN' AND json_extract_string(jb, '$.has_more') = 'true', false) AS hm,
        CASE WHEN json_type(jb, '$.next_cursor') = 'VARCHAR' AND json_extract_string(jb, '$.next_cursor') <> ''
            THEN json_extract_string(jb, '$.next_cursor') END AS nxt,
        CASE WHEN json_type(jb, '$.comments') = 'ARRAY' THEN
            (SELECT count(*) FROM json_each(jb, '$.comments') e
             WHERE json_type(e.value, '$.id') = 'VARCHAR' AND e.value->>'$.id' <> '') ELSE 0 END AS comments
    FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb FROM pg WHERE rn = 1)
),
walk(requested_id, page_cursor, page_no, visited) AS (
    SELECT requested_id, page_cursor, 1, ['']::VARCHAR[] FROM facts WHERE page_cursor IS NULL
    UNION ALL
    SELECT w.requested_id, f2.page_cursor, w.page_no + 1, list_append(w.visited, f2.page_cursor)
    FROM walk w
    JOIN facts f ON f.requested_id = w.requested_id AND f.page_cursor IS NOT DISTINCT FROM w.page_cursor
    JOIN facts f2 ON f2.requested_id = w.requested_id AND f2.page_cursor = f.nxt
    WHERE f.valid AND f.hm AND f.nxt IS NOT NULL AND NOT list_contains(w.visited, f.nxt)
),
on_chain AS (
    SELECT w.requested_id, w.page_cursor, w.page_no, w.visited, f.fetch_at, f.valid, f.hm, f.nxt, f.comments
    FROM walk w JOIN facts f ON f.requested_id = w.requested_id AND f.page_cursor IS NOT DISTINCT FROM w.page_cursor
),
chain_status AS (
    SELECT l.requested_id,
        CASE WHEN NOT l.valid THEN 'invalid' WHEN NOT l.hm THEN 'complete' WHEN l.nxt IS NULL THEN 'missing_cursor'
            WHEN list_contains(l.visited, l.nxt) THEN 'cyclic' ELSE 'incomplete' END AS status,
        t.pages, t.comments
    FROM on_chain l
    JOIN (SELECT requested_id, max(page_no) AS last, count(*)::BIGINT AS pages, sum(comments)::BIGINT AS comments
          FROM on_chain GROUP BY requested_id) t ON t.requested_id = l.requested_id AND t.last = l.page_no
    UNION ALL
    SELECT DISTINCT requested_id, 'no_first_page', 0::BIGINT, 0::BIGINT FROM {pages} p
    WHERE NOT EXISTS (SELECT 1 FROM {pages} q WHERE q.requested_id = p.requested_id AND q.page_cursor IS NULL)
)
"""


PAGE_CHAIN_RESOLVE_SQL = "WITH RECURSIVE " + chain_ctes() + "SELECT * FROM chain_status"

PAGE_INGEST_COUNTS_SQL = "WITH RECURSIVE " + chain_ctes() + """
SELECT requested_id, page_no::BIGINT AS page_no, fetch_at, comments::BIGINT AS comments,
    CASE WHEN valid THEN hm END AS has_more
FROM on_chain
"""

UNREACHABLE_PAGES_SQL = "WITH RECURSIVE " + chain_ctes() + """
SELECT p.requested_id, p.page_cursor, p.fetch_at,
    CASE WHEN s.status = 'no_first_page' THEN 'no_chain'
        WHEN EXISTS (SELECT 1 FROM on_chain c WHERE c.requested_id = p.requested_id
                     AND c.page_cursor IS NOT DISTINCT FROM p.page_cursor) THEN 'duplicate'
        ELSE 'orphan' END AS reason
FROM pg p JOIN chain_status s ON s.requested_id = p.requested_id
WHERE NOT (p.rn = 1 AND EXISTS (SELECT 1 FROM on_chain c WHERE c.requested_id = p.requested_id
                                AND c.page_cursor IS NOT DISTINCT FROM p.page_cursor))
"""

_VERSIONS = f"""
WITH v AS (
    SELECT post_id, fetch_at, 'raw_posts' AS source, raw_data AS payload FROM raw_posts
    UNION ALL
    SELECT {keyed_sql('body')}, fetch_at, 'post_responses', body FROM post_responses WHERE {keyed_sql('body')} IS NOT NULL
),
vp AS (
    SELECT *, CASE WHEN json_exists(payload, '$.post') THEN json_extract(payload, '$.post') ELSE payload::JSON END AS p FROM v
),
versions AS (
    SELECT post_id, fetch_at, source, payload, p->>'$.title' AS title, p->>'$.content' AS content,
        p->>'$.created_at' AS created_at, p->>'$.author_id' AS author_id, {deleted_sql("(p->'$.is_deleted')")} AS deleted
    FROM vp
)
"""

LATEST_POST_VERSION_SQL = _VERSIONS + """
SELECT post_id, fetch_at, source, title, content, created_at, author_id, deleted FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_at DESC,
        CASE WHEN source = 'raw_posts' THEN 0 ELSE 1 END, payload) AS rn
    FROM versions
) WHERE rn = 1
"""

POST_VERSION_CONFLICTS_SQL = _VERSIONS + """
SELECT * FROM (
    SELECT post_id, count(*)::BIGINT AS versions, min(fetch_at) AS first_fetch_at, max(fetch_at) AS last_fetch_at,
        count(DISTINCT coalesce(title, chr(0) || 'null')) > 1 AS title_changed,
        count(DISTINCT coalesce(content, chr(0) || 'null')) > 1 AS content_changed,
        count(DISTINCT deleted) > 1 AS deleted_changed
    FROM versions GROUP BY post_id
) WHERE versions >= 2 AND (title_changed OR content_changed OR deleted_changed)
"""

CONTENT_AVAILABILITY_SQL = _VERSIONS.replace("WITH v AS", "WITH RECURSIVE v AS", 1) + f""",
sightings(fetch_at, node) AS (
    SELECT fetch_at, raw_data::JSON FROM raw_comments
    UNION ALL
    SELECT fetch_at, unnest(json_extract(body, '$.comments[*]')) FROM comment_pages WHERE json_valid(body)
    UNION ALL
    SELECT t.fetch_at, r.value FROM sightings t, json_each(t.node, '$.replies') r WHERE json_type(t.node, '$.replies') = 'ARRAY'
),
known AS (
    SELECT 'post' AS kind, post_id AS id, fetch_at, created_at, deleted FROM versions
    UNION ALL
    SELECT 'comment', node->>'$.id', fetch_at, node->>'$.created_at', {deleted_sql("(node->'$.is_deleted')")} FROM sightings
),
once AS (
    SELECT kind, floor((epoch_us(fetch_at) - epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ))) / 86400000000)::BIGINT AS age_days, bool_or(deleted) AS gone
    FROM known WHERE id <> '' GROUP BY kind, id, fetch_at, age_days
)
SELECT kind, age_days, count(*)::BIGINT AS versions, count(*) FILTER (WHERE gone)::BIGINT AS deleted,
    count(*) FILTER (WHERE gone) / count(*) AS deleted_share
FROM once WHERE age_days IS NOT NULL GROUP BY kind, age_days
"""

LANDING_QUALITY_DAILY_SQL = f"""
WITH o AS (
    SELECT 'post_responses' AS table_name, (fetch_at AT TIME ZONE 'UTC')::DATE AS fetch_day,
        CASE WHEN body IS NULL THEN 'null_body' WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
            WHEN {keyed_sql('body')} IS NULL THEN 'no_id' ELSE 'ok' END AS outcome
    FROM post_responses
    UNION ALL
    SELECT 'comment_pages', (fetch_at AT TIME ZONE 'UTC')::DATE,
        CASE WHEN body IS NULL THEN 'null_body' WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END
    FROM comment_pages
)
SELECT table_name, fetch_day, outcome, count(*)::BIGINT AS row_count FROM o GROUP BY ALL
"""

INGEST_POSTS_SQL = _SEEDED + f"""
, pending AS (SELECT post_id FROM seeded WHERE NOT post_fetched),
keyed AS (
    SELECT {keyed_sql('r.body')} AS post_id, r.fetch_at, r.body FROM post_responses r
    WHERE r.requested_id IN (SELECT post_id FROM pending)
),
cand AS (
    SELECT post_id, fetch_at, body, row_number() OVER (PARTITION BY post_id ORDER BY fetch_at, body) AS rn
    FROM keyed WHERE post_id IS NOT NULL
)
SELECT post_id, fetch_at, raw_data FROM raw_posts
UNION ALL
SELECT post_id, fetch_at, body FROM cand WHERE rn = 1 AND post_id NOT IN (SELECT post_id FROM raw_posts)
"""

INGEST_COMMENTS_SQL = _SEEDED.replace("WITH ids AS", "WITH RECURSIVE ids AS") + """
, pending_pages AS (
    SELECT * FROM comment_pages WHERE requested_id IN (SELECT post_id FROM seeded WHERE NOT comment_fetched)
),
""" + chain_ctes("pending_pages") + """
, reached_pages AS (
    SELECT p.requested_id, p.page_cursor, p.fetch_at, p.body FROM pg p
    JOIN on_chain c ON c.requested_id = p.requested_id AND c.page_cursor IS NOT DISTINCT FROM p.page_cursor
    WHERE p.rn = 1
),
ex AS (
    SELECT p.requested_id, p.page_cursor, p.fetch_at, e.key::INT AS list_index, e.value->>'$.id' AS comment_id,
        e.value->>'$.post_id' AS post_id, e.value::VARCHAR AS raw_data
    FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb FROM reached_pages) p,
        json_each(p.jb, '$.comments') e
    WHERE json_type(p.jb, '$.comments') = 'ARRAY' AND json_type(e.value, '$.id') = 'VARCHAR' AND e.value->>'$.id' <> ''
),
cand AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetch_at, requested_id, page_cursor NULLS FIRST, list_index) AS rn
    FROM ex
)
SELECT comment_id, post_id, fetch_at, raw_data FROM raw_comments
UNION ALL
SELECT comment_id, post_id, fetch_at, raw_data FROM cand WHERE rn = 1 AND comment_id NOT IN (SELECT comment_id FROM raw_comments)
"""

COMMENT_VERSION_CHANGES_SQL = f"""
WITH RECURSIVE
ex AS ({COMMENT_PAGE_EXPLODE_SQL}),
later AS (
    SELECT e.*, r.fetch_at AS stored_fetch_at, r.raw_data AS stored
    FROM ex e JOIN raw_comments r ON r.comment_id = e.comment_id
    WHERE e.fetch_at > r.fetch_at
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY comment_id
            ORDER BY fetch_at DESC, requested_id, page_cursor NULLS FIRST, list_index) AS rn
        FROM later
    ) WHERE rn = 1
),
sizes(comment_id, side, node) AS (
    SELECT comment_id, 'stored', stored::JSON FROM latest
    UNION ALL
    SELECT comment_id, 'latest', raw_data::JSON FROM latest
    UNION ALL
    SELECT s.comment_id, s.side, r.value FROM sizes s, json_each(s.node, '$.replies') r
    WHERE json_type(s.node, '$.replies') = 'ARRAY'
),
delta AS (
    SELECT comment_id, (count(*) FILTER (WHERE side = 'latest') - count(*) FILTER (WHERE side = 'stored'))::BIGINT AS d
    FROM sizes GROUP BY comment_id
),
cmp AS (
    SELECT l.comment_id, l.stored_fetch_at, l.fetch_at AS latest_fetch_at,
        NOT {deleted_sql("(l.stored::JSON->'$.is_deleted')")} AND {deleted_sql("(l.raw_data::JSON->'$.is_deleted')")} AS deleted_since,
        (l.stored::JSON->>'$.content') IS DISTINCT FROM (l.raw_data::JSON->>'$.content') AS content_changed,
        d.d AS reply_delta
    FROM latest l JOIN delta d ON d.comment_id = l.comment_id
)
SELECT * FROM cmp WHERE deleted_since OR content_changed OR reply_delta <> 0
"""

STREAM_PAGE_CHAIN_STATUS_SQL = PAGE_CHAIN_RESOLVE_SQL

RESUMABLE_INGEST_SQL = _SEEDED.replace("WITH ids AS", "WITH RECURSIVE ids AS") + """
, pending_pages AS (
    SELECT * FROM comment_pages WHERE requested_id IN (SELECT post_id FROM seeded WHERE NOT comment_fetched)
),
""" + chain_ctes("pending_pages") + f"""
, complete AS (SELECT requested_id FROM chain_status WHERE status = 'complete'),
keyed AS (
    SELECT r.requested_id FROM post_responses r
    WHERE r.requested_id IN (SELECT post_id FROM seeded WHERE NOT post_fetched) AND {keyed_sql('r.body')} IS NOT NULL
)
SELECT s.post_id,
    s.post_fetched OR s.post_id IN (SELECT requested_id FROM keyed) AS post_fetched,
    s.comment_fetched OR s.post_id IN (SELECT requested_id FROM complete) AS comment_fetched
FROM seeded s
"""


def _post_author(b: str) -> str:
    post = f"(CASE WHEN json_exists({b}, '$.post') THEN json_extract({b}, '$.post') ELSE {b}::JSON END)"
    return f"(CASE WHEN json_type({post}, '$.author') = 'OBJECT' THEN json_extract({post}, '$.author') END)"


STREAM_LATEST_AUTHORS_SQL = f"""
WITH RECURSIVE
responses AS (
    SELECT fetch_at, {keyed_sql('body')} AS container_id, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb
    FROM post_responses
),
pocc AS (
    SELECT container_id, fetch_at, {author_cols_sql(_post_author('jb'))}
    FROM responses WHERE container_id IS NOT NULL
),
pages AS (SELECT fetch_at, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb FROM comment_pages),
tree(fetch_at, node) AS (
    SELECT p.fetch_at, e.value FROM pages p, json_each(p.jb, '$.comments') e WHERE json_type(p.jb, '$.comments') = 'ARRAY'
    UNION ALL
    SELECT t.fetch_at, r.value FROM tree t, json_each(t.node, '$.replies') r WHERE json_type(t.node, '$.replies') = 'ARRAY'
),
cocc AS (
    SELECT node->>'$.id' AS container_id, fetch_at,
        {author_cols_sql("(CASE WHEN json_type(node, '$.author') = 'OBJECT' THEN node->'$.author' END)")}
    FROM tree
),
occ AS (SELECT * FROM pocc UNION ALL SELECT * FROM cocc)
SELECT {AUTHOR_OUT}, {visible_sql('deleted_at')} AS deleted FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_at DESC, container_id DESC NULLS LAST) AS rn
    FROM occ WHERE id IS NOT NULL
) WHERE rn = 1
"""


def _ready_counts_over(posts_sql: str, comments_sql: str) -> str:
    ctes = READY_CTES.replace("FROM raw_posts", "FROM merged_posts").replace("FROM raw_comments", "FROM merged_comments")
    body = ctes.split("WITH RECURSIVE", 1)[1]
    return (
        f"WITH RECURSIVE merged_posts AS (SELECT * FROM ({posts_sql})),\n"
        f"merged_comments AS (SELECT * FROM ({comments_sql})),\n" + body + f"""
SELECT 'ready_posts' AS table_name, (SELECT count(*) FROM ready_posts)::BIGINT AS row_count
UNION ALL SELECT 'ready_post_authors',
    (SELECT count(*) FROM post_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')}))::BIGINT
UNION ALL SELECT 'ready_post_communities', (SELECT count(DISTINCT coalesce(s->>'$.id', chr(0))) FROM retained_posts)::BIGINT
UNION ALL SELECT 'ready_comments', (SELECT count(*) FROM ready_comments)::BIGINT
UNION ALL SELECT 'ready_comment_authors',
    (SELECT count(*) FROM comment_latest WHERE NOT (id IS NOT NULL AND {visible_sql('deleted_at')}))::BIGINT
"""
    )


LANDED_TO_READY_SQL = _ready_counts_over(INGEST_POSTS_SQL, INGEST_COMMENTS_SQL)

NEXT_PAGE_REQUESTS_SQL = _SEEDED.replace("WITH ids AS", "WITH RECURSIVE ids AS") + """
, pending AS (SELECT DISTINCT post_id FROM seeded WHERE NOT comment_fetched),
pending_pages AS (SELECT * FROM comment_pages WHERE requested_id IN (SELECT post_id FROM pending)),
""" + chain_ctes("pending_pages") + """
, last_page AS (
    SELECT o.requested_id, o.page_cursor, o.nxt FROM on_chain o
    JOIN (SELECT requested_id, max(page_no) AS m FROM on_chain GROUP BY requested_id) t
        ON t.requested_id = o.requested_id AND t.m = o.page_no
)
SELECT s.requested_id AS post_id, s.status,
    CASE WHEN s.status = 'incomplete' THEN l.nxt WHEN s.status = 'invalid' THEN l.page_cursor END AS request_cursor,
    s.pages AS pages_reached
FROM chain_status s LEFT JOIN last_page l ON l.requested_id = s.requested_id
WHERE s.status <> 'complete'
UNION ALL
SELECT post_id, 'not_landed', NULL, 0 FROM pending WHERE post_id NOT IN (SELECT requested_id FROM chain_status)
"""
