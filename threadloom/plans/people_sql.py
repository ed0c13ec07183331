"""Independent SQL (DuckDB) for the reports on authors' habits and on communities."""

from __future__ import annotations

from threadloom.plans.rawstore_sql import REPLY_AUTHOR_PAIRS_SQL
from threadloom.plans.ready_sql import READY_CTES, READY_POSTS_SQL, WHITE_SPACE_CLASS, deleted_sql

_ACTS = """,
acts AS (
    SELECT 'post' AS kind, id, author_id, content, epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ)) AS us FROM ready_posts
    UNION ALL
    SELECT 'comment', id, author_id, content, epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ)) FROM ready_comments
)"""

AUTHOR_RETENTION_SQL = READY_CTES + _ACTS + """,
weeks AS (
    SELECT DISTINCT author_id, date_trunc('week', make_timestamp(us))::DATE AS week
    FROM acts WHERE author_id IS NOT NULL AND us IS NOT NULL
),
begun AS (SELECT author_id, min(week) AS cohort_week FROM weeks GROUP BY author_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(*)::BIGINT AS authors,
    count(*) / (SELECT count(*) FROM begun x WHERE x.cohort_week = b.cohort_week) AS share
FROM weeks JOIN begun b USING (author_id) GROUP BY cohort_week, week
"""

AUTHOR_RHYTHM_SQL = READY_CTES + _ACTS + """,
single AS (
    SELECT author_id, us FROM acts WHERE kind = 'post' OR id IS NULL
    UNION ALL
    SELECT author_id, min(us) FROM acts WHERE kind = 'comment' AND id IS NOT NULL GROUP BY author_id, id
),
gaps AS (
    SELECT author_id, us - lag(us) OVER (PARTITION BY author_id ORDER BY us) AS gap
    FROM single WHERE author_id IS NOT NULL AND us IS NOT NULL
)
SELECT author_id, count(gap)::BIGINT AS gaps, median(gap) / 1e6 AS median_gap_seconds,
    CASE WHEN avg(gap) > 0 THEN stddev_pop(gap) / avg(gap) END AS variation
FROM gaps GROUP BY author_id HAVING count(gap) >= 2
"""

_COMMUNITY_TEXTS = """,
homes AS (SELECT DISTINCT id, submolt_id FROM ready_posts WHERE submolt_id IS NOT NULL),
community_comments AS (SELECT h.submolt_id, c.author_id, c.content FROM ready_comments c JOIN homes h ON c.post_id = h.id)"""

COMMUNITY_OVERLAP_SQL = READY_CTES + _COMMUNITY_TEXTS + """,
members AS (
    SELECT submolt_id, author_id FROM ready_posts WHERE submolt_id IS NOT NULL AND author_id IS NOT NULL
    UNION
    SELECT submolt_id, author_id FROM community_comments WHERE author_id IS NOT NULL
)
SELECT a.submolt_id AS community_a, b.submolt_id AS community_b, count(*)::BIGINT AS shared_authors,
    count(*) / (SELECT count(DISTINCT author_id) FROM members m WHERE m.submolt_id IN (a.submolt_id, b.submolt_id)) AS overlap
FROM members a JOIN members b ON a.author_id = b.author_id AND a.submolt_id < b.submolt_id
GROUP BY a.submolt_id, b.submolt_id
"""

COMMUNITY_KEYWORDS_SQL = READY_CTES + _COMMUNITY_TEXTS + r""",
texts AS (
    SELECT submolt_id, title AS text FROM ready_posts WHERE submolt_id IS NOT NULL
    UNION ALL
    SELECT submolt_id, content FROM ready_posts WHERE submolt_id IS NOT NULL
    UNION ALL
    SELECT submolt_id, content FROM community_comments
),
found AS (SELECT submolt_id, unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+')) AS word FROM texts),
-- lower() maps one letter to one; a capital I with a dot becomes two characters in full lower case
words AS (SELECT submolt_id, lower(replace(word, chr(304), 'i' || chr(775))) AS word FROM found),
counts AS (SELECT submolt_id, word, count(*) AS n FROM words GROUP BY submolt_id, word)
SELECT submolt_id, word, n::BIGINT AS occurrences, count(*) OVER (PARTITION BY word) AS communities,
    n / sum(n) OVER (PARTITION BY submolt_id)
        * ln((SELECT count(DISTINCT submolt_id) FROM homes) / count(*) OVER (PARTITION BY word)) AS score
FROM counts
"""

COPIED_TEXTS_SQL = READY_CTES + _ACTS + f""",
texts AS (
    SELECT *, trim(regexp_replace(lower(replace(content, chr(304), 'i' || chr(775))), '[{WHITE_SPACE_CLASS}]+', ' ', 'g')) AS text FROM acts WHERE author_id IS NOT NULL
)
SELECT text, count(DISTINCT author_id)::BIGINT AS authors, count(*) FILTER (WHERE kind = 'post')::BIGINT AS posts,
    count(*) FILTER (WHERE kind = 'comment')::BIGINT AS comments, make_timestamp(min(us)) AS first_at,
    (min({{'us': us, 'author': author_id}}) FILTER (WHERE us IS NOT NULL)).author AS first_author
FROM texts WHERE text <> '' GROUP BY text HAVING count(DISTINCT author_id) >= 2
"""

# Who answered whom and how often: the network behind the authors' influence.
ANSWER_PAIRS_SQL = f"""
WITH pairs AS (
    SELECT from_author, to_author, replies AS answers FROM ({REPLY_AUTHOR_PAIRS_SQL})
    UNION ALL
    SELECT c.raw_data->>'$.author_id', p.author_id, 1
    FROM raw_comments c JOIN (SELECT DISTINCT id, author_id FROM ({READY_POSTS_SQL})) p ON p.id = c.raw_data->>'$.post_id'
    WHERE NOT {deleted_sql("(c.raw_data->'$.is_deleted')")}
)
SELECT from_author, to_author, sum(answers)::BIGINT AS answers FROM pairs WHERE from_author <> to_author GROUP BY ALL
"""
