"""Reports on authors' habits and on communities against independent DuckDB SQL over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck
from threadloom.plans import communities, habits, people_sql

CASES = [
    ("author_retention", habits.author_retention, people_sql.AUTHOR_RETENTION_SQL),
    ("author_rhythm", habits.author_rhythm, people_sql.AUTHOR_RHYTHM_SQL),
    ("community_overlap", communities.community_overlap, people_sql.COMMUNITY_OVERLAP_SQL),
    ("community_keywords", communities.community_keywords, people_sql.COMMUNITY_KEYWORDS_SQL),
    ("copied_texts", communities.copied_texts, people_sql.COPIED_TEXTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, job, sql, which):
    store = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, store), duck(store), sql)
