"""Physical plans of the ready tables stay in the JVM and use keyed joins only."""

import pytest

from threadloom.plans import ready

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["ready_posts", "ready_comments", "ready_post_authors", "ready_comment_authors", "ready_post_communities"])
def test_ready_plans(spark, small_dir, table):
    b = ready.build_from_store(spark, small_dir)
    plan = _plan(getattr(b, table))
    for op in FORBIDDEN:
        assert op not in plan, f"{table} plan uses {op}"


def test_raw_scan_prunes_columns(spark, small_dir):
    b = ready.build_from_store(spark, small_dir)
    plan = _plan(b.ready_posts)
    assert "ReadSchema: struct<fetch_at:timestamp,raw_data:string>" in plan


def test_chain_plans(spark, small_dir):
    from threadloom.operators.chains import choose_pages, page_facts, resolve_chains
    from threadloom.sources.store import read_table

    facts = page_facts(choose_pages(read_table(spark, small_dir, "comment_pages")))
    reached, status = resolve_chains(facts)
    for df in (reached, status):
        plan = _plan(df)
        for op in FORBIDDEN:
            assert op not in plan


def test_trees_parse_each_level_once(spark):
    from threadloom.operators.payloads import comment_struct
    from threadloom.operators.threads import _folded_nodes

    raw = spark.createDataFrame([('{"id":"a","replies":[]}',)], "raw_data string")
    for max_depth in (5, None):
        nodes = raw.select(_folded_nodes(raw["raw_data"], comment_struct(fields=["author_id"]), max_depth, False, []).alias("nodes"))
        assert _plan(nodes).count("from_json") == 2  # the top comment, and the replies of any level


def test_limited_trees_are_walked_only_if_they_do_not_fit(spark, monkeypatch):
    from pyspark.sql import functions as F

    from threadloom.operators import threads

    # both trees are made up for the test; the reply of the second is a text
    fits, other = ('{"id":"a","replies":[{"id":"b"}]}', '{"id":"a","replies":["b"]}')
    monkeypatch.setattr(threads, "_folded_nodes", lambda *_: F.raise_error(F.lit("walked")))
    assert [r.id for r in threads.flatten_trees(spark.createDataFrame([(None, fits)], "fetch_at timestamp, raw_data string"), fields=[]).collect()] == ["a", "b"]
    with pytest.raises(Exception, match="walked"):
        threads.flatten_trees(spark.createDataFrame([(None, other)], "fetch_at timestamp, raw_data string"), fields=[]).collect()


def test_pages_that_fit_are_not_parsed_again_for_each_comment(spark, monkeypatch):
    from pyspark.sql import functions as F

    from threadloom.operators import chains, landed

    # a page made up for the test
    page = ("p", None, None, '{"comments":[{"id":"a","post_id":7},null,{"id":"b"}],"has_more":true,"next_cursor":"n"}')
    pages = spark.createDataFrame([page], "requested_id string, page_cursor string, fetch_at timestamp, body string")

    def parse(text, schema, read=landed.parse_json):
        return read(text, schema) if "array" in schema else F.raise_error(F.lit("parsed again"))

    monkeypatch.setattr(landed, "parse_json", parse)
    facts = chains.page_facts(pages).first()
    assert (facts.valid, facts.has_more, facts.next_cursor, facts.comments) == (True, True, "n", 2)
    assert [(c.list_index, c.comment_id, c.post_id) for c in facts.listed] == [(0, "a", "7"), (2, "b", None)]
