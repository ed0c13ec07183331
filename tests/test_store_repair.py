"""Repairing a raw store and following changes of the ready tables. All payloads are made up for the tests."""

import datetime as dt
import json

from threadloom.plans import ready
from threadloom.plans.ingest import ledger_pending_job
from threadloom.plans.pipeline import READY_TABLES, ready_table_changes
from threadloom.plans.repair import repair_raw_store
from threadloom.sources.store import read_table

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
LATER = T0 + dt.timedelta(days=1)


def post(pid, **fields):
    return json.dumps({"post": {"id": pid, "created_at": "2026-03-01T00:00:00Z", "author_id": "a", "author": {"id": "a"}} | fields})


def make_store(spark, path, posts, comments, responses=(), pages=()):
    ids = sorted({p[0] for p in posts} | {c[1] for c in comments} | {r[0] for r in responses})
    tables = {
        "fetch_status": ([(i, True, True) for i in ids], "post_id string, post_fetched boolean, comment_fetched boolean"),
        "id_lines": ([], "line_id long, list_name string, line_no long, line string"),
        "raw_posts": (posts, "post_id string, fetch_at timestamp, raw_data string"),
        "raw_comments": (comments, "comment_id string, post_id string, fetch_at timestamp, raw_data string"),
        "post_responses": (list(responses), "requested_id string, fetch_at timestamp, body string"),
        "comment_pages": (list(pages), "requested_id string, page_cursor string, fetch_at timestamp, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_unusable_rows_are_replaced_or_fetched_again(spark, tmp_path):
    posts = [("good", T0, post("good")), ("cut", T0, '{"post": {"id": "cu'), ("bare", T0, '{"id": "bare"}'), ("list", T0, "[1]"), ("none", T0, None)]
    comments = [("c1", "good", T0, '{"id": "c1"}'), ("c2", "good", T0, '"text"'), ("c3", "cut", T0, "{} {}")]
    responses = [("cut", LATER, post("cut", title="second")), ("cut", T0, post("cut", title="first")), ("bare", T0, '{"id": "bare"}')]
    pages = [("cut", None, LATER, json.dumps({"comments": [{"id": "c3", "post_id": "cut"}]}))]
    store = make_store(spark, tmp_path / "store", posts, comments, responses, pages)
    got = {(r.table_name, r.row_id): (r.outcome, r.fetch_at) for r in repair_raw_store(spark, store, store).collect()}
    assert got == {
        ("raw_posts", "cut"): ("replaced", T0),
        ("raw_posts", "bare"): ("removed", None),
        ("raw_posts", "list"): ("removed", None),
        ("raw_posts", "none"): ("removed", None),
        ("raw_comments", "c2"): ("removed", None),
        ("raw_comments", "c3"): ("replaced", LATER),
    }
    stored = {r.post_id: r.raw_data for r in read_table(spark, store, "raw_posts").collect()}
    assert stored == {"good": post("good"), "cut": post("cut", title="first")}
    assert {r.comment_id for r in read_table(spark, store, "raw_comments").collect()} == {"c1", "c3"}
    pending = {(r.kind, r.post_id) for r in ledger_pending_job(spark, store).collect()}
    assert pending == {("post", "bare"), ("post", "list"), ("post", "none"), ("comment", "good")}
    # a second run finds nothing, and what was set aside stays
    assert repair_raw_store(spark, store, store).count() == 0
    kept = {(r.row_id, r.raw_data) for r in read_table(spark, store, "quarantine_raw").collect()}
    assert kept == {(k, d) for k, _, d in posts[1:]} | {("c2", '"text"'), ("c3", "{} {}")}


def test_changes_of_the_ready_tables(spark, tmp_path):
    comment = {"id": "c1", "post_id": "p1", "created_at": "2026-03-01T01:00:00Z", "author_id": "b", "author": {"id": "b"}}
    store = make_store(spark, tmp_path / "store", [("p1", T0, post("p1"))], [("c1", "p1", T0, json.dumps(comment))])
    spark.createDataFrame([("p2", False, False)], "post_id string, post_fetched boolean, comment_fetched boolean").write.mode("append").parquet(f"{store}/fetch_status.parquet")
    spark.createDataFrame([("p2", LATER, post("p2"))], "requested_id string, fetch_at timestamp, body string").write.mode("append").parquet(f"{store}/post_responses.parquet")
    work = str(tmp_path / "work")
    got = {tuple(r) for r in ready_table_changes(spark, store, work).collect()}
    # the community of posts that name none is a group with a null id
    assert got == {
        ("ready_posts", "p2", "added", 0, 1),
        ("ready_post_authors", "a", "updated", 1, 1),
        ("ready_post_communities", None, "updated", 1, 1),
    }
    assert ready_table_changes(spark, store, work).count() == 0
    assert read_table(spark, f"{work}/ready", READY_TABLES[0]).count() == 2


def test_stored_comments_are_parsed_once_for_both_tables(spark, tmp_path, monkeypatch):
    comment = {"id": "c1", "post_id": "p1", "created_at": "2026-03-01T01:00:00Z", "author_id": "b", "author": {"id": "b"}}
    page = {"comments": [comment | {"id": "c2"}], "has_more": False}
    store = make_store(spark, tmp_path / "store", [("p1", T0, post("p1"))], [("c1", "p1", T0, json.dumps(comment))], pages=[("p2", None, LATER, json.dumps(page))])
    spark.createDataFrame([("p2", True, False)], "post_id string, post_fetched boolean, comment_fetched boolean").write.mode("append").parquet(f"{store}/fetch_status.parquet")
    parsed, real = [], ready.flatten_trees

    def counted(raw, **options):
        parsed.append(raw.count())
        return real(raw, **options)

    monkeypatch.setattr(ready, "flatten_trees", counted)
    got = {tuple(r) for r in ready_table_changes(spark, store, str(tmp_path / "work")).collect()}
    assert got == {("ready_comments", "c2", "added", 0, 1), ("ready_comment_authors", "b", "updated", 1, 1)}
    assert parsed == [1, 1]
