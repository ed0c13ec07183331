"""Rules of keying, expanding and ingesting responses. All payloads are made up for the tests."""

import datetime as dt
import json

from threadloom.operators.landed import post_response_rows
from threadloom.plans.ingest import IngestRun
from threadloom.plans.rawstore import expand_comment_json_of, expand_post_json_of
from threadloom.plans.reports import author_activity, author_activity_daily
from threadloom.streaming.jobs import resumable_ingest, stream_page_chain_status

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
RESPONSES = "requested_id string, fetch_at timestamp, body string"
PAGES = "requested_id string, page_cursor string, fetch_at timestamp, body string"


def make_store(spark, path, ids):
    tables = {
        "fetch_status": ([(i, False, False) for i in ids], "post_id string, post_fetched boolean, comment_fetched boolean"),
        "id_lines": ([], "line_id long, list_name string, line_no long, line string"),
        "raw_posts": ([], "post_id string, fetch_at timestamp, raw_data string"),
        "raw_comments": ([], "comment_id string, post_id string, fetch_at timestamp, raw_data string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_keying_takes_repeated_keys_and_refuses_other_types(spark):
    bodies = {
        "repeated": '{"post":{"id":"p1","title":"a","title":"b"}}',
        "text": '{"post":"{\\"id\\":\\"p2\\"}","id":"p2"}',
        "list": '[{"id":"p3"}]',
        "number": '{"post":{"id":4}}',
        "list post": '{"post":[{"id":"p5"}]}',
    }
    df = spark.createDataFrame([(k, T0, b) for k, b in bodies.items()], RESPONSES)
    assert {r.requested_id: r.post_id for r in post_response_rows(df).collect()} == {
        "repeated": "p1", "text": None, "list": None, "number": None, "list post": None,
    }


def test_expanded_fields_of_another_type_are_null(spark):
    fields = {"id": "x", "title": 5, "content": {"a": 1}, "upvotes": "7", "downvotes": 2, "created_at": True, "author_id": ["b"], "is_pinned": "yes"}
    raw = spark.createDataFrame([(T0, json.dumps({"post": fields})), (T0, '{"post":null}'), (T0, '{"id":"bare"}')], "fetch_at timestamp, raw_data string")
    (post,) = expand_post_json_of(raw).drop("fetch_at").collect()
    assert post.asDict() == dict.fromkeys(fields) | {"id": "x", "downvotes": 2, "is_deleted": None, "author": None, "submolt": None}
    raw = spark.createDataFrame([(T0, json.dumps(fields | {"post_id": 3}))], "fetch_at timestamp, raw_data string")
    comment = expand_comment_json_of(raw).first()
    assert (comment.id, comment.post_id, comment.content, comment.upvotes, comment.downvotes) == ("x", None, None, None, 2)


def test_outcomes_are_stored_and_a_second_run_goes_on(spark, tmp_path):
    store, work = make_store(spark, tmp_path / "store", ["full", "gap", "none"]), str(tmp_path / "work")
    rows = [
        ("full", None, T0, json.dumps({"comments": [{"id": "c1"}], "has_more": False})),
        ("gap", None, T0, json.dumps({"comments": [{"id": "c2"}], "has_more": True, "next_cursor": "k"})),
    ]
    run = IngestRun(spark, store, work)
    run.ingest_comments(spark.createDataFrame(rows, PAGES))
    run.ingest_posts(spark.createDataFrame([("full", T0, '{"post":{"id":"full"}}'), ("gap", T0, '{"post":{}}')], RESPONSES))
    assert {tuple(r) for r in run.outcomes.read().collect()} == {
        ("comment", "full", "complete", 1), ("comment", "gap", "incomplete", 1), ("comment", "none", "not_landed", 0),
        ("post", "full", "complete", 1), ("post", "gap", "no_post_id", 0), ("post", "none", "not_landed", 0),
    }
    ledger = {r.post_id: (r.post_fetched, r.comment_fetched) for r in IngestRun(spark, store, work).ledger.current().collect()}
    assert ledger == {"full": (True, True), "gap": (False, False), "none": (False, False)}


def test_a_later_answer_with_another_post_is_stored_in_batches_too(spark, tmp_path):
    store = make_store(spark, tmp_path / "store", ["p"])
    landing = str(tmp_path / "landing")
    for n, post in enumerate("ab"):
        row = ("p", T0 + dt.timedelta(hours=n), json.dumps({"post": {"id": post}}))
        spark.createDataFrame([row], RESPONSES).coalesce(1).write.mode("append").parquet(landing)
    resumable_ingest(spark, store, str(tmp_path / "work"), None, landing, mode="posts", files_per_batch=1)
    assert {r.post_id for r in IngestRun(spark, store, str(tmp_path / "work")).posts.read().collect()} == {"a", "b"}


def test_chain_status_resumes_after_a_stop_between_write_and_commit(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), tmp_path / "work"
    page = ("p", None, T0, json.dumps({"comments": [], "has_more": False}))
    spark.createDataFrame([page], PAGES).coalesce(1).write.parquet(landing)
    first = stream_page_chain_status(spark, str(work), landing).collect()
    # as if the job had stopped before its first batch was noted as done
    for name in ("0", ".0.crc"):
        (work / "checkpoints" / "chains" / "commits" / name).unlink(missing_ok=True)
    assert stream_page_chain_status(spark, str(work), landing).collect() == first


def test_daily_author_activity_adds_up(spark, small_dir):
    daily = author_activity_daily(spark, small_dir).groupBy("author_id").sum("posts", "comments").collect()
    whole = {r.author_id: (r.posts, r.comments) for r in author_activity(spark, small_dir).collect() if r.author_id is not None}
    assert daily and {r[0]: (r[1], r[2]) for r in daily} == whole
