"""The raw -> ready job: checks before work, replacement of outputs, lenient quarantine.

Payloads below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from threadloom.plans import pipeline, rawstore, ready
from threadloom.sources.store import read_table

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _store(spark, path, posts=None, comments=None):
    post = {"id": "p1", "created_at": "2026-03-07T17:00:00Z", "author_id": "u1", "author": {"id": "u1"}, "is_deleted": False}
    comment = {"id": "c1", "post_id": "p1", "created_at": "2026-03-07T18:00:00Z", "author_id": "u2", "author": {"id": "u2"}}
    posts = posts if posts is not None else [("p1", T0, json.dumps({"post": post}))]
    comments = comments if comments is not None else [("c1", "p1", T0, json.dumps(comment))]
    if posts is not False:
        spark.createDataFrame(posts, "post_id string, fetch_at timestamp, raw_data string").write.parquet(f"{path}/raw_posts.parquet")
    spark.createDataFrame(comments, "comment_id string, post_id string, fetch_at timestamp, raw_data string").write.parquet(
        f"{path}/raw_comments.parquet"
    )
    return path


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_writes_five_tables(spark, tmp_path):
    store = _store(spark, str(tmp_path / "s"))
    counts = _counts(pipeline.raw_to_ready(spark, store, str(tmp_path / "out")))
    assert counts == {"ready_posts": 1, "ready_post_authors": 1, "ready_post_communities": 1, "ready_comments": 1,
                      "ready_comment_authors": 1}


def test_missing_table_empty_table_bad_json_and_bad_time_fail(spark, tmp_path):
    with pytest.raises(ValueError, match="missing_table raw_posts"):
        pipeline.raw_to_ready(spark, _store(spark, str(tmp_path / "a"), posts=False), str(tmp_path / "oa"))
    with pytest.raises(ValueError, match="empty_table raw_posts"):
        pipeline.raw_to_ready(spark, _store(spark, str(tmp_path / "b"), posts=[]), str(tmp_path / "ob"))
    bad = [("p1", T0, '{"post": {"id": "p1"'), ("p2", T0, None)]
    with pytest.raises(Exception, match="not valid JSON"):
        pipeline.raw_to_ready(spark, _store(spark, str(tmp_path / "c"), posts=bad), str(tmp_path / "oc"))
    late = [("c1", "p1", T0, json.dumps({"id": "c1", "post_id": "p1", "created_at": "soon"}))]
    with pytest.raises(Exception, match="not a valid time"):
        pipeline.raw_to_ready(spark, _store(spark, str(tmp_path / "d"), comments=late), str(tmp_path / "od"))


def test_rerun_after_partial_write_repairs(spark, tmp_path, monkeypatch):
    store = _store(spark, str(tmp_path / "s"))
    out = str(tmp_path / "out")
    real = pipeline.write_table
    calls = {"n": 0}

    def failing(df, folder, name, mode="overwrite"):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped part-way")
        return real(df, folder, name, mode)

    with monkeypatch.context() as m:
        m.setattr(pipeline, "write_table", failing)
        with pytest.raises(RuntimeError):
            pipeline.raw_to_ready(spark, store, out)
    first = _counts(pipeline.raw_to_ready(spark, store, out))
    again = _counts(pipeline.raw_to_ready(spark, store, out))
    assert first == again and set(first) == set(pipeline.READY_TABLES)
    assert read_table(spark, out, "ready_comments").count() == 1


def test_lenient_quarantines_bad_payloads(spark, tmp_path):
    good = json.dumps({"post": {"id": "p1", "created_at": "2026-03-07T17:00:00Z"}})
    posts = [("p1", T0, good), ("p2", T0, "<html>oops</html>")]
    comments = [("c1", "p1", T0, json.dumps({"id": "c1", "post_id": "p1", "created_at": "junk"}))]
    store = _store(spark, str(tmp_path / "s"), posts=posts, comments=comments)
    counts = _counts(pipeline.raw_to_ready_lenient(spark, store, str(tmp_path / "out")))
    assert counts["quarantine_payloads"] == 1
    assert counts["ready_posts"] == 1 and counts["ready_comments"] == 0


def test_every_payload_field_is_kept_and_later_ones_join(spark, tmp_path):
    def post(pid, **more):
        return (pid, T0, json.dumps({"post": {"id": pid, "created_at": "2026-03-07T17:00:00Z", "submolt": {"id": "s", "Rules": [1]}, **more}}))

    reply = {"id": "c2", "post_id": "p1", "created_at": "2026-03-07T18:00:00Z", "badge": {"n": 1}}
    comment = {"id": "c1", "post_id": "p1", "created_at": "2026-03-07T18:00:00Z", "upvotes": 3, "replies": [reply]}
    comments = [("c1", "p1", T0, json.dumps(comment))]
    out = str(tmp_path / "out")
    first = _store(spark, str(tmp_path / "a"), posts=[post("p1", upvotes=7, Title="T", title="t", **{"a b.c`d": True})], comments=comments)
    filled = {(r.table_name, r.column_name): r.filled for r in pipeline.ready_all_fields(spark, first, out).collect()}
    assert {c for t, c in filled if t == "ready_posts"} == {*ready.READY_POST_COLUMNS, "upvotes", "Title", "a b.c`d"}
    assert filled["ready_comments", "badge"] == filled["ready_comments", "upvotes"] == filled["ready_post_communities", "Rules"] == 1
    assert len([c for t, c in filled if t == "ready_comment_authors"]) == 13
    second = _store(spark, str(tmp_path / "b"), posts=[post("p1", upvotes=7), post("p2", flair="new", upvotes=None)], comments=comments)
    pipeline.raw_to_ready(spark, second, out, all_fields=True)
    rows = {r.id: r for r in read_table(spark, out, "ready_posts").collect()}
    assert (rows["p1"].upvotes, rows["p1"].flair, rows["p2"].upvotes, rows["p2"].flair) == ("7", None, None, "new")
    assert {r.id: r.badge for r in read_table(spark, out, "ready_comments").collect()} == {"c1": None, "c2": '{"n":1}'}


def test_readers_never_see_a_half_written_version(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    pipeline.raw_to_ready(spark, _store(spark, str(tmp_path / "a")), out)
    real = pipeline.write_table

    def failing(df, folder, name, mode="overwrite"):
        if name == "ready_comments":
            raise RuntimeError("stopped part-way")
        return real(df, folder, name, mode)

    gone = _store(spark, str(tmp_path / "b"), posts=[("p9", T0, json.dumps({"post": {"id": "p9"}}))])
    with monkeypatch.context() as m:
        m.setattr(pipeline, "write_table", failing)
        with pytest.raises(RuntimeError):
            pipeline.raw_to_ready(spark, gone, out)
    assert [r.id for r in read_table(spark, out, "ready_posts").collect()] == ["p1"]
    pipeline.raw_to_ready(spark, gone, out)
    assert [r.id for r in read_table(spark, out, "ready_posts").collect()] == ["p9"]
    assert read_table(spark, out, "ready_comments").count() == 0


def test_valid_and_rejected_rows_make_up_the_input(spark, tmp_path):
    rows = [("a", T0, '{"post":{}}'), ("a", T0, '{"post":{}}'), ("b", T0, None), ("c", T0, '{"post":'), ("d", T0, "[1, 2]")]
    table = spark.createDataFrame(rows, "post_id string, fetch_at timestamp, raw_data string")
    valid, rejected = rawstore.split_payloads(table, "raw_posts", str(tmp_path / "split"))
    assert sorted(r.post_id for r in valid.collect()) == ["a", "a", "d"]
    assert valid.columns == table.columns and valid.unionByName(rejected).exceptAll(table).isEmpty() and table.exceptAll(valid.unionByName(rejected)).isEmpty()
    found = {r.row_id: (r.reason, r.preview) for r in rawstore.describe_rejected(rejected, "raw_posts").collect()}
    assert found == {"b": ("null", None), "c": ("malformed", '{"post":')}
    none, _ = rawstore.split_payloads(table.limit(0), "raw_posts", str(tmp_path / "empty"))
    assert none.count() == 0
    with pytest.raises(ValueError, match="raw_posts.*post"):
        rawstore.raw_json_validate_of({"raw_posts": table.where("post_id = 'c'")}, str(tmp_path / "strict"), strict=True)
