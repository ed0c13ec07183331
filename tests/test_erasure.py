"""Erasure of deleted content, against a plain version that reads every payload with the json module."""

import json
from datetime import datetime

import pytest

from threadloom.functions.deepjson import blanked
from threadloom.plans.erasure import PERSONAL, erase_deleted_content
from threadloom.sources.store import read_table, write_table


def load(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def is_deleted(thing):
    flag = thing.get("is_deleted")
    if isinstance(flag, str):
        return flag.lower() in ("true", "1", "t", "yes")
    return isinstance(flag, (bool, int, float)) and abs(flag) >= 1


def tree(comment):
    todo = [comment]
    while todo:
        node = todo.pop()
        if isinstance(node, dict):
            yield node
            todo += node["replies"] if isinstance(node.get("replies"), list) else []


def post_of(payload):
    found = payload.get("post", payload) if isinstance(payload, dict) else None
    return found if isinstance(found, dict) else None


def plain_erasure(posts, comments, responses, pages):
    latest = {}

    def see(kind, key, when, deleted):
        if key:
            latest[kind, key] = max(latest.get((kind, key), (datetime.min, False)), (when, deleted))

    def see_author(thing, when):
        author = thing.get("author")
        if isinstance(author, dict):
            see("author", author.get("id"), when, bool((author.get("deletedAt") or "").strip()))

    landed = [(p.get("id") if p else None, r.fetch_at, p) for r in responses for p in [post_of(load(r.body))]]
    for key, when, post in [(r.post_id, r.fetch_at, post_of(load(r.raw_data))) for r in posts] + [v for v in landed if isinstance(v[0], str)]:
        see("post", key, when, is_deleted(post or {}))
        see_author(post or {}, when)
    listed = [(r.fetch_at, c) for r in pages for body in [load(r.body)] if isinstance(body, dict) for c in body.get("comments") or []]
    for when, top in [(r.fetch_at, load(r.raw_data)) for r in comments] + listed:
        for node in tree(top):
            see("comment", node.get("id"), when, is_deleted(node))
            see_author(node, when)

    def erase(kind, key, thing):
        own = latest[kind, key][1] if key else is_deleted(thing)
        by = latest.get(("author", thing.get("author_id")), (None, False))[1]
        if own or by:
            thing.update({k: None for k in PERSONAL if k in thing})
        return own or by

    out = []
    for r in posts:
        payload = load(r.raw_data)
        if post_of(payload) and erase("post", r.post_id, post_of(payload)):
            out.append(("raw_posts", r.post_id, 1, payload))
    for r in comments:
        payload = load(r.raw_data)
        if n := sum(erase("comment", node.get("id"), node) for node in list(tree(payload))):
            out.append(("raw_comments", r.comment_id, n, payload))
    return out


def in_order(rows):
    return sorted(json.dumps(r, sort_keys=True) for r in rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_erasure_matches_plain_version(spark, request, tmp_path, folder):
    store = request.getfixturevalue(folder)
    tables = {name: read_table(spark, store, name) for name in ("raw_posts", "raw_comments", "post_responses", "comment_pages")}
    want = plain_erasure(*(t.collect() for t in tables.values()))
    got = erase_deleted_content(spark, store, str(tmp_path)).collect()
    assert {r.table_name for r in got} == {"raw_posts", "raw_comments"}
    assert in_order((r.table_name, r.row_id, r.erased, json.loads(r.raw_data)) for r in got) == in_order(want)
    for name in ("raw_posts", "raw_comments"):
        before, after = tables[name], read_table(spark, str(tmp_path), name)
        assert after.columns == before.columns and after.count() == before.count()
        assert before.exceptAll(after).count() <= sum(r.table_name == name for r in got)


def test_only_marked_objects_lose_their_members():
    text = r'{"id":"a","content":"x, {\"y\"]","author":{"id":"b","content":1},"n":1.10,"replies":[{"id":"c","content":"stays"}, {"content" : [1,{"content":2}] }],"title":"t"}'
    got = blanked(text, [True, False, True], frozenset(PERSONAL))
    assert got == r'{"id":"a","content":null,"author":null,"n":1.10,"replies":[{"id":"c","content":"stays"}, {"content" :null}],"title":null}'
    assert blanked('{"post":{"title":"t","id":"p"},"title":"u"}', [False, True], frozenset(PERSONAL), "post", True) == '{"post":{"title":null,"id":"p"},"title":"u"}'


def test_deletion_landed_later_reaches_deep_replies_and_keeps_other_tables(spark, tmp_path):
    # The comments are made up for the test.
    now, later = datetime(2025, 1, 1), datetime(2025, 1, 2)
    deep = {"id": "last", "content": "secret", "author_id": "u"}
    for i in range(600):
        deep = {"id": f"c{i}", "content": "kept", "replies": [deep]}
    page = json.dumps({"comments": [{"id": "last", "is_deleted": True}]})
    store = str(tmp_path)
    write_table(spark.createDataFrame([("c599", "p", now, json.dumps(deep))], "comment_id string, post_id string, fetch_at timestamp, raw_data string"), store, "raw_comments")
    write_table(spark.createDataFrame([("p", now, '{"post": {"id": "p", "title": "t"}}')], "post_id string, fetch_at timestamp, raw_data string"), store, "raw_posts")
    write_table(spark.createDataFrame([("p", None, later, page)], "requested_id string, page_cursor string, fetch_at timestamp, body string"), store, "comment_pages")
    write_table(spark.createDataFrame([], "requested_id string, fetch_at timestamp, body string"), store, "post_responses")
    (row,) = erase_deleted_content(spark, store, store).collect()
    assert (row.row_id, row.erased) == ("c599", 1)
    assert row.raw_data.count('"kept"') == 600 and "secret" not in row.raw_data
    assert read_table(spark, store, "raw_comments").first().raw_data == row.raw_data
    assert [r.erased for r in erase_deleted_content(spark, store, store).collect()] == [1]  # already blank ones are listed again
