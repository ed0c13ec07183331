"""Reply trees of any depth. The payloads are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from threadloom.functions.jsontext import json_valid
from threadloom.operators.landed import comment_page_explode
from threadloom.operators.threads import flatten_trees
from threadloom.plans import rawstore
from threadloom.plans.ready import ReadyBuild

T0 = dt.datetime(2026, 3, 1, 12)
DEPTHS = [3, 520, 2000, 5000]


def chain(depth):
    """A comment with ``depth`` levels of replies below it, one each; written by hand, as json.dumps would recurse."""

    def head(i):
        deleted = "1e2" if i == 1 else "false"
        author = json.dumps({"id": f"u{i % 3}", "deletedAt": None})
        return f'{{"id":"d{depth}-{i}","post_id":"p","created_at":"2026-03-01T13:00:00Z","author_id":"u{i % 3}","is_deleted":{deleted},"author":{author},"replies":['

    return "".join(map(head, range(depth + 1))) + "]}" * (depth + 1)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(f"d{d}-0", "p", T0, chain(d)) for d in DEPTHS]
    return spark.createDataFrame(rows, "comment_id string, post_id string, fetch_at timestamp, raw_data string")


def test_lineage_is_complete(raw):
    got = {r["id"]: r for r in rawstore.reply_lineage_of(raw).collect()}
    assert len(got) == sum(d + 1 for d in DEPTHS)
    for d in DEPTHS:
        assert got[f"d{d}-0"]["parent_id"] is None
        for i in range(1, d + 1):
            row = got[f"d{d}-{i}"]
            assert (row["parent_id"], row["root_id"], row["depth"], row["thread_post_id"]) == (f"d{d}-{i - 1}", f"d{d}-0", i, "p")


def test_limited_depth(raw):
    got = flatten_trees(raw, max_depth=5, fields=["author_id", "author"], count_replies=True, parent_fields=["author_id"]).collect()
    for d in DEPTHS:
        mine = sorted((r for r in got if r["root_id"] == f"d{d}-0"), key=lambda r: r["depth"])
        assert [(r["depth"], r["id"], r["parent_id"]) for r in mine] == [(i, f"d{d}-{i}", f"d{d}-{i - 1}" if i else None) for i in range(min(d, 5) + 1)]
        assert [r["reply_count"] for r in mine] == [int(i < d) for i in range(len(mine))]
        assert [r["parent_author_id"] for r in mine] == [None, *(f"u{i % 3}" for i in range(len(mine) - 1))]


def test_whole_tree_measures(raw):
    sizes = {r["comment_id"]: r for r in rawstore.thread_sizes_of(raw).collect()}
    assert {(r["replies_total"], r["max_depth"]) for r in sizes.values()} == {(d, d) for d in DEPTHS}
    below = {r["id"]: (r["descendants"], r["height"], r["root_id"]) for r in rawstore.subtree_sizes_of(raw).collect()}
    assert all(below[f"d{d}-{i}"] == (d - i, d - i, f"d{d}-0") for d in DEPTHS for i in range(d + 1))
    stats = rawstore.post_thread_stats_of(raw).first()
    assert (stats["comments"], stats["max_depth"], stats["deleted"]) == (sum(d + 1 for d in DEPTHS), 5000, len(DEPTHS))


def test_own_fields_and_keys(raw):
    for r in rawstore.expand_comment_json_of(raw).collect():
        assert r["id"].endswith("-0") and json.loads(r["author"]) == {"id": "u0", "deletedAt": None}
        assert r["replies"].startswith("[{") and r["replies"].count('"id":"d') == int(r["id"][1:-2])
    posts = raw.sparkSession.createDataFrame([(T0, '{"post":{"id":"p"}}')], "fetch_at timestamp, raw_data string")
    keys = {(r["kind"], r["key_name"]): (r["objects"], r["json_types"]) for r in rawstore.payload_key_inventory_of(posts, raw).collect()}
    assert keys["reply", "replies"] == (sum(DEPTHS), ["array"]) and keys["author", "id"][0] == sum(d + 1 for d in DEPTHS)


def test_ready_comments_keep_their_first_levels(spark, raw):
    post = {"id": "p", "created_at": "2026-03-01T12:30:00Z", "author_id": "a", "author": {"id": "a"}, "is_deleted": False}
    posts = spark.createDataFrame([("p", T0, json.dumps({"post": post}))], "post_id string, fetch_at timestamp, raw_data string")
    build = ReadyBuild(posts, raw, validate_json=True)
    levels = {d: [i for i in range(min(d, 5) + 1) if i != 1] for d in DEPTHS}
    assert sorted(r["id"] for r in build.ready_comments.collect()) == sorted(f"d{d}-{i}" for d, found in levels.items() for i in found)


def test_numbers_are_shown_as_written(spark):
    values = ["1e2", "1.10", "-0", "0", "2", "100.0", '"1e2"', "true", "null", '{"is_deleted":5}']
    comments = [f'{{"author":{{"is_deleted":7}},"replies":[{{"is_deleted": {v} }}],"is_deleted":{v}}}' for v in values]
    posts = [f'{{"post":{{"is_deleted":{v}}}}}' for v in values]
    frames = [spark.createDataFrame([(t,) for t in texts], "raw_data string") for texts in (posts, comments)]
    got = {(r["kind"], r["raw_value"]): (r["deleted"], r["occurrences"]) for r in rawstore.deleted_flag_values_of(*frames).collect()}
    true = {"1e2", "1.10", "2", "100.0", "true"}
    assert got == {(kind, v): (v in true, n) for v in values for kind, n in (("post", 1), ("comment", 2))}


def test_deep_pages_and_text_elements(spark):
    plain = '{"id":"plain","post_id":"p"}'
    text = json.dumps('{"id":"text"}')
    bodies = [f'{{"comments":[{plain},{chain(2000)}],"has_more":false}}', f'{{"comments":[{text},5,null,{plain}, {text}]}}', f'{{"comments":[{chain(2000)}']  # the last one is cut off
    pages = spark.createDataFrame([(str(i), None, T0, b) for i, b in enumerate(bodies)], "requested_id string, page_cursor string, fetch_at timestamp, body string")
    got = {(r["requested_id"], r["list_index"]): r for r in comment_page_explode(pages).collect()}
    assert {k: r["comment_id"] for k, r in got.items()} == {("0", 0): "plain", ("0", 1): "d2000-0", ("1", 3): "plain"}
    assert got["0", 1]["raw_data"] == chain(2000)


def test_validity_at_any_depth(spark):
    texts = {chain(3000): True, chain(3000) + "]": False, chain(3000)[:-1]: False, chain(3000) + ',{"a":1}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_valid(F.col("t")).alias("v")).collect()
    assert {r["t"]: r["v"] for r in rows} == texts
