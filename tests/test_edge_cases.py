"""Edge cases on small hand-made rows. All payloads below are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from threadloom.functions.flags import deleted_flag, has_visible_char
from threadloom.functions.jsontext import json_valid
from threadloom.operators.chains import choose_pages, page_facts, resolve_chains
from threadloom.operators.landed import post_response_rows
from threadloom.operators.ledger import ledger_mark, ledger_pending, ledger_seed
from threadloom.operators.threads import flatten_trees
from threadloom.plans.ready import ReadyBuild
from threadloom.sources.idlists import id_list_scan
from threadloom.sources.store import raw_store_problems

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def test_id_list_first_field(spark):
    lines = ["id", " a ", "", "b,extra", '"c,d"', ",x", "a", "\t  "]
    df = spark.createDataFrame([(i, "l.csv", i + 1, s) for i, s in enumerate(lines)], "line_id long, list_name string, line_no long, line string")
    got = [r.post_id for r in id_list_scan(df).orderBy("line_id").collect()]
    assert got == ["id", "a", "b", "c,d", "a"]


def _flags(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    v = F.from_json("j", "struct<is_deleted: variant>")["is_deleted"]
    return [r.d for r in df.select(deleted_flag(v).alias("d")).collect()]


def test_deleted_flag_by_json_type(spark):
    texts = ['{"is_deleted":"TRUE"}', '{"is_deleted":"1"}', '{"is_deleted":"t"}', '{"is_deleted":"Yes"}',
             '{"is_deleted":"y"}', '{"is_deleted":" true"}', '{"is_deleted":"1.0"}', '{"is_deleted":null}', "{}",
             '{"is_deleted":2}', '{"is_deleted":-1}', '{"is_deleted":0.5}', '{"is_deleted":0}', '{"is_deleted":true}',
             '{"is_deleted":"2"}', '{"is_deleted":1.0}']
    assert _flags(spark, texts) == [True, True, True, True, False, False, False, False, False,
                                    True, True, False, False, True, False, True]


def test_blank_deleted_at(spark):
    df = spark.createDataFrame([(None,), ("",), ("\t",), ("  ",), ("soon",)], "d string")
    assert [r.v for r in df.select(has_visible_char(F.col("d")).alias("v")).collect()] == [False, False, False, False, True]


def test_strict_json_validity(spark):
    cases = {None: False, "": False, "  ": False, "{bad": False, "{'id':1}": False, '{"a":1} x': False,
             "1, 2": False, '{"a":NaN}': False, '{"a":1}': True, " 3 ": True, '"s"': True, "[1]": True,
             '{"a":{"b":[1,2.5]}}': True}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", json_valid(F.col("t")).alias("v")).collect()}
    assert got == cases


def _chain(depth):
    node = {"id": f"n{depth}", "replies": []}
    for d in range(depth - 1, -1, -1):
        node = {"id": f"n{d}", "replies": [node]}
    return node


def test_flatten_depth_limits_and_leaves(spark):
    rows = [
        (T0, json.dumps(_chain(7))),
        (T0, json.dumps({"id": "a"})),
        (T0, json.dumps({"id": "b", "replies": None})),
        (T0, json.dumps({"id": "c", "replies": []})),
    ]
    raw = spark.createDataFrame(rows, "fetch_at timestamp, raw_data string")
    limited = flatten_trees(raw, max_depth=5, fields=[])
    assert sorted(r.id for r in limited.collect()) == sorted(["a", "b", "c"] + [f"n{d}" for d in range(6)])
    full = flatten_trees(raw, max_depth=None, fields=[])
    assert max(r.depth for r in full.collect()) == 7
    only_roots = flatten_trees(raw, max_depth=0, fields=[])
    assert only_roots.count() == 4


def test_values_of_other_types_leave_the_rest_of_a_tree_and_page(spark):
    odd = [5, "text", '{"id": "spelled out"}', None, {"id": "x", "author": {"id": "u", "karma": "many"}, "replies": [7, {"id": "y"}]}, {"id": "z", "replies": "none"}]
    tree = {"id": "a", "replies": [*odd, {"id": "last"}], "author_id": "u1"}
    raw = spark.createDataFrame([(T0, json.dumps(tree))], "fetch_at timestamp, raw_data string")
    columns = ["depth", "pos", "parent_id", "list_index", "id", "author_id", "author.id"]
    limited, full = (flatten_trees(raw, max_depth=d, fields=["author_id", "author"]).select(*columns).collect() for d in (5, None))
    assert limited == full and {"a", "x", "y", "z", "last"} <= {r[4] for r in limited}

    page = json.dumps({"comments": [*odd, {"id": "last", "post_id": 3}], "has_more": True, "next_cursor": "n"})
    facts = page_facts(spark.createDataFrame([("p", None, T0, page)], "requested_id string, page_cursor string, fetch_at timestamp, body string")).first()
    assert (facts.valid, facts.has_more, facts.next_cursor) == (True, True, "n")
    assert [(c.list_index, c.comment_id, c.post_id) for c in facts.listed] == [(4, "x", None), (5, "z", None), (6, "last", "3")]


def _post(pid, created, author="u1", deleted=False, deleted_at=None, fetch=T0, submolt=None):
    author_obj = None if author is None else {"id": author, "name": author, "deletedAt": deleted_at, "extra": "x"}
    post = {"id": pid, "title": "t", "content": "c", "created_at": created, "author_id": author,
            "author": author_obj, "submolt": submolt, "is_deleted": deleted}
    return (pid, fetch, json.dumps({"success": True, "post": post}))


def _comment(cid, pid, created, author="u2", deleted=False, replies=None, fetch=T0):
    c = {"id": cid, "post_id": pid, "content": "x", "created_at": created, "author_id": author,
         "author": {"id": author, "deletedAt": None}, "is_deleted": deleted}
    if replies is not None:
        c["replies"] = replies
    return c


def _build(spark, posts, comments, **kw):
    rp = spark.createDataFrame(posts, "post_id string, fetch_at timestamp, raw_data string")
    rc = spark.createDataFrame(
        [(c["id"], c.get("post_id"), T0, json.dumps(c)) for c in comments],
        "comment_id string, post_id string, fetch_at timestamp, raw_data string",
    )
    return ReadyBuild(rp, rc, **kw)


def test_window_bounds_are_inclusive_and_exact(spark):
    created = "2026-03-07T17:00:00.000Z"
    comments = [
        _comment("early", "p1", "2026-03-07T16:59:59.999Z"),
        _comment("zero", "p1", "2026-03-07T17:00:00+00:00"),
        _comment("end", "p1", "2026-03-09T17:00:00.000000Z"),
        _comment("late", "p1", "2026-03-09T17:00:00.001Z"),
        _comment("notime", "p1", None),
        _comment("dst", "p1", "2026-03-09T11:30:00-05:00"),
    ]
    b = _build(spark, [_post("p1", created)], comments)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        kept = sorted(r.id for r in b.ready_comments.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert kept == ["dst", "end", "zero"]


def test_live_reply_under_deleted_comment_is_kept(spark):
    child = _comment("child", "p1", "2026-03-07T18:00:00Z")
    parent = _comment("parent", "p1", "2026-03-07T17:30:00Z", deleted=True, replies=[child])
    b = _build(spark, [_post("p1", "2026-03-07T17:00:00Z")], [parent])
    assert [r.id for r in b.ready_comments.collect()] == ["child"]


def test_reply_without_post_id_is_dropped(spark):
    child = _comment("child", None, "2026-03-07T18:00:00Z")
    del child["post_id"]
    parent = _comment("parent", "p1", "2026-03-07T17:30:00Z", replies=[child])
    b = _build(spark, [_post("p1", "2026-03-07T17:00:00Z")], [parent])
    assert [r.id for r in b.ready_comments.collect()] == ["parent"]


def test_latest_snapshot_decides_and_ties_break_by_container(spark):
    posts = [
        _post("p1", "2026-03-07T17:00:00Z", author="u1", deleted_at="2026-01-01", fetch=T0),
        _post("p2", "2026-03-07T17:00:00Z", author="u1", deleted_at=None, fetch=T0 + dt.timedelta(days=1)),
        _post("c1", "2026-03-07T17:00:00Z", author="u3", deleted_at="2026-01-01", fetch=T0),
        _post("c2", "2026-03-07T17:00:00Z", author="u3", deleted_at=None, fetch=T0),
    ]
    b = _build(spark, posts, [_comment("k", "p1", "2026-03-07T18:00:00Z")])
    authors = {r.id: r for r in b.ready_post_authors.collect()}
    assert set(authors) == {"u1", "u3"}
    assert sorted(r.id for r in b.ready_posts.collect()) == ["c1", "c2", "p1", "p2"]


def test_author_deleted_on_posts_only_keeps_their_comments(spark):
    posts = [
        _post("p1", "2026-03-07T17:00:00Z", author="u9", deleted_at="2026-01-01"),
        _post("p2", "2026-03-07T17:00:00Z", author="u1"),
    ]
    comments = [_comment("k", "p2", "2026-03-07T18:00:00Z", author="u9")]
    b = _build(spark, posts, comments)
    assert [r.id for r in b.ready_posts.collect()] == ["p2"]
    assert [r.id for r in b.ready_comments.collect()] == ["k"]


def test_every_post_deleted_gives_empty_typed_tables(spark):
    posts = [_post("p1", "2026-03-07T17:00:00Z", deleted=True)]
    b = _build(spark, posts, [_comment("k", "p1", "2026-03-07T18:00:00Z")])
    for df in b.tables().values():
        assert df.count() == 0
        assert len(df.columns) >= 4


def test_unparseable_time_fails_strict_and_is_dropped_lenient(spark):
    posts = [_post("p1", "2026-03-07T17:00:00Z")]
    comments = [_comment("k", "p1", "junk")]
    with pytest.raises(Exception, match="not a valid time"):
        _build(spark, posts, comments).ready_comments.collect()
    assert _build(spark, posts, comments, strict=False).ready_comments.count() == 0


def test_ledger_seed_mark_and_pending(spark):
    ledger = spark.createDataFrame([("a", True, True), ("b", False, False)], "post_id string, post_fetched boolean, comment_fetched boolean")
    ids = spark.createDataFrame([("a",), ("c",), ("c",)], "post_id string")
    seeded = ledger_seed(ledger, ids)
    assert sorted(map(tuple, seeded.collect())) == [("a", True, True), ("b", False, False), ("c", False, False)]
    marked = ledger_mark(seeded, spark.createDataFrame([("b",), ("zz",)], "post_id string"), "post")
    assert sorted(map(tuple, marked.collect())) == [("a", True, True), ("b", True, False), ("c", False, False)]
    assert sorted(map(tuple, ledger_pending(marked, limit=1).collect())) == [("comment", "b"), ("post", "c")]
    with pytest.raises(ValueError):
        ledger_pending(marked, "likes")


def test_post_response_keying(spark):
    rows = [
        ("P1", T0, '{"success":true,"post":{"id":"p1"}}'),
        ("p2", T0, '{"post":{}}'),
        ("p3", T0, '{"post":null}'),
        ("p4", T0, '{"id":"p4","title":"bare"}'),
        ("p5", T0, '{"success":false,"error":"Post not found"}'),
        ("p6", T0, "<html>oops</html>"),
        ("p7", T0, None),
    ]
    df = spark.createDataFrame(rows, "requested_id string, fetch_at timestamp, body string")
    got = {r.requested_id: (r.post_id, r.ok, r.id_differs) for r in post_response_rows(df).collect()}
    assert got == {
        "P1": ("p1", True, True), "p2": (None, False, False), "p3": (None, False, False),
        "p4": ("p4", True, False), "p5": (None, False, False), "p6": (None, False, False), "p7": (None, False, False),
    }


def test_chain_statuses(spark):
    def page(rid, cur, body):
        return (rid, cur, T0, json.dumps(body) if isinstance(body, dict) else body)

    rows = [
        page("ok", None, {"comments": [{"id": "a"}, {"id": None}, {"id": ""}, {"id": "a"}], "has_more": True, "next_cursor": "k1"}),
        page("ok", "k1", {"comments": [], "has_more": False}),
        page("cyc", None, {"comments": [{"id": "x"}], "has_more": True, "next_cursor": "k1"}),
        page("cyc", "k1", {"comments": [{"id": "y"}], "has_more": True, "next_cursor": "k1"}),
        page("gap", None, {"comments": [], "has_more": True, "next_cursor": "missing"}),
        page("nocur", None, {"comments": [], "has_more": True}),
        page("bad", None, '{"comments": ['),
        page("orphan", "k9", {"comments": [], "has_more": False}),
    ]
    df = spark.createDataFrame(rows, "requested_id string, page_cursor string, fetch_at timestamp, body string")
    _, status = resolve_chains(page_facts(choose_pages(df)), materialize=False)
    got = {r.requested_id: (r.status, r.pages, r.comments) for r in status.collect()}
    assert got == {
        "ok": ("complete", 2, 2), "cyc": ("cyclic", 2, 2), "gap": ("incomplete", 1, 0),
        "nocur": ("missing_cursor", 1, 0), "bad": ("invalid", 1, 0), "orphan": ("no_first_page", 0, 0),
    }


def test_raw_store_problems_order(spark):
    posts = spark.createDataFrame([], "post_id string, fetch_at timestamp, raw_data string")
    comments = spark.createDataFrame([("c", T0)], "comment_id string, fetch_at timestamp")
    assert raw_store_problems({"raw_posts": posts, "raw_comments": comments}) == [
        ("missing_column", "raw_comments", "post_id"),
        ("missing_column", "raw_comments", "raw_data"),
        ("empty_table", "raw_posts", None),
    ]
    assert raw_store_problems({"raw_posts": None, "raw_comments": comments})[0] == ("missing_table", "raw_posts", None)


def test_further_payload_keys_as_columns(spark):
    from threadloom.operators.payloads import discover_keys

    post = _post("p1", "2026-03-07T17:00:00Z")
    body = json.loads(post[2])
    body["post"]["upvotes"] = 7
    body["post"]["flair"] = "news"
    posts = [(post[0], post[1], json.dumps(body))]
    deep = _comment("r3", "p1", "2026-03-07T19:00:00Z")
    deep["only_here"] = {"a": 1}
    chain = _comment("r1", "p1", "2026-03-07T18:00:00Z", replies=[_comment("r2", "p1", "2026-03-07T18:30:00Z", replies=[deep])])
    b = _build(spark, posts, [chain], post_extra=["upvotes", "flair"], comment_extra=["only_here"])
    p = b.ready_posts.collect()[0]
    assert (p.upvotes, p.flair) == ("7", "news")
    got = {r.id: r.only_here for r in b.ready_comments.collect()}
    assert json.loads(got["r3"]) == {"a": 1} and got["r1"] is None and got["r2"] is None
    texts = spark.createDataFrame([(json.dumps(body["post"]),)], "t string")
    assert discover_keys(texts, "t", ["id", "title"]) == sorted(set(body["post"]) - {"id", "title"})


def test_strict_ingest_raises_on_bad_chain(spark, tmp_path):
    from threadloom.plans.ingest import IngestRun

    store = str(tmp_path / "store")
    spark.createDataFrame([("p1", False, False)], "post_id string, post_fetched boolean, comment_fetched boolean").write.parquet(f"{store}/fetch_status.parquet")
    spark.createDataFrame([(1, "l.csv", 1, "p1")], "line_id long, list_name string, line_no long, line string").write.parquet(f"{store}/id_lines.parquet")
    spark.createDataFrame([], "post_id string, fetch_at timestamp, raw_data string").write.parquet(f"{store}/raw_posts.parquet")
    spark.createDataFrame([], "comment_id string, post_id string, fetch_at timestamp, raw_data string").write.parquet(f"{store}/raw_comments.parquet")
    page = json.dumps({"comments": [{"id": "c1", "post_id": "p1"}], "has_more": True})
    pages = spark.createDataFrame([("p1", None, T0, page)], "requested_id string, page_cursor string, fetch_at timestamp, body string")
    lenient = IngestRun(spark, store, str(tmp_path / "w1"))
    assert [r.status for r in lenient.ingest_comments(pages).collect()] == ["missing_cursor"]
    assert [r.comment_id for r in lenient.comments.read().collect()] == ["c1"]
    assert lenient.ledger.current().collect()[0].comment_fetched is False
    with pytest.raises(ValueError, match="p1"):
        IngestRun(spark, store, str(tmp_path / "w2"), strict=True).ingest_comments(pages)


def test_id_list_files_are_read_and_numbered(spark, tmp_path):
    import csv

    from threadloom.sources.idlists import read_id_list_files

    folder = tmp_path / "lists"
    folder.mkdir()
    texts = {
        "ids_a.csv": "post_id\n  p1 \np2,from_feed\n\n\"p3,x\"\nP1\n",
        "ids_b.csv": "p2\n\t\n,x\np4\n",
    }
    for name, text in texts.items():
        (folder / name).write_text(text)
    lines = read_id_list_files(spark, str(folder)).orderBy("line_id").collect()
    want = []
    for name in sorted(texts):
        for i, line in enumerate(texts[name].split("\n")[:-1], start=1):
            want.append((name, i, line))
    assert [(r.list_name, r.line_no, r.line) for r in lines] == want
    assert [r.line_id for r in lines] == list(range(1, len(want) + 1))
    ids = [r.post_id for r in id_list_scan(read_id_list_files(spark, str(folder))).orderBy("line_id").collect()]
    expected = [next(csv.reader([ln]))[0].strip() for _, _, ln in want if ln and next(csv.reader([ln]), [""])[0].strip()]
    assert ids == expected


def test_next_page_requests_rules(spark, tmp_path):
    from threadloom.plans.ingest import IngestRun, next_page_requests_of

    store = str(tmp_path / "store")
    ids = ["gap", "bad", "nocur", "done", "none"]
    spark.createDataFrame([(i, False, False) for i in ids], "post_id string, post_fetched boolean, comment_fetched boolean").write.parquet(
        f"{store}/fetch_status.parquet"
    )
    spark.createDataFrame([], "line_id long, list_name string, line_no long, line string").write.parquet(f"{store}/id_lines.parquet")

    def page(rid, cur, body):
        return (rid, cur, T0, json.dumps(body) if isinstance(body, dict) else body)

    rows = [
        page("gap", None, {"comments": [], "has_more": True, "next_cursor": "k2"}),
        page("bad", None, {"comments": [], "has_more": True, "next_cursor": "k1"}),
        page("bad", "k1", '{"comments": ['),
        page("nocur", None, {"comments": [], "has_more": True}),
        page("done", None, {"comments": [], "has_more": False}),
    ]
    pages = spark.createDataFrame(rows, "requested_id string, page_cursor string, fetch_at timestamp, body string")
    got = {r.post_id: (r.status, r.request_cursor, r.pages_reached) for r in next_page_requests_of(IngestRun(spark, store, str(tmp_path / "w")), pages).collect()}
    assert got == {
        "gap": ("incomplete", "k2", 1),
        "bad": ("invalid", "k1", 2),
        "nocur": ("missing_cursor", None, 1),
        "none": ("not_landed", None, 0),
    }
