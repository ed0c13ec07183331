"""Stores that later runs go on from: change logs, landed rows by post, page chains and work folders.

All payloads are made up for the tests."""

import datetime as dt
import json
import os

from threadloom import session
from threadloom.operators import chains
from threadloom.plans import ingest
from threadloom.sources.appendonly import ChangeLog, LandedLog, LedgerSnapshots
from threadloom.sources.store import read_table
from threadloom.streaming import jobs
from threadloom.streaming.landing import COMMENT_PAGES_SCHEMA, POST_RESPONSES_SCHEMA
from tests.test_ingest_rules import make_store

T0 = dt.datetime(2026, 3, 1, 12)
LEDGER = "post_id string, post_fetched boolean, comment_fetched boolean"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_ledger_stores_only_what_changed(spark, tmp_path):
    start = str(tmp_path / "start")
    spark.createDataFrame([(f"p{i}", False, False) for i in range(50)], LEDGER).write.parquet(start)
    ledger = LedgerSnapshots(spark, start, str(tmp_path / "log"))
    for i in range(3):
        now = ledger.current().selectExpr("post_id", f"post_fetched OR post_id = 'p{i}' AS post_fetched", "comment_fetched")
        ledger.publish(now.union(spark.createDataFrame([(f"new{i}", False, False)], LEDGER)))
    stored = [spark.read.parquet(str(p)).count() for p in sorted((tmp_path / "log").iterdir())]
    assert stored == [2, 2, 2]
    want = [(f"p{i}", i < 3, False) for i in range(50)] + [(f"new{i}", False, False) for i in range(3)]
    assert rows(ledger.current()) == sorted(want, key=str)


def test_a_log_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ChangeLog, "COMPACT_AFTER", 2)
    log = ChangeLog(spark, str(tmp_path), "id")
    assert log.current() is None
    for n in range(5):
        log.append(spark.createDataFrame([(0, f"v{n}"), (n, f"w{n}")][n == 0 :], "id int, v string"))
    names = sorted(p.name.split("-")[1] for p in tmp_path.iterdir())
    assert names.count("base") == 2 and names.count("change") == 5
    assert rows(log.current()) == [(0, "v4"), (1, "w1"), (2, "w2"), (3, "w3"), (4, "w4")]


def test_only_folders_of_the_posts_asked_for_are_read(spark, tmp_path):
    log = LandedLog(spark, str(tmp_path / "landed"), COMMENT_PAGES_SCHEMA)
    for n in range(2):
        log.append(spark.createDataFrame([(f"p{i}", None, T0, f"{n}") for i in range(200)], COMMENT_PAGES_SCHEMA))
    found = log.of_posts(spark.createDataFrame([("p7",), ("p7",), ("other",)], "requested_id string"))
    assert sorted(r.body for r in found.collect()) == ["0", "1"] and found.columns == ["requested_id", "page_cursor", "fetch_at", "body"]
    assert "PartitionFilters: [bucket" in found._jdf.queryExecution().executedPlan().toString()


def test_finished_pages_leave_the_chain_tables(spark, monkeypatch):
    length = 40
    pages = [("long", f"k{i}" if i else None, T0, json.dumps({"comments": [], "has_more": i < length - 1, "next_cursor": f"k{i + 1}"})) for i in range(length)]
    pages += [(f"short{i}", None, T0, '{"has_more":false}') for i in range(30)]
    sizes, real = [], session.cut_lineage

    def counted(df, label="stage"):
        table = real(df, label)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(chains, "cut_lineage", counted)
    reached, status = chains.resolve_chains(chains.page_facts(chains.choose_pages(spark.createDataFrame(pages, COMMENT_PAGES_SCHEMA))))
    assert sizes[1:7] == [39, 38, 36, 32, 24, 8]
    assert {r.requested_id: (r.status, r.pages) for r in status.collect()} == {"long": ("complete", length)} | {f"short{i}": ("complete", 1) for i in range(30)}
    assert sorted(r.page_no for r in reached.where("requested_id = 'long'").collect()) == list(range(1, length + 1))


def test_a_long_thread_is_dealt_over_tasks(spark):
    pages = spark.createDataFrame([("p", f"k{i}", T0, "{}") for i in range(200)], COMMENT_PAGES_SCHEMA)
    wanted = spark.createDataFrame([("p",)], "requested_id string").hint("merge")
    chosen = chains.choose_pages(pages.join(wanted, "requested_id", "left_semi"))
    assert chosen.count() == 200
    assert "hashpartitioning(requested_id#" in (plan := chosen._jdf.queryExecution().executedPlan().toString())
    assert any("hashpartitioning(requested_id#" in line and ", page_cursor#" in line for line in plan.splitlines())


def test_jobs_leave_no_intermediate_tables(spark, tmp_path):
    page = ("p", None, T0, json.dumps({"comments": [{"id": "c"}], "has_more": False}))
    store = make_store(spark, tmp_path / "store", ["p"])
    spark.createDataFrame([page], COMMENT_PAGES_SCHEMA).write.parquet(f"{store}/comment_pages.parquet")
    shared = session.shared_dir(spark)
    before = set(os.listdir(shared))
    assert ingest.ingest_comments(spark, store, str(tmp_path / "work")).count() == 1
    assert set(os.listdir(shared)) == before


def test_monthly_runs_go_on_from_each_other(spark, odd_dir, tmp_path):
    report = ingest.monthly_ingest_runs(spark, odd_dir, str(tmp_path / "work")).collect()
    assert [r.run_month for r in report] == sorted({r.run_month for r in report}) and len(report) > 1
    run = ingest.IngestRun(spark, odd_dir, str(tmp_path / "work"))
    stored = run.posts.read().count(), run.comments.read().count()
    assert stored == tuple(read_table(spark, odd_dir, f"raw_{t}").count() + sum(r[f"{t}_added"] for r in report) for t in ("posts", "comments"))
    ledger = run.ledger.current()
    assert ledger.where("NOT post_fetched").count() == report[-1].posts_pending
    again = ingest.monthly_ingest_runs(spark, odd_dir, str(tmp_path / "work")).collect()
    assert {(r.posts_added, r.comments_added) for r in again} == {(0, 0)}


def test_monthly_runs_parse_pages_once(spark, tmp_path, monkeypatch):
    def page(post, cursor, month, *ids, after=None, more=True):
        body = {"comments": [{"id": i, "text": f"{month}"} for i in ids], "has_more": more, "next_cursor": after}
        return post, cursor, dt.datetime(2026, month, 5), json.dumps(body)

    pages = [
        page("late", None, 1, "a1", after="x"), page("late", "y", 2, "a3", more=False), page("late", "x", 3, "a2", "shared", after="y"),
        page("late", "x", 4, "again", after="y"), page("round", None, 2, "b1", after="u"), page("round", "u", 3, "b2", "shared", after="u"),
        page("headless", "z", 1, "c1", more=False), page("headless", None, 3, "c0"), ("broken", None, dt.datetime(2026, 2, 5), "{"),
        page("whole", None, 1, "d1", more=False), page("whole", "v", 2, "d2", more=False),
    ]
    posts = [("late", dt.datetime(2026, 1, 5), '{"post":{}}'), ("late", dt.datetime(2026, 3, 5), '{"post":{"id":"late"}}'), ("whole", dt.datetime(2026, 2, 5), '{"id":"other"}')]
    store = make_store(spark, tmp_path / "store", ["late", "round", "headless", "broken", "whole", "unseen"])
    landed = spark.createDataFrame(pages, COMMENT_PAGES_SCHEMA), spark.createDataFrame(posts, POST_RESPONSES_SCHEMA)
    for name, table in zip(("comment_pages", "post_responses"), landed):
        table.write.parquet(f"{store}/{name}.parquet")
    parsed, real = [], ingest.page_facts
    monkeypatch.setattr(ingest, "page_facts", lambda chosen: parsed.append(1) or real(chosen))
    report = ingest.monthly_ingest_runs(spark, store, str(tmp_path / "monthly")).collect()
    assert len(parsed) == 1
    assert [tuple(r)[1:] for r in report] == [(0, 2, 6, 5), (1, 1, 5, 5), (1, 5, 4, 4), (0, 0, 4, 4)]
    fared = {
        "late": [("complete", 4), ("incomplete", 1), ("incomplete", 1)],
        "round": [("cyclic", 3), ("cyclic", 3), ("incomplete", 1), ("not_landed", 0)],
        "headless": [("missing_cursor", 1), ("missing_cursor", 1), ("no_first_page", 0), ("no_first_page", 0)],
        "broken": [("invalid", 0), ("invalid", 0), ("invalid", 0), ("not_landed", 0)],
        "whole": [("complete", 1)],
        "unseen": [("not_landed", 0)] * 4,
    }
    outcomes = ingest.IngestRun(spark, store, str(tmp_path / "monthly")).outcomes.read().where("kind = 'comment'")
    assert rows(outcomes.select("post_id", "outcome", "offered")) == sorted(((p, *o) for p, found in fared.items() for o in found), key=str)


def test_latest_authors_store_only_later_snapshots(spark, tmp_path):
    pages, posts, work = (str(tmp_path / name) for name in ("pages", "posts", "work"))
    spark.createDataFrame([], COMMENT_PAGES_SCHEMA).write.parquet(pages)

    def land(*found):
        bodies = [(f"p-{a}", T0 + dt.timedelta(days=day), json.dumps({"post": {"id": f"p-{a}", "author": {"id": a, "karma": day}}})) for a, day in found]
        spark.createDataFrame(bodies, POST_RESPONSES_SCHEMA).write.mode("append").parquet(posts)
        return rows(jobs.stream_latest_authors(spark, work, posts, pages).select("id", "karma"))

    assert land(("a", 2), ("b", 2), ("a", 1)) == [("a", 2), ("b", 2)]
    assert land(("a", 1), ("b", 3), ("c", 1)) == [("a", 2), ("b", 3), ("c", 1)]
    stored = [spark.read.parquet(str(p)).count() for p in sorted((tmp_path / "work/author_updates").iterdir())]
    assert stored == [2, 2]
