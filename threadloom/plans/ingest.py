"""Incremental ingest of landed responses into the raw store and ledger.

Order of writes, so that a stop at any point loses nothing and a rerun stores nothing
twice: new raw rows are appended first (keys already stored are filtered out), then the
updated ledger is published as a new snapshot. A rerun after a stop between the two
finds the rows already stored and only publishes the ledger.

The starting state is a store folder (``raw_posts``, ``raw_comments``, ``fetch_status``,
``id_lines``); everything a run writes goes to its work folder, under the shared folder
named by ``spark.checkpoint.dir`` unless given. A later run that is given the same work folder
goes on from what the earlier ones stored there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.operators.chains import chains_until, choose_pages, page_facts, resolve_chains
from threadloom.operators.landed import comment_page_explode, listed_rows, new_raw_comments, new_raw_posts, post_response_rows
from threadloom.operators.ledger import ledger_mark, ledger_pending, ledger_seed
from threadloom.session import cut_lineage, new_run_dir, scratch
from threadloom.sources.appendonly import AppendOnlyTable, LedgerSnapshots
from threadloom.sources.idlists import id_list_scan
from threadloom.sources.store import read_table, stored_path, table_path

RAW_POST_COLUMNS = ["post_id", "fetch_at", "raw_data"]
RAW_COMMENT_COLUMNS = ["comment_id", "post_id", "fetch_at", "raw_data"]
OUTCOME_COLUMNS = ["kind", "post_id", "outcome", "offered"]


class IngestRun:
    """Raw tables and ledger of one ingest workspace."""

    def __init__(self, spark: SparkSession, store_dir: str, work_dir: str | None = None, strict: bool = False):
        """``strict`` makes a run fail on a chain that is not complete or a response without a
        post id (after storing what it could), instead of reporting it and leaving it pending."""
        self.strict = strict
        self.spark = spark
        self.store_dir = store_dir
        self.work_dir = work_dir or new_run_dir(spark, "ingest")
        self.posts = AppendOnlyTable(spark, [stored_path(spark, store_dir, "raw_posts")], f"{self.work_dir}/raw_posts", RAW_POST_COLUMNS)
        self.comments = AppendOnlyTable(
            spark, [stored_path(spark, store_dir, "raw_comments")], f"{self.work_dir}/raw_comments", RAW_COMMENT_COLUMNS
        )
        self.ledger = LedgerSnapshots(spark, stored_path(spark, store_dir, "fetch_status"), f"{self.work_dir}/fetch_status")
        self.outcomes = AppendOnlyTable(spark, [], f"{self.work_dir}/outcomes", OUTCOME_COLUMNS)

    def listed_ids(self) -> DataFrame:
        return id_list_scan(read_table(self.spark, self.store_dir, "id_lines"))

    def seeded(self) -> DataFrame:
        return ledger_seed(self.ledger.current(), self.listed_ids())

    def _pending(self, seeded: DataFrame, kind: str, posts: DataFrame | None) -> DataFrame:
        pending = ledger_pending(seeded, kind) if posts is None else posts
        return pending.select(F.col("post_id").alias("_pending")).distinct()

    def _store_outcomes(self, kind: str, pending: DataFrame, found: DataFrame) -> DataFrame:
        """Write how each pending ID fared, beside the ledger; ``found``: requested_id, outcome, offered."""
        every = pending.join(found, pending["_pending"] == found["requested_id"], "left").select(
            F.lit(kind).alias("kind"),
            F.col("_pending").alias("post_id"),
            F.coalesce("outcome", F.lit("not_landed")).alias("outcome"),
            F.coalesce("offered", F.lit(0)).cast("long").alias("offered"),
        )
        return self.spark.read.parquet(self.outcomes.append(every))

    def ingest_comments(self, pages: DataFrame, posts: DataFrame | None = None) -> DataFrame:
        """Store the reached pages of pending posts; mark posts whose chain is complete.

        ``posts`` (``post_id``) names the posts to work on, whatever the ledger has pending.
        Returns the landed chains that are not complete; ``outcomes`` keeps how every post worked on fared.
        """
        with scratch(self.spark):
            seeded = self.seeded()
            pending = self._pending(seeded, "comment", posts)
            mine = pages.join(pending, pages["requested_id"] == pending["_pending"], "left_semi")
            _, reached, status = walked_chains(mine)
            return self._store_chains(seeded, pending, reached, status)

    def ingest_chains(self, new: DataFrame, status: DataFrame) -> DataFrame:
        """``ingest_comments`` for chains that are walked already: their pages that no earlier run saw (``listed``), and how they stand."""
        seeded = self.seeded()
        pending = self._pending(seeded, "comment", None)
        mine = new.join(pending, new["requested_id"] == pending["_pending"], "left_semi")
        return self._store_chains(seeded, pending, mine, status)

    def _store_chains(self, seeded: DataFrame, pending: DataFrame, reached: DataFrame, status: DataFrame) -> DataFrame:
        self.comments.append(new_raw_comments(listed_rows(reached), self.comments.read()))
        found = status.select("requested_id", F.col("status").alias("outcome"), F.col("comments").alias("offered"))
        outcomes = self._store_outcomes("comment", pending, found)
        self.ledger.publish(ledger_mark(seeded, outcomes.where("outcome = 'complete'"), "comment"))
        report = outcomes.where("outcome NOT IN ('complete', 'not_landed')").select(
            F.col("post_id").alias("requested_id"), F.col("outcome").alias("status"), F.col("offered").alias("comments")
        )
        self._fail_if_strict(report, "requested_id", "comment chains not complete")
        return report

    def ingest_posts(self, responses: DataFrame, posts: DataFrame | None = None) -> DataFrame:
        """Store keyed responses of pending posts; mark every requested id with a keyed response.

        ``posts`` (``post_id``) names the posts to work on, whatever the ledger has pending.
        Returns the responses without a post id; ``outcomes`` keeps how every post worked on fared.
        """
        seeded = self.seeded()
        pending = self._pending(seeded, "post", posts)
        mine = responses.join(pending, responses["requested_id"] == pending["_pending"], "left_semi")
        keyed = post_response_rows(mine, keep_body=True)
        return self._store_posts(seeded, pending, keyed, keyed)

    def ingest_keyed_posts(self, new: DataFrame, keyed: DataFrame) -> DataFrame:
        """``ingest_posts`` for responses that are keyed already: those that no earlier run saw, and all so far."""
        seeded = self.seeded()
        pending = self._pending(seeded, "post", None)
        new, keyed = (rows.join(pending, rows["requested_id"] == pending["_pending"], "left_semi") for rows in (new, keyed))
        return self._store_posts(seeded, pending, new, keyed)

    def _store_posts(self, seeded: DataFrame, pending: DataFrame, new: DataFrame, keyed: DataFrame) -> DataFrame:
        report = keyed.where(~F.col("ok")).select("requested_id", "fetch_at")
        self.posts.append(new_raw_posts(new, self.posts.read()))
        found = keyed.groupBy("requested_id").agg(F.count_if("ok").alias("offered"))
        outcome = F.when(F.col("offered") > 0, "complete").otherwise("no_post_id")
        outcomes = self._store_outcomes("post", pending, found.withColumn("outcome", outcome))
        self.ledger.publish(ledger_mark(seeded, outcomes.where("outcome = 'complete'"), "post"))
        self._fail_if_strict(report, "requested_id", "post responses without a post id")
        return report

    def _fail_if_strict(self, report: DataFrame, key: str, what: str) -> None:
        if not self.strict:
            return
        first = [r[key] for r in report.select(key).limit(5).collect()]
        if first:
            raise ValueError(f"{what}: {', '.join(map(str, first))}")


def walked_chains(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed pages with their comments read, those on a chain, and the status of each chain; see ``resolve_chains``.

    Choosing a page per key sorts the bodies and reading the comments parses them, so this is done once and written.
    """
    chosen = cut_lineage(page_facts(choose_pages(pages)).drop("body"), "landed-pages")
    reached, status = resolve_chains(chosen)
    r = reached.select(F.col("requested_id").alias("_r"), F.col("page_cursor").alias("_c"), "reached_at")
    on_chain = chosen.join(r, (F.col("requested_id") == F.col("_r")) & F.col("page_cursor").eqNullSafe(F.col("_c")))
    return chosen, on_chain.drop("_r", "_c"), status


def _landed(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return read_table(spark, store_dir, name)


# ---- jobs over a store folder ------------------------------------------------------


def id_list_scan_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Post-ID list lines -> IDs: first CSV field, trimmed; order and repeats kept."""
    return id_list_scan(read_table(spark, store_dir, "id_lines")).select("line_id", "list_name", "line_no", "post_id")


def ledger_seed_job(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """Seed the ledger with every listed ID not yet in it, published as a new snapshot."""
    run = IngestRun(spark, store_dir, work_dir)
    return run.ledger.publish(run.seeded())


def ledger_pending_job(spark: SparkSession, store_dir: str, kind: str | None = None, limit: int | None = None) -> DataFrame:
    """(kind, post_id) pairs still pending after seeding the ledger from the ID lists."""
    run = IngestRun(spark, store_dir)
    return ledger_pending(run.seeded(), kind, limit)


def ledger_mark_complete_job(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """Set ledger flags for posts found in the raw store, published as a new snapshot."""
    run = IngestRun(spark, store_dir, work_dir)
    ledger = run.ledger.current()
    ledger = ledger_mark(ledger, run.posts.read().select("post_id"), "post")
    ledger = ledger_mark(ledger, run.comments.read().select("post_id"), "comment")
    return run.ledger.publish(ledger)


def ledger_consistency(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ledger rows whose flags disagree with what the raw store holds."""
    ledger = read_table(spark, store_dir, "fetch_status")
    posts = read_table(spark, store_dir, "raw_posts").select(F.col("post_id").alias("_p")).distinct()
    comments = (
        read_table(spark, store_dir, "raw_comments")
        .where(F.col("post_id").isNotNull())
        .groupBy(F.col("post_id").alias("_c"))
        .agg(F.count(F.lit(1)).alias("comments_stored"))
    )
    j = ledger.join(posts, ledger["post_id"] == posts["_p"], "left").join(
        comments, ledger["post_id"] == comments["_c"], "left"
    )
    out = j.select(
        "post_id",
        "post_fetched",
        "comment_fetched",
        F.col("_p").isNotNull().alias("post_stored"),
        F.coalesce("comments_stored", F.lit(0)).cast("long").alias("comments_stored"),
    )
    return out.where(
        (F.col("post_fetched") != F.col("post_stored")) | ((F.col("comments_stored") > 0) & ~F.col("comment_fetched"))
    )


def post_response_rows_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each landed post response keyed by the post ID inside it, or flagged as unusable."""
    return post_response_rows(_landed(spark, store_dir, "post_responses"))


def response_id_mismatch(spark: SparkSession, store_dir: str) -> DataFrame:
    """Landed post responses whose post ID differs from the requested ID."""
    keyed = post_response_rows(_landed(spark, store_dir, "post_responses"))
    return (
        keyed.where(F.col("ok") & F.col("id_differs"))
        .groupBy("requested_id", "post_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.min("fetch_at").alias("first_fetch_at"),
            F.max("fetch_at").alias("last_fetch_at"),
        )
    )


def comment_page_explode_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each landed comment page -> one raw row per top-level comment with an ID."""
    return comment_page_explode(_landed(spark, store_dir, "comment_pages"))


def merge_raw_posts(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """The raw post store after appending every keyed landed response, first version wins."""
    run = IngestRun(spark, store_dir, work_dir)
    keyed = post_response_rows(_landed(spark, store_dir, "post_responses"), keep_body=True)
    run.posts.append(new_raw_posts(keyed, run.posts.read()))
    return run.posts.read()


def merge_raw_comments(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """The raw comment store after appending every exploded landed page, first version wins."""
    run = IngestRun(spark, store_dir, work_dir)
    exploded = comment_page_explode(_landed(spark, store_dir, "comment_pages"))
    run.comments.append(new_raw_comments(exploded, run.comments.read()))
    return run.comments.read()


def page_chain_resolve(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each post's landed comment-page chain: status, pages reached and comments offered."""
    facts = page_facts(choose_pages(_landed(spark, store_dir, "comment_pages")))
    return resolve_chains(facts)[1]


def page_ingest_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per post and page number along its chain: comments with an ID and has_more."""
    facts = page_facts(choose_pages(_landed(spark, store_dir, "comment_pages")))
    reached, _ = resolve_chains(facts)
    return reached.select(
        "requested_id", F.col("page_no").cast("long"), "comments", "has_more", "page_cursor"
    ).alias("r").join(
        facts.select("requested_id", F.col("page_cursor").alias("_c"), "fetch_at").alias("f"),
        (F.col("r.requested_id") == F.col("f.requested_id")) & F.col("r.page_cursor").eqNullSafe(F.col("f._c")),
    ).select("r.requested_id", "page_no", "fetch_at", "comments", "has_more")


def unreachable_pages(spark: SparkSession, store_dir: str) -> DataFrame:
    """Landed comment pages that no chain uses, with why: no_chain, duplicate or orphan."""
    # A row is known by its file and place there, which are the same however a scan is split.
    scan = spark.read.parquet(table_path(store_dir, "comment_pages"))
    pages = scan.withColumn("_row", F.struct("_metadata.file_path", "_metadata.row_index"))
    chosen = choose_pages(pages, row_id="_row")
    facts = page_facts(chosen)
    reached, status = resolve_chains(facts)
    used = chosen.alias("c").join(
        reached.alias("r"),
        (F.col("c.requested_id") == F.col("r.requested_id")) & F.col("c.page_cursor").eqNullSafe(F.col("r.page_cursor")),
    ).select(F.col("c._row").alias("_used"), F.col("c.requested_id").alias("_ur"), F.col("c.page_cursor").alias("_uc"))
    unused = pages.join(used.select("_used"), pages["_row"] == F.col("_used"), "left_anti")
    no_chain = status.where(F.col("status") == "no_first_page").select(F.col("requested_id").alias("_nc"))
    keys = used.select("_ur", "_uc")
    j = unused.join(no_chain, unused["requested_id"] == no_chain["_nc"], "left").join(
        keys, (unused["requested_id"] == keys["_ur"]) & unused["page_cursor"].eqNullSafe(keys["_uc"]), "left"
    )
    reason = F.when(F.col("_nc").isNotNull(), "no_chain").when(F.col("_ur").isNotNull(), "duplicate").otherwise("orphan")
    return j.select("requested_id", "page_cursor", "fetch_at", reason.alias("reason"))


def ingest_posts(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store landed responses of pending posts and mark them fetched; returns the raw post store."""
    run = IngestRun(spark, store_dir, work_dir)
    run.ingest_posts(_landed(spark, store_dir, "post_responses"))
    return run.posts.read()


def ingest_comments(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store comment pages of pending posts, marking complete chains; returns the raw comment store."""
    run = IngestRun(spark, store_dir, work_dir)
    run.ingest_comments(_landed(spark, store_dir, "comment_pages"))
    return run.comments.read()


def ingest_report(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest landed pages and responses; returns how each pending post and comment thread fared."""
    run = IngestRun(spark, store_dir, work_dir)
    run.ingest_comments(_landed(spark, store_dir, "comment_pages"))
    run.ingest_posts(_landed(spark, store_dir, "post_responses"))
    return run.outcomes.read()


def next_page_requests_of(run: IngestRun, pages: DataFrame) -> DataFrame:
    """The comment page a collector should request next for each post still pending.

    From the landed pages of pending posts, resolved as chains: an incomplete chain asks
    for the cursor its last page points to; an invalid last page is asked for again (its
    own cursor); a chain with no first page landed, a missing cursor or a cycle restarts
    from the first page (cursor null). Complete chains need no request.
    """
    seeded = run.seeded()
    pending = ledger_pending(seeded, "comment").select("post_id")
    mine = pages.join(pending.select(F.col("post_id").alias("_p")), pages["requested_id"] == F.col("_p"), "left_semi")
    facts = page_facts(choose_pages(mine))
    reached, status = resolve_chains(facts)
    last = reached.groupBy("requested_id").agg(F.max(F.struct("page_no", "page_cursor", "next_cursor")).alias("_l"))
    s = status.join(last, "requested_id", "left")
    cursor = (
        F.when(F.col("status") == "incomplete", F.col("_l.next_cursor"))
        .when(F.col("status") == "invalid", F.col("_l.page_cursor"))
        .otherwise(F.lit(None).cast("string"))
    )
    known = s.where(F.col("status") != "complete").select(
        F.col("requested_id").alias("post_id"), "status", cursor.alias("request_cursor"), F.col("pages").alias("pages_reached")
    )
    unseen = pending.join(status.select(F.col("requested_id").alias("post_id")), "post_id", "left_anti").select(
        "post_id", F.lit("not_landed").alias("status"), F.lit(None).cast("string").alias("request_cursor"),
        F.lit(0).cast("long").alias("pages_reached"),
    )
    return known.unionByName(unseen)


def next_page_requests(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per post with comments pending: its chain status and the cursor to request next."""
    run = IngestRun(spark, store_dir)
    return next_page_requests_of(run, read_table(spark, store_dir, "comment_pages"))


def _month(fetch_at: str) -> Column:
    day = F.date_from_unix_date(F.floor(F.unix_micros(fetch_at) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def monthly_ingest_runs(spark: SparkSession, store_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest landed responses month by month (UTC) into one lasting store; returns what each run added and left pending.

    A run counts all that was fetched up to the end of its month. Bodies are parsed and chains walked once for all runs:
    what an earlier fetch says never changes, and a page is on its chain from the month on in which the last page up to it was fetched.
    """
    pages, responses = _landed(spark, store_dir, "comment_pages"), _landed(spark, store_dir, "post_responses")
    months = pages.select(_month("fetch_at").alias("m")).union(responses.select(_month("fetch_at"))).distinct().orderBy("m").collect()
    work_dir = work_dir or new_run_dir(spark, "monthly-ingest")
    report = []
    with scratch(spark):
        first = IngestRun(spark, store_dir, work_dir).seeded()

        def wanted(landed: DataFrame, kind: str) -> DataFrame:
            pending = ledger_pending(first, kind).select(F.col("post_id").alias("_pending")).distinct()
            return landed.where("fetch_at IS NOT NULL").join(pending, landed["requested_id"] == F.col("_pending"), "left_semi")

        landed, on_chain, status = walked_chains(wanted(pages, "comment"))
        landed = cut_lineage(landed.select("requested_id", _month("fetch_at").alias("month")).distinct(), "landed-months")
        on_chain = cut_lineage(on_chain.withColumn("month", _month("reached_at")), "chains-by-month", by="month")
        status = cut_lineage(status, "chain-status")
        keyed = post_response_rows(wanted(responses, "post"), keep_body=True)
        keyed = cut_lineage(keyed.withColumn("month", _month("fetch_at")), "posts-by-month", by="month")
        for (name,) in months:
            run = IngestRun(spark, store_dir, work_dir)
            before = run.posts.read().count(), run.comments.read().count()
            now, so_far = F.col("month") == F.lit(name), F.col("month") <= F.lit(name)
            run.ingest_chains(on_chain.where(now), chains_until(landed.where(so_far), on_chain.where(so_far), status))
            run.ingest_keyed_posts(keyed.where(now), keyed.where(so_far))
            pending = run.ledger.current().agg(F.count_if(~F.col("post_fetched")), F.count_if(~F.col("comment_fetched"))).first()
            report.append((name, run.posts.read().count() - before[0], run.comments.read().count() - before[1], *pending))
    return spark.createDataFrame(report, "run_month string, posts_added long, comments_added long, posts_pending long, comments_pending long")
