"""Comment-page chains: follow ``next_cursor`` links from each post's first page.

A post's chain can be very long (one thread may hold a large share of all pages), so
pages are never gathered per post. Instead the links form a functional graph over page
keys ``(requested_id, page_cursor)`` and the chain is walked by pointer doubling:

1. ``hop[0]`` maps each page to its successor; ``hop[k+1] = hop[k] . hop[k]`` (one join
   per level), without the pages whose chain ends sooner, until no page is left;
2. starting from every first page at step 0, each level ``k`` (high to low) adds the page
   ``2**k`` steps further for every page already reached, keeping each page's earliest
   step, which enumerates exactly the pages of the chain with their step numbers;
3. the first step at which each page is reached orders the chain; its last page tells why
   the chain ended.

Every join is keyed by page, so the work spreads evenly whatever the thread sizes, and
each hop level is written to the shared folder, which keeps plans short and restartable;
the walk references the previous level once, so its plan grows only linearly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.jsontext import MISFIT, json_valid, parse_fitting, parse_json, starts_object
from threadloom.operators.landed import COMMENT_IDS, page_comments
from threadloom.session import cut_lineage

PAGE_FIELDS = "has_more variant, next_cursor variant"

STATUSES = ["complete", "incomplete", "missing_cursor", "cyclic", "invalid", "no_first_page"]


def choose_pages(pages: DataFrame, row_id: str | None = None) -> DataFrame:
    """One row per page key: the earliest ``fetch_at``, then the smaller body (null first).

    Columns: requested_id, page_cursor, fetch_at, body, plus ``row_id`` when given. Pages are dealt out by their
    whole key: after a join by post, the pages of a very long thread would else all stay in one task.
    """
    tail = [F.col(row_id).alias("_row")] if row_id else []
    pick = F.min(F.struct(F.col("fetch_at"), F.col("body"), *tail)).alias("_w")
    chosen = pages.repartition("requested_id", "page_cursor").groupBy("requested_id", "page_cursor").agg(pick)
    cols = ["requested_id", "page_cursor", F.col("_w.fetch_at").alias("fetch_at"), F.col("_w.body").alias("body")]
    if row_id:
        cols.append(F.col("_w._row").alias(row_id))
    return chosen.select(*cols)


def page_facts(chosen: DataFrame) -> DataFrame:
    """Per chosen page: valid object body, has_more, next cursor, the comment count and the comments, as ``listed``.

    What several columns need is a column of its own first, so that a body is parsed once for each.
    """
    columns, valid = chosen.columns, F.col("_valid")
    body, read = F.col("body"), F.col("_read")
    parsed = chosen.withColumn("_read", parse_fitting(body, f"{PAGE_FIELDS}, {COMMENT_IDS}")).withColumn("_json", json_valid(body))
    fields = F.when(read[MISFIT].isNull(), F.struct(read["has_more"], read["next_cursor"])).otherwise(parse_json(body, PAGE_FIELDS))
    object_body = starts_object(body) & read.isNotNull() & F.col("_json")
    checked = parsed.withColumn("_page", fields).withColumn("_valid", object_body)
    checked = checked.withColumn("listed", page_comments(F.when(F.col("_json"), body), read))
    hm = F.col("_page.has_more")
    nc = F.col("_page.next_cursor")
    has_more = F.coalesce(F.when(F.schema_of_variant(hm) == "BOOLEAN", F.try_variant_get(hm, "$", "boolean")), F.lit(False))
    nxt = F.when(F.schema_of_variant(nc) == "STRING", F.try_variant_get(nc, "$", "string"))
    return checked.select(
        *columns,
        valid.alias("valid"),
        F.when(valid, has_more).alias("has_more"),
        F.when(valid & (nxt != ""), nxt).alias("next_cursor"),
        F.when(valid & F.col("listed").isNotNull(), F.size("listed")).otherwise(F.lit(0)).cast("long").alias("comments"),
        "listed",
    )


def _key(rid: str, cur: str) -> F.Column:
    """Page key without nulls inside (a null cursor marks the first page), so keys join by equality."""
    c = F.col(cur)
    return F.struct(F.col(rid).alias("r"), c.isNull().alias("first"), F.coalesce(c, F.lit("")).alias("c"))


def _cursor_of(key: F.Column) -> F.Column:
    return F.when(~key["first"], key["c"])


def resolve_chains(facts: DataFrame, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Walk every chain. Returns ``(reached, status)``.

    ``reached``: requested_id, page_cursor, page_no (1-based) and reached_at for every page on a chain. A page
    is on it from ``reached_at`` on, when it and all pages before it had been fetched; see ``chains_until``.
    ``status``: requested_id, status, pages, comments for every requested_id.
    """
    keep = cut_lineage if materialize else (lambda d: d)
    facts = keep(facts.select("requested_id", "page_cursor", "fetch_at", "valid", "has_more", "next_cursor", "comments"))
    nodes = facts.select(
        _key("requested_id", "page_cursor").alias("k"),
        F.when(F.col("valid") & F.col("has_more") & F.col("next_cursor").isNotNull(),
               _key("requested_id", "next_cursor")).alias("want"),
        "fetch_at",
    )
    keys = nodes.select(F.col("k").alias("_t"), F.col("fetch_at").alias("latest"))
    # Only pages with a landed successor are linked, and on each level only those with a page 2**level
    # steps on: finished pages leave the tables, so the levels of a chain shrink until none is left.
    hop = keep(nodes.where("want IS NOT NULL").join(keys, nodes["want"] == keys["_t"]).select("k", F.col("_t").alias("to"), "latest"))
    longest = hop.groupBy("k.r").count().agg(F.max("count")).first()[0] or 0
    levels = math.ceil(math.log2(longest + 1))  # enough for a cycle, whose pages never finish

    hops = [hop] if levels else []
    while 0 < len(hops) < levels:
        a, b = hops[-1].alias("a"), hops[-1].alias("b")
        latest = F.greatest("a.latest", "b.latest").alias("latest")
        further = keep(a.join(b, F.col("a.to") == F.col("b.k")).select(F.col("a.k").alias("k"), F.col("b.to").alias("to"), latest))
        if further.isEmpty():
            break
        hops.append(further)

    starts = facts.where(F.col("page_cursor").isNull()).select(_key("requested_id", "page_cursor").alias("k"), "fetch_at")
    walk = starts.select("k", F.lit(0).cast("long").alias("t"), F.col("fetch_at").alias("since"))
    for level in reversed(range(len(hops))):
        # Each reached page stays and, when it has a page 2**level steps on, adds that
        # page: one left join per level, so the plan grows linearly and needs no writes.
        h = hops[level]
        joined = walk.join(h, "k", "left")
        here = F.struct("k", "t", "since")
        ahead = F.struct(F.col("to").alias("k"), (F.col("t") + F.lit(2**level)).alias("t"), F.greatest("since", "latest").alias("since"))
        stepped = joined.select(
            F.explode(F.when(F.col("to").isNotNull(), F.array(here, ahead)).otherwise(F.array(here))).alias("w")
        ).select("w.*")
        # Only a page's earliest step matters: a later visit (around a cycle) can reach
        # nothing sooner. Keeping one row per page bounds the walk by the page count.
        walk = stepped.groupBy("k").agg(F.min("t").alias("t"), F.min("since").alias("since"))
    walk = keep(walk)

    reached = walk.select(
        F.col("k.r").alias("requested_id"),
        _cursor_of(F.col("k")).alias("page_cursor"),
        (F.col("t") + 1).alias("page_no"),
        F.col("since").alias("reached_at"),
    )

    info = facts.select(
        "requested_id", "page_cursor", "valid", "has_more", "next_cursor", "comments"
    )
    on_chain = reached.join(
        info, (reached["requested_id"] == info["requested_id"]) & reached["page_cursor"].eqNullSafe(info["page_cursor"])
    ).select(reached["requested_id"], reached["page_cursor"], "page_no", "reached_at", "valid", "has_more", "next_cursor", "comments")

    successor = hop.select(
        F.col("k.r").alias("_r"), _cursor_of(F.col("k")).alias("_c"), F.lit(True).alias("_linked")
    )
    last = on_chain.groupBy("requested_id").agg(
        F.max(F.struct("page_no", "valid", "has_more", "next_cursor", "page_cursor")).alias("_last"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("comments").alias("comments"),
    )
    last = last.join(
        successor,
        (last["requested_id"] == successor["_r"]) & F.col("_last.page_cursor").eqNullSafe(successor["_c"]),
        "left",
    )
    status = (
        F.when(~F.col("_last.valid"), "invalid")
        .when(~F.col("_last.has_more"), "complete")
        .when(F.col("_last.next_cursor").isNull(), "missing_cursor")
        .when(F.col("_linked"), "cyclic")
        .otherwise("incomplete")
    )
    chained = last.select("requested_id", status.alias("status"), "pages", F.col("comments").cast("long"))
    orphaned = (
        facts.select("requested_id").distinct().join(chained.select("requested_id"), "requested_id", "left_anti")
        .select("requested_id", F.lit("no_first_page").alias("status"), F.lit(0).cast("long").alias("pages"),
                F.lit(0).cast("long").alias("comments"))
    )
    return on_chain, chained.unionByName(orphaned)


def chains_until(landed: DataFrame, reached: DataFrame, status: DataFrame) -> DataFrame:
    """``status`` as it was when only ``landed`` and ``reached`` were there: all pages fetched, and all reached, up to some time.

    A chain that has been followed further since had a next page that was not landed yet.
    """
    then = reached.groupBy("requested_id").agg(F.count(F.lit(1)).alias("pages"), F.sum("comments").alias("comments"))
    known = landed.select("requested_id").distinct().join(then, "requested_id", "left")
    known = known.join(status.select("requested_id", "status", F.col("pages").alias("_all")), "requested_id")
    was = F.when(F.col("pages").isNull(), "no_first_page").when(F.col("pages") < F.col("_all"), "incomplete").otherwise(F.col("status"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pages", "comments")]
    return known.select("requested_id", was.alias("status"), *counts)
