"""Who is listened to: authors ranked by the answers they draw, those from influential authors counting more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.flags import deleted_flag
from threadloom.operators.threads import flatten_trees
from threadloom.plans.rawstore import reply_author_pairs_of
from threadloom.plans.ready import ReadyBuild, build_from_store
from threadloom.session import cut_lineage, new_run_dir, scratch

#: The part of an author's influence that goes on to those whom they answer.
PASSED_ON = 0.85
#: The most that any author's influence may be off, as a share of it.
TOLERANCE = 0.002


def answer_pairs(b: ReadyBuild) -> DataFrame:
    """``from_author``, ``to_author`` and ``answers``: live replies to comments, and live comments on retained posts."""
    top = flatten_trees(b.raw_comments, carry=[], max_depth=0, fields=["post_id", "author_id", "is_deleted"]).where(~deleted_flag(F.col("is_deleted")))
    posts = b.ready_posts.select(F.col("id").alias("post_id"), F.col("author_id").alias("to_author")).distinct()
    on_posts = top.select("post_id", F.col("author_id").alias("from_author")).groupBy("post_id", "from_author").agg(F.count(F.lit(1)).alias("answers"))
    both = reply_author_pairs_of(b.raw_comments).withColumnRenamed("replies", "answers").union(on_posts.join(posts, "post_id").select("from_author", "to_author", "answers"))
    return both.where("from_author <> to_author").groupBy("from_author", "to_author").agg(F.sum("answers").alias("answers"))


def influence(pairs: DataFrame) -> DataFrame:
    """Per author in ``pairs``: answers got, from how many authors, and influence. All influences sum to 1.

    Everyone starts with the same weight, and passes most of it on to those they answer, by their share of the answers. What
    arrives is passed on in turn, and an author's influence is all the weight they ever held. Authors who answer nobody
    would share theirs among all alike, which changes no proportions, so it is left to the final scaling. Each round
    writes only the weight still on its way; the rounds end when the rest of it can't matter to anyone. Weights are joined
    by a shuffle: broadcast, those of every round would pass through the driver.
    """
    given = pairs.groupBy("from_author").agg(F.sum("answers").alias("given"))
    shares = pairs.join(given, "from_author").select("from_author", "to_author", (PASSED_ON * F.col("answers") / F.col("given")).alias("share"))
    shares = cut_lineage(shares, "answer-shares")
    authors = pairs.select(F.col("from_author").alias("author_id")).union(pairs.select("to_author")).distinct()
    rounds = [cut_lineage(authors.withColumn("weight", F.lit(1.0)), "weights")]
    # everyone held 1 at least, so the sum of all that is still to come bounds the relative error of each
    while (rounds[-1].agg(F.sum("weight")).first()[0] or 0.0) * PASSED_ON / (1 - PASSED_ON) > TOLERANCE:
        moved = shares.join(rounds[-1].hint("shuffle_hash"), F.col("from_author") == F.col("author_id"))
        arrived = moved.groupBy(F.col("to_author").alias("author_id")).agg(F.sum(F.col("share") * F.col("weight")).alias("weight"))
        rounds.append(cut_lineage(arrived, "weights"))
    held = cut_lineage(reduce(DataFrame.union, rounds).groupBy("author_id").agg(F.sum("weight").alias("held")), "held")
    total = held.agg(F.sum("held")).first()[0] or 1.0
    got = pairs.groupBy(F.col("to_author").alias("author_id")).agg(F.sum("answers").alias("answers"), F.count(F.lit(1)).alias("answerers"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("answers", "answerers")]
    return held.join(got, "author_id", "left").select("author_id", *counts, (F.col("held") / total).alias("influence"))


def author_influence(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank authors by the attention they draw in the network of who answers whom. The result is stored in ``out_dir``, a new folder."""
    out_dir = out_dir or new_run_dir(spark, "author-influence")
    with scratch(spark):
        pairs = cut_lineage(answer_pairs(build_from_store(spark, store_dir)), "answers")
        influence(pairs).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
