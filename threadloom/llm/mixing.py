"""Mixing sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.jsontext import let
from threadloom.session import cut_lineage

LARGEST_MEAN = 16  # of one draw; sources with higher rates take several
SALTS = 64  # parts into which each source is split, should the join with its chances shuffle


def _chances(rate: Column) -> Column:
    """The Poisson distribution's cumulative chances of 0, 1, 2, ... for a mean of ``rate``, to where they reach 1."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), most),
        F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums")),
        lambda acc, k: F.struct(
            (acc["log"] + F.log(rate) - F.log(k)).alias("log"),
            F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + F.exp(acc["log"] + F.log(rate) - F.log(k))).alias("sums"),
        ),
        lambda acc: acc["sums"],
    )


def source_rates(docs: DataFrame, source: str, text: str, power: float = 0.5, weights: dict[str, float] | None = None, most: float | None = None) -> DataFrame:
    """``source``, ``bytes``, ``share`` (target) and ``rate``: how often its documents repeat on average.

    The target share of a source is in proportion to its bytes to the ``power``, or to its entry
    in ``weights`` (sources without one get 0). Rates keep the whole at the size it has. ``most`` limits
    the rate of tiny sources, which then fall short of their share.
    """
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 1
    sums = cut_lineage(docs.select(docs[source].cast("string").alias("source"), size.alias("size")).groupBy("source").agg(F.sum("size").alias("bytes")), "source-sizes")
    if weights is None:
        weight = F.pow(F.col("bytes").cast("double"), F.lit(power))
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.get(F.map_values(F.map_filter(given, lambda k, v: k == F.col("source"))), F.lit(0)).cast("double"), F.lit(0.0))
    weighed = sums.withColumn("weight", weight)
    total = weighed.agg(F.sum("bytes"), F.sum("weight")).first()
    share = F.try_divide(F.col("weight"), F.lit(float(total[1] or 0)))
    rate = F.col("share") * F.lit(float(total[0] or 0)) / F.col("bytes")
    return weighed.select("source", "bytes", F.coalesce(share, F.lit(0.0)).alias("share")).withColumn("rate", rate if most is None else F.least(rate, F.lit(float(most))))


def mix(docs: DataFrame, source: str, text: str, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` in random order, each row repeated 0, 1, 2, ... times as a Poisson draw has it.

    The draw inverts the distribution of the row's source at a number made from a hash of the
    whole row and ``seed``, so a lost task repeats it exactly, and equal rows repeat equally often. A high rate is
    split over several draws, whose sum has the same distribution, so the work for a row follows the copies it gets. A null
    source is a source of its own; a source without a rate, or with rate 0, is left out; an
    empty table gives an empty result. The columns are those of ``docs``.
    """
    draws = F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")
    chances = cut_lineage(rates.where("rate > 0").select(F.col("source").alias("name"), draws.alias("draws"), _chances(F.col("rate") / draws).alias("chances")), "source-chances")
    salted = chances.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns))
    rows = docs.select(row.alias("doc"), docs[source].cast("string").alias("of"), F.xxhash64(row, F.lit(seed)).alias("hash"))
    joined = rows.join(salted, F.col("of").eqNullSafe(F.col("name")) & (F.pmod("hash", F.lit(SALTS)) == F.col("salt")))

    def drawn(draw: Column) -> Column:
        number = F.shiftrightunsigned(F.xxhash64("hash", draw), 11) * F.lit(2.0**-53)
        return let(number, lambda n: F.size(F.filter("chances", lambda c: c <= n)))

    times = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, draw: total + drawn(draw))
    copies = joined.select("doc", "hash", times.alias("times")).where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    shuffled = copies.select("doc", F.xxhash64("hash", "copy").alias("order")).repartition("order").sortWithinPartitions("order")
    return shuffled.select("doc.*")
