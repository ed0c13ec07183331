"""Connected components of a link table too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, in any direction and order, repeats and self-links
    included; rows with a null end are left out. Returns ``node`` and ``component``, one row
    for each node that has a link to another; no links give no rows.

    Alternates the large-star and small-star steps (Kiveris et al., 2014): each re-hangs
    neighbours on the smallest node in sight, until every component is a star. The number
    of links never grows, minima are combined before each shuffle, and every round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    # greatest() and least() skip nulls, so a row with a null end becomes a self-link
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = cut_lineage(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        edges = cut_lineage(_small_star(_large_star(edges)), "links")
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(edges.select("lo", "lo").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", "m")).distinct()


def group_names(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest ``first`` in the node's component.

    ``nodes`` has one row for each node, linked or not: ``node`` and ``first`` (nulls are passed over)."""
    groups = connected_components(links).withColumnRenamed("node", "linked")
    joined = nodes.join(groups, nodes["node"] == groups["linked"], "left").select("node", "first", F.coalesce("component", "node").alias("group"))
    return joined.join(joined.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("node", "component_id")


def thinned(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among ``n`` items; if there are more links than items, fewer that join the same items."""
    if len(i) <= n:
        return i, j
    label = np.arange(n)
    while True:  # spread the smallest index along the links
        before, low = label.copy(), np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            break
    j = np.flatnonzero(label != np.arange(n))
    return label[j], j
