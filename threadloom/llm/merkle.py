"""A Merkle manifest: one hash that stands for a whole dataset, and proofs that rows belong to it."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.session import cut_lineage

RUN = 16  # nodes under one parent
STEPS = 3  # levels that one task climbs
BLOCK = RUN**STEPS  # neighbouring leaves that are proved together
TOP = -1  # the tree whose leaves are the roots of the sources' trees
NODE = "tree long, level int, index long, size long, hash string"
PROOF = "array<struct<left:string,right:string>>"


def record_hash(*values: Column) -> Column:
    """SHA-256 (hex) of values that can be told apart: each goes in as its UTF-8 length, a colon and its text, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof as one text, from the leaf's neighbours up, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


@dataclass
class Manifest:
    """``leaves``: the kept columns, with ``tree``, ``index`` (place in it), ``size`` (its leaves) and ``hash``.

    ``nodes``: every hash by ``tree``, ``level`` and ``index``. ``trees``: number of sources. ``root``: null for an empty dataset.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def _sorted(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` in global order, each with its partition and a number that rises with its place there."""
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    return cut_lineage(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-order")


def _starts(rows: DataFrame, *group: str) -> DataFrame:
    """Per partition of ``_sorted`` rows and group: what to take off ``row`` to get the place in the group, and the group's size."""
    parts = rows.groupBy("part", *group).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", *group, (F.col("first") - F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("start"), F.sum("rows").over(Window.partitionBy(*group)).alias("size"))


def _parents(nodes: dict[int, str]) -> dict[int, str]:
    runs: dict[int, list[str]] = {}
    for i in sorted(nodes):
        runs.setdefault(i // RUN, []).append(nodes[i])
    return {r: hashlib.sha256("".join(run).encode()).hexdigest() for r, run in runs.items()}


def _climb(block: pa.Table) -> pa.Table:
    """The nodes above a block of neighbouring nodes, up to ``STEPS`` levels or the tree's root."""
    tree, level, size = (block[c][0].as_py() for c in ("tree", "level", "size"))
    nodes = dict(zip(block["index"].to_pylist(), block["hash"].to_pylist()))
    found = []
    for _ in range(STEPS):
        if size == 1:
            break
        nodes, level, size = _parents(nodes), level + 1, -(-size // RUN)
        found += [(tree, level, i, size, h) for i, h in nodes.items()]
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], ["tree", "level", "index", "size", "hash"])


def _with_interior(leaves: DataFrame) -> DataFrame:
    """``leaves`` (columns of ``NODE``) and all nodes above them; the one whose ``size`` is 1 is its tree's root."""
    every, base = leaves, leaves
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        climbed = cut_lineage(base.where("size > 1").groupBy("tree", F.floor(F.col("index") / BLOCK)).applyInArrow(_climb, NODE), "manifest-nodes")
        every = every.union(climbed)
        widest = -(-widest // BLOCK)
        base = climbed.join(climbed.agg(F.max("level").alias("level")), "level").select(base.columns)
    return every


def build_manifest(docs: DataFrame, source: Column, order: Column, leaf: Column, keep: dict[str, Column]) -> Manifest:
    """Hash ``docs`` into one tree for each source, and the trees' roots, by source, into one more.

    In a tree, rows ascend by ``order`` (null first; ties by ``leaf``, so equal rows each have a leaf); every ``RUN``
    neighbours have one parent, the last ones fewer. Only ``keep`` (narrow columns by output name) and the hashes
    travel. Rows are sorted across tasks, so a source may be of any size. A null source is a source of its own.
    """
    rows = docs.select(*(c.alias(f"keep_{i}") for i, c in enumerate(keep.values())), source.cast("string").alias("source"), order.alias("order"), leaf.alias("hash"))
    rows = _sorted(cut_lineage(rows, "manifest-hashes"), "source", "order", "hash")
    starts = _starts(rows, "source")
    names = _sorted(starts.select("source").distinct(), "source")
    trees = names.join(_starts(names), "part").select("source", (F.col("row") - F.col("start")).alias("tree"))
    of_part = starts.alias("s").join(trees.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.*", "tree")
    # a partition holds few sources and a source few partitions, so no key of this join is hot
    same = (F.col("r.part") == F.col("p.part")) & F.col("r.source").eqNullSafe(F.col("p.source"))
    leaves = rows.alias("r").join(of_part.alias("p"), same).select(
        *(F.col(f"r.keep_{i}").alias(n) for i, n in enumerate(keep)), "p.tree", (F.col("r.row") - F.col("p.start")).alias("index"), "p.size", "r.hash"
    )
    under = _with_interior(leaves.select("tree", F.lit(0).alias("level"), "index", "size", "hash"))
    n = names.count()
    tops = under.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("index"), F.lit(n).cast("long").alias("size"), "hash")
    above = _with_interior(tops)
    root = above.where("size = 1").first()
    return Manifest(leaves, under.union(above), n, root and root["hash"])


def _missing(known: Collection[int], size: int) -> Iterator[tuple[int, int]]:
    """Level and index of the fewest nodes that, with the ``known`` leaves, give the root of a tree of ``size`` leaves."""
    level = 0
    while size > 1:
        runs = {i // RUN for i in known}
        yield from ((level, i) for r in runs for i in range(r * RUN, min(r * RUN + RUN, size)) if i not in known)
        known, size, level = runs, -(-size // RUN), level + 1


def _runs(leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list[dict[int, str]], str]:
    """For each level, the joined hashes of every run above ``leaves``; and the root."""
    levels, nodes = [], leaves
    while size > 1:
        level = len(levels)
        runs = {r: "".join(nodes.get(i) or fetched[level, i] for i in range(r * RUN, min(r * RUN + RUN, size))) for r in {i // RUN for i in nodes}}
        levels.append(runs)
        nodes, size = {r: hashlib.sha256(run.encode()).hexdigest() for r, run in runs.items()}, -(-size // RUN)
    return levels, next(iter(nodes.values()))


def prove(manifest: Manifest, wanted: DataFrame) -> DataFrame:
    """``wanted``, any of the manifest's leaves, with ``subroot`` (their source's root) and ``proof``.

    A proof lists, for each level up to the dataset's root, the joined hashes left and right of the path. Neighbouring
    leaves are proved as one: their task works out which nodes it can't derive from the leaves it has, all of these are
    fetched in one join, and each leaf's proof is then put together from the shared runs.
    """
    trees, columns = manifest.trees, [c for c in wanted.columns if c != "block"]
    wanted = wanted.select(*columns, F.floor(F.col("index") / BLOCK).alias("block"))

    def ask(key: tuple[pa.Scalar, ...], leaves: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        own = _missing(set(leaves["index"].to_pylist()), leaves["size"][0].as_py())
        asked = [(tree, block, tree, *a) for a in own] + [(tree, block, TOP, *a) for a in _missing({tree}, trees)]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
        return pa.table([pa.array([a[i] for a in asked], t) for i, t in enumerate(types)], ["tree", "block", "of", "level", "index"])

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, size = leaves["tree"][0].as_py(), leaves["size"][0].as_py()
        places, hashes = leaves["index"].to_pylist(), leaves["hash"].to_pylist()
        found: dict[int, dict[tuple[int, int], str]] = {tree: {}, TOP: {}}
        for of, level, index, node in zip(*(fetched[c].to_pylist() for c in ("of", "level", "index", "hash"))):
            found[of][level, index] = node
        own, subroot = _runs(dict(zip(places, hashes)), size, found[tree])
        above, _ = _runs({tree: subroot}, trees, found[TOP])
        left, right = [], []
        for place in places:
            for levels, i in ((own, place), (above, tree)):
                for runs in levels:
                    run, at = runs[i // RUN], i % RUN * 64
                    left.append(run[:at])
                    right.append(run[at + 64 :])
                    i //= RUN
        height = len(own) + len(above)
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        proofs = pa.ListArray.from_arrays(pa.array(range(0, height * len(places) + 1, height) if height else [0] * (len(places) + 1), pa.int32()), steps)
        return leaves.select(columns).append_column("subroot", pa.array([subroot] * len(places))).append_column("proof", proofs)

    asked = wanted.select("tree", "block", "index", "size").groupBy("tree", "block").applyInArrow(ask, "tree long, block long, of long, level int, index long")
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "index", "hash")
    fetched = asked.join(nodes, ["of", "level", "index"]).groupBy("tree", "block")
    schema = T.StructType([*wanted.select(columns).schema.fields, T.StructField("subroot", T.StringType()), *T._parse_datatype_string(f"proof {PROOF}").fields])
    return wanted.groupBy("tree", "block").cogroup(fetched).applyInArrow(expand, schema)
