"""Near-duplicate embeddings by search in a pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.components import group_names, thinned
from threadloom.session import cut_lineage

SAMPLE = 20_000  # vectors on which the cluster centres are fitted
SHARD = 1_000  # vectors to a cluster, on average
MOST_CENTRES = 4_096
TILE = 2_000  # vectors on either side of one search task; larger clusters are cut into tiles
NEAREST, RANDOM, DEGREE, ALPHA = 40, 8, 12, 1.2  # candidates of both kinds, edges kept, and slack of the pruning
STEPS = 48  # edges of a node that the greedy search looks at
BEAM = 24  # best nodes that the greedy search keeps
SLACK = 0.05  # the search spreads through nodes this far below the threshold
BATCH = 128  # queries searched side by side
MOST_OVERLAP = 8  # clusters to a vector at most, if recall asks for more than two
AUDITED = 500  # vectors compared with all others to measure recall


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as unit rows in double precision."""
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _centres(sample: np.ndarray, count: int, rounds: int = 6, seed: int = 1) -> np.ndarray:
    """Spherical k-means."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, (sample @ centres.T).argmax(1), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def pruned_neighbours(x: np.ndarray, seed: int = 5) -> list[np.ndarray]:
    """Each row's neighbours after robust pruning.

    Candidates are the nearest rows and some random ones, which give the graph its long edges. The nearest
    candidate is kept; those much nearer to it than to the row itself are dropped, as it leads to them;
    and so on. Edges are then followed both ways, so no row is out of reach.
    """
    n = len(x)
    near, rng = min(NEAREST, n - 1), np.random.default_rng(seed)
    edges = [np.empty((2, 0), np.int64)]
    for a in range(0, n if near else 0, 256):
        rows = np.arange(a, min(n, a + 256))
        each = np.arange(len(rows))
        sims = x[rows] @ x.T
        sims[each, rows] = -np.inf
        found = np.concatenate([np.argpartition(-sims, near - 1, axis=1)[:, :near], rng.integers(0, n, (len(rows), RANDOM))], axis=1)
        away = 1 - np.take_along_axis(sims, found, 1)
        between = 1 - x[found] @ x[found].transpose(0, 2, 1)
        for _ in range(DEGREE):
            best = away.argmin(1)
            kept = np.isfinite(away[each, best])
            edges.append(np.stack([rows[kept], found[each, best][kept]]))
            away[(ALPHA * between[each, best] <= away) | (found == found[each, best][:, None])] = np.inf
    a, b = np.concatenate(edges, axis=1)
    pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
    return np.split(pairs % n, np.searchsorted(pairs, np.arange(1, n) * n))


def search(queries: np.ndarray, x: np.ndarray, edges: np.ndarray, sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with a cosine of ``threshold`` or more, found by walking a graph.

    ``edges`` lists the neighbours of row 0, then of row 1, and so on; ``sizes`` has their numbers. A greedy search leads from the medoids of the tile's regions to the query's surroundings. From every node in range
    it then spreads along the graph, for as long as it meets nodes in range."""
    starts = np.cumsum(sizes) - sizes
    # the greedy steps follow some of a hub's edges, the spreading all of them
    graph = np.full((len(x), STEPS), -1)
    few = np.minimum(sizes, STEPS)[:, None]
    at = np.arange(STEPS)
    np.copyto(graph, np.append(edges, -1)[np.minimum(starts[:, None] + at * sizes[:, None] // np.maximum(few, 1), len(edges))], where=at < few)
    medoids = np.unique((x @ _centres(x, min(BEAM, len(x)), rounds=3).T).argmax(0))
    found = [np.empty((2, 0), np.int64)]
    for a in range(0, len(queries), BATCH):
        q = queries[a : a + BATCH]
        row = np.arange(len(q))
        sims = np.full((len(q), len(x)), -np.inf)  # of the nodes met
        sims[:, medoids] = q @ x[medoids].T
        beam = np.tile(np.resize(medoids, BEAM), (len(q), 1))
        score = np.full((len(q), BEAM), -np.inf)  # of nodes in the beam still to be left
        score[:, : len(medoids)] = sims[:, medoids]
        best = score.copy()
        while True:
            at = score.argmax(1)
            active = np.flatnonzero(score[row, at] > -np.inf)
            if not len(active):
                break
            pick = beam[active, at[active]]
            score[active, at[active]] = -np.inf
            node = graph[pick]
            new = (node >= 0) & np.isneginf(sims[active[:, None], node])
            who = np.broadcast_to(active[:, None], node.shape)[new]
            value = np.full(node.shape, -np.inf)
            value[new] = np.einsum("nd,nd->n", q[who], x[node[new]])
            sims[who, node[new]] = value[new]
            nodes, scores, bests = (np.concatenate(c, axis=1) for c in ((beam[active], node), (score[active], value), (best[active], value)))
            top = np.argpartition(-bests, BEAM - 1, axis=1)[:, :BEAM]
            beam[active], score[active], best[active] = (np.take_along_axis(c, top, 1) for c in (nodes, scores, bests))
        edge = np.nonzero(sims >= threshold - SLACK)
        while len(edge[0]):
            who, node = _unmet(*edge, edges, starts, sizes, sims)
            sims[who, node] = np.einsum("nd,nd->n", q[who], x[node])
            near = sims[who, node] >= threshold - SLACK
            edge = who[near], node[near]
        who, node = np.nonzero(sims >= threshold)
        found.append(np.stack([who + a, node]))
    return tuple(np.concatenate(found, axis=1))


def _unmet(who: np.ndarray, node: np.ndarray, edges: np.ndarray, starts: np.ndarray, sizes: np.ndarray, sims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of the nodes that their queries have not met, each pair once."""
    count = sizes[node]
    who, first = np.repeat(who, count), np.repeat(starts[node] - np.cumsum(count) + count, count)
    node = edges[first + np.arange(len(who))]
    new = np.isneginf(sims[who, node])
    return np.divmod(np.unique(who[new] * sims.shape[1] + node[new]), sims.shape[1])


def _members(nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """A row for each node and cluster it belongs to, cut into tiles; ``before`` has its clusters of smaller number, -1 for the others."""

    def assign(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                sims = _matrix(part.column("vector")) @ centres.get(int(size), np.zeros((1, size))).T
                order = np.argsort(-sims, axis=1)[:, :overlap]
                rows = part.take(pa.array(np.repeat(np.arange(len(part)), order.shape[1])))
                before = np.where(order[:, None, :] < order[:, :, None], order[:, None, :], -1).reshape(-1, order.shape[1])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([f"{size}:{c}" for c in order.ravel()]), pa.array(list(before), pa.list_(pa.int64()))], ["node", "vector", "copies", "cluster", "before"])

    rows = cut_lineage(nodes.select("node", "vector", "copies").mapInArrow(assign, "node long, vector array<double>, copies long, cluster string, before array<long>"), "cluster-members")
    tiles = rows.groupBy("cluster").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    return rows.join(tiles, "cluster").withColumn("tile", F.pmod(F.xxhash64("node", F.lit(1)), "tiles").cast("int"))


def _build(table: pa.Table) -> pa.Table:
    graph, node = pruned_neighbours(_matrix(table["vector"].combine_chunks())), table["node"].to_numpy()
    return pa.table({"node": table["node"], "next": pa.array([node[g] for g in graph], pa.list_(pa.int64()))})


def _tile_graph(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tile's unit vectors, and the edges between them as ``search`` takes them."""
    ids, lists = table["node"].to_numpy(), table["next"].combine_chunks()
    order = np.argsort(ids)
    flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    at = np.minimum(np.searchsorted(ids, flat, sorter=order), len(ids) - 1)
    here = ids[order[at]] == flat  # neighbours in other tiles are searched there
    sizes = np.bincount(np.repeat(np.arange(len(ids)), sizes)[here], minlength=len(ids))
    return _matrix(table["vector"].combine_chunks()), order[at][here], sizes


def _met_before(a: pa.Table, b: pa.Table) -> np.ndarray:
    """Which rows of ``a`` and ``b`` also share a cluster of smaller number."""
    x, y = (np.stack(t["before"].to_numpy()) for t in (a, b))
    shared = np.intersect1d(x[x >= 0], y[y >= 0])
    x, y = (np.stack([(v == c).any(1) for c in shared], axis=1).astype(np.float32) if len(shared) else np.zeros((len(v), 1), np.float32) for v in (x, y))
    return x @ y.T > 0


def _links(nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int, threshold: float, exact: bool = False) -> DataFrame:
    """By node: ``links`` to vectors that differ from it, and ``joined``, nodes that it must share a component with.

    Each pair of a cluster's tiles is one task, which searches both ways. A pair of vectors that meets in several
    clusters counts in that of the smallest number; every pair found joins its components. With ``exact``, tiles are
    compared whole instead of searched."""
    members = cut_lineage(_members(nodes, centres, overlap), "tiles")
    if exact:
        members = members.withColumn("next", F.array().cast("array<long>"))
    else:
        built = members.groupBy("cluster", "tile").applyInArrow(_build, "node long, next array<long>")
        members = members.join(built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("next"))).alias("next")), "node")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    rows = members.select("cluster", "tile", "node", "vector", "copies", "before", "next", other)
    rows = rows.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("other")

    def find(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        a, b = (table.filter(pc.equal(table["tile"], t)) for t in (low, high))
        if not len(a) or not len(b):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "joined": pa.array([], pa.list_(pa.int64()))})
        x, y = _tile_graph(a), _tile_graph(b)
        if exact:
            near = x[0] @ y[0].T >= threshold
        else:
            near = np.zeros((len(a), len(b)), bool)
            near[search(x[0], *y, threshold)] = True
            near.T[search(y[0], *x, threshold) if low < high else near.nonzero()] = True
        if low == high:
            np.fill_diagonal(near, False)
        counted = near & ~_met_before(a, b)
        sides = [(a, counted @ b["copies"].to_numpy())] + ([(b, a["copies"].to_numpy() @ counted)] if low < high else [])
        i, j = near.nonzero()
        i, j = thinned(i, j + len(a), len(a) + len(b)) if low < high else thinned(i, j, len(a))
        both = np.concatenate([a["node"].to_numpy(), b["node"].to_numpy()])
        ends = pa.array([[int(n)] for n in both[j]], pa.list_(pa.int64()))
        return pa.concat_tables(
            [
                *(pa.table({"node": t["node"], "links": links, "joined": pa.nulls(len(t), pa.list_(pa.int64()))}) for t, links in sides),
                pa.table({"node": both[i], "links": np.zeros(len(i), np.int64), "joined": ends}),
            ]
        )

    return cut_lineage(rows.groupBy("cluster", "low", "high").applyInArrow(find, "node long, links long, joined array<long>"), "vector-links")


def recall(nodes: DataFrame, counts: DataFrame, threshold: float) -> float:
    """Share of the links of about ``AUDITED`` random nodes, by comparison with all vectors, that ``counts`` has.

    The least of three averages: over links, over nodes, and over groups (a node weighs less the more links it has),
    so that one large group cannot hide what small ones miss."""
    part = max(1, nodes.count() // AUDITED)
    chosen = nodes.where(F.pmod(F.xxhash64("node", F.lit(2)), F.lit(part)) == 0).limit(2 * AUDITED).select("node", "vector").toArrow()
    if not len(chosen):
        return 1.0
    names, sizes = chosen["node"].to_numpy(), np.diff(chosen["vector"].combine_chunks().offsets.to_numpy())
    groups = {int(s): (names[sizes == s], _matrix(chosen["vector"].combine_chunks().filter(pa.array(sizes == s)))) for s in np.unique(sizes)}

    def compare(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size, (ids, queries) in groups.items():
                part = batch.filter(pa.array(sizes == size))
                if len(part):
                    near = (_matrix(part.column("vector")) @ queries.T >= threshold) & (part.column("node").to_numpy()[:, None] != ids)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(part.column("copies").to_numpy() @ near)], ["node", "true_links"])

    exact = nodes.select("node", "vector", "copies").mapInArrow(compare, "node long, true_links long").groupBy("node").agg(F.sum("true_links").alias("true_links"))
    found, true = F.least(F.coalesce("links", F.lit(0)), "true_links"), F.col("true_links")
    weight = 1 / (1 + true)
    shares = exact.where("true_links > 0").join(counts, "node", "left").agg(F.sum(found) / F.sum(true), F.avg(found / true), F.sum(weight * found / true) / F.sum(weight)).first()
    return 1.0 if shares[0] is None else min(shares)


def near_duplicates(vectors: DataFrame, key: str, vector: str, threshold: float = 0.95, target: float = 0.97) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, and group what the links join.

    Vectors are dealt to overlapping clusters. In each, a neighbour graph is built and pruned; a
    vector's neighbours from all its clusters are united. Every vector is then searched in its
    clusters' graphs, and links are those whose cosine, in double precision, reaches the
    threshold. A sample of vectors is compared with all others: below a recall of ``target``
    the clusters overlap more and the search is repeated; if ``MOST_OVERLAP`` is not enough, all vectors are compared
    with each other, tile by tile. Equal vectors are one node, and a
    cluster too large for one task is searched tile by tile, whole.

    Returns, for each row, ``key``, ``n_links`` (other rows linked directly) and ``component_id`` (the smallest
    key reachable). Vectors that are null, empty or zero, or hold a null or non-finite number, link with nothing, and
    vectors of different lengths do not link. Other columns are ignored; an empty table gives an empty result.
    """
    value = F.col("vector")
    fit = value.isNotNull() & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].cast("array<double>").alias("vector"))
    rows = cut_lineage(rows.select("key", "vector", F.when(F.coalesce(fit, F.lit(False)), F.xxhash64("vector")).alias("node")), "vectors")
    nodes = cut_lineage(rows.where("node IS NOT NULL").groupBy("node").agg(F.first("vector").alias("vector"), F.min("key").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    total = nodes.count()
    part = max(1, total // SAMPLE)
    sample = nodes.where(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(part)) == 0).limit(2 * SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    sizes = np.diff(sample.offsets.to_numpy()) if len(sample) else np.empty(0, int)
    centres = {}
    for size in np.unique(sizes):
        x = _matrix(sample.filter(pa.array(sizes == size)))
        centres[int(size)] = _centres(x, min(MOST_CENTRES, len(x), -(-total * len(x) // (len(sample) * SHARD))))
    overlap = 2
    while True:
        exact = overlap > MOST_OVERLAP
        found = _links(nodes, {} if exact else centres, overlap, threshold, exact)
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        if exact or recall(nodes, counts, threshold) >= target:
            break
        overlap *= 2
    links = found.where("joined IS NOT NULL").select("node", F.explode("joined").alias("other"))
    named = group_names(nodes.select("node", "first"), links).join(nodes.select("node", "copies"), "node").join(counts, "node", "left")
    return rows.join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )
