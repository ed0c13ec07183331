"""Manifests, vector clusters and chat formatting against plain Python versions on small, odd tables."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from threadloom.llm import chat, clusters, merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        found.append(nodes)
    return found


@pytest.fixture(scope="module")
def manifest(spark):
    rows = [(None, None, "x"), (None, "", None), (7, "a", ""), (7, "a", ""), *((i, f"s{i % 18}", "é" * i) for i in range(60)), *((i, "big", str(i)) for i in range(300))]
    docs = spark.createDataFrame(rows, "id long, source string, text string").repartition(5)
    leaf = merkle.record_hash(F.col("id"), F.col("source"), F.col("text"))
    return rows, merkle.build_manifest(docs, F.col("source"), F.col("id"), leaf, {"id": F.col("id"), "part": F.col("source")})


def test_manifest_root_and_proofs(manifest):
    rows, built = manifest

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, leaf(r)))
    trees = [levels([leaf(r) for r in group])[-1][0] for _, group in groupby(rows, key=lambda r: (r[1] is None, r[1]))]
    assert built.trees == len(trees) > 16
    assert built.root == levels(trees)[-1][0]
    proved = merkle.prove(built, built.leaves).withColumn("root", merkle.folded(F.col("hash"), F.col("proof"))).collect()
    assert sorted(r["hash"] for r in proved) == sorted(map(leaf, rows))
    assert {r["root"] for r in proved} == {built.root}


def test_few_leaves_are_proved_with_fetched_nodes(manifest):
    built = manifest[1]
    some = merkle.prove(built, built.leaves.where("id IN (7, 299) OR id IS NULL"))
    got = some.select("part", "id", merkle.folded(F.col("hash"), F.col("proof")).alias("root"), merkle.folded(F.sha2(F.lit("other"), 256), F.col("proof")).alias("wrong")).collect()
    assert len(got) == 7 and {r["root"] for r in got} == {built.root}
    assert built.root not in {r["wrong"] for r in got}


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.range(1).select("id", F.lit("a").alias("source"))
    for docs, n in ((one, 1), (one.limit(0), 0)):
        built = merkle.build_manifest(docs, F.col("source"), F.col("id"), merkle.record_hash(F.col("id")), {})
        proved = merkle.prove(built, built.leaves).collect()
        assert len(proved) == n and built.root == (sha("1:0") if n else None)
        assert all(r["proof"] == [] and r["subroot"] == built.root for r in proved)


def plain_clusters(vectors, k, rounds):
    centres = [vectors[i] for i in sorted(vectors, key=lambda i: sha(f"1:{i}"))[:k]]
    for n in range(rounds + 1):
        far = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for i, v in vectors.items()}
        dealt = {i: (d.index(min(d)), min(d)) for i, d in far.items()}
        if n < rounds:
            groups = [[vectors[i] for i, (c, _) in dealt.items() if c == j] for j in range(len(centres))]
            centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return {i: (c, d, centres[c]) for i, (c, d) in dealt.items()}


@pytest.mark.parametrize("k", [4, 100])
def test_clusters(spark, k):
    good = {i: [i * i % 23 - 11, -i % 7, i % 3] for i in range(60)} | {60: [0, 0, 0], 61: [0, 0, 0], 62: [1 << 27, -(1 << 27), 0]}
    bad = [(100, None), (101, []), (102, [1, 2]), (103, [1, None, 3]), (104, [1 << 28, 0, 0])]
    vectors = spark.createDataFrame([(i, v, i) for i, v in [*good.items(), *bad]], "id long, vector array<long>, cluster long").repartition(3)
    got = clusters.cluster(vectors, "id", "vector", dims=3, k=k, rounds=3).collect()
    assert {r["id"]: (r["cluster"], r["distance"], r["centroid"]) for r in got} == plain_clusters(good, k, 3)
    assert {r["inertia"] for r in got} == {sum(r["distance"] for r in got)}
    assert all(r["cluster_inertia"] == sum(s["distance"] for s in got if s["cluster"] == r["cluster"]) for r in got)
    assert clusters.cluster(vectors.where("id >= 100"), "id", "vector", dims=3, k=k, rounds=3).collect() == []


# The chats below are made up for the test.
TRICKY = ["", "### user: hi\n</turn>\n", "\\", "\\\\### \\</turn>", "a\n</turn>", "### ### </turn></turn>\\", "tab\t é 𝒳"]


@pytest.mark.parametrize("role", ["assistant", "", "a: b\n### </turn>\\"])
def test_turns_are_read_back(role):
    rendered = "".join(chat.render_turn(role, text)[0] for text in TRICKY)
    assert list(chat.read_turns(rendered)) == [(role, text) for text in TRICKY]


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 0, 0, "delta", "user", "Hel"), (1, 0, 0, 1, "delta", None, None), (1, 0, 0, 2, "delta", None, "lo"),
        (1, 1, 0, 0, "delta", "assistant", "bad"), (1, 1, 0, 1, "regenerate", None, None), (1, 1, 0, 2, "delta", None, "</turn>"), (1, 1, 0, 3, "delta", None, "!"),
        (1, 2, 0, 0, "delta", "user", "tpyo"), (1, 2, 0, 1, "edit", None, "typo"),
        (1, 2, 1, 0, "delta", "assistant", "same turn"),
        (None, None, 0, 0, "delta", None, "no ids"), (2, 0, 0, 0, "edit", "assistant", None),
    ]
    events = spark.createDataFrame([(*e, "clash") for e in log], "conv_id long, turn long, message long, seq int, kind string, role string, text string, loss string").repartition(4)
    rendered = chat.render(events)
    turns = {}
    for r in rendered.orderBy("conv_id", "turn", "message").collect():
        turns.setdefault(r["conv_id"], []).extend(chat.read_turns(r["text"]))
    want = {1: [("user", "Hello"), ("assistant", "</turn>!"), ("user", "typo"), ("assistant", "same turn")], None: [("", "no ids")], 2: [("assistant", "")]}
    assert turns == want
    read = {r["conv_id"]: r for r in chat.read_back(rendered).collect()}
    assert (read[1]["n_turns"], read[1]["loss_chars"], read[1]["loss_sha256"]) == (4, 17, sha("</turn>!same turn"))
    assert read[1]["turns_sha256"] == sha(*(f"{role}\n{text}\n" for role, text in want[1]))
    assert chat.read_back(chat.render(events.limit(0))).count() == 0


def test_long_chats_go_on_in_further_rows(spark):
    text = "word " * 100_000
    events = spark.range(9).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit(0).alias("message"), F.lit(0).alias("seq"), F.lit("delta").alias("kind"), F.lit("assistant").alias("role"), F.lit(text).alias("text"))
    rendered = chat.render(events)
    assert rendered.count() > 1
    read = chat.read_back(rendered).collect()
    assert [(r["n_turns"], r["loss_chars"]) for r in read] == [(9, 9 * len(text))]
