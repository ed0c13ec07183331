"""Authors' influence against an exact solution of the same equations."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck
from threadloom.plans import influence as influence_module
from threadloom.plans.influence import answer_pairs, author_influence, influence
from threadloom.plans.people_sql import ANSWER_PAIRS_SQL
from threadloom.plans.ready import build_from_store


def solved(pairs):
    """Influence by author, from the full system of linear equations."""
    names = sorted({a for p in pairs for a in p[:2]})
    at, n = {a: i for i, a in enumerate(names)}, len(names)
    moves = np.zeros((n, n))
    for giver, getter, answers in pairs:
        moves[at[getter], at[giver]] += answers
    given = moves.sum(axis=0)
    moves = np.where(given > 0, moves / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def check(rows, pairs):
    want = solved(pairs)
    assert {r.author_id for r in rows} == set(want)
    for r in rows:
        assert r.influence == pytest.approx(want[r.author_id], rel=0.01)
        assert (r.answers, r.answerers) == (sum(p[2] for p in pairs if p[1] == r.author_id), sum(p[1] == r.author_id for p in pairs))
    assert sum(r.influence for r in rows) == pytest.approx(1)


def test_odd_networks(spark):
    # two who only answer each other, a star, a chain into an author who answers nobody
    pairs = [("a", "b", 1), ("b", "a", 7), *((f"s{i}", "a", 1 + i) for i in range(20)), ("s1", "c", 2), ("c", "d", 1), ("d", "e", 3)]
    schema = "from_author string, to_author string, answers long"
    check(influence(spark.createDataFrame(pairs, schema)).collect(), pairs)
    assert influence(spark.createDataFrame([], schema)).count() == 0


def test_weights_are_not_broadcast(spark, monkeypatch):
    plans, real = [], influence_module.cut_lineage

    def watched(df, label="stage"):
        if label == "weights":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, label)

    monkeypatch.setattr(influence_module, "cut_lineage", watched)
    pairs = [("a", "b", 1), ("b", "c", 2), ("c", "a", 1)]
    check(influence(spark.createDataFrame(pairs, "from_author string, to_author string, answers long")).collect(), pairs)
    assert len(plans) > 2 and not any("Broadcast" in p for p in plans)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_discussions(spark, request, folder):
    store = request.getfixturevalue(folder)
    pairs = answer_pairs(build_from_store(spark, store))
    assert_same_rows(pairs, duck(store), ANSWER_PAIRS_SQL)
    check(author_influence(spark, store).collect(), [tuple(r) for r in pairs.collect()])
