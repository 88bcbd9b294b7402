"""Vector searches against plain NumPy, on made-up vectors with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.llm import nearest, negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, block int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Clusters, 300 copies of one vector, repeated rows, and vectors and labels that cannot be used."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 12))
    points = centres[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 12))
    points[500:800] = points[500]
    out = [(i, p.astype(np.float32).tolist(), int(i % 4)) for i, p in enumerate(points)]
    odd = [None, [0.0] * 12, [None] * 12, [NAN] * 12, [INF] * 12, [1.0, 2.0], []]
    out += [(5000 + 20 * i, v, 1) for i, v in enumerate(odd)] + [(6000, out[0][1], None)]
    return [(*r, "x", 1) for r in out + out[:40]]


def usable(rows, labelled=False):
    good = {r[0]: r for r in rows if r[1] and len(r[1]) == 12 and None not in r[1] and np.isfinite(r[1]).all()}
    good = {i: r for i, r in good.items() if (r[2] is not None if labelled else any(r[1]))}
    ids = np.array(sorted(good))
    return ids, np.array([good[i][1] for i in ids], np.float64), np.array([good[i][2] if labelled else 0 for i in ids])


def test_nearest_finds_the_wanted_share(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest.nearest(table, table.where("vec_id % 20 = 0"), k=10, recall=0.95).toPandas()
    ids, vectors, _ = usable(rows)
    asked = ids[ids % 20 == 0]
    assert set(got.query_id) == set(asked)
    found = 0
    for query in asked:
        own = got[got.query_id == query].sort_values("rank")
        scores = nearest.exact_scores(vectors[ids == query][0], vectors)
        scores[ids == query] = -INF
        true = set(ids[np.lexsort((ids, -scores))[:10]])
        assert list(own["rank"]) == list(range(1, 11))
        assert list(own.score) == [scores[ids == i][0] for i in own.vec_id]
        assert list(own.vec_id) == [i for _, i in sorted(zip(-own.score, own.vec_id))]
        found += len(true & set(own.vec_id))
    assert found >= 0.9 * 10 * len(asked)


def test_nearest_small_and_empty_tables(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    few = table.where("vec_id < 3")
    assert nearest.nearest(few, few, k=10).count() == 6
    assert nearest.nearest(table.where("false"), few).count() == 0
    assert nearest.nearest(few, table.where("vec_id >= 5000 AND vec_id < 6000")).count() == 0


def test_best_bin_first_reaches_every_leaf():
    points = np.random.default_rng(2).normal(size=(2000, 5))
    tree = nearest.fit_tree(points, 40)
    leaves = tree.leaves_of(points)
    far = tree.distances(points[:50])
    for row in range(50):
        order = tree.visits(far[row], 10**6)
        assert sorted(order) == list(range(tree.leaf.max() + 1))
        assert order.index(leaves[row]) < len(order) // 4  # a point finds itself early


def expected_negatives(rows, anchors, share=(30, 90)):
    ids, vectors, label = usable(rows, labelled=True)
    steps, out = np.floor(256 * vectors).astype(np.int64), []
    for a in np.flatnonzero(anchors(ids)):
        score = steps @ steps[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            low, high = (part * score[p] for part in share)
            fits = [i for i in order if label[i] != label[a] and low <= 100 * score[i] <= high][:10]
            out += [(ids[a], ids[p], k, ids[i], score[p], score[i]) for k, i in enumerate(fits, 1)]
    return sorted(tuple(map(int, r)) for r in out)


def test_hard_negatives_equal_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = negatives.hard_negatives(table, table.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows, lambda ids: ids % 50 == 0)


def test_hard_negatives_of_empty_tables(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    none = table.where("false")
    assert negatives.hard_negatives(none, none).count() == 0
    assert negatives.hard_negatives(table, none).count() == 0
    assert negatives.hard_negatives(table.where("label IS NULL"), table).count() == 0


def test_tree_bounds_leave_out_candidates_but_no_result():
    rng = np.random.default_rng(3)
    anchors, points = rng.normal(size=(60, 3)), rng.normal(size=(500, 3))
    tree = negatives.spanning_tree(anchors)
    assert sorted(node for node, _, _ in tree) == list(range(60))
    low, high = np.full(60, 4.0), np.full(60, 5.0)
    for node, at, score in negatives.bounded_scores(anchors, tree, low, high, points, lambda _: np.ones(500, bool)):
        true = points @ anchors[node]
        assert sorted(at) == list(np.flatnonzero((true >= 4) & (true <= 5)))
        assert np.allclose(score, true[at])
