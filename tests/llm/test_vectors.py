"""Hard negatives and whitening against plain numpy versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cpuledger.llm import hard_negatives
from cpuledger.llm.hard_negatives import Search, Tree, mine_hard_negatives, packed_order
from cpuledger.llm.vectors import fixed_point
from cpuledger.llm.whitening import whiten


def vectors(count: int, width: int, seed: int = 1) -> np.ndarray:
    return np.random.default_rng(seed).integers(-40, 40, (count, width))


def test_fixed_point_leaves_out_rows_that_have_no_direction(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.3]), (2, [1.0, nan]), (3, [inf, 0.0]), (4, [None, 0.0]), (5, None), (6, [0.26]), (7, [])]
    found = fixed_point(spark.createDataFrame(rows, "id int, v array<float>"), "v", 4)
    assert {r.id: r.v for r in found.collect()} == {1: [2, -2], 6: [1, 0], 7: [0, 0]}


@pytest.mark.parametrize("width", [1, 2, 9])
def test_tree_search_finds_what_a_full_scan_finds(width):
    data = vectors(3000, width)
    data[:900] = data[0]
    order = packed_order(data, 256)
    assert sorted(order) == list(range(3000))
    tree = Tree(order, order % 3, data[order].astype(float))
    for anchor in (0, 17, 2500):
        scores = data @ data[anchor]
        for low, high in ((-np.inf, np.inf), (scores.max() // 3, scores.max() // 2), (5, 5), (9, 8)):
            usable = tree.labels == 1
            ids, found = Search(tree, data[anchor].astype(float)).best(usable, low, high, 7)
            fit = [i for i in np.lexsort((np.arange(3000), -scores)) if i % 3 == 1 and low <= scores[i] <= high][:7]
            assert ids.tolist() == fit and found.tolist() == scores[fit].tolist()


def test_search_skips_boxes_that_cannot_hold_better_rows():
    data = np.sort(vectors(4096, 1), axis=0)
    tree = Tree(np.arange(4096), np.zeros(4096), data.astype(float))
    search = Search(tree, np.array([1.0]))
    search.best(np.ones(4096, bool), -np.inf, np.inf, 3)
    assert len(search._scores) < 4


def expected_negatives(ids, data, labels, anchors):
    rows = set()
    for a in anchors:
        scores = data @ data[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            low, high = 30 * scores[p], 90 * scores[p]
            fit = [i for i in order if labels[i] != labels[a] and low <= 100 * scores[i] <= high][:10]
            rows |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fit)}
    return rows


def test_hard_negatives_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    data = vectors(600, 5)
    data[100:300] = data[100]  # a third of all rows has one vector
    ids, labels = np.arange(600) * 3, np.arange(600) % 4
    rows = [(int(i), v.tolist(), int(n), "clash") for i, v, n in zip(ids, data, labels)]
    rows += rows[:50] + [(None, [1] * 5, 1, ""), (9001, None, 1, ""), (9002, [1] * 5, None, "")]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, label int, score string")
    found = mine_hard_negatives(table, F.col("vec_id") % 100 == 0)
    want = expected_negatives(ids, data, labels, np.flatnonzero(ids % 100 == 0))
    assert {tuple(r) for r in found.collect()} == want
    assert len(want) == found.count() > 0


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, vector array<bigint>, label int")
    assert mine_hard_negatives(table, F.lit(True)).collect() == []


def test_whitening_matches_numpy(spark):
    data = vectors(500, 6) @ vectors(6, 6, 2) + 1_000_000
    copies = data[:1].repeat(300, axis=0)
    rows = [(i, v, "clash") for i, v in enumerate([*data.tolist(), *copies.tolist()])]
    found = sorted(whiten(spark.createDataFrame(rows, "vec_id int, vector array<bigint>, n string"), "vector", 4).collect())
    n, mean = len(data), data.mean(axis=0)
    values, axes = np.linalg.eigh((data - mean).T @ (data - mean) / n)
    want = (data - mean) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([r.whitened for r in found])
    assert np.allclose(np.abs(got[:500]), np.abs(want), atol=1e-8)
    assert np.array_equal(got[500:], got[:1].repeat(300, axis=0))
    assert [int(r.deviation) for r in found[:500]] == ((n * data - data.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {500} and found[0].identity_error < 1e-9
    assert np.allclose(found[0].explained, values[:-5:-1] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, [5, 7])], [(1, [5, 7]), (2, [5, 7])], [(1, [])]])
def test_whitening_without_variance_has_no_component(spark, rows):
    found = whiten(spark.createDataFrame(rows, "id int, vector array<bigint>"), "vector").collect()
    assert len(found) == len(rows)
    assert all(r.whitened == [] and r.explained == [] and r.deviation == 0 for r in found)


def test_whitening_leaves_out_a_direction_without_variance(spark):
    data = [(i, [i, 3, -i]) for i in range(20)]
    found = whiten(spark.createDataFrame(data, "id int, vector array<bigint>"), "vector").collect()
    assert {len(r.whitened) for r in found} == {1} and found[0].explained == pytest.approx([1.0])
