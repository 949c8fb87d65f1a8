"""Near duplicates among vectors against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from parley.llm import vector_duplicates


def _all_pairs(rows, threshold):
    """Links and least reachable id of each (id, label, vector)."""
    ids = [row[0] for row in rows]
    vectors = np.array([row[2] for row in rows], float)
    labels = np.array([row[1] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    least = np.array(ids)
    while True:
        lower = np.array([min([least[i], *least[links[i]]]) for i in range(len(ids))])
        if (lower == least).all():
            return {i: (int(n), int(low)) for i, n, low in zip(ids, links.sum(axis=1), least)}
        least = lower


def _compared(spark, rows, extra=(), threshold=0.93):
    schema = "vec_id long, label int, embedding array<double>, id string, near double"
    given = spark.createDataFrame([(*row, "x", 1.0) for row in [*rows, *extra]], schema).repartition(6)
    got = vector_duplicates.near_vectors(given, threshold)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    return {r.vec_id: r for r in got.collect()}


def test_links_of_copies_clouds_and_chains(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=16) for _ in range(600)]
    centre, loose = rng.normal(size=16), rng.normal(size=16)
    vectors += [centre + rng.normal(size=16) * 0.05 for _ in range(700)]  # all link with each other
    vectors += [loose + rng.normal(size=16) * 0.3 for _ in range(300)]  # about half of the pairs link
    vectors += [vectors[0]] * 200
    one, other = np.eye(16)[:2]
    vectors += [math.cos(a) * one + math.sin(a) * other for a in np.arange(0, 3, 0.3)]  # each links with the next
    order = rng.permutation(len(vectors))
    # One label holds most rows.
    rows = [(int(i), int(rng.random() < 0.1), vectors[i].tolist()) for i in order]
    odd = [(9001, None, rows[0][2]), (9002, 0, None), (9003, 0, [0.0] * 16), (9004, 0, [math.nan] * 16), (9005, 0, [None] * 16), (9006, 0, [])]
    got = _compared(spark, rows, odd + rows[:3])
    want = _all_pairs(rows, 0.93)
    assert len(got) == len(rows) + len(odd)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
    found, true = sum(got[i].n_links for i in want), sum(n for n, _ in want.values())
    assert 0.98 * true <= found <= true and all(got[i].n_links <= n for i, (n, _) in want.items())
    assert np.mean([got[i].component_id == low for i, (_, low) in want.items()]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_descent_finds_links_that_random_orders_miss(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(150, 12))
    # Pairs at about the threshold, in too narrow rows to meet at once.
    rows = [(i, 1, (centres[i % 150] + rng.normal(size=12) * 0.25).tolist()) for i in range(900)]
    monkeypatch.setattr(vector_duplicates, "SIDE_BY_SIDE", 12)
    got, want = _compared(spark, rows), _all_pairs(rows, 0.93)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(n for n, _ in want.values()) > 500


def test_no_vectors_give_no_rows(spark):
    assert _compared(spark, []) == {}
    assert _compared(spark, [(1, None, None)])[1].n_links == 0
