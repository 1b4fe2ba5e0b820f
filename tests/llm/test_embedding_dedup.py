"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cartlytics.llm import embedding_dedup, jobs

SCHEMA = "vec_id long, embedding array<float>, label int, n int"


def all_pairs(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    """Links and component of each vector."""
    sound = [(i, np.array(v, float), label) for i, v, label, _ in rows
             if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    linked = {i: set() for i, *_ in rows}
    for at, (i, v, label) in enumerate(sound):
        for j, w, other in sound[:at]:
            if label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                linked[i].add(j)
                linked[j].add(i)
    component = {}
    for i in sorted(linked):
        open_ = [i]
        while open_:
            j = open_.pop()
            if j not in component:
                component[j] = i
                open_ += linked[j]
    return {i: (len(linked[i]), component[i]) for i in linked}


def test_links_match_all_pairs(spark, monkeypatch):
    jobs.use_checkpoints(spark)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 24))
    rows = []
    for i in range(500):
        # Made-up vectors: near copies of a few, one of which a third of all rows hold unchanged.
        v = base[0] if i % 3 == 0 else base[rng.integers(60)] + rng.standard_normal(24) * rng.choice([0.05, 0.9])
        rows.append((i, v.astype(np.float32).tolist(), int(rng.integers(3)), 1))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf"), *[1.0] * 23], [None, *[1.0] * 23], [1.0, 2.0], [2.0, 4.0], [1e-30, 2e-30]]
    rows += [(500 + i, v, 1, 1) for i, v in enumerate(odd)] + [(600, rows[0][1], None, 1), (601, rows[0][1], None, 1)]
    expected = all_pairs(rows, 0.93)
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r["n_links"], r["component_id"]) for i, r in found.items()} == expected
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_pairs_close_to_the_threshold_are_found(spark):
    jobs.use_checkpoints(spark)
    rng = np.random.default_rng(5)
    one, other = rng.standard_normal((2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.931, 0.95, (2000, 1))
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(np.vstack([one, cosine * one + np.sqrt(1 - cosine ** 2) * other]))]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).where("n_links = 1 and component_id < 2000")
    assert found.count() >= 0.9 * 4000


def test_estimates_are_unbiased_and_within_their_bounds():
    rng = np.random.default_rng(1)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 400, 48)).astype(np.float32))
    turn = embedding_dedup.rotation(48)
    found, deviation = embedding_dedup.estimates(a @ turn, *embedding_dedup.codes(b @ turn))
    off = (found - a @ b.T) / deviation
    assert abs(off.mean()) < 0.05 and (np.abs(off) < embedding_dedup.SURE).mean() > 0.99


@pytest.mark.parametrize("rows", [[], [(1, None, None, 1), (2, None, 3, 1)]])
def test_nothing_to_compare(spark, rows):
    jobs.use_checkpoints(spark)
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["n_links"], r["kept"]) for r in found] == [(0, True)] * len(rows)
