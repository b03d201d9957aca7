"""Links of near vectors on small rows, against a comparison of all pairs."""
import numpy as np
import pytest

from tabforge.llm import vector_links
from tabforge.llm.vector_links import near_vectors


def made_up_vectors():
    """Invented groups of all densities: copies, tight and loose groups, chains and vectors without company."""
    rng = np.random.default_rng(4)
    parts = [rng.normal(size=(150, 16))]
    for spread in (0, 0.02, 0.1, 0.12, 0.2, 0.3):
        parts.append(rng.normal(size=16) / 4 + spread * rng.normal(size=(60, 16)) / 4 * rng.choice([0.2, 1], (60, 1)))
    turn = np.arange(40) * 0.4
    parts.append(np.column_stack([np.cos(turn), np.sin(turn), np.zeros((40, 14))]))
    return np.concatenate(parts)[rng.permutation(550)]


@pytest.mark.parametrize("rows", [60, 32_768])
def test_links_equal_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", rows)
    x = made_up_vectors()
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 4, (x[0] * 1e200).tolist(), (x[0] * 1e-200).tolist()]
    data = [(i, v.tolist(), "a", 1) for i, v in enumerate(x)] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, id string, block int").repartition(4)).collect()}
    ids = np.append(np.arange(len(x)), [1007, 1008])
    x = np.concatenate([x, x[:1], x[:1]])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    for _ in x:
        root = np.minimum(root, np.where(near, root, len(x)).min(axis=1))
    want = {int(i): (int(n), int(ids[r])) for i, n, r in zip(ids, near.sum(axis=1), root)} | {1000 + i: (0, 1000 + i) for i in range(7)}
    assert got == want
    assert len({r for _, r in want.values()}) < 400 and max(n for n, _ in want.values()) >= 59


def test_no_vectors(spark):
    df = spark.createDataFrame([(3, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in near_vectors(df).collect()] == [(3, 0, 3)]
    assert near_vectors(df.limit(0)).count() == 0
