import math
import random

import numpy as np
import pytest

from tillflow.llm import whitening
from tillflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_equals_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "SIDE", 16)  # so that there are many blocks, in both directions
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    data[200:260] = data[0]
    bad = [None, [], [1.0] * 3, [None, *[1.0] * 19], [math.nan, *[1.0] * 19], [math.inf, *[1.0] * 19], [1e30, *[1.0] * 19]]
    rows = [(i, vector, 0) for i, vector in enumerate(data.tolist() + bad)]
    found = whiten(spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(5), components=4).collect()

    x = np.floor(data.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes[:, :4] / np.sqrt(variance[:4])
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, k) for i in [*range(300), 5] for k in (1, 2, 3, 4))
    signs = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert r.n == n and r.deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums, strict=True))
        assert r.whitened * signs[r.component] == pytest.approx(want[r.vec_id, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(variance[r.component - 1] / variance.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_no_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, None, 0)], SCHEMA)).collect() == []
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (None, [2.0, 2.0], 0)], SCHEMA)).collect()
    assert sorted(((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in one), key=str) == [(1, 1, 1.0), (None, 1, 1.0)]
