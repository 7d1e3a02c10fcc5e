import math
from fractions import Fraction

import numpy as np
import pytest

from matchlab.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("variances", [
    np.arange(1, 41) ** 2.0, np.repeat([3.0, 1.0], 8), np.ones(6), np.r_[1e9, np.ones(5), np.zeros(4)],
    np.r_[2.0, 1.0, 0.0], np.geomspace(1, 1e-10, 30), np.array([4.0])])
def test_components_equal_the_eigenvectors(variances):
    n = len(variances)
    q = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = q * variances @ q.T
    values, vectors = principal_components((matrix + matrix.T) / 2)
    top = variances.max()
    assert np.abs(values - np.sort(variances)[::-1]).max() < 1e-13 * n * top
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-13 * n
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * n * top


def usable(x):
    return x and all(v is not None and math.isfinite(v) for v in x)


def test_equal_to_a_plain_calculation(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=20) * np.arange(1, 21) + 3000).tolist()) for i in range(400)]
    rows += [(500 + i, rows[0][1]) for i in range(200)]
    odd = [None, [], [1.0] * 19, [None] + [1.0] * 19, [math.nan] * 20, [-math.inf] + [1.0] * 19]
    table = spark.createDataFrame([(i, x, "made up") for i, x in rows + [(900 + k, x) for k, x in enumerate(odd)]], SCHEMA)
    got = whiten(table.repartition(4)).collect()
    fit = np.array(sorted({tuple(math.floor(64 * v) + 1_000_000 for v in x) for _, x in rows}), dtype=object)
    n, total = len(fit), fit.sum(axis=0)
    centred = np.array([[float(Fraction(int(v) * n - int(s), n)) for v, s in zip(x, total)] for x in fit])
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 16 * len(rows) and {r.n for r in got} == {n}
    signs, by_id = {}, dict(rows)
    for r in got:
        x = [math.floor(64 * v) + 1_000_000 for v in by_id[r.vec_id]]
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, total))
        k = r.component - 1
        want = np.array([float(Fraction(n * a - int(s), n)) for a, s in zip(x, total)]) @ axes[:, k] / values[k] ** 0.5
        sign = signs.setdefault(k, 1 if abs(r.whitened - want) < abs(r.whitened + want) else -1)
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_too_few_vectors_and_flat_directions(spark):
    def table(*vectors):
        return spark.createDataFrame([(i, list(x), "") for i, x in enumerate(vectors)], SCHEMA)

    assert whiten(table()).count() == 0
    assert whiten(table([1.0, 2.0], [1.0, 2.0])).count() == 0
    flat = whiten(table([1.0, 2.0, 0.0], [3.0, 2.0, 0.0])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in flat) == [(0, 1, 1.0), (1, 1, 1.0)]
    huge = whiten(table([1e12, 0.0], [-1e12, 1.0])).collect()
    assert [r.deviation for r in huge] == [None, None] and huge[0].identity_error < 1e-4
