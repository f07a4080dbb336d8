"""Whitening against plain numpy over all distinct vectors, with made-up vectors."""

import numpy as np
import pytest

from stemline.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")


def expected(vectors, weights_by_copies):
    x = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    distinct, copies = np.unique(x, axis=0, return_counts=True)
    weights = copies if weights_by_copies else np.ones(len(distinct))
    centred = distinct - weights @ distinct / weights.sum()
    values, parts = np.linalg.eigh((centred.T * weights) @ centred / weights.sum())
    parts = parts[:, ::-1] / np.sqrt(values[::-1])
    n, total = len(distinct), distinct.sum(axis=0)
    return n, ((n * x - total) ** 2).sum(axis=1), (x - weights @ distinct / weights.sum()) @ parts, values[::-1] / values.sum()


@pytest.mark.parametrize("by_copies", [False, True])
def test_against_numpy(spark, by_copies):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    vectors += [vectors[0]] * 150 + [[1000.0] + [0.0] * 5, [-0.001] + [0.0] * 5, [3.0, 1.0]]
    odd = [None, [1.0, None, 0.0], [NAN] * 6, [INF, 0.0]]
    rows = [(k, v, 0, "x") for k, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, x string")
    got = {(r.vec_id, r.component): r for r in whiten(df, by_copies=by_copies).collect()}
    assert len(got) == 4 * len(vectors)

    stored = np.array([[*v, *[0] * (6 - len(v))] for v in vectors], np.float32)
    n, deviation, white, share = expected(stored, by_copies)
    for c in range(4):
        mine = [got[k, c + 1] for k in range(len(vectors))]
        values = np.array([r.whitened for r in mine])
        assert np.allclose(values * np.sign(values @ white[:, c]), white[:, c], atol=1e-9)
        assert [r.deviation for r in mine] == deviation.tolist()
        assert {r.n for r in mine} == {n} and mine[0].explained == pytest.approx(share[c]) and mine[0].identity_error < 1e-9


def test_alike_empty_and_huge_vectors(spark):
    def run(vectors):
        return whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()

    assert run([]) == run([None]) == run([[]]) == run([[1.0, 2.0]] * 3) == []
    line = run([[0.0, 1.0], [1.0, 1.0], [2.0, 1.0]])  # one component only
    assert [r.component for r in line] == [1, 1, 1] and sorted(abs(round(r.whitened, 6)) for r in line) == [0, 1.224745, 1.224745]
    assert {r.deviation for r in run([[1e300], [0.0]])} == {None}
