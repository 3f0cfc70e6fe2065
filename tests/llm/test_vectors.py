"""Whitening and hard negatives against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstar.llm import hard_negatives, queries, whitening
from reelstar.llm.vectors import fixed_point

NAN, INFINITE = float("nan"), float("inf")


def test_fixed_point_rounds_down_and_refuses_odd_vectors(spark):
    rows = [([0.5, -0.001, -0.0],), ([],), (None,), ([1.0, None],), ([NAN],), ([INFINITE],)]
    got = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1, 0], None, None, None, None, None]


def whitened(spark, vectors: list, components: int = 4):
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, x array<long>").withColumn("deviation", F.lit("kept out"))
    fitted = whitening.fit(rows, "x")
    return fitted, whitening.transform(rows, fitted, "x", components).orderBy("id").collect()


@pytest.mark.parametrize("reach", [200, 2**40])
def test_whitening_equals_the_plain_computation(spark, reach):
    random = np.random.default_rng(1)
    x = (random.normal(size=(300, 5)) @ random.normal(size=(5, 5)) * reach).astype(np.int64)
    x[200:] = x[0]  # a third of all rows are copies, which count once
    fitted, rows = whitened(spark, x.tolist())
    distinct = np.unique(x, axis=0).astype(object)
    n, sums = len(distinct), distinct.sum(0)
    assert fitted.rows == n and fitted.sums == sums.tolist()
    covariance = np.cov(distinct.astype(float).T, bias=True)
    assert np.allclose(fitted.covariance, covariance, rtol=1e-9, atol=1e-9 * covariance.max())
    for row, vector in zip(rows, x.astype(object), strict=True):
        exact = int(((n * vector - sums) ** 2).sum())
        assert row.deviation == (exact if exact < 2**63 else None)
    places = np.array([r.whitened for r in rows])[np.unique(x, axis=0, return_index=True)[1]]
    assert np.allclose(places.T @ places / n, np.eye(4), atol=1e-6)
    assert fitted.identity_error(4) < 1e-9


def test_directions_without_variance_have_no_place(spark):
    fitted, rows = whitened(spark, [[1, 5], [3, 5], [5, 5], None])
    assert [r.whitened and r.whitened[1] for r in rows] == [None] * 4
    assert abs(rows[0].whitened[0]) == pytest.approx(1.5**0.5) and rows[1].whitened[0] == 0
    assert rows[3].whitened is None and rows[3].deviation is None
    assert fitted.explained().tolist() == pytest.approx([1, 0])
    _, alone = whitened(spark, [[7, 7]])
    assert alone[0].whitened == [None, None] and alone[0].deviation == 0


def test_vectors_of_several_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="lengths"):
        whitened(spark, [[1], [1, 2]])


def test_whitening_query(spark, tmp_path):
    rows = [(1, [0.5, 0.25]), (2, [0.1, 0.9]), (3, None), (4, [0.3, NAN]), (5, [0.5, 0.25])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whiten_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component, r.n) for r in got] == [(i, c, 2) for i in (1, 2, 5) for c in (1, 2)]
    assert abs(got[0].whitened) == pytest.approx(1) and got[0].explained == pytest.approx(1)
    assert got[0].deviation == (2 * 128 - 153) ** 2 + (2 * 64 - 294) ** 2
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.whiten_embeddings(spark, f"{tmp_path}/none").dtypes == queries.whiten_embeddings(spark, str(tmp_path)).dtypes


def brute_force(rows: list, every: int) -> list:
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, x, strict=True)), id, other) for id, other, x in rows if id != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found += [(anchor, positive, rank + 1, s[1], -score, -s[0]) for rank, s in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("reach", [3, 100])  # few different scores, so many ties, and many
def test_hard_negatives_equal_brute_force(spark, monkeypatch, reach):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 9)
    random = np.random.default_rng(reach)
    # One label holds half of the rows; ids may be negative, vectors all zero.
    rows = [(int(i) - 20, int(max(0, random.integers(-4, 5))), random.integers(-reach, reach, 4).tolist()) for i in range(240)]
    rows[3] = (rows[3][0], 1, [0, 0, 0, 0])
    odd = [(None, 1, [1, 1, 1, 1]), (500, None, [1, 1, 1, 1]), (1000, 1, None), (-20, 9, [5, 5, 5, 5])]
    table = spark.createDataFrame(rows + odd, "id long, label int, x array<long>").withColumn("score", F.lit("ignored"))
    got = hard_negatives.mine(table, F.col("id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5)


def test_hard_negatives_of_nothing(spark):
    none = spark.createDataFrame([], "id long, label int, x array<long>")
    assert hard_negatives.mine(none, F.col("id") % 5 == 0).isEmpty()


def test_keys_sort_like_their_numbers():
    keys = [(a, s, d, i) for a in (-5, 0, 2**62) for s in (7, 0, -7) for d in (False, True) for i in (-1, 3)]
    packed = [hard_negatives.pack_key(*k) for k in keys]
    assert packed == sorted(packed) and [hard_negatives.unpack_key(k) for k in packed] == keys
