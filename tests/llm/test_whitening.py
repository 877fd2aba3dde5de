"""Whitening against a dense solution; all vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import whitening


def table(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(3)


@pytest.mark.parametrize("width, wanted", [(5, 3), (60, 4), (300, 7)])
def test_leading_pairs(width, wanted):
    numbers = np.random.default_rng(width)
    turn, _ = np.linalg.qr(numbers.standard_normal((width, width)))
    values = np.sort(numbers.random(width) ** 3)[::-1]
    values[1] = values[0]  # an eigenvalue that stands twice
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_pairs(lambda v: matrix @ v, width, wanted)
    assert np.allclose(found, values[:wanted], rtol=0, atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-12


def test_minres_solves_each_column():
    numbers = np.random.default_rng(2)
    half = numbers.standard_normal((12, 12))
    matrix, shift, right = half + half.T, np.array([0.5, 3, 0]), numbers.standard_normal((12, 3))
    right[:, 2] = 0
    found = whitening.minres(lambda v: matrix @ v - shift * v, right, 12)
    assert np.allclose(matrix @ found - shift * found, right, atol=1e-2 * np.abs(right).max())


def test_whitening_equals_a_dense_solution(spark):
    numbers = np.random.default_rng(3)
    good = (numbers.standard_normal((150, 20)) * np.linspace(1, 3, 20) + 5).tolist()
    odd = [None, [1.0, None] + [0.0] * 18, [math.nan] * 20, [math.inf] + [0.0] * 19, [-1e300] * 20]
    short = [[1.0, 2.0], []]
    found = {row["vec_id"]: row for row in whitening.whiten(table(spark, good + short + odd), 6).collect()}
    assert sorted(found) == list(range(152))
    x = np.floor(64 * np.array(good + [[1, 2] + [0] * 18, [0] * 20])).astype("int64") + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :6]
    whitened = np.array([found[i]["whitened"] for i in range(152)])
    assert np.abs(np.abs(whitened) - np.abs(expected)).max() < 1e-9
    assert [int(found[i]["deviation"]) for i in range(152)] == [sum(int(d) ** 2 for d in len(x) * row - x.sum(axis=0)) for row in x]
    assert np.allclose(found[0]["explained"], values[::-1][:6] / values.sum())
    assert found[0]["n"] == 152 and found[0]["identity_error"] < 1e-10


def test_vectors_without_variance_large_entries_and_no_rows(spark):
    same = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(row["whitened"], row["deviation"], row["n"]) for row in same] == [([], 0, 3)] * 3
    big = [[2.0 ** 45, 0.0], [-2.0 ** 45, 1.0]]
    assert {int(row["deviation"]) for row in whitening.whiten(table(spark, big)).collect()} == {2 ** 104 + 64 ** 2}
    for none in ([], [None, None]):
        assert whitening.whiten(table(spark, none)).count() == 0


def test_repeated_and_null_ids_stay(spark):
    rows = table(spark, [[1.0, 2.0], [3.0, 1.0], [5.0, 9.0]])
    big = F.when(F.col("vec_id") > 0, F.lit(2 ** 60 + 1)).cast("long")
    found = whitening.whiten(rows.withColumn("vec_id", big).unionByName(rows.withColumn("vec_id", big)))
    assert sorted(row["vec_id"] or 0 for row in found.collect()) == [0, 0] + [2 ** 60 + 1] * 4
