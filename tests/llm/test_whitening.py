"""Whitening against a plain computation with exact integers."""

from fractions import Fraction

import numpy as np
import pytest

from skewstar.llm.whitening import whitened_embeddings, whitened_vectors
from tests.conftest import data_dir

ROWS = "vec_id long, embedding array<float>, vector string, n int, whitened int"


def plain(rows: list[tuple], weigh_copies: bool) -> tuple[dict, np.ndarray, int]:
    """Exact deviations by id, the covariance, and the number of vectors fitted."""
    vectors = {i: tuple(int(np.floor(256 * float(np.float32(c)))) for c in v) for i, v in rows}
    fitted = list(vectors.values()) if weigh_copies else sorted(set(vectors.values()))
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(v, sums)] for v in fitted])
    return {i: sum((n * x - s) ** 2 for x, s in zip(v, sums)) for i, v in vectors.items()}, centred.T @ centred / n, n


@pytest.mark.parametrize("weigh_copies", [False, True])
@pytest.mark.parametrize("size", [1.0, 1e7])
def test_whitened_vectors_have_unit_covariance(spark, weigh_copies, size):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(60, 6)) @ draw.normal(size=(6, 6)) * size).tolist()
    good = list(enumerate(vectors + vectors[:1] * 50))
    unusable = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame([(i, v, "x", 1, 2) for i, v in [*good, *[(900, v) for v in unusable]]], ROWS)
    found = {r.vec_id: r for r in whitened_vectors(table.repartition(5), weigh_copies=weigh_copies).collect()}
    deviations, covariance, n = plain(good, weigh_copies)
    assert {i: int(r.deviation) for i, r in found.items()} == deviations
    assert {r.n for r in found.values()} == {n}
    white = np.array([found[i].whitened for i in (range(110) if weigh_copies else range(60))])
    assert np.allclose(white.T @ white / n, np.eye(4), atol=1e-9) and np.allclose(white.mean(axis=0), 0)
    assert max(r.identity_error for r in found.values()) < 1e-9
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(found[0].explained, values[:4] / values.sum())
    assert found[60].whitened == found[0].whitened


def test_lengths_are_fitted_apart_and_single_vectors_have_no_variance(spark):
    rows = [(1, [1.0, 2.0]), (None, [3.0, 5.0]), (3, [1.0, 2.0, 3.0]), (3, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(whitened_vectors(table).collect(), key=lambda r: (len(r.whitened), r.vec_id or 0))
    assert [r.vec_id for r in found] == [None, 1, 3, 3] and [r.n for r in found] == [2, 2, 1, 1]
    assert found[0].explained == pytest.approx([1, 0]) and found[0].whitened[1] is None
    assert sorted(abs(r.whitened[0]) for r in found[:2]) == pytest.approx([1, 1])
    assert found[0].identity_error < 1e-9 and found[2].identity_error is None
    assert found[2].deviation == 0 and found[2].whitened == [None, None, None]
    assert whitened_vectors(table.limit(0)).collect() == []


def test_every_embedding_has_four_components(spark):
    rows = whitened_embeddings(spark, data_dir("odd"))
    table = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").where("embedding is not null")
    assert rows.count() == 4 * table.count()
    assert rows.dtypes[:7] == [
        ("vec_id", "bigint"),
        ("component", "int"),
        ("n", "bigint"),
        ("deviation", "bigint"),
        ("whitened", "double"),
        ("explained", "double"),
        ("identity_error", "double"),
    ]
    assert rows.where("deviation is null or identity_error > 0.0001 or whitened is null").count() == 0
