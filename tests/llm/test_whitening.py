import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolens.llm import spectrum, whitening
from tests.llm.conftest import clash

EMBEDDINGS = "vec_id long, embedding array<float>"


def expected(vectors, components=4):
    """The same figures by NumPy's own eigenvalues."""
    x = np.floor(256 * np.array(vectors, float)).astype(int)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T.astype(float), bias=True).reshape(x.shape[1], -1)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    whitened = (x - fit.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order])
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return len(fit), deviation, whitened, values[order] / values.sum()


def test_slicing_finds_the_leading_pairs():
    random = np.random.default_rng(1)
    basis = np.linalg.qr(random.standard_normal((30, 30)))[0]
    for values in (np.arange(30.0), [5, 5, 5, 2, *[1.0] * 26], [1e9, 3, 3 - 1e-9, 1e-3, *[0.0] * 26], [1 + i * 1e-7 for i in range(30)]):
        matrix = basis @ np.diag(values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = spectrum.leading_eigenpairs(matrix, 4)
        assert found == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4][: len(found)], rel=1e-12, abs=1e-12 * max(values) * 30)
        assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-10
        assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-11 * max(values) * 30


def test_counts_equal_the_eigenvalues_above():
    random = np.random.default_rng(2)
    for size in (1, 2, 7, 20):
        half = random.standard_normal((size, size))
        matrix = half + half.T
        values = np.linalg.eigvalsh(matrix)
        for shift in [*((values[1:] + values[:-1]) / 2), values[0] - 1, values[-1] + 1]:
            assert spectrum.eigenvalues_above(matrix, shift) == (values > shift).sum()
    # A zero diagonal needs pivots of two.
    assert spectrum.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_matrices_without_spread_have_no_components():
    assert len(spectrum.leading_eigenpairs(np.zeros((3, 3)), 4)[0]) == 0
    assert len(spectrum.leading_eigenpairs(np.diag([2.0, 0, 0]), 4)[0]) == 1


def test_whitening_equals_a_direct_computation(spark):
    random = np.random.default_rng(3)
    # Far from zero, a third of all rows are one vector, and some lie within one rounding step.
    vectors = (random.standard_normal((400, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 40).astype(np.float32)
    vectors[100:230] = vectors[7]
    vectors[300:310] = vectors[8] + np.float32(1e-5)
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), (5, vectors[5].tolist()), *odd], EMBEDDINGS).repartition(5)
    rows = whitening.whiten(clash(table, "component", "n", "x", "size")).toPandas()
    assert len(rows) == 4 * 402 and rows["vec_id"].isna().sum() == 4
    n, deviation, whitened, explained = expected(vectors)
    assert set(rows["n"]) == {n} and rows["identity_error"].nunique() == 1 and rows["identity_error"].max() < 1e-9
    rows = rows[rows["vec_id"].notna()].drop_duplicates(["vec_id", "component"]).sort_values(["component", "vec_id"])
    for component, part in rows.groupby("component"):
        assert part["deviation"].tolist() == deviation.tolist()
        assert part["explained"].to_numpy() == pytest.approx(explained[component - 1], rel=1e-9)
        ours, theirs = part["whitened"].to_numpy(), whitened[:, component - 1]
        assert ours * np.sign(ours @ theirs) == pytest.approx(theirs, abs=1e-8)


def test_one_vector_or_none_has_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], EMBEDDINGS)
    for rows in (table, table.where("false"), table.select("vec_id", F.lit(None).cast("array<float>").alias("embedding"))):
        assert whitening.whiten(rows).collect() == []
    assert {r.component for r in whitening.whiten(table.union(spark.createDataFrame([(3, [2.0, 3.0])], EMBEDDINGS))).collect()} == {1}


def test_deviations_stay_exact_and_are_null_beyond_64_bits():
    fitted = whitening.Whitening(2**31, [3, -5], np.empty((0, 2)), np.empty(0))
    for row in ([0, 0], [1, -1], [2, -2], [2**40, 0]):
        exact = (2**31 * row[0] - 3) ** 2 + (2**31 * row[1] + 5) ** 2
        assert fitted.deviations(np.array([row])) == [exact if exact < 2**63 else None]
