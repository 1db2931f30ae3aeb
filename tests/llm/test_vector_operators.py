"""Whitening and clustering against plain NumPy and Python versions."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import filtered_clustering, vector_sums, whitening
from pitchside.llm.cover_tree import whole_vector

VECTORS = "vec_id long, vector array<double>, component string, cluster string"


def frame(spark, rows):
    """A table of vectors with columns whose names the results use too."""
    return spark.createDataFrame([(i, v and [float(x) for x in v], "x", "y") for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 40 + 1000
    rows = [(i, np.floor(v).astype(int).tolist()) for i, v in enumerate(mixed)]
    return rows + [(1000 + i, rows[0][1]) for i in range(200)] + [(None, rows[1][1]), (5, rows[2][1])]


def test_whitening_equals_eigenvectors(spark, vectors):
    got = whitening.whiten_vectors(frame(spark, vectors + [(7, None)]), components=4)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = got.toPandas()
    assert len(rows) == 4 * len(vectors) and rows["identity_error"].max() < 1e-9
    distinct = np.array(sorted({tuple(v) for _, v in vectors}))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    assert set(rows["n"]) == {n}
    by_id = dict(vectors)
    for k in range(4):
        own = rows[(rows["component"] == k + 1) & rows["vec_id"].between(6, 999)].set_index("vec_id")
        x = np.array([by_id[i] for i in own.index])
        want = (x - sums / n) @ basis[:, k] / np.sqrt(values[k])
        assert min(np.abs(own["whitened"] - want).max(), np.abs(own["whitened"] + want).max()) < 1e-9
        assert np.allclose(own["explained"], values[k] / values.sum())
        assert [int(d) for d in own["deviation"]] == [int(d) for d in ((n * x - sums) ** 2).sum(axis=1)]


def test_whitening_of_repeated_and_missing_variance(spark):
    # The corners of a cross: two equal variances, and a third dimension without any.
    cross = [(0, [3, 0, 9]), (1, [-3, 0, 9]), (2, [0, 3, 9]), (3, [0, -3, 9]), (4, [0, 3, 9])]
    rows = whitening.whiten_vectors(frame(spark, cross)).toPandas()
    assert sorted(rows["component"].unique()) == [1, 2] and rows["identity_error"].max() < 1e-12
    assert np.allclose(rows["explained"], 0.5)
    same = [(i, [5, 5]) for i in range(4)]
    assert whitening.whiten_vectors(frame(spark, same)).count() == 0
    assert whitening.whiten_vectors(frame(spark, [])).count() == 0
    huge = [(0, [2.0 ** 60, 1]), (1, [-2.0 ** 60, 1]), (2, [0, 4])]
    assert whitening.whiten_vectors(frame(spark, huge)).toPandas()["identity_error"].max() < 1e-9


def test_characteristic_polynomial(spark):
    rng = np.random.default_rng(3)
    rows = vector_sums.to_whole(rng.integers(-10 ** 6, 10 ** 6, (9, 7)))
    matrix = rows.T @ rows
    found = whitening.characteristic_polynomial(spark, matrix)
    power, want = vector_sums.to_whole(np.eye(7, dtype=int)), [1]
    for k in range(1, 8):  # Faddeev and LeVerrier's recurrence, in whole numbers
        power = matrix @ power
        want.append(-int(np.trace(power)) // k)
        power = power + want[-1] * vector_sums.to_whole(np.eye(7, dtype=int))
    assert found == want[::-1]
    # (x - 2)^2 (x - 5) x
    roots = whitening.largest_roots([0, -20, 24, -9, 1], 4)
    assert [(r / 2 ** whitening.ROOT_BITS, n) for r, n in roots] == [(5, 1), (2, 2)]


def plain_clusters(rows, clusters, rounds):
    """Lloyd's rounds in plain Python."""
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[v for _, v in rows if nearest(v)[1] == k] for k in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return centres, [(i, *nearest(v)) for i, v in rows]


@pytest.mark.parametrize("scale", [1, 2 ** 40])
def test_clusters_equal_plain_rounds(spark, vectors, scale):
    rows = [(i, [x * scale for x in v]) for i, v in vectors]
    centres, want = plain_clusters(rows, 5, 4)
    got = filtered_clustering.cluster_vectors(frame(spark, rows + [(7, None)]), 5, 4, leading=2).toPandas()
    assert (sorted((-1 if i != i else int(i), int(d), k) for i, d, k in
                   zip(got["vec_id"], got["distance"], got["cluster"]))
            == sorted((-1 if i is None else i, d, k) for i, d, k in want))
    for k, own in got.groupby("cluster"):
        assert set(own["centroid_sha256"]) == {hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()}
        assert set(own["cluster_inertia"]) == {sum(map(int, own["distance"]))}
    assert set(got["inertia"]) == {sum(map(int, got["distance"]))}


def test_few_and_equal_vectors(spark):
    same = [(i, [1, 2]) for i in range(20)]
    assert {r.cluster for r in filtered_clustering.cluster_vectors(frame(spark, same)).collect()} == {0}
    assert filtered_clustering.cluster_vectors(frame(spark, same[:3])).count() == 3
    assert filtered_clustering.cluster_vectors(frame(spark, [])).count() == 0


def test_rotated_filter_skips_far_centres():
    rng = np.random.default_rng(1)
    centres = np.floor(rng.normal(size=(8, 32)) * 1000)
    rows = np.floor(np.repeat(centres, 100, axis=0) + rng.normal(size=(800, 32)) * 50)
    whole = vector_sums.to_whole(np.hstack([np.ones((800, 1)), rows]))
    rotation = filtered_clustering.Rotation(whole.T @ whole, 8)
    cluster, _, compared = filtered_clustering.nearest(rows, rotation(rows), centres, rotation(centres))
    assert (cluster == np.repeat(np.arange(8), 100)).all() and compared == len(rows)


def test_whole_vectors(spark):
    odd = spark.createDataFrame([([0.5, -0.5],), ([float("nan")],), ([None, 1.0],), (None,), ([],), ([1e300],)],
                                "v array<float>")
    got = [r[0] for r in odd.select(whole_vector(F.col("v"), 3)).collect()]
    assert got == [[1, -2], None, None, None, [], None]
