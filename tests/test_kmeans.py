"""k-means against a NumPy brute force, for all distances and both stop rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import batched as B
from quarry.functions import distances as D
from quarry.operators import kmeans as K


def _nearest(x, c, name):
    diff = x[:, None, :] - c[None, :, :]
    if name == "euclidean":
        d = (diff**2).sum(2)
    elif name == "manhattan":
        d = np.abs(diff).sum(2)
    else:
        d = np.abs(diff).max(2)
    return d.argmin(1)


def _lloyd(x, c0, name, eps, cap, keep_last):
    c = c0.copy()
    t = 0
    while t < cap:
        idx = _nearest(x, c, name)
        new = np.array([x[idx == j].mean(0) if (idx == j).any() else c[j] for j in range(len(c))])
        if keep_last:
            moved = ((new - c) ** 2).sum(1).max()
            c, t = new, t + 1
            if moved <= eps * eps:
                break
        else:
            if ((new - c) ** 2).sum(1).mean() < eps:
                break
            c, t = new, t + 1
    return c


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(m, 1.0, size=(60, 3)) for m in (0, 5, 10)]).round(1)
    x = np.vstack([x, x[:5]])  # repeated rows
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id bigint, features array<double>")
    return x, df


@pytest.mark.parametrize("name", ["euclidean", "manhattan", "chebyshev"])
@pytest.mark.parametrize("keep_last", [False, True])
def test_fit_matches_brute_force(points, name, keep_last):
    x, df = points
    start = x[[1, 2, 100]]
    run = K.fit_centers(df, start.tolist(), name, 1e-4, 7, keep_last)
    want = _lloyd(x, start, name, 1e-4, 7, keep_last)
    assert np.allclose(np.array(run.centers), want, atol=1e-9)
    sizes = np.bincount(_nearest(x, want, name), minlength=3)
    assert [run.sizes.get(j, 0) for j in range(3)] == sizes.tolist()


def test_zero_iterations_and_empty_cluster(points):
    x, df = points
    start = [[0.0, 0.0, 0.0], [0.0, 0.0, 0.0], [1000.0, 1000.0, 1000.0]]
    assert K.fit_centers(df, start, "euclidean", 1e-4, 0).centers == start
    run = K.fit_centers(df, start, "euclidean", 1e-4, 1)
    # The first pass gives every row to centre 0 (ties go to the lowest index),
    # so the empty centres 1 and 2 keep their places.
    assert run.centers[1] == start[1] and run.centers[2] == start[2]
    assert np.allclose(run.centers[0], x.mean(0))
    assert run.sizes.get(2, 0) == 0


def test_batched_kernels_agree_with_expressions(points):
    x, df = points
    centers = x[[0, 70, 150]].tolist()
    for name in D.DISTANCES:
        a = df.select(B.nearest_udf(F.col("features"), centers, name).alias("p")).collect()
        b = df.select(D.nearest_center(F.col("features"), centers, name).alias("p")).collect()
        assert [r.p for r in a] == [r.p for r in b]
    got = K.center_distances(df, centers, ["id"]).filter("id = 3").orderBy("cluster").collect()
    for row, c in zip(got, centers):
        d = x[3] - np.array(c)
        assert np.isclose(row["squared_euclidean"], (d**2).sum())
        assert np.isclose(row["manhattan"], np.abs(d).sum()) and np.isclose(row["chebyshev"], np.abs(d).max())


def test_estimator_save_load_and_sizes(spark, points, tmp_path):
    x, df = points
    model = K.MetricKMeans(initialCenters=x[[1, 2, 100]].tolist(), maxIter=10, distanceName="manhattan").fit(df)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    loaded = K.MetricKMeansModel.load(path)
    assert loaded.clusterCentersList() == model.clusterCentersList()
    out = loaded.transform(df)
    assert out.columns == ["id", "features", "prediction"]
    sizes = K.cluster_sizes(out, 3).collect()
    assert sum(r["size"] for r in sizes) == df.count()
    drawn = K.MetricKMeans(k=4, seed=1).fit(df)
    assert len(drawn.clusterCentersList()) == 4


def test_silhouette_and_contains(spark, points):

    x, df = points
    assigned = K.assign(df, x[[1, 70, 150]].tolist())
    value = K.silhouette(assigned).first()["silhouette"]
    assert 0.5 < value <= 1.0
    one = K.assign(df, [[0.0, 0.0, 0.0]])
    assert K.silhouette(one).first()["silhouette"] is None
    probes = spark.createDataFrame([(1, [float(v) for v in x[4]]), (2, [99.0, 99.0, 99.0])], "id bigint, features array<double>")
    got = dict(map(tuple, K.cluster_contains(probes, assigned).select("id", "contained_in").collect()))
    assert got[2] is None and got[1] == assigned.filter("id = 4").first()["prediction"]


def test_contains_never_widens_sparse_vectors(spark):
    width = 2_000_000_000
    vectors = [(1, Vectors.sparse(width, {3: 1.0})), (2, Vectors.sparse(width, [3, 5], [1.0, 0.0])), (3, Vectors.sparse(width, {4: 1.0})), (4, None)]
    probes = spark.createDataFrame(vectors, T.StructType().add("id", T.IntegerType()).add("features", VectorUDT()))
    members = probes.where("id in (1, 4)").select("features", F.lit(7).alias("prediction"))
    assert dict(map(tuple, K.cluster_contains(probes, members).select("id", "contained_in").collect())) == {1: 7, 2: 7, 3: None, 4: None}


@pytest.mark.parametrize("name", ["euclidean", "squared_euclidean", "manhattan", "chebyshev"])
def test_kernel_matches_whole_differences(name):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(500, 7))
    c = rng.normal(size=(4, 7))
    apart = np.abs(x[:, None] - c[None])
    squared = (apart**2).sum(2)
    want = {"euclidean": np.sqrt(squared), "squared_euclidean": squared, "manhattan": apart.sum(2), "chebyshev": apart.max(2)}
    assert np.allclose(B.distances(x, c, name), want[name], rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("name", ["euclidean", "squared_euclidean", "manhattan", "chebyshev"])
def test_sparse_rows_match_whole_differences(name):
    rng = np.random.default_rng(5)
    x = np.where(rng.random((300, 200)) < 0.1, rng.choice([1.0, -1.0, 0.25, 4e9], (300, 200)), 0.0)
    x[7], x[8] = 0.0, x[9]
    c = np.vstack([x[:40].mean(0), x[40:90].mean(0), x[9], x[9], np.zeros(200)])
    apart = np.abs(x[:, None] - c[None])
    squared = (apart**2).sum(2)
    want = {"euclidean": np.sqrt(squared), "squared_euclidean": squared, "manhattan": apart.sum(2), "chebyshev": apart.max(2)}
    got = B.distances(x, c, name)
    assert np.allclose(got, want[name], rtol=1e-9, atol=1e-6)
    assert (got[:, 2] == got[:, 3]).all()  # equal centres stay tied


def test_dense_and_sparse_vectors_mix(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(0, Vectors.dense(0.0, 2.0, 0.0)), (1, Vectors.sparse(3, {1: 2.0})), (2, Vectors.sparse(3, {})), (3, Vectors.dense(0.0, 0.0, 9.0))]
    df = spark.createDataFrame(rows, ["id", "features"])
    for name in D.DISTANCES:
        assigned = K.assign(df, [[0.0, 0.0, 0.0], [0.0, 2.0, 0.0], [0.0, 0.0, 8.0]], name)
        assert [r["prediction"] for r in assigned.orderBy("id").collect()] == [1, 1, 0, 2]
    with pytest.raises(Exception, match="4 components"):
        K.assign(df, [[0.0] * 4]).collect()


def test_chebyshev_sorts_only_slots_that_can_matter(monkeypatch):
    width, sorted_slots, argsort = 50_000, [], np.argsort
    rows, centers = np.zeros((3, width)), np.full((2, width), 0.001)
    rows[:, 0], centers[:, 0], centers[1, 7] = [5.0, 6.0, 9.0], [2.0, 8.0], 3.0
    monkeypatch.setattr(B.np, "argsort", lambda a, **how: sorted_slots.append(len(a)) or argsort(a, **how))
    assert B.distances(rows, centers, "chebyshev").tolist() == [[3.0, 3.0], [4.0, 3.0], [7.0, 3.0]]
    assert max(sorted_slots) < 100


def test_packed_rows_take_little_space_and_keep_their_distances():
    rng = np.random.default_rng(3)
    x = np.where(rng.random((4000, 60)) < 0.05, 1.0, 0.0)
    x[:, :8], x[5], x[6] = rng.integers(0, 50, (4000, 8)), 0.0, x[7]
    lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), 60).cast(pa.list_(pa.float64()))
    whole = pa.RecordBatch.from_arrays([lists], names=["f"])
    stored = list(B.packed(60)(iter([whole, whole.slice(0, 0)])))
    assert sum(batch.nbytes for batch in stored) < whole.nbytes / 5
    for name in D.DISTANCES:
        found = [[tuple(row.values()) for batch in B.partial_sums(x[:3], name)(iter(given)) for row in batch.to_pylist()] for given in (stored, [whole])]
        assert found[0] == found[1]
        sizes = [n for _, slot, n in found[0] if slot < 0]
        assert sizes == np.bincount(_nearest(x, x[:3], name), minlength=3).tolist()


def test_copies_have_equal_distances_whatever_rows_are_beside_them(spark):
    row, center = [0.1, 0.7, 0.0, 0.2, 123456.7], [0.3, 0.1, 0.6, 0.9, 7.3]
    beside = [[0.0] * 5] * 30
    df = spark.createDataFrame([(i // 31, x) for i, x in enumerate([row, *beside, *[row] * 31])], "part int, features array<double>")
    found = K.center_distances(df.coalesce(1), [center], ["part"]).union(K.center_distances(df.where("part = 1").coalesce(1), [center], ["part"]))
    assert found.where("chebyshev > 1000").drop("part").distinct().count() == 1
