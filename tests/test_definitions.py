"""Built-in estimators checked against the definitions the jobs promise."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from quarry.operators import kmeans as K


def _silhouette(x, labels):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(2)
    out = []
    for i, c in enumerate(labels):
        own = labels == c
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == o].mean() for o in set(labels) if o != c)
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_matches_definition(spark):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(0, 1, (12, 2)), rng.normal(4, 1, (9, 2)), [[20.0, 20.0]], rng.normal(0, 1, (2, 2))])
    labels = np.array([0] * 12 + [1] * 9 + [2] + [1, 1])
    df = spark.createDataFrame(
        [([float(v) for v in row], int(c)) for row, c in zip(x, labels)], "features array<double>, prediction int"
    )
    got = K.silhouette(df).first()["silhouette"]
    assert abs(got - _silhouette(x, labels)) < 1e-9


def test_pca_projects_uncentred_rows_on_top_axes(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4)) @ np.diag([5.0, 3.0, 1.0, 0.2]) + 10.0
    df = spark.createDataFrame([([float(v) for v in row],) for row in x], "f array<double>").select(
        array_to_vector("f").alias("features")
    )
    model = PCA(k=3, inputCol="features", outputCol="pca").fit(df)
    got = np.array([r[0] for r in model.transform(df).select(vector_to_array(F.col("pca"))).collect()])
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False, ddof=1))
    axes = vectors[:, np.argsort(values)[::-1][:3]]
    want = x @ axes
    for j in range(3):
        assert np.allclose(got[:, j], want[:, j], atol=1e-6) or np.allclose(got[:, j], -want[:, j], atol=1e-6)
