"""k-means with a choice of distance, plus cluster inspection.

Assignment uses Euclidean, Manhattan or Chebyshev distance; centres are always
component-wise means. Each Lloyd pass is one scan of the persisted feature
column, packed once into compressed blocks of rows: every task computes nearest centres for a block with
NumPy and reduces them to counts and sums per cluster and slot, which Spark adds
up; the driver collects the new centres. Vectors stay sparse throughout. Assignment for output
is a projection with an Arrow-batched function; neither step shuffles rows.

Two stop rules exist:

* ``keep_last=False``: with C(t+1) the update of C(t), stop at the first t
  where t equals the iteration cap or the mean over centres of the squared
  Euclidean shift is below epsilon, and return C(t) (that last update is not
  applied).
* ``keep_last=True``: apply updates until no centre moved more than epsilon
  (Euclidean) or the cap is reached, keeping the last update.

An empty cluster keeps its centre; equal start centres are allowed (the lower
index wins every tie).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasMaxIter, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import batched as B
from quarry.functions import distances as D
from quarry.functions.roles import unique_name
from quarry.functions.vectors import as_array, as_parts, as_vector
from quarry.operators.tables import with_draw
from quarry.session import spread

Centers = list[list[float]]


def sample_centers(df: DataFrame, k: int, seed: int, features_col: str = "features") -> DataFrame:
    """Exactly ``k`` rows without replacement (all rows if fewer), seeded.

    A seeded draw per row and a distributed top-k: each task keeps its best k
    and only those are merged.
    """
    draw = unique_name(df, "draw")
    return with_draw(df, draw, seed).orderBy(draw).limit(int(k)).drop(draw)


def center_distances(
    df: DataFrame, centers: Centers, key: Sequence[str], features_col: str = "features"
) -> DataFrame:
    """One row per (row, centre): squared Euclidean, Euclidean, Manhattan and Chebyshev distance."""
    f = as_parts(df, features_col)
    per_row = F.arrays_zip(
        B.distances_udf(f, centers, D.SQUARED_EUCLIDEAN).alias("squared_euclidean"),
        B.distances_udf(f, centers, D.MANHATTAN).alias("manhattan"),
        B.distances_udf(f, centers, D.CHEBYSHEV).alias("chebyshev"),
    )
    return df.select(*key, F.posexplode(per_row).alias("cluster", "d")).select(
        *key,
        F.col("cluster").cast("int").alias("cluster"),
        "d.squared_euclidean",
        F.sqrt("d.squared_euclidean").alias("euclidean"),
        "d.manhattan",
        "d.chebyshev",
    )


def assign(
    df: DataFrame,
    centers: Centers,
    distance: str = D.EUCLIDEAN,
    features_col: str = "features",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Append the index of the nearest centre (lowest index on ties); no shuffle."""
    return df.withColumn(prediction_col, B.nearest_udf(as_parts(df, features_col), centers, distance))


def _pass(data: DataFrame, centers: np.ndarray, distance: str, with_sums: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(sizes, new centres) after one assignment pass; an empty cluster keeps its centre."""
    partial = data.mapInArrow(B.partial_sums(centers, distance, with_sums), B.PARTIAL_SCHEMA)
    found = partial.groupBy("cluster", "slot").agg(F.sum("value").alias("value")).toArrow()
    cluster, slot, value = (found.column(c).to_numpy() for c in ("cluster", "slot", "value"))
    sizes, sums = np.zeros(len(centers), np.int64), np.zeros(centers.shape)
    counts = slot < 0
    sizes[cluster[counts]] = value[counts]
    sums[cluster[~counts], slot[~counts]] = value[~counts]
    return sizes, np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)


def _shifts(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Squared Euclidean shift of each centre."""
    return ((old - new) ** 2).sum(axis=1)


def lloyd_update(data: DataFrame, centers: Centers, distance: str = D.EUCLIDEAN, features_col: str = "features") -> DataFrame:
    """One Lloyd step as a table: (cluster, center, size, shift) for every centre."""
    old = np.array(centers, np.float64)
    sizes, new = _pass(data.select(as_parts(data, features_col).alias("f")), old, distance)
    rows = list(zip(range(len(old)), new.tolist(), sizes.tolist(), _shifts(old, new).tolist()))
    return data.sparkSession.createDataFrame(
        rows, "cluster int, center array<double>, size bigint, shift double"
    )


class KMeansRun:
    """Fitted centres, the number of updates applied and the final cluster sizes."""

    def __init__(self, centers: Centers, updates: int, sizes: dict[int, int]) -> None:
        self.centers = centers
        self.updates = updates
        self.sizes = sizes

    def table(self, spark) -> DataFrame:
        rows = [(j, c, self.sizes.get(j, 0)) for j, c in enumerate(self.centers)]
        return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint")


def fit_centers(
    data: DataFrame,
    initial: Centers,
    distance: str = D.EUCLIDEAN,
    epsilon: float = 1e-4,
    max_iter: int = 20,
    keep_last: bool = False,
    features_col: str = "features",
) -> KMeansRun:
    """Run Lloyd passes from ``initial`` under the chosen stop rule (see module doc)."""
    if distance not in D.DISTANCES:
        raise ValueError(f"unknown distance {distance!r}")
    if not initial:
        raise ValueError("no starting centres")
    centers = np.array(initial, np.float64)
    vectors = data.select(as_parts(data, features_col).alias("f"))
    blocks = vectors.mapInArrow(B.packed(centers.shape[1]), B.PACKED_SCHEMA)
    prepared = spread(blocks, counted=vectors).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        updates, sizes = 0, None
        while updates < max_iter:
            counted, new = _pass(prepared, centers, distance)
            shifts = _shifts(centers, new)
            if not keep_last and shifts.mean() < epsilon:
                sizes = counted
                break
            centers = new
            updates += 1
            if keep_last and shifts.max() <= epsilon * epsilon:
                break
        if sizes is None:
            sizes, _ = _pass(prepared, centers, distance, with_sums=False)
        return KMeansRun(centers.tolist(), updates, dict(enumerate(sizes.tolist())))
    finally:
        prepared.unpersist()


def _to_centers(value) -> Centers:
    return [[float(v) for v in c] for c in TypeConverters.toList(value)]


class _MetricKMeansParams(HasFeaturesCol, HasPredictionCol, HasMaxIter, HasSeed):
    k = Param(Params._dummy(), "k", "number of clusters when no centres are given", typeConverter=TypeConverters.toInt)
    epsilon = Param(Params._dummy(), "epsilon", "convergence threshold", typeConverter=TypeConverters.toFloat)
    distanceName = Param(
        Params._dummy(), "distanceName", "euclidean, manhattan or chebyshev", typeConverter=TypeConverters.toString
    )
    initialCenters = Param(
        Params._dummy(), "initialCenters", "starting centres; override k and seed", typeConverter=_to_centers
    )
    keepLast = Param(
        Params._dummy(), "keepLast", "apply the last update (stop when no centre moves)", typeConverter=TypeConverters.toBoolean
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            k=2, seed=20, epsilon=1e-4, maxIter=20, distanceName=D.EUCLIDEAN, keepLast=False,
            featuresCol="features", predictionCol="prediction",
        )


class MetricKMeans(Estimator, _MetricKMeansParams, DefaultParamsReadable, DefaultParamsWritable):
    """k-means estimator with Euclidean, Manhattan or Chebyshev assignment.

    Defaults: k 2, seed 20, epsilon 1e-4, 20 iterations, Euclidean. Given
    ``initialCenters`` override k and seed; otherwise k rows are drawn with the
    seed. Fitting never changes the estimator's parameters.
    """

    @keyword_only
    def __init__(
        self, *, k: int = 2, seed: int = 20, epsilon: float = 1e-4, maxIter: int = 20,
        distanceName: str = D.EUCLIDEAN, initialCenters: Centers | None = None, keepLast: bool = False,
        featuresCol: str = "features", predictionCol: str = "prediction",
    ) -> None:
        super().__init__()
        kwargs = {k_: v for k_, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "MetricKMeansModel":
        features = self.getFeaturesCol()
        if self.isSet(self.initialCenters):
            initial = self.getOrDefault(self.initialCenters)
        else:
            drawn = sample_centers(dataset, self.getOrDefault(self.k), self.getSeed(), features).select(features)
            initial = [r[0] for r in drawn.select(as_array(drawn, features)).collect()]
        run = fit_centers(
            dataset, initial, self.getOrDefault(self.distanceName), self.getOrDefault(self.epsilon),
            self.getMaxIter(), self.getOrDefault(self.keepLast), features,
        )
        model = MetricKMeansModel(centers=run.centers)
        model._set(
            featuresCol=features, predictionCol=self.getPredictionCol(),
            distanceName=self.getOrDefault(self.distanceName), updates=run.updates,
        )
        return model


class MetricKMeansModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted centres; ``transform`` appends the nearest centre to every row."""

    clusterCenters = Param(Params._dummy(), "clusterCenters", "fitted centres", typeConverter=_to_centers)
    distanceName = Param(Params._dummy(), "distanceName", "assignment distance", typeConverter=TypeConverters.toString)
    updates = Param(Params._dummy(), "updates", "Lloyd updates applied", typeConverter=TypeConverters.toInt)

    def __init__(self, centers: Centers | None = None) -> None:
        super().__init__()
        self._setDefault(distanceName=D.EUCLIDEAN, updates=0, featuresCol="features", predictionCol="prediction")
        if centers is not None:
            self._set(clusterCenters=centers)

    def clusterCentersList(self) -> Centers:
        return self.getOrDefault(self.clusterCenters)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assign(
            dataset, self.clusterCentersList(), self.getOrDefault(self.distanceName),
            self.getFeaturesCol(), self.getPredictionCol(),
        )


def cluster_sizes(assigned: DataFrame, k: int, prediction_col: str = "prediction") -> DataFrame:
    """(cluster, size) for clusters 0..k-1, 0 for empty ones; sizes sum to the row count."""
    spark = assigned.sparkSession
    counts = assigned.groupBy(F.col(prediction_col).cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    # k rows on the left; the aggregate has at most k rows.
    return (
        spark.range(k).select(F.col("id").cast("int").alias("cluster"))
        .join(F.broadcast(counts), "cluster", "left")
        .select("cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
    )


def centers_long(spark, centers: Centers) -> DataFrame:
    """(cluster, dim, value): one row per centre and dimension."""
    rows = [(j, i, float(v)) for j, c in enumerate(centers) for i, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, dim int, value double")


def cluster_members(assigned: DataFrame, cluster: int, prediction_col: str = "prediction") -> DataFrame:
    return assigned.filter(F.col(prediction_col) == F.lit(int(cluster))).drop(prediction_col)


def cluster_contains(
    probes: DataFrame,
    members: DataFrame,
    features_col: str = "features",
    prediction_col: str = "prediction",
    output_col: str = "contained_in",
) -> DataFrame:
    """For each probe, the cluster of a member with exactly the same vector, or null.

    Membership, not prediction: the distinct member vectors are joined to the
    probes on all their non-zero slots; equal vectors share a cluster, so at most one
    cluster matches.
    """
    key = ["__size", "__entries"]

    def keyed(df: DataFrame) -> DataFrame:
        parts = as_parts(df, features_col)
        return df.withColumn(key[0], F.coalesce(parts["size"], F.size(parts["values"]))).withColumn(key[1], B.entries_udf(parts))

    known = keyed(members).where(F.col(features_col).isNotNull()).select(*key, F.col(prediction_col).alias(output_col)).dropDuplicates(key)
    return keyed(probes).join(known, key, "left").drop(*key)


def silhouette(assigned: DataFrame, features_col: str = "features", prediction_col: str = "prediction") -> DataFrame:
    """Mean silhouette under squared Euclidean distance; null with fewer than two clusters."""
    spark = assigned.sparkSession
    vec = assigned.select(
        as_vector(assigned, features_col).alias("features"),
        F.col(prediction_col).cast("double").alias("prediction"),
    )
    non_empty = vec.select("prediction").distinct().limit(2).count()
    value = None
    if non_empty >= 2:
        value = float(
            ClusteringEvaluator(
                featuresCol="features", predictionCol="prediction", metricName="silhouette",
                distanceMeasure="squaredEuclidean",
            ).evaluate(vec)
        )
    return spark.createDataFrame([(value,)], T.StructType([T.StructField("silhouette", T.DoubleType())]))
