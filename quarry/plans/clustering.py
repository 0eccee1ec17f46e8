"""Clustering jobs on prepared connection, heart examination and subscriber vectors.

The hand-written k-means starts from rows at fixed positions of a prepared
table ordered by its key, or from seeded sampled rows; the built-in k-means
starts at random. Fitted centres are model state and are shared by the jobs
that inspect the clustering (sizes, members, membership of new vectors,
silhouette).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import batched as B
from quarry.functions import distances as D
from quarry.functions.roles import numeric_columns, symbolic_columns
from quarry.functions.vectors import as_array, as_parts
from quarry.operators import encode as E
from quarry.operators import kmeans as K
from quarry.operators.cluster_count import choose_cluster_count
from quarry.operators.tables import rows_at
from quarry.plans.staging import CONNECTIONS, HEART_EXAMS, SUBSCRIBERS, TableSpec, staged
from quarry.session import fresh_path, memoized, read_table, spread, table_version
from quarry.sources.files import export_cluster_vectors as write_vector_lines

CONNECTION_START = [1, 2, 22, 100]
HEART_START = [2, 50]


def prepared_vectors(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """(key, features vector) of the prepared clustering table of ``spec``."""
    return staged(spark, data_dir, spec, False).read(spark)


def start_centers(spark: SparkSession, data_dir: str, spec: TableSpec, positions: list[int]) -> K.Centers:
    """Vectors at zero-based ``positions`` of the prepared table ordered by its key."""

    def build() -> K.Centers:
        prepared = prepared_vectors(spark, data_dir, spec)
        picked = rows_at(prepared, positions, [spec.key]).select("position", as_array(prepared, "features").alias("f"))
        found = {int(r["position"]): [float(v) for v in r["f"]] for r in picked.collect()}
        missing = [p for p in positions if p not in found]
        if missing:
            raise ValueError(f"the prepared {spec.name} table has no row at positions {missing}")
        return [found[p] for p in positions]

    return memoized(spark, ("start", table_version(spark, data_dir, spec.name), tuple(positions)), build)


def fitted_run(
    spark: SparkSession, data_dir: str, spec: TableSpec, positions: list[int], distance: str,
    max_iter: int, keep_last: bool,
) -> K.KMeansRun:
    def build() -> K.KMeansRun:
        initial = start_centers(spark, data_dir, spec, positions)
        data = prepared_vectors(spark, data_dir, spec)
        return K.fit_centers(data, initial, distance, 1e-4, max_iter, keep_last)

    key = ("kmeans", table_version(spark, data_dir, spec.name), tuple(positions), distance, max_iter, keep_last)
    return memoized(spark, key, build)


def _connection_centers(spark: SparkSession, data_dir: str) -> K.Centers:
    return fitted_run(spark, data_dir, CONNECTIONS, CONNECTION_START, D.EUCLIDEAN, 5, False).centers


def _heart_centers(spark: SparkSession, data_dir: str) -> K.Centers:
    return fitted_run(spark, data_dir, HEART_EXAMS, HEART_START, D.EUCLIDEAN, 10, False).centers


def _arrays(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, vector_to_array(F.col("features"), "float64").alias("features"))


# --- building blocks on prepared connection vectors -------------------------------------------


def sample_centers(spark: SparkSession, data_dir: str, k: int = 23, seed: int = 1) -> DataFrame:
    """Exactly k prepared connection rows drawn without replacement."""
    prepared = prepared_vectors(spark, data_dir, CONNECTIONS)
    return _arrays(K.sample_centers(prepared, k, seed), ["conn_id"])


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = start_centers(spark, data_dir, CONNECTIONS, CONNECTION_START)
    return K.center_distances(prepared_vectors(spark, data_dir, CONNECTIONS), centers, ["conn_id"])


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = start_centers(spark, data_dir, CONNECTIONS, CONNECTION_START)
    prepared = prepared_vectors(spark, data_dir, CONNECTIONS)
    f = as_parts(prepared, "features")
    return prepared.select(
        "conn_id",
        B.nearest_udf(f, centers, D.EUCLIDEAN).alias("euclidean_cluster"),
        B.nearest_udf(f, centers, D.MANHATTAN).alias("manhattan_cluster"),
        B.nearest_udf(f, centers, D.CHEBYSHEV).alias("chebyshev_cluster"),
    )


def update_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = start_centers(spark, data_dir, CONNECTIONS, CONNECTION_START)
    return K.lloyd_update(prepared_vectors(spark, data_dir, CONNECTIONS), centers, D.EUCLIDEAN)


# --- full runs -----------------------------------------------------------------------------------


def _run_table(spark, data_dir, spec, positions, distance, max_iter, keep_last) -> DataFrame:
    return fitted_run(spark, data_dir, spec, positions, distance, max_iter, keep_last).table(spark)


def kmeans_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_table(spark, data_dir, CONNECTIONS, CONNECTION_START, D.MANHATTAN, 20, False)


def kmeans_chebyshev(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_table(spark, data_dir, CONNECTIONS, CONNECTION_START, D.CHEBYSHEV, 20, False)


def connection_kmeans_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_table(spark, data_dir, CONNECTIONS, CONNECTION_START, D.EUCLIDEAN, 5, False)


def connection_kmeans_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_table(spark, data_dir, CONNECTIONS, CONNECTION_START, D.EUCLIDEAN, 30, True)


def heart_kmeans_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_table(spark, data_dir, HEART_EXAMS, HEART_START, D.EUCLIDEAN, 10, False)


def heart_kmeans_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_table(spark, data_dir, HEART_EXAMS, HEART_START, D.EUCLIDEAN, 10, True)


def connection_chebyshev_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-written k-means, k 23, seed 1, Chebyshev assignment, 30 iterations, sampled start."""
    prepared = prepared_vectors(spark, data_dir, CONNECTIONS)
    model = K.MetricKMeans(k=23, seed=1, maxIter=30, distanceName=D.CHEBYSHEV).fit(prepared)
    return _model_report(model.transform(prepared), model.clusterCentersList())


def kmeans_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the k-means stage from heart rows 2 and 50, save it, load it by path and apply it."""
    initial = start_centers(spark, data_dir, HEART_EXAMS, HEART_START)
    prepared = prepared_vectors(spark, data_dir, HEART_EXAMS)
    model = K.MetricKMeans(initialCenters=initial, maxIter=20, epsilon=1e-4, distanceName=D.EUCLIDEAN).fit(prepared)
    path = fresh_path(spark, "kmeans-model")
    model.write().overwrite().save(path)
    loaded = K.MetricKMeansModel.load(path)
    return _arrays(loaded.transform(prepared), ["exam_id", "prediction"]).select("exam_id", "features", "prediction")


# --- inspecting the connection clustering ----------------------------------------------------------


def _assigned_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.assign(prepared_vectors(spark, data_dir, CONNECTIONS), _connection_centers(spark, data_dir))


def _encoded_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out connections encoded with the clustering encoders (unseen values give zeros);
    rows with a missing feature are quarantined."""
    encoder = E.with_unseen(staged(spark, data_dir, CONNECTIONS, False).encoder(), "zeros")
    holdout = read_table(spark, data_dir, "connections_holdout")
    numeric = numeric_columns(holdout, exclude={CONNECTIONS.key})
    symbolic = symbolic_columns(holdout, exclude={CONNECTIONS.key})
    kept, _ = E.split_quarantine(holdout, numeric + symbolic)
    return E.encode(encoder, kept, [CONNECTIONS.key])


def cluster_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = _connection_centers(spark, data_dir)
    return K.assign(_encoded_holdout(spark, data_dir), centers).select("conn_id", "prediction")


def cluster_members(spark: SparkSession, data_dir: str, cluster: int = 0) -> DataFrame:
    return _arrays(K.cluster_members(_assigned_connections(spark, data_dir), cluster), ["conn_id"])


def cluster_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = _encoded_holdout(spark, data_dir)
    return K.cluster_contains(probes, _assigned_connections(spark, data_dir)).select("conn_id", "contained_in")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = _connection_centers(spark, data_dir)
    return K.cluster_sizes(_assigned_connections(spark, data_dir), len(centers))


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.centers_long(spark, _connection_centers(spark, data_dir))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.silhouette(_assigned_connections(spark, data_dir))


# --- experiments and reports ---------------------------------------------------------------------------

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)


def _model_report(assigned: DataFrame, centers: K.Centers) -> DataFrame:
    """(cluster, size, center) for every centre, 0 for empty clusters."""
    sizes = {r["cluster"]: r["size"] for r in K.cluster_sizes(assigned, len(centers)).collect()}
    spark = assigned.sparkSession
    return spark.createDataFrame(
        [(j, int(sizes.get(j, 0)), [float(v) for v in c]) for j, c in enumerate(centers)], REPORT_SCHEMA
    )


def builtin_kmeans(prepared: DataFrame, k: int, seed: int, max_iter: int) -> tuple[DataFrame, K.Centers]:
    """Built-in Euclidean k-means from a random start; returns assignments and centres."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="random", featuresCol="features").fit(spread(prepared))
    centers = [[float(v) for v in c] for c in model.clusterCenters()]
    return model.transform(prepared), centers


def connection_kmeans_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_vectors(spark, data_dir, CONNECTIONS)
    assigned, centers = builtin_kmeans(prepared, 8, 10, 10)
    return _model_report(assigned, centers)


def subscriber_kmeans_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_vectors(spark, data_dir, SUBSCRIBERS)
    assigned, centers = builtin_kmeans(prepared, 4, 10, 20)
    return _model_report(assigned, centers)


def _report(assigned: DataFrame, centers: K.Centers) -> DataFrame:
    """Cluster count, silhouette, sizes and centres, one row per cluster."""
    score = K.silhouette(assigned).first()["silhouette"]
    base = _model_report(assigned, centers)
    return base.select(
        F.lit(len(centers)).cast("int").alias("n_clusters"),
        F.lit(score).cast("double").alias("silhouette"),
        "cluster", "size", "center",
    )


def _numeric_vectors(df: DataFrame, key: str) -> DataFrame:
    """Strings dropped, numeric columns (key excluded) as vectors; incomplete rows quarantined."""
    numeric = numeric_columns(df, exclude={key})
    return E.prepare(df, [key], numeric, [], symbolic_first=False).prepared


def clustering_report(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 10) -> DataFrame:
    """Raw subscribers to a built-in k-means report (random start)."""
    prepared = _numeric_vectors(read_table(spark, data_dir, "subscribers"), SUBSCRIBERS.key)
    assigned, centers = builtin_kmeans(prepared, k, seed, 20)
    return _report(assigned, centers)


def cluster_count_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers clustered with every count from 2 to 10; the count with the best silhouette is marked."""
    prepared = _numeric_vectors(read_table(spark, data_dir, "subscribers"), SUBSCRIBERS.key)
    return choose_cluster_count(prepared, range(2, 11), seed=10, max_iter=20)


def metric_clustering_report(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 20, distance: str = D.MANHATTAN
) -> DataFrame:
    """Raw heart examinations to a hand-written k-means report (sampled start, chosen distance)."""
    prepared = _numeric_vectors(read_table(spark, data_dir, "heart_exams"), HEART_EXAMS.key)
    model = K.MetricKMeans(k=k, seed=seed, distanceName=distance).fit(prepared)
    return _report(model.transform(prepared), model.clusterCentersList())


# --- storing and exporting assignments ----------------------------------------------------------------------

ASSIGNMENT_SCHEMA = "exam_id bigint, features vector, prediction int"


def _assigned_heart(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.assign(prepared_vectors(spark, data_dir, HEART_EXAMS), _heart_centers(spark, data_dir))


def export_cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustered heart vectors as text lines in one file; returns the lines read back."""
    path = fresh_path(spark, "cluster-lines")
    write_vector_lines(_assigned_heart(spark, data_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def assignments_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart assignments and centres stored as JSON lines (overwriting) and read back with schemas."""
    from pyspark.ml.linalg import VectorUDT

    path = fresh_path(spark, "assignments")
    assigned = _assigned_heart(spark, data_dir).select("exam_id", "features", "prediction")
    assigned.write.mode("overwrite").json(f"{path}/assignments")
    centers = K.centers_long(spark, _heart_centers(spark, data_dir))
    centers.write.mode("overwrite").json(f"{path}/centers")
    schema = T.StructType(
        [
            T.StructField("exam_id", T.LongType()),
            T.StructField("features", VectorUDT()),
            T.StructField("prediction", T.IntegerType()),
        ]
    )
    loaded = spark.read.schema(schema).json(f"{path}/assignments")
    restored = spark.read.schema("cluster int, dim int, value double").json(f"{path}/centers")
    if not restored.exceptAll(centers).isEmpty() or not centers.exceptAll(restored).isEmpty():
        raise ValueError("the centres read back differ from those saved")
    return _arrays(loaded, ["exam_id", "prediction"]).select("exam_id", "features", "prediction")
