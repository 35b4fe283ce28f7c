"""Cluster vectors around centroids with exact integer distances.

Every vector keeps its dot product with each centroid. When the centroids move,
only the components that changed are multiplied again and added to the stored
products; the nearest centroid then follows from them and two sums of squares.
Integers make every step exact, so results do not depend on how the rows are
partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir

#: Components beyond this size could overflow a 64-bit squared distance.
LARGEST = 1 << 26
#: Vectors that numpy works on at once.
SLICE_ROWS = 16384


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """Vectors of exactly ``dims`` finite components as integers floor(scale * x); columns vec_id, x."""
    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    limit = F.lit(float("inf"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != limit))
    whole = F.transform("v", lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(F.raise_error(F.lit(f"a component times {scale} is {LARGEST} or more"))).cast("int"))
    return named.filter((F.size("v") == dims) & finite).select("vec_id", whole.alias("x"))


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:id``, in the order of that hash."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.x for r in whole.select(key.alias("key"), "x").orderBy("key", "x").limit(k).collect()], np.int64)


def moved_products(x: np.ndarray, dots: np.ndarray, change: np.ndarray) -> np.ndarray:
    """``dots`` after the centroids moved by ``change``; only components that changed are read."""
    dots = dots.copy()
    for k in np.flatnonzero(change.any(axis=1)):
        own = np.flatnonzero(change[k])
        dots[:, k] += x[:, own] @ change[k, own]
    return dots


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.reshape(-1), kind))


def _reassign(state: DataFrame, centroids: np.ndarray, change: np.ndarray, folder: str) -> DataFrame:
    """Write ``state`` with current dot products, nearest centroid and squared distance, and read it back."""
    squares, (k, dims) = (centroids**2).sum(axis=1), centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                x = _matrix(part.column("x"), dims)
                dots = moved_products(x, _matrix(part.column("dots"), k) if "dots" in part.schema.names else np.zeros((len(x), k), np.int64), change)
                distances = squares - 2 * dots
                nearest = distances.argmin(axis=1)  # the first of equal ones
                distance = distances[np.arange(len(x)), nearest] + (x**2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("x"), _lists(dots, pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "x", "dots", "cluster", "distance"])

    state.mapInArrow(run, f"vec_id {state.schema['vec_id'].dataType.simpleString()}, x array<int>, dots array<long>, cluster int, distance long").write.parquet(folder)
    return state.sparkSession.read.parquet(folder)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the exact floor of their vectors' mean; empty ones stay.

    Every task sums its own vectors first, so at most one row for each cluster and slice is shuffled.
    """
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            order = np.argsort(cluster, kind="stable")
            found, first, counts = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(found):
                sums = np.add.reduceat(_matrix(batch.column("x"), dims)[order], first, axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts), _lists(sums, pa.int64())], ["cluster", "n", "sums"])

    sums = state.select("cluster", "x").mapInArrow(run, "cluster int, n long, sums array<long>")
    exact = [F.sum(F.col("sums")[d].cast("decimal(38,0)")) for d in range(dims)]
    moved = centroids.copy()
    for r in sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("sums")).collect():  # one row for each cluster
        moved[r.cluster] = [int(s) // r.n for s in r.sums]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Nearest of ``k`` centroids for every vector after ``rounds`` moves of the centroids.

    Components x become integers floor(scale * x). Centroids start as the
    ``k`` vectors with the smallest hash of their id, fewer if there are fewer
    vectors. Columns: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distance summed over the cluster and over all), centroid (array).

    One row per usable vector; those that are null, of another length or hold
    null or non-finite components are left out. Repeated rows count each time,
    and of equally near centroids the first is taken. Components too large for
    exact 64-bit distances raise an error. Each round is written to
    spark.checkpoint.dir, so a lost executor repeats only its own tasks.
    """
    spark, target = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    whole_vectors(vectors, id_col, vector_col, dims, scale).write.parquet(f"{target}/vectors")
    state = spark.read.parquet(f"{target}/vectors")
    centroids = first_centroids(state, k, seed).reshape(-1, dims)
    if not len(centroids):
        return state.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "x centroid")
    change = centroids
    for turn in range(rounds):
        state = _reassign(state, centroids, change, f"{target}/{turn}")
        moved = _means(state, centroids)
        centroids, change = moved, moved - centroids
    state = _reassign(state, centroids, change, f"{target}/{rounds}")
    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = spark.createDataFrame([(c, v, sum(inertia.values()), centroids[c].tolist()) for c, v in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings, each centroid named by its digest."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
