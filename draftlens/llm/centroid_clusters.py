"""K-means clusters of vectors in exact integer arithmetic, with most distances ruled out by geometry.

Each vector keeps a lower bound on its distance to every centroid but its own. When centroids move, the
bound must be loosened by as much as any of them can have come closer. All vectors of a cluster lie in a
sphere around its old centroid. In the plane through that centre and the old and new place of another
centroid, the sphere is seen under some angle from halfway between the two places. A vector gets closer by
no more than the length of the move times the cosine of the smallest angle between the move and the
sphere. That is often far less than the whole move, and nothing for centroids that move away.

Only vectors whose distance to their own centroid does not stay below the bound are compared with all
centroids. The driver sees centroids and sums per cluster, never vectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.storage import job_output_path, write_table

#: Scaled components stay below this size, so that squared distances fit 64 bits.
_LARGEST = 1 << 27
_SLACK = 1e-9
_STATE = "vec_id bigint, vector array<int>, cluster int, distance bigint, bound double"


def _scaled(rows: DataFrame, id_column: str, vector_column: str, dimension: int, scale: int) -> DataFrame:
    """Usable vectors as integers: the components times ``scale``, rounded down."""
    vector = F.col(vector_column)
    usable = (F.size(vector) == dimension) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))

    def whole(x):
        scaled = x.cast("double") * scale
        fits = F.abs(scaled) < F.lit(_LARGEST)
        return F.when(fits, F.floor(scaled)).otherwise(F.raise_error(F.lit("a vector component is too large"))).cast("int")

    return rows.where(F.coalesce(usable, F.lit(False))).select(F.col(id_column).cast("bigint").alias("vec_id"), F.transform(vector, whole).alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row per vector, one column per centroid."""
    return (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * (vectors @ centroids.T)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, how much closer any other centroid can have come to a vector within ``radius`` of the old centroid."""
    result = np.zeros(len(old))
    for i in range(len(old)):
        for j in range(len(old)):
            move = (new[j] - old[j]).astype(float)
            length = float(np.linalg.norm(move))
            if i == j or not length:
                continue
            across = old[i] - (old[j] + new[j]) / 2
            away = float(np.linalg.norm(across))
            angle = 0.0
            if away > radius[i]:
                angle = math.acos(np.clip(across @ move / (away * length), -1, 1)) - math.asin(radius[i] / away)
            result[i] = max(result[i], length * math.cos(max(0.0, min(angle, math.pi / 2))))
    return result


def _assigned(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """The vectors with their nearest centroid; without ``loosened`` bounds all distances are computed."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            if loosened is None:
                cluster, distance = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
                bound = np.full(len(vectors), -1.0)
            else:
                cluster = batch.column("cluster").to_numpy().copy()
                bound = batch.column("bound").to_numpy() - loosened[cluster]
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            open_ = np.flatnonzero(np.sqrt(distance) >= bound - _SLACK * (1 + np.abs(bound)))
            if len(open_):
                all_distances = squared_distances(vectors[open_], centroids)
                nearest = all_distances.argmin(axis=1)
                rows = np.arange(len(open_))
                cluster[open_], distance[open_] = nearest, all_distances[rows, nearest]
                others = all_distances.astype(float)
                others[rows, nearest] = np.inf
                bound[open_] = np.sqrt(others.min(axis=1))
            columns = [batch.column("vec_id"), batch.column("vector"), *map(pa.array, (cluster, distance, bound))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cluster", "distance", "bound"])

    return state.mapInArrow(assign, _STATE)


def cluster_vectors(
    rows: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimension: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Assign every usable vector to one of ``clusters`` centroids after ``rounds`` of moving them.

    Components are multiplied by ``scale`` and rounded down, and everything after that is exact. Vectors
    that are null, of another length than ``dimension``, or hold a null or non-finite number are left out;
    a component of 2^27 or more after scaling is an error. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:id``; of rows that share an id, the smaller vector comes first. Ties go to
    the centroid with the smaller number. A centroid moves to the mean of its vectors, rounded down, and
    one without vectors stays. Fewer vectors than ``clusters`` give fewer centroids, and none no rows.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all), and ``centroid_sha256`` of the centroid's comma-joined components.
    """
    spark = rows.sparkSession
    vectors = _scaled(rows, id_column, vector_column, dimension, scale)
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(code, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimension)
    state, loosened = vectors, None
    for step in range(rounds + 1):
        state = write_table(_assigned(state, centroids, loosened), job_output_path(spark, "vector_clusters"))
        if step == rounds:
            break
        sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(dimension)]
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for row in state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"), *sums).collect():
            moved[row.cluster] = [row[f"s{i}"] // row.n for i in range(dimension)]
            radius[row.cluster] = math.sqrt(row.farthest)
        centroids, loosened = moved, loosening(centroids, moved, radius)

    inertia = {r.cluster: r.distance for r in state.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = [(i, inertia[i], sum(inertia.values()), digests[i]) for i in inertia]
    # One row per centroid, so it always fits every task.
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return state.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
