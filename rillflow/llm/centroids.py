"""Clusters of vectors around centroids, with the nearest centroid found by the threshold algorithm.

Vectors are scaled to integers, so that every distance and every mean is exact
and no order of adding up changes a result.  Each round sends the centroids, a
table of fixed size, to all tasks; what comes back is one partial sum for each
task, centroid and dimension, however many vectors lie around one centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.tables import checkpointed
from rillflow.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
# Scaled components up to this keep squared distances in 64 bits.
MAX_COMPONENT = 1 << 27
# Numbers that one block of the search holds at a time, about 16 MB.
BLOCK_NUMBERS = 1 << 21


class CentroidLists:
    """Centroids with one list for each dimension, sorted by the value there."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equals the smaller number."""
        count, dimensions = self.centroids.shape
        rows = max(1, BLOCK_NUMBERS // max(1, dimensions * min(count, dimensions)))
        found = [self._search(vectors[i : i + rows]) for i in range(0, len(vectors), rows)]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk all lists outward from the vectors' values, one entry of each list at a time.

        Centroids not met yet are at least as far in every dimension as its
        last entry.  Once the squares of these gaps add up to more than the
        best distance, none of them can be as near, not even equally near.
        """
        count, dimensions = self.centroids.shape
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), count)
        met = np.zeros((len(vectors), count), bool)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in range(dimensions)], axis=1)
        below = above - 1
        walking = np.arange(len(vectors))
        each = np.arange(dimensions)
        for _ in range(count):
            own, up, down = vectors[walking], above[walking], below[walking]
            gap_up = np.where(up < count, self.values[np.minimum(up, count - 1), each] - own, 4 * MAX_COMPONENT)
            gap_down = np.where(down >= 0, own - self.values[np.maximum(down, 0), each], 4 * MAX_COMPONENT)
            rising = gap_up <= gap_down
            next_met = self.order[np.where(rising, up, down), each]
            above[walking] += rising
            below[walking] -= ~rising

            new = np.zeros((len(walking), count), bool)
            new[np.arange(len(walking))[:, None], next_met] = True
            new &= ~met[walking]
            met[walking] |= new
            row, centroid = np.nonzero(new)
            row = walking[row]
            distance = np.square(vectors[row] - self.centroids[centroid]).sum(axis=1)
            # The nearest of this step comes first for each vector, then the smaller number.
            first = np.lexsort((centroid, distance, row))
            row, at = np.unique(row[first], return_index=True)
            distance, centroid = distance[first][at], centroid[first][at]
            nearer = (distance < best[row]) | ((distance == best[row]) & (centroid < number[row]))
            best[row[nearer]], number[row[nearer]] = distance[nearer], centroid[nearer]

            frontier = np.square(np.minimum(gap_up, gap_down)).sum(axis=1)
            walking = walking[(frontier <= best[walking]) & ~met[walking].all(axis=1)]
            if not len(walking):
                break
        return number, best


def scaled_vectors(
    table: DataFrame, id_column: str, vector_column: str, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """``(id, vector)`` of the vectors with ``dimensions`` finite components, as ``floor(scale * x)``.

    Others are left out: null vectors, those of another length, and those with
    a null, a NaN or an infinity.  A component too large for exact distances
    (beyond 524,288 at the usual scale) is an error.
    """

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        too_large = F.raise_error(F.lit(f"a component is beyond {MAX_COMPONENT} after scaling by {scale}"))
        return F.when(F.abs(x * scale) < MAX_COMPONENT, F.floor(x * scale).cast("int")).otherwise(too_large)

    vectors = table.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    usable = (F.size("vector") == dimensions) & F.forall("vector", finite)
    return vectors.where(F.coalesce(usable, F.lit(False))).select("id", F.transform("vector", whole).alias("vector"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 with ``seed``, in that order; fewer if there are fewer.

    Vectors with a null id come last.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the whole part of its vectors' exact mean; one without vectors stays."""
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        totals, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            rows = _matrix(batch["vector"], dimensions)
            number, _ = lists.nearest(rows)
            np.add.at(totals, number, rows)
            sizes += np.bincount(number, minlength=count)
        cluster, dimension = np.nonzero(np.broadcast_to(sizes[:, None] > 0, totals.shape))
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": cluster,
                "dimension": dimension,
                "total": totals[cluster, dimension],
                "size": sizes[cluster],
            }
        )

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, dimension long, total long, size long")
    sums = parts.groupBy("cluster", "dimension").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("size").alias("size")
    )
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row.dimension] = int(row.total) // row["size"]
    return moved


def fit(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centroids of ``(id, vector)`` after ``rounds`` of assigning and moving, one row for each."""
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(id, cluster, distance)``: the nearest centroid of every vector and the squared distance to it."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            number, distance = lists.nearest(_matrix(batch["vector"], centroids.shape[1]))
            found = [batch["id"], pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(found, ["id", "cluster", "distance"])

    return vectors.mapInArrow(of, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the spread of its cluster and of all, and its centroid's digest."""
    vectors = checkpointed(scaled_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding"))
    centroids = fit(vectors)
    found = assign(vectors, centroids)
    spread = {row.cluster: row.spread for row in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    clusters = spark.createDataFrame(
        [
            (number, spread[number], sum(spread.values()), sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
            for number in spread
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
