"""K-means clusters of integer vectors, with most centroids ruled out before any exact distance.

A few vectors serve as pivots. They form a simplex, and a vector's distances to them give its place on top
of that simplex: coordinates along it and a height above it. Of two vectors only the side on which each
height points is unknown, so their distance lies between that of the two places and that of one place and
the other's mirror image. The places are computed once and kept; in each round a vector is compared exactly
only with centroids whose lower bound doesn't exceed the smallest upper bound, nor the exact distance of the
centroid that seems nearest. The bounds are tight near the pivots, so these are the centroids themselves, and
the ones that the first round has moved to their places take over from those it began with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import session
from wareflow.llm import tasks
from wareflow.sources import tables

DIMENSIONS, SCALE = 64, 256
CLUSTERS, ROUNDS, SEED = 40, 5, 2

# Pivots at most, and how high above the others each must stand, as a share of the longest distance.
PIVOTS, LEAST_HEIGHT = 40, 0.05

# Bounds are widened by this share of the distances involved, far more than their rounding errors.
SLACK = 1e-5

# Sums of squared differences of smaller numbers fit into 64 bits.
LARGEST = 2**27


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer matrices."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class Simplex:
    """Pivots chosen from ``points``, and the places of vectors above them."""

    def __init__(self, points: np.ndarray):
        self.pivots = points[:1]
        while True:
            # Coordinates of the other pivots with the first at the origin: a lower triangle.
            away = squared_distances(self.pivots, self.pivots).astype(float)
            self.lengths = away[1:, 0]
            gram = (self.lengths[:, None] + self.lengths - away[1:, 1:]) / 2
            self.inverse = np.linalg.inv(np.linalg.cholesky(gram)) if len(gram) else gram
            heights = self.places(points)[:, -1]
            least = LEAST_HEIGHT * np.sqrt(squared_distances(points, self.pivots).max())
            if len(self.pivots) == PIVOTS or heights.max() <= least:
                break
            self.pivots = np.vstack((self.pivots, points[heights.argmax()]))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector its coordinates along the simplex and, last, its height above it."""
        away = squared_distances(vectors, self.pivots).astype(float)
        along = (away[:, :1] + self.lengths - away[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(0, away[:, 0] - (along * along).sum(1)))
        return np.column_stack((along, height))


def bounds(places: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the distances between all vectors and centroids, given their places."""
    along = sum((places[:, k, None] - centres[:, k]) ** 2 for k in range(places.shape[1] - 1))
    height, other = places[:, -1:], centres[:, -1]
    slack = SLACK * (np.sqrt((places**2).sum(1)).max() + np.sqrt((centres**2).sum(1)).max())
    return np.sqrt(along + (height - other) ** 2) - slack, np.sqrt(along + (height + other) ** 2) + slack


def candidates(vectors: np.ndarray, places: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids may be nearest to which vectors."""
    lower, upper = bounds(places, centres)
    likely = np.sqrt(((vectors - centroids[lower.argmin(1)]) ** 2).sum(1))
    return lower <= np.minimum(upper.min(1), likely)[:, None]


def nearest(vectors: np.ndarray, places: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid; ties go to the smaller number."""
    row, number = np.nonzero(candidates(vectors, places, centroids, centres))
    distance = ((vectors[row] - centroids[number]) ** 2).sum(1)
    order = np.lexsort((number, distance, row))
    best = order[np.unique(row[order], return_index=True)[1]]
    return number[best], distance[best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the integers floor(256 * x), of complete vectors with finite components."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return embeddings.where((F.size("embedding") == DIMENSIONS) & finite).select("vec_id", whole.alias("vector"))


def _placed(vectors: DataFrame, simplex: Simplex, path: str) -> DataFrame:
    """The ``vectors`` with ``place``, written to ``path`` once for all the rounds that use it."""
    schema = f"vec_id {tasks.type_of(vectors, 'vec_id')}, vector array<bigint>, place array<float>"

    def place(batch: pa.RecordBatch) -> Iterator[tuple]:
        found = _matrix(batch.column(1), DIMENSIONS)
        if len(found) and np.abs(found).max() >= LARGEST:
            raise ValueError(f"a component is too large for exact distances: {np.abs(found).max() / SCALE}")
        return zip(batch.column(0).to_pylist(), found, simplex.places(found).astype(np.float32))

    tasks.map_batches(vectors.select("vec_id", "vector"), place, schema).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _sums(placed: DataFrame, centroids: np.ndarray, centres: np.ndarray) -> DataFrame:
    """``cluster``, ``place`` and ``total``: the sum of each component over a cluster's vectors, and their
    number at place ``DIMENSIONS``. A task adds up its own vectors first."""
    width = centres.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), DIMENSIONS)
            cluster, _ = nearest(vectors, _matrix(batch.column(1), width), centroids, centres)
            np.add.at(totals, cluster, np.column_stack((vectors, np.ones(len(vectors), np.int64))))
        cluster, place = np.indices(totals.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, place, totals)], ["cluster", "place", "total"])

    found = placed.select("vector", "place").mapInArrow(run, "cluster int, place int, total long")
    return found.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def _moved(centroids: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Each centroid with vectors becomes the floor of their exact mean."""
    totals = {(row.cluster, row.place): int(row.total) for row in sums.collect()}
    moved = centroids.copy()
    for cluster in range(len(centroids)):
        if count := totals.get((cluster, DIMENSIONS)):
            moved[cluster] = [totals[cluster, k] // count for k in range(DIMENSIONS)]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Group the vectors of ``embeddings`` (``vec_id``, ``embedding``) around ``clusters`` centroids.

    The first centroids are the vectors whose hashed ids come first. Returns ``vec_id``, ``cluster``,
    ``distance`` (squared, to its centroid), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all), and ``centroid_sha256``. Incomplete vectors, with null or non-finite components
    or another length, are left out; an empty table gives no rows. Repeated rows stay repeated and count
    again. A vector without an id is grouped but never a first centroid. With fewer vectors than
    ``clusters`` there are fewer centroids. Equal centroids keep all vectors with the first of them.
    """
    spark = embeddings.sparkSession
    folder = session.new_run_dir(spark, "simplex_clusters")
    vectors = whole_vectors(embeddings)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(by_hash, "vector").limit(clusters).select("vector").collect()
    if not first:
        first = vectors.select("vector").limit(1).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, DIMENSIONS)
    if not len(centroids):
        centroids = np.zeros((1, DIMENSIONS), np.int64)

    simplex = Simplex(centroids)
    placed = _placed(vectors, simplex, f"{folder}/placed")
    for number in range(rounds):
        centroids = _moved(centroids, _sums(placed, centroids, simplex.places(centroids)))
        if number == 0:
            simplex = Simplex(centroids)
            placed = _placed(placed, simplex, f"{folder}/placed_again")
    centres, width = simplex.places(centroids), len(simplex.pivots)

    def assign(batch: pa.RecordBatch) -> Iterator[tuple]:
        found = nearest(_matrix(batch.column(1), DIMENSIONS), _matrix(batch.column(2), width), centroids, centres)
        return zip(batch.column(0).to_pylist(), *(values.tolist() for values in found))

    schema = f"vec_id {tasks.type_of(vectors, 'vec_id')}, cluster int, distance long"
    tasks.map_batches(placed, assign, schema).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    known = [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()]
    of_cluster = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings, to balance or thin out topics."""
    tasks.configure(spark)
    return cluster_vectors(tables.load(spark, tables_dir, "embeddings"))
