"""Nearest neighbours by NN-descent and greedy search of the neighbour graph.

The graph starts from blocks of vectors that lie on the same side of random planes. Then each vector
introduces its neighbours to each other, in repeated Spark joins, because a neighbour's neighbour is
likely a neighbour. A query walks the graph from where it stands, always on to the neighbours of the
nearest vectors found. The graph is built on vectors rounded to one byte per component, each in steps
of its own size, so that short vectors keep their detail beside long ones. The distances of a search
are those of the original vectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow import session
from wareflow.llm import tasks
from wareflow.sources import tables

NEIGHBOURS = 10
QUERY_EVERY = 100

# Neighbours per vector in the graph, rounds of introductions, and introductions kept per vector
# in each neighbourhood.
GRAPH_DEGREE, DESCENT_ROUNDS, KEPT_INTRODUCTIONS = 32, 4, 8

# Sets of planes for the first graph, planes in each, and vectors compared with each other.
PLANE_SETS, PLANES, BLOCK = 4, 16, 256

# Vectors that a search keeps in view, and its steps.
BEAM, SEARCH_STEPS = 250, 5

# Accuracy of the median of each component, around which the planes and the rounding are centred.
MEDIAN_ACCURACY = 100

# Bytes of a rounded vector that hold its step; one byte per component follows.
STEP_BYTES = 4


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(pairs: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest of each node's neighbours (``node``, ``other``, ``distance``)."""
    by_distance = Window.partitionBy("node").orderBy("distance", "other")
    single = pairs.groupBy("node", "other").agg(F.min("distance").alias("distance"))
    return single.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= count).drop("rank")


def _rounded(vector: np.ndarray) -> bytes:
    """A vector as its step, the 127th part of its largest component, and the steps in each component."""
    step = np.float32(max(np.abs(vector).max() / 127, np.finfo(np.float32).tiny))
    return step.tobytes() + np.clip(np.rint(vector / step), -127, 127).astype(np.int8).tobytes()


def _vectors(codes: list[bytes]) -> np.ndarray:
    """The matrix of rounded vectors, one per row."""
    found = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    return found[:, STEP_BYTES:] * found[:, :STEP_BYTES].copy().view(np.float32)


def _pairs_within(ids: np.ndarray, codes: np.ndarray, reach: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest others of a small set, where nearer than its reach."""
    squares = (codes * codes).sum(axis=1)
    distance = squares[:, None] + squares[None, :] - 2 * codes @ codes.T
    np.fill_diagonal(distance, np.inf)
    distance[ids[:, None] == ids[None, :]] = np.inf
    near = np.argsort(distance, axis=1, kind="stable")[:, :count]
    found = np.take_along_axis(distance, near, axis=1)
    row, column = np.nonzero(found < reach[:, None])
    return ids[row], ids[near[row, column]], found[row, column]


_PAIRS = "node long, other long, distance float"


def _pairs_batch(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*parts)]
    kinds = (pa.int64(), pa.int64(), pa.float32())
    return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], ["node", "other", "distance"])


def _first_graph(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Nearest neighbours within blocks of vectors that random planes put side by side."""
    planes = np.random.default_rng(7).normal(size=(PLANE_SETS, dimensions, PLANES)).astype(np.float32)
    places = 1 << np.arange(PLANES)

    def sides(node: int, code: bytes) -> tuple[int, bytes, list[int]]:
        return node, code, ((_vectors([code])[0] @ planes > 0) @ places).tolist()

    sorted_by_side = (
        tasks.map_rows(nodes, sides, "node long, code binary, sides array<int>")
        .select("node", "code", F.posexplode("sides").alias("set", "side"))
        .repartitionByRange("set", "side", "node")
        .sortWithinPartitions("set", "side", "node")
        .select("node", "code")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            codes = _vectors(batch.column(1).to_pylist())
            blocks = [slice(k, k + BLOCK) for k in range(0, len(ids), BLOCK)]
            yield _pairs_batch([_pairs_within(ids[b], codes[b], np.full(len(ids[b]), np.inf), GRAPH_DEGREE) for b in blocks])

    return _nearest(sorted_by_side.mapInArrow(compare, _PAIRS), GRAPH_DEGREE)


def _introduce(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round of NN-descent: neighbours of a node, in both directions, meet each other."""
    reach = graph.groupBy("node").agg(F.when(F.count("other") >= GRAPH_DEGREE, F.max("distance")).alias("reach"))
    known = nodes.join(reach, "node", "left").select("node", "code", F.coalesce("reach", F.lit(float("inf"))).cast("float").alias("reach"))
    turned = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance")
    meetings = graph.union(_nearest(turned, GRAPH_DEGREE)).select(F.col("node").alias("host"), F.col("other").alias("node")).distinct()
    guests = meetings.join(known, "node").groupBy("host").agg(F.collect_list(F.struct("node", "code", "reach")).alias("guests"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values, bounds = lists.flatten(), lists.offsets.to_numpy()
            bounds = bounds - bounds[0]
            ids, reach = values.field("node").to_numpy(), values.field("reach").to_numpy()
            codes = _vectors(values.field("code").to_pylist())
            parts = [_pairs_within(ids[a:b], codes[a:b], reach[a:b], KEPT_INTRODUCTIONS) for a, b in zip(bounds[:-1], bounds[1:])]
            yield _pairs_batch(parts)

    return _nearest(graph.union(guests.select("guests").mapInArrow(compare, _PAIRS)), GRAPH_DEGREE)


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """Approximate neighbours of each row of ``vectors`` (``node``, ``vector``), all of one length.

    Returns ``node``, ``other`` and ``distance``, the squared distance of the rounded vectors.
    """
    session.checkpoint_root(vectors.sparkSession)
    medians = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.percentile_approx("col", 0.5, MEDIAN_ACCURACY).alias("median"))
    centre = np.array([row.median for row in medians.orderBy("pos").collect()], float)
    if len(centre) == 0:
        return vectors.sparkSession.createDataFrame([], _PAIRS)

    def code(node: int, vector: list[float]) -> tuple[int, bytes]:
        return node, _rounded(np.array(vector) - centre)

    nodes = tasks.map_rows(vectors.select("node", "vector"), code, "node long, code binary").checkpoint()
    graph = _first_graph(nodes, len(centre)).checkpoint()
    for _ in range(DESCENT_ROUNDS):
        graph = _introduce(graph, nodes).checkpoint()
    return graph


def _distances(pairs: DataFrame) -> DataFrame:
    """Add the Euclidean distance between ``query_vector`` and ``vector``; drops the vectors."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [batch.column(k).flatten().to_numpy().astype(float).reshape(len(batch), -1) for k in (2, 3)]
            scores = np.sqrt(np.square(ends[0] - ends[1]).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], ["query_id", "node", "score"])

    columns = pairs.select("query_id", "node", "query_vector", "vector")
    return columns.mapInArrow(measure, "query_id long, node long, score double")


def nearest_neighbours(embeddings: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest other rows of ``embeddings`` (``vec_id``, ``embedding``) for each query row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance; of equal
    distances the smaller ``vec_id`` comes first. Rows without an id, with an unusable vector, or with
    another number of components than most take no part. Equal vectors are one node of the graph with
    as many of its smallest ids as an answer can need. Rows repeated with their id count once.
    """
    rows = embeddings.where(F.col("vec_id").isNotNull() & usable("embedding")).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (lengths.length if lengths else 0)).distinct()
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    nodes = (
        rows.withColumn("copy", F.row_number().over(by_id))
        .where(F.col("copy") <= count + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("members"))
        .checkpoint()
    )
    graph = neighbour_graph(nodes)
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").join(nodes, "vector")
    queries = queries.select("query_id", F.col("vector").alias("query_vector"), "node").checkpoint()

    nearest = Window.partitionBy("query_id").orderBy("score", "node")
    seen = queries.select("query_id", "node", F.lit(0.0).alias("score"), F.lit(False).alias("left"))
    for _ in range(SEARCH_STEPS):
        onward = seen.where("not left").join(graph.select("node", "other"), "node").select("query_id", F.col("other").alias("node")).distinct()
        fresh = onward.join(seen, ["query_id", "node"], "left_anti").join(nodes.select("node", "vector"), "node")
        measured = _distances(fresh.join(queries.select("query_id", "query_vector"), "query_id"))
        seen = (
            seen.withColumn("left", F.lit(True))
            .union(measured.withColumn("left", F.lit(False)))
            .withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= BEAM)
            .drop("rank")
            .checkpoint()
        )
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        seen.join(nodes.select("node", "members"), "node")
        .select("query_id", F.explode("members").alias("vec_id"), "score")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(by_distance))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every hundredth embedding among all others."""
    tasks.configure(spark)
    return nearest_neighbours(tables.load(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
