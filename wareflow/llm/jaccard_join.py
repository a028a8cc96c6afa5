"""Groups of near-copies: texts linked by the Jaccard similarity of their word shingles.

All shingles have one global order, rare ones first. Two similar texts must share shingles among
the first few of each, their prefixes. The longer the prefixes, the more shingles they must share:
``ALLOWED`` + m - 1 places hold at least m shared ones, where ``ALLOWED`` is the shortest prefix
that must hold one. Each document takes the m with the least estimated cost, so that texts full of
common phrases look further and are compared less.

Equal shingle sets are one node from the start. A first round compares each node only with the one
that leads most of its lists, which joins a large group of near-copies without comparing all its
pairs. A second round then finds every link that is left between different groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import session
from wareflow.llm import hashing, tasks
from wareflow.llm.components import connected_components
from wareflow.sources import tables

# Links need at least 4/5 of all shingles in common, as whole numbers to compare exactly.
SIMILAR, OUT_OF = 4, 5

# Counters of the sketch that estimates how many texts hold a shingle.
SKETCH_SIZE = 2**20

# Choices for the number of shared shingles, and the cost of a comparison against an index entry.
MULTIPLICITIES = (1, 2, 4)
COMPARISON_COST = 20

# Bits of the filter that leaves most texts out of the comparisons early.
FILTER_BITS = 2**24


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _digest(docs: DataFrame, path: str) -> tuple[DataFrame, np.ndarray]:
    """Size and identity of every shingle set, and the sketch of the shingles' frequencies."""
    schema = f"doc_id {tasks.type_of(docs, 'doc_id')}, size long, set_id long, sketch binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(SKETCH_SIZE, np.int32)
        for batch in batches:
            sizes, ids = [], []
            for text in batch.column(1).to_pylist():
                shingles = hashing.shingle_set(text)
                sketch[shingles % np.uint64(SKETCH_SIZE)] += 1
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.nulls(len(sizes), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
        columns = [pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([sketch.tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "size", "set_id", "sketch"]
    kind = tasks.arrow_schema(docs.sparkSession, schema).field("doc_id").type
    docs.select("doc_id", "text").mapInArrow(run, schema).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    sketches = found.where("sketch is not null").select("sketch")
    return found.where("sketch is null").drop("sketch"), tasks.sum_of_arrays(sketches, SKETCH_SIZE)


def _prefix(shingles: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, int]:
    """The rarest shingles in order, and how many of them a similar text must share."""
    counts = sketch[shingles % np.uint64(SKETCH_SIZE)]
    order = np.lexsort((shingles, counts))
    size = len(shingles)
    allowed = size - math.ceil(size * SIMILAR / OUT_OF) + 1
    entries = np.cumsum(counts[order])
    cost = {m: entries[allowed + m - 2] * (1 + COMPARISON_COST / m) for m in MULTIPLICITIES if allowed + m - 1 <= size}
    best = min(cost, key=cost.get)
    return shingles[order[: allowed + best - 1]], best


def _index(docs: DataFrame, sketch: np.ndarray, path: str) -> DataFrame:
    """One row per text and prefix shingle: ``token``, ``set_id``, and the text's ``size``, ``least``
    (shingles to share) and the shingle's ``place``. A task writes equal sets once."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    schema = "token long, set_id long, size int, least int, place int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            parts = []
            for text in batch.column(0).to_pylist():
                shingles = hashing.shingle_set(text)
                if len(shingles) == 0 or (node := _set_id(shingles)) in seen:
                    continue
                seen.add(node)
                tokens, least = _prefix(shingles, shared.value)
                parts.append((tokens.view(np.int64), node, len(shingles), least))
            if parts:
                lengths = [len(part[0]) for part in parts]
                columns = [np.concatenate([part[0] for part in parts])]
                columns += [np.repeat(np.array([part[k] for part in parts], kind), lengths) for k, kind in ((1, np.int64), (2, np.int32), (3, np.int32))]
                columns.append(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "set_id", "size", "least", "place"])

    docs.select("text").mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and ``text`` of the ``wanted`` (``doc_id``, ``set_id``).

    A bitmap of hashed ids, of fixed size and broadcast, drops most other texts before the join.
    """
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(_bit("doc_id")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_bit("doc_id"))).alias("bitmap")
    )
    at = F.bitmap_bit_position(_bit("doc_id")).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    likely = (
        docs.select("doc_id", "text", F.bitmap_bucket_number(_bit("doc_id")).alias("bucket"))
        .join(F.broadcast(bitmaps), "bucket")
        .where(F.getbit(byte, at % 8) == 1)
        .select("doc_id", "text")
    )
    return likely.join(wanted, "doc_id").select("set_id", "text")


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose whole shingle sets are similar enough.

    The shingle sets are written to ``path`` first. Read from there, they are dealt out anew for each
    join, so that Spark can split the many pairs of one leader over several tasks.
    """
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    found = _texts_of(docs, nodes.join(wanted, "set_id").select("doc_id", "set_id"))
    sets = tasks.map_rows(found, lambda node, text: (node, hashing.shingle_set(text).tobytes()), "set_id long, shingles binary")
    sets.dropDuplicates(["set_id"]).write.parquet(path)
    sets = docs.sparkSession.read.parquet(path)
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b"))

    def compare(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        for a, b, *packed in zip(*batch.columns):
            first, second = (np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in packed)
            both = len(np.intersect1d(first, second, assume_unique=True))
            if OUT_OF * both >= SIMILAR * (len(first) + len(second) - both):
                yield a.as_py(), b.as_py()

    both = pairs.join(left, "a").join(right, "b").select("a", "b", "shingles_a", "shingles_b")
    return tasks.map_batches(both, compare, "a long, b long").checkpoint()


def _leaders(index: DataFrame) -> DataFrame:
    """Each node paired with the one that most often comes first in its lists.

    A list is led by the node for which the shingle has the fewest rarer ones before it: among
    near-copies this is the text that the others were made from.
    """
    first = index.groupBy("token").agg(F.min(F.struct("place", "set_id")).set_id.alias("leader"))
    counted = index.join(first, "token").where("set_id <> leader").groupBy("set_id", "leader").agg(F.count(F.lit(1)).alias("times"))
    best = counted.groupBy("set_id").agg(F.max(F.struct("times", "leader")).alias("best"))
    sizes = index.groupBy("set_id").agg(F.count(F.lit(1)).alias("listed"), F.first("size").alias("size"))
    return best.join(sizes, "set_id").where(F.col("best.times") * 4 >= F.col("size") * (OUT_OF - SIMILAR) / OUT_OF).select(
        F.col("set_id").alias("a"), F.col("best.leader").alias("b")
    )


def _candidates(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of nodes in different ``groups`` that share as many prefix shingles as similar ones must."""
    grouped = index.join(groups, index.set_id == groups.node, "left").select(index["*"], F.coalesce("root", "set_id").alias("root"))
    mixed = grouped.groupBy("token").agg(F.min("root").alias("least_root"), F.max("root").alias("most_root")).where("least_root <> most_root")
    entries = grouped.join(mixed.select("token"), "token")
    a, b = entries.alias("a"), entries.alias("b")
    least = F.least("a.least", "b.least")
    shared = F.ceil((F.col("a.size") + F.col("b.size")) * SIMILAR / (SIMILAR + OUT_OF))
    similar_pair = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.set_id") < F.col("b.set_id"))
        & (F.col("a.root") != F.col("b.root"))
        & (F.col("a.place") < F.col("a.size") - shared + least)
        & (F.col("b.place") < F.col("b.size") - shared + least)
    )
    return (
        a.join(b, similar_pair)
        .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"), least.alias("least"))
        .agg(F.count(F.lit(1)).alias("times"))
        .where("times >= least")
        .select("a", "b")
    )


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by links between similar texts.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead
    to. Texts with fewer than five words are one shingle; null, empty and blank texts have none and
    stand alone. Rows with a null ``doc_id`` link no others; they join a group only with a text that
    also stands under an id, and else have a null ``component_id``. Repeated rows stay repeated. Sets
    and shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = session.new_run_dir(spark, "jaccard_join")
    digests, sketch = _digest(docs, f"{folder}/digests")
    index = _index(docs, sketch, f"{folder}/index")
    several = index.groupBy("token").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b").select("token")
    index.join(several, "token").distinct().write.parquet(f"{folder}/shared")
    index = spark.read.parquet(f"{folder}/shared")

    nodes = digests.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    named = nodes.where("doc_id is not null")
    links = _links(docs, named, _leaders(index), f"{folder}/leader_sets")
    groups = connected_components(links)
    links = links.union(_links(docs, named, _candidates(index, groups), f"{folder}/candidate_sets"))
    groups = connected_components(links)

    members = nodes.join(groups, nodes.set_id == groups.node, "left").select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    names = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = members.join(names, "root").select("set_id", "component_id")
    return digests.join(found, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that are copies or near-copies of each other."""
    tasks.configure(spark)
    return group_near_copies(tables.load(spark, tables_dir, "documents"))
