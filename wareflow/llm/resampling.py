"""Draw the documents that look most like a target collection, by importance resampling.

Words and runs of words are hashed into buckets. A bucket's gain is the logarithm of how much more often its
words occur in the target than in the documents, and a document weighs the sum of its words' gains. Random
noise that depends only on the id turns the highest scores into a weighted draw without replacement.

All text work is done a batch at a time by Arrow kernels: texts are lower-cased, split, flattened into one
list of words and encoded as numbers in a dictionary. Neighbouring numbers make up longer runs, so that only
each distinct run is hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import session
from wareflow.llm import tasks
from wareflow.operators.windows import number_rows
from wareflow.sources import tables

# Everything but digits, lower-case letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

LONGEST_RUN, BUCKETS = 1, 10_000
LEAST_WORDS, DRAWN_PERCENT, SEED = 20, 10, 2024


def word_runs(texts: pa.Array, longest: int = LONGEST_RUN) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text, and for each length up to ``longest`` the runs of so many words.

    Runs are given as the number of their text and their hash, the CRC-32 of the words joined by a space.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")), SEPARATORS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    encoded = words.filter(filled).dictionary_encode()
    owner = owner.filter(filled).to_numpy(zero_copy_only=False).astype(np.int64)
    word = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    names = [name.encode() for name in encoded.dictionary.to_pylist()]

    run, run_names, found = word, names, []
    for length in range(1, longest + 1):
        if length > 1:
            # A run and the word after it, both in one text, are one number; each distinct one gets its name.
            same = owner[length - 1 :] == owner[: len(owner) - length + 1]
            pairs = np.where(same, run[: len(same)] * len(names) + word[length - 1 :], -1)
            distinct, run = np.unique(pairs, return_inverse=True)
            run_names = [b"%s %s" % (run_names[pair // len(names)], names[pair % len(names)]) if pair >= 0 else b"" for pair in distinct.tolist()]
        else:
            same = np.ones(len(run), bool)
        hashes = np.fromiter(map(zlib.crc32, run_names), np.int64, len(run_names))
        found.append((owner[: len(same)][same], hashes[run[same]] if len(run) else run))
    return np.bincount(owner, minlength=len(texts)), found


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Each task sends one sum per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, hashes in word_runs(batch.column(0), longest)[1]:
                counts += np.bincount(hashes % buckets, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over that in the source."""
    all_source, all_target = (int(counts.sum()) + len(counts) for counts in (source, target))
    shares = (((t + 1) * all_source) / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(share)) for share in shares], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its runs' gains, of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weights(batch: pa.RecordBatch) -> Iterator[tuple]:
        n_words, runs = word_runs(batch.column(1), longest)
        features, weight = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
        for owner, hashes in runs:
            if len(owner):
                begins = np.flatnonzero(np.diff(owner, prepend=-1))
                texts = owner[begins]
                features[texts] += np.diff(begins, append=len(owner))
                weight[texts] += np.add.reduceat(shared.value.take(hashes % len(shared.value)), begins)
        return zip(batch.column(0).to_pylist(), n_words.tolist(), features.tolist(), weight.tolist())

    schema = f"doc_id {tasks.type_of(docs, 'doc_id')}, n_words long, n_features long, weight long"
    return tasks.map_batches(docs.select("doc_id", "text"), weights, schema)


def resample(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id``, ``text``) towards the texts of ``target`` (``text``).

    Returns every document: ``doc_id``, ``n_features``, ``weight``, ``score``, and ``rank`` from 1 for the
    drawn ones. Texts of fewer than 20 words are never drawn. Ties go to the smaller id. Null and empty texts
    have no features and weigh 0. Repeated rows stay repeated and are drawn one by one; a null id is hashed
    like an empty one. An empty target, like an empty table, raises no error.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance))))
    path = session.new_run_dir(docs.sparkSession, "resampling")
    scored.withColumn("long_enough", F.col("n_words") >= LEAST_WORDS).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    drawn = scored.where("long_enough").count() * percent // 100
    ranked = number_rows(scored, [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")], "place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def run_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents that the benchmark texts ask for."""
    tasks.configure(spark)
    return resample(tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "benchmark"))
