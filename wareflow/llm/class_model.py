"""A Brown class language model: classes of words predict each other, and words within their class.

Exchange clustering sorts the most frequent words, the anchors, into classes so that a word's class tells
most about the class after it. All frequent words are then counted after each class and exchanged: each
moves to the class that best explains what it follows. The rare words form a class of their own. A text's
probability is the product, over its words and one end, of the word's class after that of the word before
it, and the word within its class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import session
from wareflow.llm import hashing, tasks
from wareflow.sources import tables

CLASSES = 24

# Words that start the classes, their sweeps, and the later sweeps in which all frequent words move.
ANCHORS, SWEEPS, WORD_SWEEPS = 1_500, 5, 2

# Words known to every worker, and how often they occur at least; all others are rare.
FREQUENT, LEAST_FREQUENT = 100_000, 5

# The end of a text as a word, which is also what stands before the first one.
END = np.uint64(0)


class Model(NamedTuple):
    """``words`` (sorted hashes), their ``times`` and class ``of`` each, the rare words' class last.
    ``follows`` and ``within`` are log10 probabilities of a class after another and of a word in its class;
    ``rare`` holds the rare words' discount, their total and the weight of unknown ones."""

    words: np.ndarray
    times: np.ndarray
    of: np.ndarray
    follows: np.ndarray
    within: np.ndarray
    rare: tuple[float, float, float]


def held_out(doc_id: Column) -> Column:
    """The seventh of all documents that the model doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the text's words and one end."""
    return np.append(hashing.word_hashes(text), END)


def _places(words: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted ``words``, or their number for others."""
    if not len(words):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    return np.where(words[at] == found, at, len(words))


def _classes(words: np.ndarray, of: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Class of the word before each place; before the first stands an end."""
    return np.append(of[_places(words, np.array([END]))], of[places[:-1]])


def _counts_after(training: DataFrame, words: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How often each of the ``words``, and the rare ones together, follow a word of each class.

    Words whose class is -1 are passed over: the last one before them counts.
    """
    shared, width = training.sparkSession.sparkContext.broadcast((words, of)), CLASSES + 1

    def count(counts: np.ndarray, texts: list) -> None:
        words, of = shared.value
        for text in texts:
            places = _places(words, tokens(text))
            before = _classes(words, of, places)
            last = np.maximum.accumulate(np.where(before >= 0, np.arange(len(before)), 0))
            np.add.at(counts, places * width + np.maximum(before[last], 0), 1)

    return tasks.summed_arrays(training, count, (len(words) + 1) * width).reshape(-1, width).astype(float)


def _exchange(after: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Move each word to the class whose words follow the same classes as it does; the rare ones stay."""
    joint = np.array([after[of == k].sum(axis=0) for k in range(CLASSES)]) + after.sum(axis=0) / max(after.sum(), 1) + 1e-9
    fit = after[:-1] @ np.log(joint / joint.sum(axis=1, keepdims=True)).T
    return np.append(fit.argmax(axis=1), CLASSES)


def _vocabulary(training: DataFrame, path: str) -> DataFrame:
    """``word`` and ``times`` of all distinct tokens."""

    def count(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        words, times = np.unique(np.concatenate([tokens(text) for text in batch.column(0).to_pylist()]), return_counts=True)
        yield from zip(words.view(np.int64).tolist(), times.tolist())

    counted = tasks.map_batches(training, count, "word long, times long")
    counted.groupBy("word").agg(F.sum("times").alias("times")).write.parquet(path)
    return training.sparkSession.read.parquet(path)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of words from ``pairs[a, b]``, how often b follows a.

    Each word in turn moves to the class that most raises the mutual information of neighbouring
    classes, until a sweep moves none.
    """

    def weight(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    of = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    joint = member.T @ pairs @ member
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for word in range(len(pairs)):
            after = np.bincount(of, pairs[word], classes)
            before = np.bincount(of, pairs[:, word], classes)
            both, old = pairs[word, word], of[word]
            after[old] -= both
            before[old] -= both
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= both
            rows, columns = weight(joint + after) - weight(joint), weight(joint + before[:, None]) - weight(joint)
            own = joint[diagonal, diagonal]
            gain = rows.sum(axis=1) - rows[diagonal, diagonal] + columns.sum(axis=0) - columns[diagonal, diagonal]
            gain += weight(own + after + before + both) - weight(own)
            out, into = joint.sum(axis=1), joint.sum(axis=0)
            gain -= weight(out + after.sum() + before + both) - weight(out) + weight(into + before.sum() + after + both) - weight(into)
            new = int(np.argmax(gain))
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += both
            of[word] = new
            moved += new != old
        if not moved:
            break
    return of


def learn(training: DataFrame, vocabulary: DataFrame) -> Model:
    """Learn the model from all texts of ``training`` (``text``) and their ``vocabulary``."""
    top = vocabulary.where(F.col("times") >= LEAST_FREQUENT).orderBy(F.desc("times"), "word").limit(FREQUENT).toPandas()
    words, times = top.word.to_numpy().astype(np.int64).view(np.uint64), top.times.to_numpy().astype(np.int64)
    anchors = np.sort(words[:ANCHORS])
    size = len(anchors)
    known = training.sparkSession.sparkContext.broadcast(anchors)

    def count_pairs(counts: np.ndarray, texts: list) -> None:
        start = _places(known.value, np.array([END]))
        for text in texts:
            places = np.append(start, _places(known.value, tokens(text)))
            places = places[places < size]
            np.add.at(counts, places[:-1] * size + places[1:], 1)

    order = np.argsort(words)
    words, times = words[order], times[order]
    of = np.array([CLASSES])
    if size:
        of_anchor = exchange_classes(tasks.summed_arrays(training, count_pairs, size * size).reshape(size, size).astype(float))
        of = np.append(np.append(of_anchor, -1)[_places(anchors, words)], -1)
        for _ in range(WORD_SWEEPS):
            of = _exchange(_counts_after(training, words, of), of)
    after = _counts_after(training, words, of)

    rare = vocabulary.agg(F.sum("times"), F.count("word"), F.count_if(F.col("times") == 1), F.count_if(F.col("times") == 2)).first()
    total, distinct = (rare[0] or 0) - times.sum(), rare[1] - len(words)
    discount = rare[2] / (rare[2] + 2 * rare[3]) if rare[2] else 0.5
    discount = min(discount, 0.95)
    unknown = discount * distinct + 1

    joint = np.array([after[of == k].sum(axis=0) for k in range(CLASSES + 1)])  # [class, the one before it]
    overall = (joint.sum(axis=1) + 1) / (joint.sum() + CLASSES + 1)
    follows = np.log10((joint + 10 * overall[:, None]) / (joint.sum(axis=0) + 10))
    within = np.log10(times / np.bincount(of[:-1], times, CLASSES + 1)[of[:-1]])
    return Model(words, times, of, follows, np.append(within, 0.0), (discount, float(total + 1), float(unknown)))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score the whole ``text`` of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (one-word counts plus one) and ``score``, both log10 probabilities.
    A null or empty text is one end. Rows without ``doc_id`` are learnt from; repeated rows count each.
    """
    spark = docs.sparkSession
    folder = session.new_run_dir(spark, "class_model")
    training = docs.where(~held_out(F.col("doc_id"))).select("text")
    vocabulary = _vocabulary(training, f"{folder}/vocabulary")
    model = learn(training, vocabulary)
    shared = spark.sparkContext.broadcast(model)
    size = len(model.words)

    def score(doc_id, text):
        model, found = shared.value, tokens(text)
        places = _places(model.words, found)
        value = float((model.follows[model.of[places], _classes(model.words, model.of, places)] + model.within[places]).sum())
        known = places < size
        base = float(np.log10(model.times[places[known]] + 1.0).sum())
        words, times = np.unique(found[~known], return_counts=True)
        text_id = int.from_bytes(hashlib.blake2b((text or "").encode(), digest_size=8).digest(), "little", signed=True)
        return doc_id, text_id, len(found), int(known.sum()), base, value, words.view(np.int64).tolist(), times.tolist()

    schema = f"doc_id {tasks.type_of(docs, 'doc_id')}, text_id long, n_tokens long, n_frequent long, base double, value double, words array<long>, times array<long>"
    tasks.map_rows(docs.select("doc_id", "text"), score, schema).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    # Rare words are looked up by a join, once for each distinct text.
    discount, total, unknown = model.rare
    rare = (
        scores.where(F.size("words") > 0)
        .select("text_id", "words", "times")
        .dropDuplicates(["text_id"])
        .select("text_id", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("n"))))
        .join(vocabulary, "word", "left")
        .groupBy("text_id")
        .agg(
            F.sum(F.when(F.col("times").isNotNull(), F.col("n")).otherwise(0)).alias("n_rare"),
            F.sum(F.col("n") * F.log10(F.coalesce("times", F.lit(0)) + 1)).alias("rare_base"),
            F.sum(F.col("n") * F.log10(F.coalesce(F.col("times") - discount, F.lit(unknown)) / total)).alias("rare_value"),
        )
    )
    counts = vocabulary.agg(F.sum("times").alias("tokens"), F.count("word").alias("distinct")).first()
    trained, distinct = counts.tokens or 0, counts.distinct
    none = F.lit(0.0)
    return scores.join(rare, "text_id", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none) - F.col("n_tokens") * F.log10(F.lit(float(trained + distinct + 1)))).alias("base_score"),
        (F.col("value") + F.coalesce("rare_value", none)).alias("score"),
    )


def run_class_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a class model learnt from six sevenths of them."""
    tasks.configure(spark)
    return score_texts(tables.load(spark, tables_dir, "documents"))
