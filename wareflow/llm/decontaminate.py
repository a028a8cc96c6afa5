"""Benchmark passages in training documents, found by SimHash and confirmed shingle by shingle.

Every benchmark item is cut into windows of a size that suits its length, and so is every document.
A window's SimHash takes, bit by bit, the majority of its words' hashes. An index over blocks of the
fingerprint finds all item windows within the radius: two fingerprints that differ in at most three
bits agree in one of four blocks. The item's whole stretch of the document is then compared with it.

The window of an item is small enough to fit between the changes that a similar passage can have. Items
too short for any window allow no change at all, so a hash of all their words finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import hashing, tasks
from wareflow.sources import tables

SIMILARITY = 0.8
RADIUS, BLOCK_BITS = 3, 16

# Document windows start at every fourth word, item windows at every word.
STEP, SMALLEST_WINDOW = 4, 8

# Items that one pass over the documents looks for; their index is broadcast.
ITEMS_PER_PASS = 20_000


def window_size(n_words: int, similarity: float = SIMILARITY) -> int:
    """Largest window, a power of two, that a similar passage always holds unchanged; 0 for none."""
    shingles = max(1, n_words - hashing.SHINGLE_WORDS + 1)
    changed = int((1 - similarity) / (1 + similarity) * shingles)
    unchanged = (n_words - changed) // (changed // hashing.SHINGLE_WORDS + 1) - (STEP - 1)
    size = 1 << max(0, unchanged.bit_length() - 1)
    return size if size >= SMALLEST_WINDOW and size <= unchanged else 0


def bit_sums(words: np.ndarray, step: int = 1) -> np.ndarray:
    """How often each bit is set in the hashes before every word whose number is a multiple of ``step``.

    Sums beyond 16 bits wrap around, which leaves their differences over a window right.
    """
    groups = len(words) // step
    bits = np.unpackbits(words[: groups * step].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((groups + 1, 64), np.uint16)
    for k in range(step):
        sums[1:] += bits[k::step]
    return np.cumsum(sums, axis=0, dtype=np.uint16)


def fingerprints(sums: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """SimHash of each window of ``size`` words that starts at a multiple of ``step``, given the bit sums."""
    span = size // step
    if len(sums) <= span:
        return np.empty(0, np.uint64)
    return np.packbits(sums[span:] - sums[:-span] > size // 2, axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs as often as it occurs."""
    names, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    count_a = np.bincount(places[: len(a)], minlength=len(names))
    count_b = np.bincount(places[len(a) :], minlength=len(names))
    return float(np.minimum(count_a, count_b).sum() / max(1, np.maximum(count_a, count_b).sum()))


class ItemIndex:
    """The windows of the items, by size and by each block of their fingerprints; short items, by their
    number of words and the hash of them all."""

    def __init__(self, items: list[tuple]):
        self.words = [(item_id, hashing.word_hashes(text)) for item_id, text in items]
        self.short: dict[int, dict[int, list[int]]] = {}
        windows: dict[int, list[np.ndarray]] = {}
        for number, (_, words) in enumerate(self.words):
            if size := window_size(len(words)):
                found = fingerprints(bit_sums(words), size)
                rows = np.column_stack((found, np.full(len(found), number, np.uint64), np.arange(len(found), dtype=np.uint64)))
                windows.setdefault(size, []).append(rows)
            elif len(words):
                whole = int(hashing.shingle_hashes(words, len(words))[0])
                self.short.setdefault(len(words), {}).setdefault(whole, []).append(number)
        self.wholes = {size: np.array(sorted(items), np.uint64) for size, items in self.short.items()}
        self.windows = {size: np.concatenate(rows) for size, rows in windows.items()}
        self.blocks = {
            size: [self._sorted(rows[:, 0] >> np.uint64(shift) & np.uint64(2**BLOCK_BITS - 1)) for shift in range(0, 64, BLOCK_BITS)]
            for size, rows in self.windows.items()
        }

    @staticmethod
    def _sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers ordered by block value, and where each value's run begins."""
        return np.argsort(values, kind="stable"), np.searchsorted(np.sort(values), np.arange(2**BLOCK_BITS + 1, dtype=np.uint64))

    def near(self, size: int, found: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """For fingerprints of document windows: window number, item number and word of the item."""
        rows = self.windows[size]
        for k, (order, begins) in enumerate(self.blocks[size]):
            value = (found >> np.uint64(k * BLOCK_BITS) & np.uint64(2**BLOCK_BITS - 1)).astype(np.int64)
            counts = begins[value + 1] - begins[value]
            window = np.repeat(np.arange(len(found)), counts)
            place = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begins[value], counts)
            match = order[place]
            close = np.bitwise_count(found[window] ^ rows[match, 0]) <= RADIUS
            yield from zip(window[close].tolist(), rows[match[close], 1].tolist(), rows[match[close], 2].tolist())

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items that a text may hold, by number, and where their first word would stand in it."""
        sums = bit_sums(words, STEP)
        for size in self.windows:
            for window, item, start in self.near(size, fingerprints(sums, size, STEP)):
                yield item, window * STEP - start
        for size, wholes in self.wholes.items():
            found = hashing.shingle_hashes(words, size)
            places = np.flatnonzero(wholes[np.minimum(np.searchsorted(wholes, found), len(wholes) - 1)] == found)
            for whole, first in zip(*(values.tolist() for values in np.unique(found[places], return_index=True))):
                for item in self.short[size][whole]:
                    yield item, int(places[first])

    def passages(self, text: str | None) -> dict[int, tuple[float, int]]:
        """Items found in a text, by number, each with its best similarity and first word there."""
        words, best = hashing.word_hashes(text), {}
        tried = set()
        for item, place in self.candidates(words):
            begin = max(0, place)
            if (item, begin) not in tried:
                tried.add((item, begin))
                item_words = self.words[item][1]
                passage = words[begin : place + len(item_words)]
                score = weighted_similarity(hashing.shingle_hashes(passage), hashing.shingle_hashes(item_words))
                if score >= SIMILARITY and (score, -begin) > best.get(item, (0, 0)):
                    best[item] = score, -begin
        return {item: (score, -begin) for item, (score, begin) in best.items()}


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns a row per document and item found there: ``doc_id``, ``item_id``, ``similarity``,
    ``first_word``, the passage's place in words from 0, and ``item_words``, the item's length. Clean,
    null and empty texts give no rows; equal items are found together, repeated documents each by
    themselves. An item of few words is found wherever they follow each other, be it by chance. An empty
    benchmark gives no rows. A larger benchmark takes more passes over the documents.
    """
    spark = docs.sparkSession
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    schema = f"doc_id {tasks.type_of(docs, 'doc_id')}, item_id {tasks.type_of(benchmark, 'item_id')}, similarity double, first_word int, item_words int"
    found = []
    for k in range(passes):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        index = spark.sparkContext.broadcast(ItemIndex([(row.item_id, row.text) for row in chosen.select("item_id", "text").collect()]))

        def search(batch, index=index) -> Iterator[tuple]:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                for item, (score, begin) in index.value.passages(text).items():
                    item_id, words = index.value.words[item]
                    yield doc_id, item_id, score, begin, len(words)

        found.append(tasks.map_batches(docs.select("doc_id", "text"), search, schema))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    tasks.configure(spark)
    return find_passages(tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "benchmark"))
