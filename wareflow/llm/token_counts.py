"""Token counts of whole texts from per-word token counts, without moving any word.

In the vocabularies served here no piece goes on past a space, so a text has as many tokens as its
words (each with the spaces before it) have one by one. The counts of frequent words are encoded
once and broadcast; each worker encodes the other words it meets and remembers them.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import tasks
from wareflow.sources import tables

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# The frequent words come from about this many texts of all files, none longer than this. The choice
# changes how often a worker must encode a word itself, never a count.
SAMPLE_TEXTS = 2_000
SAMPLE_TEXT_LENGTH = 20_000
FREQUENT_WORDS = 50_000

# Words that a worker remembers beside the frequent ones, and the longest word worth remembering.
CACHED_WORDS = 500_000
CACHED_LENGTH = 64

# The library writes a space as this mark, and takes the mark in a text for a space.
_SPACE_MARK = "▁"
_split = re.compile(" +[^ ]*").findall


def split_words(text: str | None) -> list[str]:
    """The words of a text, each with the spaces before it; the first gets one space more."""
    return _split(" " + text.replace(_SPACE_MARK, " ")) if text else []


class _Lengths(dict):
    """Tokens per word: the frequent words, then those met so far; forgets the latter when full."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> int:
        length = len(self.model.encode(word[1:])) if len(word) > 1 else self._lone_space()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= len(self.frequent) + CACHED_WORDS:
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length

    def _lone_space(self) -> int:
        """One space with nothing after it, as at the end of a text: the library gives no tokens for
        an empty text, so the space is counted behind a letter."""
        return len(self.model.encode("a ")) - len(self.model.encode("a"))


def frequent_lengths(docs: DataFrame, model: bytes) -> dict[str, int]:
    """Frequent words of a bounded sample over all texts, with their token counts."""
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    sample = docs.select("text").sample(share, seed=1).where(F.length("text") <= SAMPLE_TEXT_LENGTH).limit(2 * SAMPLE_TEXTS)
    words = Counter(word for row in sample.collect() for word in split_words(row.text) if len(word) <= CACHED_LENGTH)
    lengths = _Lengths(model, {})
    return {word: lengths[word] for word, _ in words.most_common(FREQUENT_WORDS)}


def count_tokens(docs: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of the whole ``text`` of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` without begin or end tokens, and
    ``over_limit`` (more than ``limit`` tokens). A null or empty text has 0 tokens; repeated rows
    stay repeated.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_lengths(docs, model)))
    key = uuid.uuid4().hex

    def count(batch: pa.RecordBatch) -> Iterator[tuple]:
        lengths = tasks.keep_in_worker(key, lambda: _Lengths(*shared.value))
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            yield doc_id, len((text or "").encode()), sum(map(lengths.__getitem__, split_words(text)))

    schema = f"doc_id {tasks.type_of(docs, 'doc_id')}, n_bytes long, n_tokens long"
    counted = tasks.map_batches(docs.select("doc_id", "text"), count, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, to plan context windows and training budgets."""
    tasks.configure(spark)
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(tables.load(spark, tables_dir, "documents"), model_path)
