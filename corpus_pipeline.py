"""From raw documents to token ids: toxic texts, near-copies and benchmark leaks go on the way.

Each stage reads what the one before it kept from a Parquet table. Null and empty texts pass the three
filters and end with no tokens. Repeated rows are judged alike and stay repeated. A row without an id
passes too, since nothing can name it. An empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow import session
from wareflow.llm import decontaminate, jaccard_join, prefix_bpe, tasks, toxicity
from wareflow.sources import tables


# Shorter benchmark items, such as a one-word answer, stand in ordinary documents by chance.
LEAST_ITEM_WORDS = 5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not among ``rejected`` (``doc_id``)."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the learnt lexicon doesn't take for toxic."""
    tasks.configure(spark)
    lexicon = toxicity.learn_lexicon(docs, tables.load(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, the one with the smallest id."""
    tasks.configure(spark)
    return _without(docs, jaccard_join.group_near_copies(docs).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item of five or more words."""
    tasks.configure(spark)
    found = decontaminate.find_passages(docs, tables.load(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(F.col("item_words") >= LEAST_ITEM_WORDS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document that is left: ``doc_id``, ``n_tokens``, ``token_ids``."""
    tasks.configure(spark)
    return prefix_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], prefix_bpe.RANKS_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to the written result of the last."""
    folder = session.new_run_dir(spark, "corpus_pipeline")
    docs = tables.load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
