"""The corpus pipeline stage by stage, on small rows made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
COPIED = " ".join(f"copied{k}" for k in range(60))
ITEM = " ".join(f"question{k}" for k in range(15))


def _prose(seed: int, n: int = 40) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice("river stone winter market garden letter window summer bridge paper".split()) for _ in range(n))


# An insult made up for the test marks the labelled toxic texts, among ever other neighbours.
LABELLED = [(100 + k, _prose(k) + (" grumblor " if k % 2 else " ") + _prose(-k - 1), k % 2) for k in range(60)]
DOCS = [
    (1, COPIED), (2, COPIED + " end"), (3, COPIED), (4, _prose(900) + " " + ITEM + " " + _prose(901)), (5, "a yes is a yes"),
    (6, None), (7, ""), (7, ""), (8, "you grumblor"), (None, _prose(902)), (9, "word " * 200_000),
]


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in DOCS + [row[:2] for row in LABELLED]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in LABELLED], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _ids(df):
    return sorted((row.doc_id for row in df.select("doc_id").collect() if row.doc_id is None or row.doc_id < 100), key=str)


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = _ids(docs)
    for stage, gone in ((corpus_pipeline.drop_toxic, [8]), (corpus_pipeline.drop_near_copies, [2, 3]), (corpus_pipeline.drop_benchmark_leaks, [4])):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert _ids(kept) == [i for i in everything if i not in gone], stage.__name__
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_run_encodes_what_is_left(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert _ids(found) == sorted([1, 5, 6, 7, 7, 9, None], key=str)
    tokens = {row.doc_id: row.n_tokens for row in found.collect()}
    assert tokens[6] == tokens[7] == 0 and tokens[9] > 200_000 - 1
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "token encoding" and os.path.isdir(folder)
