"""Importance resampling against a plain count of words, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from wareflow.llm import resampling, tasks

ODD = [None, "", " .,", "É é ÉÉ", "a-b_c`d{e}f~g\x7fh\x00i", "İstanbul 12", "word " * 30_000]


def _runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def _plain(docs, target, longest, percent):
    """Brute force over all runs of words."""
    counts = []
    for texts in ([text for _, text in docs], target):
        counts.append(Counter(zlib.crc32(run.encode()) % 10_000 for text in texts for run in _runs(text, longest)[1]))
    s, t = counts
    all_s, all_t = sum(s.values()), sum(t.values())
    rows, drawable = {}, []
    for doc_id, text in docs:
        n_words, runs = _runs(text, longest)
        buckets = [zlib.crc32(run.encode()) % 10_000 for run in runs]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(runs), weight, score, None]
        if n_words >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[: percent * len(drawable) // 100], 1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 35)])
def test_draw_equals_a_plain_count(spark, longest, percent):
    tasks.configure(spark)
    chosen = random.Random(1)
    words = [f"{a}{b}" for a in "ab cd éf gh".split() for b in range(30)]
    docs = list(enumerate(ODD)) + [(50 + k, " ".join(chosen.choices(words[k % 50 :], k=k))) for k in range(120)]
    docs += [(900 + k, docs[-1][1]) for k in range(30)]
    target = [" ".join(words[70:]), None, "éF1 GH2"]
    found = resampling.resample(
        spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, weight string").repartition(5),
        spark.createDataFrame([(text,) for text in target], "text string"), longest, percent,
    )
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _plain(docs, target, longest, percent)


def test_empty_tables_and_repeated_rows(spark):
    tasks.configure(spark)
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    found = resampling.resample(docs, docs.select("text").limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_runs_never_cross_texts():
    n_words, runs = resampling.word_runs(pa.array(["a b", "c", None, "a b a b"]), 2)
    assert n_words.tolist() == [2, 1, 0, 4]
    assert [(owner.tolist(), hashes.tolist()) for owner, hashes in runs][1] == ([0, 3, 3, 3], [zlib.crc32(b) for b in (b"a b", b"a b", b"b a", b"a b")])
