"""Near-copy groups, neighbour search and the class model against brute force on rows made up here."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wareflow.llm import class_model, hashing, jaccard_join, neighbour_graph, tasks


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(spark):
    tasks.configure(spark)
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    bases = [rng.choices(words, k=120) for _ in range(6)]
    texts = [None, "", "one two", "One  two", "a b c d e"]
    for k in range(90):
        changed = list(bases[k % 6])
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(changed))
    sets = [_shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.group_near_copies(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_neighbours_match_brute_force(spark):
    tasks.configure(spark)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 8), (1100, [math.nan] * 8), (1200, [1.0])]
    found = neighbour_graph.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    answers = {}
    for row in sorted(found, key=lambda row: row["rank"]):
        answers.setdefault(row.query_id, []).append(row.vec_id)
    assert set(answers) == {0, 100, 200, 300}
    hits = 0
    for query, answer in answers.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(answer) & set(np.lexsort((np.arange(400), distance))[:10].tolist()))
    assert answers[0] == list(range(50, 60))
    assert hits >= 36


def test_graph_keeps_detail_beside_a_huge_vector(spark):
    tasks.configure(spark)
    vectors = np.random.default_rng(5).normal(size=(600, 8))
    vectors[0] *= 1e6
    graph = neighbour_graph.neighbour_graph(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "node long, vector array<double>"))
    found = {(row.node, row.other) for row in graph.collect()}
    distance = np.square(vectors[:, None] - vectors[None]).sum(axis=2)
    np.fill_diagonal(distance, np.inf)
    nearest = np.argsort(distance, axis=1)[:, :10]
    assert np.mean([(k, int(other)) in found for k in range(1, 600) for other in nearest[k]]) > 0.9


def test_neighbours_of_an_empty_table_and_with_clashing_columns(spark):
    tasks.configure(spark)
    rows = [(k, [float(k), 1.0], -k, "x", 0.5) for k in range(5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int, vector string, score double")
    found = neighbour_graph.nearest_neighbours(table, F.col("vec_id") == 0)
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(0, k, k, float(k)) for k in range(1, 5)]
    assert neighbour_graph.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_base_score_is_exact_and_the_model_beats_it(spark):
    tasks.configure(spark)
    rng = random.Random(4)
    languages = [[f"{letter}{k}" for k in range(40)] for letter in "ab"]
    texts = [" ".join(rng.choices(languages[k % 2], k=60)) for k in range(200)] + [None, "New words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = {row.doc_id for row in docs.where(class_model.held_out(F.col("doc_id"))).collect()}
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(token for k, found in enumerate(tokens) if k not in held for token in found)
    total = sum(counts.values())
    rows = class_model.score_texts(docs).collect()
    for row in rows:
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens[row.doc_id])
        assert abs(row.base_score - base) < 1e-6
        assert (row.n_tokens, row.n_known) == (len(tokens[row.doc_id]), sum(counts[t] > 0 for t in tokens[row.doc_id]))
    assert sum(row.score for row in rows if row.held_out) > sum(row.base_score for row in rows if row.held_out)


def test_class_model_of_few_short_texts(spark):
    tasks.configure(spark)
    docs = spark.createDataFrame([(1, "a b"), (2, "c"), (None, None)], "doc_id long, text string")
    rows = class_model.score_texts(docs).collect()
    assert sorted(row.n_tokens for row in rows) == [1, 2, 3]
    assert all(-60 < row.score < 0 and -60 < row.base_score < 0 for row in rows)
    assert class_model.score_texts(docs.limit(0)).count() == 0


def test_class_model_shares_out_all_probability_and_scores_word_by_word(spark, scratch):
    """Sentences made up for the test: who acts is followed by what they do, whichever words these are."""
    tasks.configure(spark)
    chosen = random.Random(4)
    texts = [" ".join(f"who{chosen.randrange(20)} does{chosen.randrange(20)}" for _ in range(6)) + f" once{k}" for k in range(300)]
    training = spark.createDataFrame([(text,) for text in texts], "text string")
    vocabulary = class_model._vocabulary(training, f"{scratch}/{random.random()}")
    model = class_model.learn(training, vocabulary)
    shares = 10 ** (model.follows[model.of] + model.within[:, None])  # the last row is the class of rare words
    assert np.allclose(shares.sum(axis=0), 1)

    classes = dict(zip(model.words.tolist(), model.of.tolist()))
    who, does = ({classes[int(hashing.word_hashes(f"{kind}{k}")[0])] for k in range(20)} for kind in ("who", "does"))
    assert not who & does

    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)] + [(900, "who1 does2")], "doc_id long, text string")
    learnt = docs.where(~class_model.held_out(F.col("doc_id")))
    model = class_model.learn(learnt.select("text"), class_model._vocabulary(learnt.select("text"), f"{scratch}/{random.random()}"))
    place, expected, before = {int(word): k for k, word in enumerate(model.words)}, 0.0, int(class_model.END)
    for word in class_model.tokens("who1 does2").tolist():
        expected += model.follows[model.of[place[word]], model.of[place[before]]] + model.within[place[word]]
        before = word
    found = class_model.score_texts(docs).where("doc_id = 900").first()
    assert abs(found.score - expected) < 1e-6 and found.n_known == 3
