"""Toxicity scores from a learnt lexicon that also catches misspelt terms.

The terms come from labelled documents: words, and word stems, that occur almost only in toxic ones.
They are kept in a trie. Looking up a word walks the trie and a Levenshtein automaton of the word
together, so one walk finds the term itself and the terms one edit away. The words around a match
decide how much it counts: a quoted or reported insult counts for less than one hurled at somebody.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import tasks
from wareflow.sources import tables

# Labelled documents from which the terms are learnt, at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 10_000

# A term stands between different neighbours in toxic documents at least so many times, also in
# proportion to their number, and hardly ever in others. Counting neighbours rather than documents
# keeps out the ordinary words of a toxic text that was copied many times.
LEAST_TOXIC = 4
LEAST_PER_TOXIC_DOCUMENT = 0.01
LEAST_SHARE = 0.95
STEM_LENGTHS = (5, 6)

# From this length on a word one edit away counts as the term misspelt.
LEAST_MISSPELT = 5

# How far a match alone moves the score from 0 to 1, and what is left of that in a quotation. A misspelt
# term weighs as much, less the share of such matches that would be ordinary words.
EXACT_WEIGHT, QUOTED_SHARE = 0.6, 0.25
NO_MATCH_SCORE = 0.01

CONTEXT_WORDS = 6
CACHED_WORDS = 500_000

_words = re.compile(r"[^\W\d_]+")
_OPENING, _CLOSING = "\"“„«‹", "\"”“»›"
REPORTING_WORDS = frozenset(
    "said says called quote quoted quotes word term wrote sagte schrieb zitat wort nannte dit écrit mot citation dijo escribió palabra cita".split()
)


class Lexicon(NamedTuple):
    """Whole words, stems that any ending may follow, ordinary words one edit from a term, and what each
    of the whole words weighs when misspelt (as much as spelt right where not given)."""

    words: tuple[str, ...]
    stems: tuple[str, ...]
    ordinary: frozenset[str]
    misspelt: tuple[float, ...] = ()


class TermTrie:
    """The terms of a lexicon as a trie of letters."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.misspelt = dict(zip(lexicon.words, lexicon.misspelt))
        self.root: dict = {}
        for term, end in [*((word, "word") for word in lexicon.words), *((stem, "stem") for stem in lexicon.stems)]:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[end] = term
        self.weight = lru_cache(maxsize=CACHED_WORDS)(self._weight)

    def nearest(self, word: str) -> tuple[int | None, list[str]]:
        """Edits between the word and the nearest term: 0, 1, or None if there is none that near; and
        the terms one edit away.

        A state of the walk is a node of the trie, the letters of the word read so far, and the
        edits made.
        """
        near, states, length = set(), [(self.root, 0, 0)], len(word)
        while states:
            node, at, edits = states.pop()
            if "stem" in node and edits == 0:
                return 0, []
            rest = length - at
            if rest + edits <= 1 and "word" in node:
                if rest + edits == 0:
                    return 0, []
                if len(node["word"]) >= LEAST_MISSPELT:
                    near.add(node["word"])
            if rest and word[at] in node:
                states.append((node[word[at]], at + 1, edits))
            if edits == 0:
                if rest:
                    states.append((node, at + 1, 1))
                for letter, child in node.items():
                    if len(letter) == 1:
                        states.append((child, at, 1))
                        if rest and letter != word[at]:
                            states.append((child, at + 1, 1))
        return (1 if near else None), sorted(near)

    def distance(self, word: str) -> int | None:
        """Edits between the word and the nearest term: 0, 1, or None if there is none that near."""
        return self.nearest(word)[0]

    def _weight(self, word: str) -> float:
        distance, near = self.nearest(word)
        if distance == 0:
            return EXACT_WEIGHT
        return max((self.misspelt.get(term, EXACT_WEIGHT) for term in near), default=0.0) if word not in self.lexicon.ordinary else 0.0

    def score(self, text: str | None) -> float:
        """From 0 to 1; each match takes its weight of what the others left to 1."""
        lowered = (text or "").lower()
        if not any(map(self.weight, set(_words.findall(lowered)))):
            return NO_MATCH_SCORE
        left = 1 - NO_MATCH_SCORE
        found = list(_words.finditer(lowered))
        for k, match in enumerate(found):
            if weight := self.weight(match[0]):
                near = found[max(0, k - CONTEXT_WORDS) : k + CONTEXT_WORDS + 1]
                before, after = lowered[near[0].start() : match.start()], lowered[match.end() : near[-1].end() + 1]
                left *= 1 - weight * (QUOTED_SHARE if _is_quoted(before, after) else 1)
        return 1 - left


def _is_quoted(before: str, after: str) -> bool:
    """Whether marks enclose the match, or a reporting word and a mark lead up to it."""
    opened = any(mark in before for mark in _OPENING)
    closed = any(mark in after for mark in _CLOSING)
    return opened and (closed or not REPORTING_WORDS.isdisjoint(_words.findall(before)))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no lexicon is learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def misspelt_weights(planted: dict[str, int], clean: dict[str, tuple[int, list[str]]]) -> dict[str, float]:
    """What each term weighs when misspelt.

    ``planted`` tells how often a term stands in toxic documents; each time a misspelling is planted
    there. ``clean`` has the ordinary words one edit from a term: how often each occurs, and the terms. One
    that occurs once would be unknown, and taken for the misspelt term, had its document not been
    learnt from; so many false matches are to be expected in other documents.
    """
    false = Counter(term for times, terms in clean.values() if times == 1 for term in terms)
    return {term: EXACT_WEIGHT * times / (times + false[term]) for term, times in planted.items()}


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn the terms from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Held-out documents, null labels and labels without a document are left out. Without any toxic
    document the lexicon is empty.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = TRAINING_DOCUMENTS / max(known.count(), TRAINING_DOCUMENTS)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = docs.select("doc_id", "text").join(chosen, "doc_id").select((F.col("toxic") > 0).alias("toxic"), "text")
    least = max(LEAST_TOXIC, int(LEAST_PER_TOXIC_DOCUMENT * chosen.where("toxic > 0").count()))

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    between = F.arrays_zip(
        F.col("words").alias("word"),
        F.concat(F.array(F.lit(None).cast("string")), "words").alias("before"),
        F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("after"),
    )
    counts = (
        training.select("toxic", words.alias("words"))
        .select("toxic", F.inline(between))
        .where("word is not null")
        .select(
            F.when(F.col("toxic"), F.xxhash64("before", "after")).alias("neighbours"),
            F.explode(F.array_compact(F.array("word", *stems))).alias("term"),
        )
        .groupBy("term", "neighbours")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy("term")
        .agg(F.count("neighbours").alias("toxic"), F.sum(F.when(F.col("neighbours").isNull(), F.col("times")).otherwise(1)).alias("all"))
        .persist()
    )
    try:
        found = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= LEAST_SHARE * F.col("all"))).collect()
        planted = {row.term: row.toxic for row in sorted(found) if not row.term.endswith("*")}
        lexicon = Lexicon(tuple(planted), tuple(sorted(row.term[:-1] for row in found if row.term.endswith("*"))), frozenset())
        trie = _shared_trie(docs.sparkSession, lexicon)
        clean = counts.where((F.col("toxic") < LEAST_SHARE * F.col("all")) & ~F.endswith("term", F.lit("*"))).select("term", "all")
        near = tasks.map_rows(
            clean, lambda word, times: (word, times, trie().nearest(word)[1]), "term string, times long, near array<string>"
        )
        ordinary = {row.term: (row.times, row.near) for row in near.where(F.size("near") > 0).collect()}
        return lexicon._replace(ordinary=frozenset(ordinary), misspelt=tuple(misspelt_weights(planted, ordinary).values()))
    finally:
        counts.unpersist()


def _shared_trie(spark: SparkSession, lexicon: Lexicon) -> Callable[[], TermTrie]:
    """Sends the lexicon to the workers; the function gives a worker its trie."""
    shared, key = spark.sparkContext.broadcast(lexicon), uuid.uuid4().hex
    return lambda: tasks.keep_in_worker(key, lambda: TermTrie(shared.value))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score of a whole text from 0 (clean) to 1; null and empty texts score as clean."""
    shared = _shared_trie(SparkSession.active(), lexicon)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = shared()
        for texts in batches:
            yield texts.map(trie.score).astype(float)

    return score(text)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity as the labelled ones are marked."""
    tasks.configure(spark)
    docs = tables.load(spark, tables_dir, "documents")
    lexicon = learn_lexicon(docs, tables.load(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
