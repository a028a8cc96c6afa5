"""URL filtering with pattern rules that are indexed by their rarest literal token.

A rule is a regular expression over ``host + path`` and lists the literal tokens that every URL it
fits must contain. It is filed under the one of them that the fewest URLs hold. The tokens of a URL
then fetch its candidate rules, and only these run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import tasks
from wareflow.sources import tables

ALLOW, BLOCK = "allow", "block"

TOKEN = "[a-z0-9]+"
_tokens = re.compile(TOKEN).findall
_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_lower_ascii = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    """A named pattern over host and path; of the rules that fit a URL the highest rank decides."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for ``host`` and all its subdomains, below ``path``; longer ones outrank shorter ones."""
    whole_tokens = _tokens(host) + [token for token in _tokens(path[: path.rfind("/") + 1].translate(_lower_ascii))]
    pattern = rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    return Rule(host + path, verdict, pattern, tuple(whole_tokens), len(host + path))


def topic_rule(*words: str) -> Rule:
    """Blocks URLs that name a topic by ``words`` joined by hyphens; any site rule outranks it.

    The words stand anywhere in the host. Two or more may also be the whole name of a folder or page; one
    alone may not, since news and reference pages are filed under such names.
    """
    phrase = "-".join(words)
    pattern = rf"(?:[^/]*[^/a-z0-9])?{phrase}(?![a-z0-9])"
    if len(words) > 1:
        pattern += rf"|[^/]*/(?:.*/)?(?ai:{phrase})(?:[/.]|\Z)"
    return Rule(None, BLOCK, pattern, words, 0)


def topic_rules(alone: str, first: str, second: str) -> list[Rule]:
    """Rules for each word of ``alone``, and for each of ``first`` beside one of ``second`` in either
    order, hyphenated or, in that order, written as one word."""
    pairs = list(product(first.split(), second.split()))
    phrases = [(word,) for word in alone.split()] + [("".join(pair),) for pair in pairs] + pairs + [pair[::-1] for pair in pairs]
    return [topic_rule(*phrase) for phrase in dict.fromkeys(phrases)]


SITE_RULES = (
    site_rule(BLOCK, "net", "/"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)

_OFFERS = "best buy cheap discount free online order top"

TOPIC_RULES = (
    # Adverts and tracking.
    *topic_rules("adserver adservers adservice adsystem adtech doubleclick", "ad ads advert adverts banner click pixel", "click exchange media network server serve sync track tracker tracking"),
    # Gambling.
    *topic_rules(
        "baccarat bingo blackjack casino casinos gambling jackpot jackpots poker roulette sportsbook",
        f"{_OFFERS} bonus football live lucky sport sports win",
        "bet bets betting casino casinos gambling jackpot poker roulette slots",
    ),
    # Pill shops.
    *topic_rules("cialis levitra viagra", f"{_OFFERS} diet", "cialis drugs levitra meds pharmacy pill pills tramadol viagra xanax"),
    # Adult pages.
    *topic_rules("camgirls hentai porn porno xxx", f"{_OFFERS} adult live nude sex", "cam cams hentai porn porno sex tube x xxx"),
    # Link farms.
    *topic_rules("linkfarm", "backlink backlinks link links seo spam", "farm farms exchange spam"),
)


def address(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_lower_ascii), found[2]) if found else ("", "")


def token_counts(pages: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """How many URLs of ``pages`` hold each token that the rules list.

    The rules are given by the caller, so their tokens are few enough to broadcast.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame([(token,) for token in sorted({t for rule in rules for t in rule.tokens})], "token string")
    held = pages.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit(TOKEN), F.lit(0)))).alias("token"))
    return {row.token: row["count"] for row in held.join(F.broadcast(listed), "token").groupBy("token").count().collect()}


def rule_index(rules: Iterable[Rule], counts: dict[str, int]) -> dict[str, tuple[Rule, ...]]:
    """The rules under their rarest tokens."""
    index: dict[str, tuple[Rule, ...]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda token: (counts.get(token, 0), token))
        index[rarest] = (*index.get(rarest, ()), rule)
    return index


@lru_cache(maxsize=None)
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.DOTALL)


def best_rule(host: str, path: str, index: dict[str, tuple[Rule, ...]]) -> Rule | None:
    """The highest-ranked rule that fits; of equal ranks, the first by name."""
    text = host + path
    candidates = {rule for token in _tokens(text.translate(_lower_ascii)) for rule in index.get(token, ())}
    fitting = [rule for rule in candidates if (_compiled(rule.pattern).match(text))]
    return min(fitting, key=lambda rule: (-rule.rank, rule.name or ""), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW) -> DataFrame:
    """Judge the ``url`` of each row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the name of the deciding rule, null where none
    has a name) and ``verdict``, which is ``default`` where no rule fits. A null URL or one without
    ``://`` has an empty host and path and fits no rule. Repeated rows stay repeated.
    """
    rules = tuple(rules)
    index = pages.sparkSession.sparkContext.broadcast(rule_index(rules, token_counts(pages, rules)))

    def judge(page_id, url):
        host, path = address(url)
        rule = best_rule(host, path, index.value)
        return page_id, host, path, rule and rule.name, rule.verdict if rule else default

    schema = f"page_id {tasks.type_of(pages, 'page_id')}, host string, path string, rule string, verdict string"
    return tasks.map_rows(pages.select("page_id", "url"), judge, schema)


def run_url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every crawled page by its URL."""
    tasks.configure(spark)
    return judge_urls(tables.load(spark, tables_dir, "pages"), SITE_RULES + TOPIC_RULES)
