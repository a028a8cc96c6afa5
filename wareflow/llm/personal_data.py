"""E-mail addresses, IP addresses, card and phone numbers in texts, also where they are disguised.

Plain identifiers are found as they stand. Then two transducers rewrite the text: one puts an ASCII character
in place of each lookalike, the other undoes disguises such as ``name [at] host [dot] org`` or a number
spelled digit by digit. Both remember where each piece comes from, so what is found in the rewritten text is
reported by its place in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import tasks
from wareflow.sources import tables

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

# -- Plain identifiers

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_ip = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer


def _emails(text: str) -> Iterator[Span]:
    """Looks at each @ and back from there, as a search from every letter takes long in long words."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(_LOCAL)) + free
        found = _domain(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) < 4 and int(digits) <= 255


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Start and end of each identifier that is written out, by kind. A match with the wrong number of
    digits, a part over 255 or a wrong check digit is no identifier, and no shorter one is sought in it."""
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _ip(text) if all(map(_is_byte, m[0].split(".")))],
        "card": [m.span() for m in _card(text) if 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits)],
        "phone": [m.span() for m in _phone(text) if 9 <= len(_digits(m[0])) <= 15],
    }


# -- Disguises

# Cyrillic and Greek letters that look like the ASCII letters below them.
_LOOKALIKES = "АВЕЅІЈКМНОРСТХУаеѕіјорсхуԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι"
_LATIN_FORMS = "ABESIJKMHOPCTXYaesijopcxydqw" "ABEZHIKMNOPTYXovi"


class _ToAscii(dict):
    """Translation table that replaces lookalikes, and any digit or compatibility form of one ASCII
    character, such as a full-width letter. Accented letters stay."""

    def __missing__(self, code: int) -> int:
        plain = unicodedata.normalize("NFKC", chr(code))
        digit = unicodedata.decimal(chr(code), None)
        self[code] = ord(str(digit)) if digit is not None else ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


_to_ascii = _ToAscii(str.maketrans(_LOOKALIKES, _LATIN_FORMS))

# Names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_digit_of = {name: str(digit) for names in DIGIT_NAMES for digit, name in enumerate(names.split())}
_NAME = "(?:" + "|".join(sorted(_digit_of, key=len, reverse=True)) + ")"

# An "at" without brackets counts only before a host whose last part is one of these and stands after a "dot".
TOP_DOMAINS = "com org net edu gov info de fr es uk eu"
_DOT = r"(?:[ ]{0,2}[\[({<][ ]?(?:dot|punkt|point|punto|\.)[ ]?[\])}>][ ]{0,2}|[ ]{1,2}(?:dot|punkt)[ ]{1,2})"
_AT = r"[ ]{0,2}[\[({<][ ]?(?:at|ät|@)[ ]?[\])}>][ ]{0,2}"
_BARE_AT = rf"[ ]{{1,2}}at[ ]{{1,2}}(?=[a-z0-9-]{{1,63}}(?:(?:{_DOT}|\.)[a-z0-9-]{{1,63}}){{0,3}}{_DOT}(?:{TOP_DOMAINS.replace(' ', '|')})\b)"

# Each alternative has its own replacement. Digits must be spelled three in a row; a plus may stand before them.
_disguise = re.compile(
    rf"(?P<at>{_AT}|{_BARE_AT})|(?P<dot>{_DOT})|(?P<hidden>[­​-‍⁠﻿]+)"
    rf"|(?P<plus>\bplus[ ]{{1,2}}(?=[0-9]|{_NAME}\b))|(?P<spelled>\b{_NAME}(?:[ -]{{1,2}}{_NAME}\b){{2,}})",
    re.IGNORECASE,
).finditer
_spelled = re.compile(rf"({_NAME})[ -]{{0,2}}", re.IGNORECASE).finditer
_REPLACED = {"at": "@", "dot": ".", "hidden": "", "plus": "+"}


def _replacements(text: str) -> Iterator[tuple[int, int, str]]:
    """Start and end of each disguised character in a text, and the character."""
    for match in _disguise(text):
        if match.lastgroup == "spelled":
            for name in _spelled(text, *match.span()):
                yield *name.span(), _digit_of[name[1].lower()]
        else:
            yield *match.span(), _REPLACED[match.lastgroup]


class Rewritten:
    """A text without its disguises, and the way back from its characters to the original ones."""

    def __init__(self, text: str):
        plain = text if text.isascii() else text.translate(_to_ascii)
        parts, done, self.length = [], 0, 0
        # Where each stretch of the new text begins, where it comes from, and whether it was copied.
        self.begins, self.origins = [], []
        for start, end, new in _replacements(plain):
            self._add(parts, plain[done:start], done, start, True)
            self._add(parts, new, start, end, False)
            done = end
        self._add(parts, plain[done:], done, len(plain), True)
        self.text = "".join(parts)

    def _add(self, parts: list[str], new: str, start: int, end: int, copied: bool) -> None:
        if new:
            parts.append(new)
            self.begins.append(self.length)
            self.origins.append((start, end, copied))
            self.length += len(new)

    def _origin(self, place: int) -> Span:
        k = bisect_right(self.begins, place) - 1
        start, end, copied = self.origins[k]
        at = start + place - self.begins[k]
        return (at, at + 1) if copied else (start, end)

    def source(self, start: int, end: int) -> Span:
        """The original characters behind ``text[start:end]``."""
        return self._origin(start)[0], self._origin(end - 1)[1]


def find_identifiers(text: str | None) -> list[tuple[str, int, int, bool, str]]:
    """Kind, start, end, whether it was disguised, and plain form of all identifiers in a text, in order.

    A disguised one never overlaps a plain one of its kind.
    """
    text = text or ""
    plain, found = plain_spans(text), []
    for kind, spans in plain.items():
        found += [(kind, start, end, False, text[start:end]) for start, end in spans]
    rewritten = Rewritten(text)
    if rewritten.text != text:
        for kind, spans in plain_spans(rewritten.text).items():
            for start, end in spans:
                first, last = rewritten.source(start, end)
                form = rewritten.text[start:end]
                k = bisect_right(plain[kind], (last,)) - 1
                if form != text[first:last] and (k < 0 or plain[kind][k][1] <= first):
                    found.append((kind, first, last, True, form))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The identifiers in the whole ``text`` of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``found``, a list of ``kind``, ``start`` and ``end`` in code points, ``disguised``,
    and ``plain``, the identifier without its disguise. The list is empty for a null, empty or clean text.
    Repeated rows stay repeated.
    """
    names = ("kind", "start", "end", "disguised", "plain")
    schema = f"doc_id {tasks.type_of(docs, 'doc_id')}, found array<struct<kind: string, start: long, end: long, disguised: boolean, plain: string>>"
    return tasks.map_rows(docs.select("doc_id", "text"), lambda doc_id, text: (doc_id, [dict(zip(names, row)) for row in find_identifiers(text)]), schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def summarize(found: DataFrame) -> DataFrame:
    """Per row of ``find_personal_data``: plain identifiers counted by kind, a digest of their places, the
    places of all identifiers (``kind:start:end``, joined by commas), and the number of disguised ones."""

    def plain(wanted: Callable[[Column], Column]) -> Column:
        return F.filter("found", lambda s: ~s.disguised & wanted(s))

    counts = [F.size(plain(lambda s, kind=kind: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined(plain(lambda s: F.lit(True))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s.disguised)).cast("long").alias("n_disguised"),
    )


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all personal data in the documents, to mask them or leave the documents out."""
    tasks.configure(spark)
    return summarize(find_personal_data(tables.load(spark, tables_dir, "documents")))
