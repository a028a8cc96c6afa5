"""Personal data against plain regular expressions; all identifiers here are made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wareflow.llm import personal_data, tasks

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    values = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def _searched(text):
    """Brute force: search each pattern from every place, then drop what breaks its rule."""
    rules = {
        "email": lambda found: True,
        "ip": lambda found: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda found: 12 <= len(re.sub("[^0-9]", "", found)) <= 19 and _luhn(re.sub("[^0-9]", "", found)),
        "phone": lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15,
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if rules[kind](m[0])] for kind, pattern in PATTERNS.items()}


@settings(max_examples=2000, deadline=None)
@given(st.one_of(
    st.text("a@.-_% 19+(é", max_size=40),
    st.lists(st.sampled_from(["a.b", "@", "x-y", ".c", "_", "10.0.0.255", ".7", "256", "+49 (0)", "5555", "-", " ", "4539 1488 0343 6467", "é", "012"]), max_size=9).map("".join),
))
def test_plain_spans_equal_a_search_from_every_place(text):
    assert personal_data.plain_spans(text) == _searched(text)


DISGUISED = [
    ("mail jo.doe [at] example [dot] org now", "email", "jo.doe [at] example [dot] org", "jo.doe@example.org"),
    ("Write to JO at mail dot example dot com.", "email", "JO at mail dot example dot com", "JO@mail.example.com"),
    ("jо@ехample.org", "email", "jо@ехample.org", "jo@example.org"),
    ("é jo＠example．org", "email", "jo＠example．org", "jo@example.org"),
    ("jo@exam​ple­.org!", "email", "jo@exam​ple­.org", "jo@example.org"),
    ("call plus four nine one five one two three four five six seven please", "phone", "plus four nine one five one two three four five six seven", "+49151234567"),
    ("server 10 dot 0 dot 0 dot 1 is down", "ip", "10 dot 0 dot 0 dot 1", "10.0.0.1"),
    ("Karte 4539 1488 0343 acht acht acht acht", None, None, None),
    ("٤٥٣٩ 1488 0343 6467", "card", "٤٥٣٩ 1488 0343 6467", "4539 1488 0343 6467"),
]


@pytest.mark.parametrize("text,kind,source,plain", DISGUISED)
def test_disguises_are_undone_and_placed_in_the_original(text, kind, source, plain):
    found = personal_data.find_identifiers(text)
    assert [(k, text[s:e], hidden, form) for k, s, e, hidden, form in found] == ([(kind, source, True, plain)] if kind else [])


@pytest.mark.parametrize("text", [
    "Look at the dot in the middle. Meet me at noon, at example.com or at home.", "One, two, three: one two three four dot.", "un deux trois quatre cinq",
    "At 10.5 dot 3 we have 1234567890123456 of them", "naïve café № 5 at dot com", "",
])
def test_ordinary_text_holds_nothing(text):
    assert personal_data.find_identifiers(text) == []


def test_plain_identifiers_stay_as_they_are():
    text = "jo@example.org dot com, jo [at] example.org"
    assert [span[1:4] for span in personal_data.find_identifiers(text)] == [(0, 14, False), (24, 43, True)]


def test_summary_of_odd_rows(spark):
    tasks.configure(spark)
    texts = [None, "", "é a@b.c, +49 151 2345678; 10.0.0.1", "9" * 1_000_000, "a" * 1_000_000 + "@", "@" * 100_000, " " * 200_000, "jo [at] example.org", "jo [at] example.org"]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, found string")
    rows = {r.doc_id: r for r in personal_data.summarize(personal_data.find_personal_data(docs)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert len(rows) == len(texts)
    for k in (0, 1, 3, 4, 5, 6):
        assert tuple(rows[k])[1:] == (0, 0, 0, 0, empty, "", 0)
    assert rows[2].spans == "email:2:7,phone:9:24,ip:26:34"
    assert rows[2].base_sha256 == hashlib.sha256(rows[2].spans.encode()).hexdigest() and (rows[2].n_email, rows[2].n_ip) == (1, 1)
    assert rows[7].spans == rows[8].spans == "email:0:19" and (rows[7].n_email, rows[7].n_disguised) == (0, 1)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
