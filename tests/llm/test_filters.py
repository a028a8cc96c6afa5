"""URL rules, toxicity, benchmark passages, page text and chat rendering on small rows made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wareflow.llm import decontaminate, page_text, perspectives, tasks, toxicity, url_rules


def test_longest_site_rule_decides(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
        "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "https://x.org/fr/a": ("x.org", "/fr/a", "org/fr/", "allow"),
        "https://x.org/FR/a": ("x.org", "/FR/a", None, "allow"),
        "https://m.ads-track.example.com/en/": ("m.ads-track.example.com", "/en/", None, "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    tasks.configure(spark)
    pages = spark.createDataFrame([(k, url, "clash") for k, url in enumerate([*urls, None])], "page_id long, url string, host string")
    found = {row.page_id: tuple(row)[1:] for row in url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.TOPIC_RULES).collect()}
    assert found == dict(enumerate([*urls.values(), ("", "", None, "allow")]))


def test_topics_are_blocked_on_any_host(spark):
    tasks.configure(spark)
    blocked = (
        "http://casino-royal.example.com/en/1 https://www.Poker-Stars.example.org/ http://pixel.ad-server.example.com/a http://freebets.example.com "
        "http://online-pharmacy.example.com:8080/ http://live-cams.example.org http://seo-links.link-exchange.example.org http://a.example.org/x/Cheap-Meds/1 "
        "http://a.example.org/online-casino.html http://a.example.org/free-porn http://example.casino/"
    ).split()
    allowed = (
        "http://essex.example.org http://a.example.org/news/casino http://a.example.org/medicines/viagra/ http://a.example.org/free-betsy "
        "http://adult-education.example.org http://farm.example.org/spam http://loads-track.example.org http://a.example.org/why-free-bets-cost-you http://download.example.org/free"
    ).split()
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    found = {row.page_id: row.verdict for row in url_rules.judge_urls(pages, url_rules.TOPIC_RULES).collect()}
    assert [url for k, url in enumerate(blocked + allowed) if found[k] == "block"] == blocked


def test_misspelt_terms_count_and_quotations_count_less():
    trie = toxicity.TermTrie(toxicity.Lexicon(("idiot", "scum"), ("moron",), frozenset({"idiom"})))
    assert [trie.distance(word) for word in ("idiot", "idiott", "diot", "idito", "sum", "moronic", "plain", "")] == [0, 1, 1, None, None, 0, None, None]
    assert trie.score("You idiot!") >= 0.5 > trie.score("an idiom")
    assert trie.score('He said "you idiot" to me') < 0.5
    assert trie.score(None) == trie.score("") < 0.5


def test_terms_are_learnt_from_labelled_rows(spark):
    tasks.configure(spark)
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in "bcdfg" for b in ("ane", "olt", "umi", "erk")]
    rows = [(k, " ".join(rng.choices(plain, k=12) + ["vilething"] * (k % 4 == 0) + rng.choices(plain, k=5))) for k in range(200)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert lexicon.words == ("vilething",)
    assert toxicity.learn_lexicon(docs, labels.limit(0)) == toxicity.Lexicon((), (), frozenset())


def test_one_misspelt_term_decides_unless_clean_words_are_as_near(spark):
    tasks.configure(spark)
    rng = random.Random(6)
    plain = [f"{a}{b}" for a in "bcdfg" for b in ("ane", "olt", "umi", "erk")]
    # Made-up insults: "vilething" has one near-word in clean texts, "grobane" many, each seen once.
    rows = [(k, " ".join(rng.choices(plain, k=9) + [("vilething", "grobane")[k % 8 == 0]] * (k % 4 == 0) + rng.choices(plain, k=5))) for k in range(400)]
    chosen = [row.doc_id for row in spark.range(400).toDF("doc_id").where((F.col("doc_id") % 4 == 1) & ~toxicity.held_out(F.col("doc_id"))).collect()]
    near = ["vikething", *(f"grob{letter}ne" for letter in "bcdefghijklmnopqrstuvwxyz"), *(f"gro{letter}ane" for letter in "cdefghijklmnopqrstuvwxyz")]
    for k, word in zip(chosen, near):
        rows[k] = (k, f"{rows[k][1]} {word}")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    trie = toxicity.TermTrie(lexicon)
    assert lexicon.words == ("grobane", "vilething")
    assert all(trie.score(f"you {word} there") >= 0.5 for word in ("vilething", "grobane", "vlething", "vilxething", "vioething"))
    assert all(trie.score(text) < 0.5 for text in ("you vikething there", "you grxbane there", "you grobbne there", 'he said "you vlething" there'))


def test_benchmark_passages_are_found_wherever_they_start(spark):
    tasks.configure(spark)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    items = [" ".join(rng.choices(words, k=n)) for n in (15, 33, 70)]
    texts = [f"{' '.join(rng.choices(words, k=k))} {item.upper()} {' '.join(rng.choices(words, k=9))}" for item in items for k in range(9)]
    clean = [None, "", items[0][:30], " ".join(rng.choices(words, k=300))]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    found = {(row.doc_id, row.item_id, row.first_word) for row in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {(9 * item + k, item, k) for item in range(3) for k in range(9)}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    tasks.configure(spark)
    words = [f"w{k}" for k in range(40)]
    items = {n: " ".join(words[:n]) for n in (1, 4, 5, 10)} | {20: " ".join(words[:4])}
    texts = [f"One {' '.join(words[:n]).upper()} more {' '.join(words[:n])}" for n in (1, 4, 5, 10)] + ["w1 w0w1 w2", "w2 w1 w3", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (30, "")], "item_id long, text string")
    found = {tuple(row) for row in decontaminate.find_passages(docs, benchmark).collect()}
    held = {0: (1,), 1: (1, 4, 20), 2: (1, 4, 5, 20), 3: (1, 4, 5, 10, 20)}
    assert found == {(doc, item, 1.0, 1, len(items[item].split())) for doc, some in held.items() for item in some}


def test_page_text_keeps_the_article_only(spark):
    tasks.configure(spark)
    page = "<nav>Menu</nav><div>Site notice of today</div><p>{} &amp; <b>more</b>\n text</p><script>var a='</p>'</script><div class='ad'>Buy</div><footer>End"
    rows = [(k, f"http://a.b/{k}", page.format(f"Story {k} " * 20)) for k in range(4)] + [(8, None, None), (9, "http://c.d/", "")]
    found = {row.page_id: row for row in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert [found[k].text for k in range(4)] == [" ".join((f"Story {k} " * 20).split()) + " & more text" for k in range(4)]
    assert found[8].text == found[9].text == "" and found[8].n_chars == 0


PAGES = "page_id long, url string, html string"


def test_template_goes_where_no_tag_marks_the_article(spark):
    """Made-up sites of plain blocks: each section of a site has a template of its own, longer than most stories."""
    tasks.configure(spark)
    section = "<div>Top of {0}</div><div>All about {0} since 1999, every day anew</div>{1}<div>Write to the {0} desk</div>"
    stories = {(part, k): f"Story {k} of {part}." for part in ("news", "sport") for k in range(30)}
    rows = [(k, f"http://a.b/{part}/{n}?x", section.format(part, f"<p>{story}</p>")) for k, ((part, n), story) in enumerate(stories.items())]
    rows += [(100 + k, f"http://a.b/news/copy{k}", rows[3][2]) for k in range(40)]
    marked = section.format("news", "<article>Story 9 of news.<p>Write to the news desk</article>")
    rows += [(200, "http://a.b/news/9", marked), (201, "http://alone.b/", marked), (202, None, None), (203, None, "")]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "'x' AS content", "1 AS host", "2 AS template")
    expected = dict(enumerate(stories.values())) | {100 + k: "Story 3 of news." for k in range(40)} | {200: "Story 9 of news. Write to the news desk", 202: "", 203: ""}
    for parts in (1, 7):
        found = {row.page_id: row.text for row in page_text.extract_text(pages.repartition(parts)).collect()}
        assert found.pop(201).startswith("Top of news All about")
        assert found == expected
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_versions_of_one_article_keep_their_text(spark):
    tasks.configure(spark)
    story = "".join(f"<p>Line {k} of a long story.</p>" for k in range(20_000))
    rows = [(1, "http://a.b/x/1", f"<p>Top</p>{story}"), (2, "http://a.b/x/2", f"<p>Top</p>{story}<p>Mended.</p>"), (3, "http://a.b/y", "<p>Top</p><p>Another tale</p>")]
    found = {row.page_id: row for row in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3].text == "Another tale" and found[2].text.endswith("story. Mended.")
    assert all(found[k].text.startswith("Line 0 of") and found[k].text.count("Line") == 20_000 for k in (1, 2))


def test_common_subsequence_is_a_longest_one():
    def longest(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    draw = random.Random(3)
    pairs = [("decbebd", "caabced"), ("", "a"), ("a", "")] + [["".join(draw.choices("abcde", k=draw.randrange(30))) for _ in "ab"] for _ in range(300)]
    for a, b in pairs:
        places = page_text.common_subsequence(a, b)
        left = iter(b)
        assert places == sorted(set(places)) and len(places) == longest(a, b) and all(a[k] in left for k in places)


def test_each_speaker_is_the_assistant_once(spark):
    tasks.configure(spark)
    turns = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 70, None, "Late"), (2, 0, "system", "Alone"), (None, 0, "eve", "x")]
    rows = perspectives.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    found = {(row.conv_id, row.speaker, row.part): row for row in rows}
    assert set(found) == {(1, s, p) for s in ("ann", "bob", "unknown") for p in (0, 1)} | {(None, "eve", 0)}
    ann = found[1, "ann", 0]
    assert ann.text == (
        "<|start|>system<|header_end|>Rules<|end|><|start|>assistant<|header_end|>Hi < |end|><|end|><|start|>user name=bob<|header_end|><|end|>"
    )
    assert [ann.text[a["from"] : a["to"]] for a in ann.trained] == ["Hi < |end|><|end|>"]
    assert found[1, "unknown", 0].trained == []


def test_long_dialogues_keep_their_system_turns_and_bounded_parts(spark):
    """A dialogue made up for the test: 150 turns with a number and 300 without."""
    tasks.configure(spark)
    turns = [(1, 0, "system", "Be brief."), *((1, k, "ab"[k % 2], f"turn {k}") for k in range(1, 150)), *((1, None, "a", f"loose {k}") for k in range(300))]
    df = spark.createDataFrame(turns + [(2, 0, "a", "alone"), (2, 0, "a", "alone")], "conv_id long, turn long, role string, text string")
    rows = perspectives.render_perspectives(df).where("speaker = 'a'").collect()
    long = {row.part: row for row in rows if row.conv_id == 1}
    assert [long[k].n_turns for k in (0, 1, 2)] == [64, 65, 150 - 128 + 1]
    assert all(row.text.startswith("<|start|>system<|header_end|>Be brief.<|end|>") for row in long.values())
    loose = [row for part, row in long.items() if part < 0]
    assert len(loose) == 5 and sum(row.n_turns - 1 for row in loose) == 300 and max(row.n_turns for row in loose) < 100
    assert "".join(row.text[start:end] for row in (long[0], long[1], long[2]) for start, end in row.trained) == "".join(f"turn {k}<|end|>" for k in range(2, 150, 2))
    assert [(row.part, row.n_turns) for row in rows if row.conv_id == 2] == [(0, 1)]
    assert perspectives.render_perspectives(df.limit(0)).count() == 0
