"""Token counts, page texts, fingerprints, licences and toxicity."""

from __future__ import annotations

import hashlib
import os
import pathlib
import random
import re
import textwrap
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from buzzline.llm import fingerprints, licences, main_text, token_counts, toxicity
from buzzline.llm.succession import with_next

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no byte_bpe_50k.json")
def test_token_counts_equal_the_library(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: (r.n_tokens, r.over_limit) for r in token_counts.count_tokens(documents, TOKENIZER, 1024).collect()}
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert got == {3 * i: (n, n > 1024) for i, n in enumerate(want)}
    rng = random.Random(6)
    long_words = ["".join(rng.choice("etaoinshr") for _ in range(20_000)), "a" * 9999, "é" * 700, "?!" * 400]
    more = [*long_words, "a<|endoftext|>b", "aaaa aaaaa", "it's\t\n  we'll  ", "日本語 😀😀", " " * 70]
    counted = token_counts.Counter(token_counts.read_merges(TOKENIZER)).count(more)
    assert counted == [len(library.encode(t, add_special_tokens=False).ids) for t in more]


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav>menu</nav><article><h1>A\n b</h1><p>c<b>d</b> &lt;e&gt;<br>f</article><footer>g", "A b cd <e> f"),
        ('<article>a<script>var t="</p>";</script><!-- b --><div class="ad">c<div>d</div></div><p>e</article>', "a e"),
        ("<body><header>a</header>b<div id='comments'>c</div><form>d</form><style>p{}</style>e", "b e"),
        ("<article>a<section class=comments><article>b</article></section> c</article> d", "a c"),
    ],
)
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_next_row_is_found_across_ranges(documents, nothing, monkeypatch):
    monkeypatch.setattr("buzzline.llm.succession.RANGES_PER_PARTITION", 16)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    after = {r.doc_id: rows[(i + 1) % len(rows)].text for i, r in enumerate(rows)}
    linked = with_next(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", ["text"])
    assert linked.columns == ["doc_id", "text", "next_text"]
    assert {r.doc_id: r.next_text for r in linked.collect()} == after
    assert with_next(nothing, "doc_id", ["text"]).count() == 0


def test_fingerprints_of_equal_and_edited_texts(documents, texts):
    known = fingerprints.lexicon(documents, (0.5, 9.0))
    more = documents.withColumn("edited", F.concat("text", F.lit(" another")))
    signed = fingerprints.with_signature(fingerprints.with_signature(more, "text", known, "a"), "edited", known, "b")
    rows = signed.select("text", fingerprints.as_text(F.col("a")).alias("f"), fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    prints = {}
    for row in rows:
        assert prints.setdefault(row.text or "", row.f) == row.f
    assert len(set(prints.values())) >= len({" ".join((t or "").split()) for t in texts})
    ordinary = [r.near for r in rows[11:] if len(r.text.split()) > 50]
    assert min(ordinary) > 0.5 and all(0 <= r.near <= 1 for r in rows)


def test_licences_ignore_case_spelling_and_copyright_lines(spark, documents):
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and len(text) > 500)
    rows = [
        (1, "Copyright (c) 2020 Somebody\n" + mit.upper().replace("LICENSE", "LICENCE")),
        (2, "some text\nLicensed under the apache licence, version 2.0\nmore"),
        (3, "the mit license is short"),
        (4, None),
    ]
    found = licences.licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark))
    got = {r.doc_id: (r.whole_licence, r.licences) for r in found.collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, [])}
    assert licences.licences(documents, licences.known_licences(spark)).filter("n_notices > 0").count() == 0


def rewrapped(text, width):
    """The same paragraphs with other line breaks."""
    return "\n\n".join(textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in re.split(r"\n\s*\n", text))


def published_licences():
    """Licence texts as published: the short ones of the module, and those that this machine has."""
    short = [(name, text) for name, text in licences.KNOWN if len(text) > 400]
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    paths = [(name, pathlib.Path("/usr/share/common-licenses", file)) for file, name in files.items()]
    return short + [(name, path.read_text()) for name, path in paths if path.exists()]


def test_licences_are_recognised_at_any_line_width(spark):
    rows = []
    for name, text in published_licences():
        for heading in ("", "The MIT License (MIT)\n\n", "Copyright (c) 2021 Some Body\nAll rights reserved.\n\n", "Copyright 2021 Some Body\n"):
            if heading.endswith("Body\n") and not text.lstrip().startswith("Perm"):
                continue
            rows += [(name, heading + (rewrapped(text, width) if width else text)) for width in (0, 40, 72, 80, 100_000)]
    # A text with a changed condition is another licence.
    rows += [(None, text.replace("conditions", "wishes", 1)) for name, text in published_licences() if "conditions" in text]
    rows += [(None, "The MIT License"), (None, "Copyright (c) 2021 Some Body"), (None, "")]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.whole_licence for r in licences.licences(table, licences.known_licences(spark)).collect()}
    wrong = [(rows[i][0], found, rows[i][1][:60]) for i, found in got.items() if found != rows[i][0]]
    assert len(got) == len(rows) and not wrong


def test_licences_of_repeated_and_odd_rows(spark):
    known = licences.known_licences(spark)
    schema = "doc_id long, text string, licence string, known string, lines string"
    notice = "SPDX-License-Identifier: MIT"
    rows = [(1, notice, "a", "b", "c"), (1, notice, "a", "b", "c"), (1, "other", None, None, None), (None, None, None, None, None)]
    got = licences.licences(spark.createDataFrame(rows, schema), known).collect()
    assert sorted((r.doc_id or 0, r.n_notices) for r in got) == [(0, 0), (1, 0), (1, 1)]
    assert licences.licences(spark.createDataFrame([], schema), known).count() == 0


def test_toxicity_is_learned_on_held_out_texts(spark, documents, nothing):
    # Made-up insults: a third of the texts has one or two of three words.
    insults = ["blargh", "snorfy", "grumpus"]
    texts = [
        " ".join(hashlib.md5(f"{i}-{j}".encode()).hexdigest()[:3] for j in range(20 + i % 50))
        + (f" {insults[i % 3]} you" + f" {insults[i // 3 % 3]}" * (i % 2) if i % 3 == 0 else " you")
        for i in range(900)
    ]
    rows = spark.createDataFrame([(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.filter("doc_id >= 300"))
    scored = rows.filter("doc_id < 300").select("toxic", toxicity.score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) != r.toxic for r in scored) <= 6
    assert toxicity.drop_toxic(documents, model).count() == documents.count()
    none = toxicity.fit(nothing.select("text", F.lit(1).alias("toxic")))
    assert documents.select(toxicity.score(F.col("text"), none).alias("s")).filter("s > 0.5").count() == 0


def test_toxicity_learns_that_an_insult_needs_a_target(spark):
    # Made-up texts: toxic if an insult meets the mention of a group, which most texts have.
    rng, rows = random.Random(4), []
    for i in range(2000):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(10, 60))]
        group, insult = rng.random() < 0.7, rng.random() < 0.3
        words += ["martians"] * group + ["blargh"] * insult
        rows.append((i, " ".join(rng.sample(words, len(words))), int(group and insult), insult))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, insult boolean")
    model = toxicity.fit(table.filter("doc_id >= 500"))
    scored = table.filter("doc_id < 500 and insult").select("toxic", toxicity.score(F.col("text"), model).alias("score"))
    right = {toxic: [(r.score >= 0.5) == bool(toxic) for r in scored.collect() if r.toxic == toxic] for toxic in (0, 1)}
    assert all(len(r) > 30 and sum(r) >= 0.9 * len(r) for r in right.values())


@pytest.mark.parametrize(
    "page",
    [
        '<div style="overflow:hidden"><article>The whole text</article></div>',
        '<div class="with-sidebar"><article>The whole text</article></div>',
        '<div class="sidebar"><article>The whole text</article></div>',
        '<article class="post comments-open">The whole text</article><article class="comment">No</article>',
        "<article class=comment>The whole text</article>",
        '<!doctype html><title>No</title><meta charset=utf-8><p class="social-science">The whole<p class=ad>no<p>text',
        "<article><p title=it's>The whole</p><p>text isn't",
        '<article><p title="no>The whole</p><p>text</article>',
        '<div class="comment-list"><p>No</p></div><p hidden>no</p><p style="display: none">no</p>The whole text',
        "<article><header>The whole</header><ARTICLE class=comment>no</ARTICLE><img class=ad>text</article><header>no</header>",
    ],
)
def test_articles_are_not_lost(page):
    assert main_text.main_text(page).removesuffix(" isn't") == "The whole text"


def test_broken_markup_takes_linear_time():
    started = time.monotonic()
    for broken in ('<p title="x>', "<p a='", "<!--", '<div class="ad">', "<script>"):
        main_text.main_text(broken * (1_000_000 // len(broken)))
    assert time.monotonic() - started < 30


def test_page_table_with_odd_rows(spark):
    rows = [("<p>a", 1, 5, "u", "x"), (None, 2, 5, None, "x"), ("<p>a", 1, 5, "u", "x"), ("", None, 5, "v", "x")]
    pages = spark.createDataFrame(rows, "html string, page_id long, n_chars int, url string, text string")
    got = sorted(map(str, main_text.extract(pages).collect()))
    want = [(1, "u", "a", 1), (1, "u", "a", 1), (2, None, "", 0), (None, "v", "", 0)]
    assert got == sorted(str(Row("page_id", "url", "text", "n_chars")(*row)) for row in want)
    assert main_text.extract(pages.limit(0)).count() == 0
