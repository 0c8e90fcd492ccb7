"""URL rules, shards and mixing."""

from __future__ import annotations

import zlib
from collections import defaultdict

from buzzline.llm import mixing, shards, url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
URLS = [
    None,
    "",
    "no scheme/es/",
    "http://EXAMPLE.org/es/x?q#f",
    "https://www.example.org/en/12",
    "https://example.org/en/2",
    "https://example.org.com/de/",
    "https://badexample.org/es/",
    "https://a.com/de",
    "https://a.com?x=/de/",
    "https://" + "a." * 3000 + "com/de/" + "b" * 5000,
]


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()}
    none = (None, "allow")
    want = [none, none, none, ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow")]
    assert got == dict(enumerate([*want, ("com/de/", "block"), ("org/", "allow"), none, none, ("com/de/", "block")]))
    assert {r.verdict for r in url_rules.judge(pages, rules.limit(0), "block").collect()} == {"block"}


def test_shards_are_even_and_keep_equal_texts_together(documents, texts, nothing):
    rows = shards.assign(documents, 4).collect()
    slots, where, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for row in rows:
        text = texts[row.doc_id // 3] or ""
        assert (row["size"], row.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        slots[row.shard].append(row.slot)
        where[text].add(row.shard)
        sizes[row.shard] += row["size"]
    assert len(rows) == len(texts) and all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # One text is longer than all others together, so its shard has little else.
    others = sorted(sizes.values())[:-1]
    assert max(others) - min(others) < 0.1 * max(others)
    assert shards.assign(nothing, 4).count() == 0


def test_schedule_takes_the_longest_first():
    assert shards.schedule([3, 9, 4, 4, 5], 2) == [1, 0, 1, 0, 1]


def test_expected_tokens_match_the_targets(spark, documents, nothing):
    rows = [(i, ("ja nein und " if i % 4 else "yes no and ") * (1 + i % 9), "de" if i % 4 else "en") for i in range(200)]
    table = spark.createDataFrame([*rows, (200, None, "en"), (None, "yes", None)], "doc_id long, text string, lang string")
    labelled = table.selectExpr("text", "lang as domain")
    for least in (0.0, 1.0):
        found = mixing.mixing_rates(table, labelled, {"en": 0.5, "de": 0.5}, least).collect()
        totals = [sum(r.n_tokens * r.rate * r.chances[k] for r in found) for k in (0, 1)]
        assert abs(totals[0] - totals[1]) < 0.001 * sum(totals) and min(r.rate for r in found) >= least - 1e-9
    mixed = mixing.mix(table, labelled, {"en": 0.5, "de": 0.5}, 1.0)
    assert mixed.columns == table.columns and mixed.distinct().count() == table.count()
    assert mixing.mix(nothing, labelled, {"en": 0.5, "de": 0.5}).count() == 0
    unlabelled = mixing.mixing_rates(documents, labelled.limit(0), {"en": 0.5, "de": 0.5})
    assert unlabelled.count() == documents.distinct().count()
