"""Windows of benchmark items in documents, against a search of every position."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from buzzline.llm.decontamination import contamination, drop_contaminated
from tests.llm.conftest import random_text

ITEMS = "item_id long, text string"


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text: str | None, items: list[tuple]) -> tuple:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(1, len(w) - 12) if w else 0):
            window = w[i : i + 13]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    rng = random.Random(5)
    long = [(i, random_text(rng, 20)) for i in range(8, 14)]
    return [*long, (1, long[0][1]), (2, "One"), (3, ""), (4, None), (5, "same words"), (6, "É à")]


def test_equals_search_of_every_position(spark, texts, items):
    rng = random.Random(6)
    mixed = [
        f"{random_text(rng, k)} {' '.join(item.upper().split()[j : j + 16])}, {random_text(rng, 3 * k)}"
        for k, (_, item) in enumerate(items[:6] * 3)
        for j in (0, 4, 9)
    ]
    rows = list(enumerate([*texts, *mixed]))
    benchmark = spark.createDataFrame(items, ITEMS)
    found = contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found}
    assert got == {i: expected(t, items) for i, t in rows}


def test_spans_mark_the_passage(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    documents = spark.createDataFrame([(1, f"x y {passage} z")], "doc_id long, text string")
    row = contamination(documents, spark.createDataFrame([(7, passage)], ITEMS)).first()
    assert [tuple(s) for s in row.spans] == [(2, 15), (3, 16), (4, 17)] and row["items"] == ["7"]


def test_drop_keeps_columns_and_clean_rows(spark, documents, items):
    benchmark = spark.createDataFrame([(2, "same words here")], ITEMS)
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() - 2


def test_empty_tables(spark, documents, nothing):
    no_items = spark.createDataFrame([], ITEMS)
    assert contamination(nothing, no_items).count() == 0
    assert contamination(documents, no_items).filter("n_hit > 0 or contaminated").count() == 0
