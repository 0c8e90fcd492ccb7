"""Term statistics against expected-result SQL and a brute-force mention count."""

from __future__ import annotations

import unicodedata

import pytest
import regex
from pyspark.sql import functions as F

from buzzline import jobs
from buzzline.functions.text import terms
from buzzline.plans import text, text_sql
from tests.compare import assert_same_rows, duck_rows

TERM = regex.compile(r"[\p{L}\p{N}]+")


def py_terms(s: str) -> list[str]:
    return TERM.findall(unicodedata.normalize("NFC", s).lower())


def greedy_count(tokens: list[str], kw: list[str]) -> int:
    n, i, k = 0, 0, len(kw)
    while i + k <= len(tokens):
        if tokens[i : i + k] == kw:
            n += 1
            i += k
        else:
            i += 1
    return n


def test_terms_normalise_case_accents_and_scripts(spark):
    # Made-up strings: decomposed accent, mixed case, other scripts, punctuation.
    rows = [("Café CAFÉ café!",), ("Bitcoin-2024 ₿ 東京 Ωμέγα",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(terms("t")).collect()]
    assert got[0] == ["café", "café", "café"]
    assert got[1] == ["bitcoin", "2024", "東京", "ωμέγα"]
    assert got[2] is None
    assert got[3] == []


def test_mentions_count_non_overlapping_from_the_left(spark):
    comments = spark.createDataFrame(
        [("c1", "2022-01-01", "a a a b a a"), ("c2", "2022-01-01", "x y"), ("c3", "2022-01-02", "A  a")],
        "id string, day string, body string",
    ).select("id", F.to_date("day").alias("day"), terms("body").alias("terms"))
    series = spark.createDataFrame([("a a",), ("A",), ("b a",), ("z",)], "keyword string")
    got = {(r.id, r.keyword): r.n for r in text.mentions(comments, text.tracked_keywords(series)).collect()}
    assert got == {
        ("c1", "a a"): 2,
        ("c1", "a"): 5,
        ("c1", "b a"): 1,
        ("c3", "a a"): 1,
        ("c3", "a"): 2,
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_mentions_daily_matches_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    base = duck_rows(
        root,
        "WITH " + text_sql.MENTION_BASE
        + " SELECT mb.id, mb.day, c.body FROM mb JOIN cur_comments c USING (id)",
    )
    keywords = {" ".join(py_terms(k)) for (k,) in duck_rows(root, "SELECT keyword FROM trend_series")}
    keywords.discard("")
    want: dict[tuple, list[int]] = {}
    for _id, day, body in base:
        toks = py_terms(body)
        for kw in keywords:
            n = greedy_count(toks, kw.split(" "))
            if n:
                acc = want.setdefault((kw, day.isoformat()), [0, 0])
                acc[0] += 1
                acc[1] += n
    got = {(r[0], r[1].isoformat()): [r[2], r[3]] for r in jobs.keyword_mentions_daily(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_terms_monthly_matches_expected_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(jobs.top_terms_monthly(spark, root), root, text_sql.TOP_TERMS_MONTHLY)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_terms_meets_heavy_hitter_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = {(r[0].isoformat(), r[1]): (r[2], r[3]) for r in duck_rows(root, text_sql.APPROX_TOP_TERMS_EXACT)}
    got = {(r[0].isoformat(), r[1]): r[2] for r in jobs.approx_top_terms(spark, root).collect()}
    for key, (n, total) in exact.items():
        if n >= 0.005 * total:
            assert key in got
        if n < 0.004 * total:
            assert key not in got
    for key, est in got.items():
        n, total = exact[key]
        assert abs(est - n) <= 0.001 * total
