"""Mention/interest correlation against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from buzzline import jobs
from buzzline.plans import text_sql, trends_sql
from tests.compare import duck_rows
from tests.test_text import greedy_count, py_terms


def pearson(xs, ys):
    n = len(xs)
    if n < 3:
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    vx = sum((a - mx) ** 2 for a in xs)
    vy = sum((b - my) ** 2 for b in ys)
    if vx <= 1e-12 or vy <= 1e-12:
        return None
    return sum((a - mx) * (b - my) for a, b in zip(xs, ys)) / math.sqrt(vx * vy)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_mentions_vs_trend_matches_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    comments = duck_rows(root, text_sql.KEYWORD_MENTION_COMMENTS)
    first, last = min(r[1] for r in comments), max(r[1] for r in comments)
    series = {(k, g) for k, g in duck_rows(root, "SELECT keyword, geo FROM trend_series")}
    y = {}
    for k, g, d, v in duck_rows(root, "WITH " + trends_sql.ADJUSTED + " SELECT keyword, geo, date, value FROM pdv"):
        if v is not None:
            y[(k, g, d)] = v
    tokens = [(day, py_terms(body)) for _id, day, body in comments]
    want = {}
    for k, g in series:
        kw = py_terms(k)
        x = {}
        if kw:
            for day, toks in tokens:
                if greedy_count(toks, kw):
                    x[day] = x.get(day, 0) + 1
        for lag in range(-7, 8):
            xs, ys = [], []
            d = first
            while d <= last:
                v = y.get((k, g, d + dt.timedelta(days=lag)))
                if v is not None:
                    xs.append(x.get(d, 0))
                    ys.append(v)
                d += dt.timedelta(days=1)
            want[(k, g, lag)] = (len(xs), pearson(xs, ys))
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.keyword_mentions_vs_trend(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (n, c) in want.items():
        gn, gc = got[key]
        assert gn == n, key
        assert (gc is None) == (c is None), (key, gc, c)
        if c is not None:
            assert math.isclose(gc, c, rel_tol=1e-6, abs_tol=1e-9), key
