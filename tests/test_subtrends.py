"""Sub-trends and their relation to the market, against SQL and direct computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from buzzline import jobs
from buzzline.functions.student import two_sided
from buzzline.operators.ordering import ordered
from buzzline.plans import analysis, change_points, market_sql, subtrends, text, text_sql
from buzzline.sources.tables import FORUM_COMMENTS, TREND_SERIES
from tests.compare import assert_same_rows
from tests.test_cases import frame

CASES = [
    (jobs.rising_terms_weekly, text_sql.RISING_TERMS_WEEKLY),
    (jobs.subtrend_phrases_monthly, text_sql.SUBTREND_PHRASES_MONTHLY),
    (jobs.market_reaction_to_bursts, market_sql.MARKET_REACTION_TO_BURSTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_equals_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), root, sql)


def test_phrases_of_a_month_cut_into_parts_equal_sql(spark, sf001, monkeypatch):
    monkeypatch.setattr(subtrends, "PART_TERMS", 400)
    assert_same_rows(jobs.subtrend_phrases_monthly(spark, sf001), sf001, text_sql.SUBTREND_PHRASES_MONTHLY)


def test_a_repeated_phrase_counts_once_per_comment(spark):
    # Made-up comments: one repeats a phrase, and those of another community have no terms.
    bodies = {"c": ["gas fee gas fee"] * 4 + ["gas fee", "fee gas"], "d": ["..."] * 6}
    rows = [
        {"id": f"{community}{i}", "community": community, "body": body, "created_utc": "1654473600"}
        for community, texts in bodies.items()
        for i, body in enumerate(texts)
    ]
    series = frame(spark, TREND_SERIES, [{"keyword": "Gas  fee"}])
    found = subtrends.subtrend_phrases_monthly(series, frame(spark, FORUM_COMMENTS, rows)).collect()
    assert {(r.phrase, r.n_comments, r.tracked) for r in found} == {("gas fee", 5, True), ("fee gas", 5, False)}


def test_rising_terms_need_comments_in_the_weeks_before(spark):
    # Made-up comments: a new word appears after weeks with, some without and only without comments.
    monday = 1654473600  # 2022-06-06
    used = {0: ["old"] * 4, 3: ["old new"] * 5 + ["..."] * 5, 8: ["new"] * 6, 10: ["old"] * 5}
    rows = [
        {"id": f"{week}-{i}", "community": "c", "body": body, "created_utc": str(monday + week * 7 * 86400 + i)}
        for week, bodies in used.items()
        for i, body in enumerate(bodies)
    ]
    found = subtrends.rising_terms_weekly(frame(spark, FORUM_COMMENTS, rows)).collect()
    got = {(str(r.week_start), r.term, r.n_comments, r.share, r.base_share) for r in found}
    assert got == {("2022-06-27", "new", 5, 0.5, 0.0), ("2022-08-15", "old", 5, 1.0, 0.0)}


def test_leading_subtrends_equal_direct_fits(spark, sf001):
    base = text.mention_base(jobs._comments(spark, sf001))
    mentions = {}
    for r in analysis._community_mentions(base, jobs._series(spark, sf001)).collect():
        mentions.setdefault((r.community, r.term_key), {})[r.d] = r.x
    swings = {}
    for r in jobs.market_volatility_daily(spark, sf001).collect():
        swings.setdefault(r.day, []).append(r.volatility)
    y = {day: sum(v) / len(v) for day, v in swings.items()}
    one = dt.timedelta(days=1)
    days = [r.d for r in analysis.day_range(base).collect() if r.d in y and r.d + one in y]
    target = np.array([y[d + one] for d in days])
    found = {(r.community, r.keyword): r for r in jobs.subtrends_leading_volatility(spark, sf001).collect()}
    assert found.keys() == mentions.keys()
    for pair, row in found.items():
        x = np.array([mentions[pair].get(d, 0.0) for d in days])
        assert row.n_days == len(days) and (row.effect is None) == (x.min() == x.max())
        if row.effect is not None:
            design = np.stack([np.ones(len(days)), [y[d] for d in days], x], axis=1)
            fit, error, *_ = np.linalg.lstsq(design, target, rcond=None)
            t = fit[2] / math.sqrt(error[0] / (len(days) - 3) * np.linalg.inv(design.T @ design)[2, 2])
            assert math.isclose(row.effect, fit[2], rel_tol=1e-6) and math.isclose(row.t_value, t, rel_tol=1e-6)
    p = sorted(r.p_value for r in found.values() if r.p_value is not None)
    for row in found.values():
        if row.p_value is not None:
            want = min(1.0, *[v * len(p) / (i + 1) for i, v in enumerate(p) if v >= row.p_value])
            assert math.isclose(row.q_value, want, rel_tol=1e-9)


@pytest.mark.parametrize("t,degrees,p", [(0.0, 5, 1.0), (12.7062047, 1, 0.05), (2.2281389, 10, 0.05), (-3.2905267, 1e9, 0.001)])
def test_two_sided_probabilities(t, degrees, p):
    assert math.isclose(two_sided(np.array([t]), np.array([float(degrees)]))[0], p, rel_tol=1e-6)


def test_two_sided_probabilities_equal_an_integral():
    for degrees in (1, 4, 30):
        def density(x):
            return (1 + x * x / degrees) ** (-(degrees + 1) / 2)

        grid = np.tan(np.linspace(0, math.pi / 2, 400_001)[:-1])
        steps = np.gradient(grid)
        whole, beyond = (density(grid) * steps)[:-1].sum(), (density(grid) * steps * (grid >= 2))[:-1].sum()
        assert math.isclose(two_sided(np.array([2.0]), np.array([float(degrees)]))[0], beyond / whole, rel_tol=1e-3)


def test_rows_are_numbered_across_ranges(spark):
    rng = random.Random(2)
    values = [rng.randrange(300) for _ in range(2000)]
    table = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    found = ordered(table, "v").least_from_here(F.col("v") * -1 + F.col("rank") % 7, "least").collect()
    found.sort(key=lambda r: r["rank"])
    assert [(r["rank"], r.v) for r in found] == [(i + 1, v) for i, v in enumerate(sorted(values))]
    own = [-r.v + r["rank"] % 7 for r in found]
    assert [r.least for r in found] == [min(own[i:]) for i in range(len(own))]


def cheapest(values: np.ndarray, least: int) -> float:
    """The cost of the best cut, found by trying all of them."""
    penalty = values.var() * math.log(len(values))

    def cost(start: int) -> float:
        ends = [end for end in range(start + least, len(values) + 1) if end == len(values) or len(values) - end >= least]
        rest = (values[start:end].var() * (end - start) + penalty + (cost(end) if end < len(values) else 0) for end in ends)
        return min(rest)

    return cost(0)


def test_no_cut_is_cheaper():
    rng = np.random.default_rng(4)
    for n in (2, 5, 6, 11, 18, 20):
        values = np.floor(rng.normal(0, 3, n) + 8 * rng.integers(0, 2, n).cumsum())
        cuts = change_points.best_cuts(values, 3)
        ends = [*cuts[1:], n]
        cost = sum(values[a:b].var() * (b - a) for a, b in zip(cuts, ends)) + len(cuts) * values.var() * math.log(n)
        assert cuts[0] == 0 and (len(cuts) == 1 or min(b - a for a, b in zip(cuts, ends)) >= 3)
        if n >= 3:
            assert math.isclose(cost, cheapest(values, 3), rel_tol=1e-9)


def test_planted_shifts_are_found():
    noise = np.random.default_rng(1).normal(0, 1, 300)
    assert change_points.best_cuts(noise + np.repeat([0, 9, 2], 100)) == [0, 100, 200]
    assert change_points.best_cuts(np.full(50, 3.0)) == [0] and change_points.best_cuts(noise[:13]) == [0]


def test_change_points_cover_every_series(spark, sf001):
    values = {}
    for r in jobs.trends.per_date_values(jobs._series(spark, sf001), jobs._daily(spark, sf001), jobs._overall(spark, sf001)).collect():
        if r.value is not None:
            values.setdefault((r.keyword, r.geo), {})[r.date] = r.value
    covered = {}
    for r in jobs.trend_change_points(spark, sf001).collect():
        own = {d: v for d, v in values[r.keyword, r.geo].items() if r.start_date <= d <= r.end_date}
        assert len(own) == r.n_days and math.isclose(sum(own.values()) / len(own), r.mean_value, rel_tol=1e-9, abs_tol=1e-9)
        covered[r.keyword, r.geo] = covered.get((r.keyword, r.geo), 0) + r.n_days
    assert covered == {series: len(v) for series, v in values.items()}
