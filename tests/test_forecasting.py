"""Sequences as known on each day against SQL, and held-out forecasts of volatility."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from buzzline import jobs
from buzzline.plans import forecasting, market_sql
from tests.compare import duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sequences_hold_what_was_known(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {(r.asset, r.day): r for r in jobs.build_training_sequences(spark, root).collect()}
    want = {(r[0], r[1]): r for r in duck_rows(root, market_sql.TRAINING_SEQUENCES)}
    assert got.keys() == want.keys() and got
    for key, row in want.items():
        found = got[key]
        assert list(found.posts_seq) == list(row[3]) and list(found.comments_seq) == list(row[4]), key
        for a, b in zip([*found.volatility_seq, found.target], [*row[2], row[5]], strict=True):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)), key


def test_forecasts_beat_the_day_before(spark, sf001):
    rows = jobs.forecast_market_volatility(spark, sf001).collect()
    swings = {(r.asset, r.day): r.volatility for r in jobs.market_volatility_daily(spark, sf001).collect() if r.volatility > 0}
    days = [day for _, day in swings]
    n_days = (max(days) - min(days)).days + 1
    since = max(days) - dt.timedelta(days=n_days // 5 - 1)
    before = dt.timedelta(days=1)
    assert {(r.asset, r.day) for r in rows} == {(a, d) for a, d in swings if d >= since and (a, d - before) in swings}
    for r in rows:
        assert math.isclose(r.actual, math.log(swings[r.asset, r.day]), abs_tol=1e-9)
        assert math.isclose(r.naive, math.log(swings[r.asset, r.day - before]), abs_tol=1e-9)

    def error(name):
        return sum(abs(r[name] - r.actual) for r in rows) / len(rows)

    assert error("predicted") <= 0.9 * error("naive")
    assert error("predicted_without_forum") <= error("naive")


def test_forecasts_of_empty_tables(spark, sf001):
    tables = [jobs._series(spark, sf001), jobs._posts(spark, sf001), jobs._comments(spark, sf001)]
    prices = jobs.load(spark, sf001, "market_prices").limit(0)
    assert forecasting.forecast_market_volatility(*tables, prices).count() == 0
    assert forecasting.training_sequences(*tables[1:], prices).count() == 0
