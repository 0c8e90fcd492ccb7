"""Market volatility and the sparse correlations, against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from buzzline import jobs
from buzzline.plans import analysis, text
from tests.compare import duck_rows, same_rows
from tests.test_analysis import pearson

VOLATILITY = """
WITH bars AS (
  SELECT asset, bar_start, close FROM read_parquet('{root}/market_prices.parquet')
  QUALIFY row_number() OVER (PARTITION BY asset, bar_start ORDER BY retrieved_utc DESC, close NULLS FIRST) = 1
), returns AS (
  SELECT asset, bar_start, close, ln(close / lag(close) OVER (PARTITION BY asset ORDER BY bar_start)) AS r
  FROM bars WHERE close > 0 AND isfinite(close)
)
SELECT asset, CAST(bar_start AT TIME ZONE 'UTC' AS DATE) AS day, count(r), sqrt(sum(r * r)), arg_max(close, bar_start)
FROM returns GROUP BY ALL HAVING count(r) > 0
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_volatility(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = [tuple(r) for r in jobs.market_volatility_daily(spark, root).collect()]
    assert got and same_rows(got, duck_rows(root, VOLATILITY.format(root=root))) is None


def test_sparse_correlations_equal_those_over_every_day(spark, sf001):
    comments = jobs._comments(spark, sf001)
    series = jobs._series(spark, sf001)
    base = text.mention_base(comments)
    x = defaultdict(lambda: defaultdict(float))
    for r in analysis._community_mentions(base, series).collect():
        x[(r.community, r.term_key)][r.d] = r.x
    days = [r.d for r in analysis.day_range(base).collect()]
    swings = defaultdict(list)
    for r in jobs.market_volatility_daily(spark, sf001).collect():
        swings[r.day].append(r.volatility)
    got = {(r.community, r.keyword, r.lag_days): (r.n_days, r.corr) for r in jobs.subtrends_vs_market_volatility(spark, sf001).collect()}
    assert len(got) == 15 * len(x) > 0
    for (community, keyword, lag), (n_days, corr) in got.items():
        both = [
            (x[(community, keyword)].get(d, 0.0), sum(y) / len(y)) for d in days if (y := swings.get(d + timedelta(days=lag)))
        ]
        want = pearson(*zip(*both)) if both else None
        assert n_days == len(both) and (corr is None) == (want is None)
        assert want is None or math.isclose(corr, want, rel_tol=1e-6, abs_tol=1e-9)


def test_correlation_is_null_without_mentions_or_for_a_constant_series(spark):
    rows = [("none", 0.0, float(i)) for i in range(5)] + [("flat", float(i), 0.1) for i in range(5)] + [("line", float(i), 2.0 * i) for i in range(5)]
    table = spark.createDataFrame(rows, "k string, x double, y double")
    got = dict(map(tuple, table.groupBy("k").agg(analysis.pearson("x", "y")).collect()))
    assert got["none"] is None and got["flat"] is None and math.isclose(got["line"], 1.0)
