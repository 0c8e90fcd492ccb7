"""Search-interest jobs against their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from buzzline import jobs
from buzzline.plans import trends, trends_sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.series_month_windows, trends_sql.SERIES_MONTH_WINDOWS),
    (jobs.invalid_series_requests, trends_sql.INVALID_SERIES_REQUESTS),
    (jobs.trend_window_status, trends_sql.TREND_WINDOW_STATUS),
    (jobs.unrequested_extracts, trends_sql.UNREQUESTED_EXTRACTS),
    (jobs.monthly_weights, trends_sql.MONTHLY_WEIGHTS),
    (jobs.rescale_daily_trends, trends_sql.RESCALE_DAILY_TRENDS),
    (jobs.build_adjusted_trends, trends_sql.BUILD_ADJUSTED_TRENDS),
    (jobs.partial_trend_days, trends_sql.PARTIAL_TREND_DAYS),
    (jobs.missing_trend_days, trends_sql.MISSING_TREND_DAYS),
    (jobs.trend_monthly_totals, trends_sql.TREND_MONTHLY_TOTALS),
    (jobs.trend_year_over_year, trends_sql.TREND_YEAR_OVER_YEAR),
    (jobs.trend_rolling_7d, trends_sql.TREND_ROLLING_7D),
    (jobs.trend_volatility_monthly, trends_sql.TREND_VOLATILITY_MONTHLY),
    (jobs.trend_spikes, trends_sql.TREND_SPIKES),
    (jobs.trend_geo_rank, trends_sql.TREND_GEO_RANK),
    (jobs.series_fetch_coverage, trends_sql.SERIES_FETCH_COVERAGE),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), root, sql)


def test_series_are_numbered_by_many_tasks(spark):
    days = spark.range(3000).select(
        (F.col("id") % 3).alias("keyword"), F.date_add(F.lit("2020-01-01").cast("date"), F.expr("int(id div 3)")).alias("date")
    )
    numbered = trends.with_row_index(days, ["keyword"], ["date"])
    assert numbered.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    got = sorted((r.keyword, r.date, r.row_index) for r in numbered.collect())
    assert [index for *_, index in got] == [*range(1000)] * 3
