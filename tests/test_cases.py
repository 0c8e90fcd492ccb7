"""Hand-worked cases for linking, month windows and weights, and partitioning properties."""

from __future__ import annotations

import datetime as dt

import pytest

from buzzline.plans import trends
from buzzline.sources.tables import  TREND_DAILY, TREND_OVERALL, TREND_SERIES, read_declared

T = 1654041600  # 2022-06-01 00:00:00 UTC


def frame(spark, columns, rows):
    schema = ", ".join(f"`{k}` {v}" for k, v in columns.items())
    return read_declared(spark.createDataFrame([tuple(r.get(k) for k in columns) for r in rows], schema), columns)


def ts(secs):
    return None if secs is None else dt.datetime.fromtimestamp(secs, dt.timezone.utc)


@pytest.mark.parametrize(
    "start,end,n,first,last",
    [
        ("2016-01-01", "2021-12-31", 72, "2016-01-01", "2021-12-31"),
        ("2020-01-15", "2020-03-15", 2, "2020-01-01", "2020-02-29"),
        ("2020-01-31", "2020-01-31", 1, "2020-01-01", "2020-01-31"),
        ("2020-12-01", "2021-02-28", 3, "2020-12-01", "2021-02-28"),
        ("2020-01-01", "2020-01-30", 0, None, None),
        ("2020-03-01", "2020-01-01", 0, None, None),
        ("2020-02-30", "2020-03-31", 0, None, None),
    ],
)
def test_month_windows(spark, start, end, n, first, last):
    series = frame(spark, TREND_SERIES, [{"series_id": 1, "keyword": "k", "geo": "US", "start_date": start, "end_date": end}])
    rows = trends.series_month_windows(series).collect()
    assert len(rows) == n
    if n:
        assert min(r.window_start for r in rows) == first
        assert max(r.window_end for r in rows) == last
        assert all(r.timeframe == f"{r.window_start} {r.window_end}" for r in rows)


def test_weights_last_row_in_source_order_and_absent_months(spark):
    days = [("2020-01-31", "50"), ("2021-01-15", "50"), ("2020-02-29", "80"), ("2020-03-02", "10"),
            ("2020-04-10", "10"), ("2020-05-10", "10"), ("2020-06-10", None)]
    daily = frame(
        spark,
        TREND_DAILY,
        [{"keyword": "k", "geo": "US", "window_start": d[:8] + "01", "line_no": 1, "date": d, "value": v, "is_partial": False}
         for d, v in days],
    )
    coarse = [("2020-01-01", "40", 1), ("2020-02-01", "0", 2), ("2020-03-01", "5", 3), ("2020-03-29", "7", 4),
              ("2020-04-26", "9", 5), ("2020-04-05", "3", 6), ("2020-05-03", "6", 7), ("2020-05-31", None, 8),
              ("2020-06-01", "4", 9)]
    overall = frame(
        spark,
        TREND_OVERALL,
        [{"keyword": "k", "geo": "US", "timeframe": "t", "line_no": n, "date": d, "value": v, "is_partial": False}
         for d, v, n in coarse],
    )
    got = {r.date.isoformat(): r.adjusted_value for r in trends.rescale_daily_trends(daily, overall).collect()}
    assert got == {
        "2020-01-31": 2000,
        "2021-01-15": 50,
        "2020-02-29": 0,
        "2020-03-02": 70,
        "2020-04-10": 30,
        "2020-05-10": None,
        "2020-06-10": None,
    }


def test_rescaling_keeps_one_row_per_usable_daily_row(spark, sf001):
    daily = spark.read.parquet(f"{sf001}/trend_daily.parquet")
    overall = spark.read.parquet(f"{sf001}/trend_overall.parquet")
    usable = trends.good_rows(read_declared(daily, TREND_DAILY), ["keyword", "geo", "window_start"]).count()
    assert trends.rescale_daily_trends(read_declared(daily, TREND_DAILY), read_declared(overall, TREND_OVERALL)).count() == usable
