"""Extract files in the landing layout read back into the long trend tables."""

from __future__ import annotations

from buzzline.plans import trends
from buzzline.sources.extracts import load_extracts, read_daily_extracts, read_overall_extracts
from buzzline.sources.tables import TREND_SERIES, read_declared


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_wide_extracts_unpivot_in_source_order_and_rescale(spark, tmp_path):
    # Made-up extracts for two keywords (one with a space and an accent) in one region.
    _write(
        tmp_path / "daily/geo=US/window_start=2020-01-01/part-0.csv",
        'date,coin,"défi price",isPartial\n2020-01-02,5,7,False\n2020-01-01,10,,False\n',
    )
    _write(
        tmp_path / "daily/geo=US/window_start=2020-02-01/part-0.csv",
        'date,coin,"défi price",isPartial\n2020-02-01,3,n/a,True\n',
    )
    _write(
        tmp_path / "overall/geo=US/timeframe=2020-01-01 2020-02-29/part-0.csv",
        'date,coin,"défi price",isPartial\n2020-01-01,40,50,False\n2020-02-01,0,60,True\n',
    )
    daily = read_daily_extracts(spark, str(tmp_path))
    got = sorted(tuple(r) for r in daily.collect())
    assert got == sorted(
        [
            ("coin", "US", "2020-01-01", 1, "2020-01-02", "5", False),
            ("coin", "US", "2020-01-01", 2, "2020-01-01", "10", False),
            ("défi price", "US", "2020-01-01", 1, "2020-01-02", "7", False),
            ("défi price", "US", "2020-01-01", 2, "2020-01-01", None, False),
            ("coin", "US", "2020-02-01", 1, "2020-02-01", "3", True),
            ("défi price", "US", "2020-02-01", 1, "2020-02-01", "n/a", True),
        ]
    )
    overall = read_overall_extracts(spark, str(tmp_path))
    assert {r.timeframe for r in overall.collect()} == {"2020-01-01 2020-02-29"}
    series = read_declared(
        spark.createDataFrame(
            [(1, "coin", "US", "2020-01-01", "2020-02-29"), (2, "défi price", "US", "2020-01-01", "2020-02-29")],
            "series_id long, keyword string, geo string, start_date string, end_date string",
        ),
        TREND_SERIES,
    )
    adjusted = {
        (r.keyword, r.date.isoformat()): r.adjusted_value
        for r in trends.build_adjusted_trends(series, daily, overall).collect()
    }
    # the February window of "défi price" has a non-numeric value, so it is left out whole
    assert adjusted == {
        ("coin", "2020-01-01"): 400,
        ("coin", "2020-01-02"): 200,
        ("coin", "2020-02-01"): 0,
        ("défi price", "2020-01-01"): None,
        ("défi price", "2020-01-02"): 350,
    }


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    # Made-up extracts of one window: other keywords, another column order, a quoted comma.
    folder = tmp_path / "daily/geo=US/window_start=2020-01-01"
    _write(folder / "apple.csv", "date,apple,isPartial\n2020-01-01,1,False\n")
    _write(folder / "pear.csv", "isPartial,pear,date\nTrue,2,2020-01-01\n")
    _write(folder / "pie.csv", 'date,"pie, ""hot""",isPartial\n2020-01-01,3,False\n')
    got = {(r.keyword, r.date, r.value, r.is_partial) for r in read_daily_extracts(spark, str(tmp_path)).collect()}
    assert got == {
        ("apple", "2020-01-01", "1", False),
        ("pear", "2020-01-01", "2", True),
        ('pie, "hot"', "2020-01-01", "3", False),
    }


def test_extracts_with_a_bad_row_are_left_out_whole_and_reported(spark, tmp_path):
    # Made-up extracts: one in two files of which the second has a bad day, one with a bad value.
    landing, january = tmp_path / "landing", "geo=US/window_start=2020-01-01"
    _write(landing / f"daily/{january}/a.csv", "date,apple,isPartial\n2020-01-01,1,False\n2020-01-02,,False\n")
    _write(landing / f"daily/{january}/b.csv", 'isPartial,"pear, ripe",date\nFalse,2,2020-01-01\n')
    _write(landing / f"daily/{january}/c.csv", 'isPartial,"pear, ripe",date\r\nFalse,3,2020-01-32\r\n\r\nFalse,3,\r\n')
    _write(landing / "daily/geo=GB/window_start=2020-01-01/a.csv", "apple,date,isPartial\n7,2020-01-01,False\n")
    _write(landing / "overall/geo=US/timeframe=2020-01-01 2020-03-31/a.csv", "date,apple,isPartial\n2020-01-01,<1,False\n")
    _write(landing / "overall/geo=a+b%3A/timeframe=2020-01-01%202020-03-31/a.csv", "date, apple ,isPartial\n2020-01-01,5,True\n")
    loaded = load_extracts(spark, str(landing), str(tmp_path / "table"))
    got = {(r.kind, r.keyword, r.geo, r.timeframe, str(r.date), r.value) for r in loaded.rows.collect()}
    assert loaded.rows.count() == 4 and got == {
        ("daily", "apple", "US", "2020-01-01", "2020-01-01", 1),
        ("daily", "apple", "US", "2020-01-01", "2020-01-02", None),
        ("daily", "apple", "GB", "2020-01-01", "2020-01-01", 7),
        ("overall", " apple ", "a+b:", "2020-01-01 2020-03-31", "2020-01-01", 5),
    }
    assert sorted(map(tuple, loaded.left_out.collect())) == [
        ("daily", "pear, ripe", "US", "2020-01-01", 3, 2, "2020-01-32", "3"),
        ("overall", "apple", "US", "2020-01-01 2020-03-31", 1, 1, "2020-01-01", "<1"),
    ]


def test_a_file_may_hold_several_extracts_of_its_keyword(spark, tmp_path):
    # Made-up series of three months, of which the second has a bad value.
    lines = ["date,extractTimeframe,coin,isPartial", "2020-01-01,2020-01-01,1,False", "2020-02-01,2020-02-01,2,False"]
    lines += ["2020-02-02,2020-02-01,n/a,False", "2020-03-01,2020-03-01,,True"]
    _write(tmp_path / "landing/daily/geo=US/coin.csv", "\n".join(lines))
    loaded = load_extracts(spark, str(tmp_path / "landing"), str(tmp_path / "table"))
    assert sorted((r.kind, r.keyword, r.geo, r.timeframe, str(r.date), r.value) for r in loaded.rows.collect()) == [
        ("daily", "coin", "US", "2020-01-01", "2020-01-01", 1),
        ("daily", "coin", "US", "2020-03-01", "2020-03-01", None),
    ]
    assert [tuple(r) for r in loaded.left_out.collect()] == [("daily", "coin", "US", "2020-02-01", 2, 1, "2020-02-02", "n/a")]
    assert {r.window_start for r in read_daily_extracts(spark, str(tmp_path / "landing")).collect()} == {
        "2020-01-01", "2020-02-01", "2020-03-01"
    }
