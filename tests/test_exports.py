"""File round trips of the CSV outputs, checked on their raw text too."""

from __future__ import annotations

import csv
import glob
import io
import os

from pyspark.sql import functions as F

from buzzline import exports
from buzzline.sinks import write_indexed_csv
from buzzline.sources.tables import FORUM_COMMENTS, FORUM_POSTS, TREND_DAILY, TREND_OVERALL, TREND_SERIES, read_declared

T = 1654041600  # 2022-06-01 00:00:00 UTC


def _frame(spark, columns, rows):
    schema = ", ".join(f"`{k}` {v}" for k, v in columns.items())
    full = [tuple(r.get(k) for k in columns) for r in rows]
    return read_declared(spark.createDataFrame(full, schema), columns)


def _posts(spark):
    # Made-up posts: quotes, commas, a newline, an empty title and padding in the title.
    return _frame(
        spark,
        FORUM_POSTS,
        [
            {"id": "a1", "title": 'say "hi", ok\nbye', "selftext": "x", "created_utc": str(T), "community": "c"},
            {"id": "b2", "title": "", "selftext": "y", "created_utc": str(T), "community": "c"},
            {"id": "c3", "title": "  padded  ", "selftext": "z", "created_utc": str(T), "community": "c"},
        ],
    )


def _comments(spark):
    return _frame(
        spark,
        FORUM_COMMENTS,
        [{"id": "k1", "permalink": "/c/c/comments/a1/s/k1/", "body": "first, \"quoted\"", "created_utc": str(T + 60)}],
    )


def _single_csv(folder: str) -> str:
    parts = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], newline="", encoding="utf-8") as f:
        return f.read()


def _trend_inputs(spark, with_rows: bool):
    series = _frame(spark, TREND_SERIES, [{"series_id": 1, "keyword": "k", "geo": "US", "start_date": "2020-01-01", "end_date": "2020-02-29"}])
    daily_rows = [
        {"keyword": "k", "geo": "US", "window_start": "2020-01-01", "line_no": 1, "date": "2020-01-01", "value": "50", "is_partial": False},
        {"keyword": "k", "geo": "US", "window_start": "2020-02-01", "line_no": 1, "date": "2020-02-01", "value": "10", "is_partial": False},
    ] if with_rows else []
    daily = _frame(spark, TREND_DAILY, daily_rows)
    overall = _frame(spark, TREND_OVERALL, [{"keyword": "k", "geo": "US", "timeframe": "2020-01-01 2020-02-29", "line_no": 1, "date": "2020-01-01", "value": "40", "is_partial": False}])
    return series, daily, overall


def test_indexed_trend_csv_has_unnamed_leading_index(spark, tmp_path):
    path = str(tmp_path / "trend")
    assert exports.export_adjusted_trends_csv(*_trend_inputs(spark, True), path)
    rows = list(csv.reader(io.StringIO(_single_csv(path))))
    assert rows == [
        ["", "keyword", "geo", "date", "adjusted_value"],
        ["0", "k", "US", "2020-01-01", "2000"],
        ["1", "k", "US", "2020-02-01", "10"],
    ]


def test_indexed_trend_csv_skips_empty_result_and_keeps_old_file(spark, tmp_path):
    path = tmp_path / "trend"
    path.mkdir()
    old = path / "keep.txt"
    old.write_text("previous")
    assert not exports.export_adjusted_trends_csv(*_trend_inputs(spark, False), str(path))
    assert old.read_text() == "previous"
    assert sorted(os.listdir(path)) == ["keep.txt"]


def test_table_index_is_contiguous_across_series(spark):
    rows = spark.createDataFrame(
        [("b", "US", 0), ("a", "US", 1), ("a", "US", 0), ("b", "US", 1), ("b", "US", 2)],
        "keyword string, geo string, row_index long",
    )
    got = sorted((r["keyword"], r["row_index"], r["index"]) for r in exports.table_index(rows, ["keyword", "geo"]).collect())
    assert got == [("a", 0, 0), ("a", 1, 1), ("b", 0, 2), ("b", 1, 3), ("b", 2, 4)]


def test_table_index_runs_on_over_ranges_of_series(spark):
    rows = spark.range(3_000).select(
        F.format_string("k%04d", F.expr("id div 3")).alias("keyword"), F.lit("US").alias("geo"), (F.col("id") % 3).alias("row_index")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exports.table_index(rows, ["keyword", "geo"]).orderBy("keyword", "row_index").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["index"] for r in got] == list(range(3_000))


def test_indexed_csv_is_sorted_by_many_tasks(spark, tmp_path):
    path = tmp_path / "parts"
    assert write_indexed_csv(spark.range(5000).select(F.col("id").alias("index"), F.lit("same").alias("v")), str(path), "index")
    parts = [list(csv.reader(part.open()))[1:] for part in sorted(path.glob("part-*.csv"))]
    assert len(parts) > 1 and [int(r[0]) for rows in parts for r in rows] == list(range(5000))


def test_indexed_csv_keeps_index_order_over_many_partitions(spark, tmp_path):
    n = 5000
    df = spark.range(n).select((F.lit(n - 1) - F.col("id")).alias("index"), F.col("id").alias("v")).repartition(16)
    assert write_indexed_csv(df, str(tmp_path / "one"), "index", single_file=True)
    rows = list(csv.reader(io.StringIO(_single_csv(str(tmp_path / "one")))))
    assert rows[0] == ["", "v"]
    assert [int(r[0]) for r in rows[1:]] == list(range(n))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert write_indexed_csv(df, str(tmp_path / "many"), "index")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found, parts = [], sorted(glob.glob(str(tmp_path / "many/part-*.csv")))
    for part in parts:
        with open(part, newline="", encoding="utf-8") as f:
            header, *rest = csv.reader(f)
        assert header == ["", "v"]
        found += [int(r[0]) for r in rest]
    assert len(parts) > 1 and found == list(range(n))
