"""Search-interest jobs: month windows, extract status, weights and adjusted series.

A requested series (keyword, geo, start_date, end_date) is fetched as one daily extract
per whole calendar month (a *window*) plus one coarse extract for the whole range. Daily
values are relative within their window; the coarse extract gives each month's
long-range level. The adjusted series multiplies each day by its month's coarse value
(the *weight*), or by 1 when the coarse extract has no row in that month.

Extract rows arrive as text. An extract is *bad* when any row has a date that is not a
valid yyyy-MM-dd day or a value that is present but not digits only; a bad extract is
left out whole and reported, and the job carries on.

Series data is bounded by the calendar (one row per day and landing), so per-series
windows run on small partitions; everything else is grouping and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.functions import bad_extract_row, interest_value, iso_day

SERIES_KEY = ["keyword", "geo"]


# ---------------------------------------------------------------- windows


def _request_bounds(series: DataFrame) -> DataFrame:
    return series.withColumn("_start", iso_day("start_date")).withColumn("_end", iso_day("end_date"))


def month_windows(series: DataFrame) -> DataFrame:
    """One row per series and whole calendar month of its requested range.

    Months run from the month of start_date while their last day is on or before
    end_date; a reversed or invalid range yields none. Adds window_start, window_end
    (yyyy-MM-dd text) and timeframe ('<window_start> <window_end>').
    """
    b = _request_bounds(series)
    valid = F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_start") <= F.col("_end"))
    months = F.when(
        valid,
        F.sequence(F.trunc("_start", "month"), F.trunc("_end", "month"), F.expr("INTERVAL 1 MONTH")),
    )
    w = b.select("*", F.explode(months).alias("_month")).filter(F.last_day("_month") <= F.col("_end"))
    ws = F.date_format("_month", "yyyy-MM-dd")
    we = F.date_format(F.last_day("_month"), "yyyy-MM-dd")
    return w.select(
        *[c for c in series.columns],
        ws.alias("window_start"),
        we.alias("window_end"),
        F.concat_ws(" ", ws, we).alias("timeframe"),
    )


def series_month_windows(series: DataFrame) -> DataFrame:
    """The month windows every requested series must cover."""
    return month_windows(series).select("series_id", "window_start", "window_end", "timeframe")


def invalid_series_requests(series: DataFrame) -> DataFrame:
    """Requests whose range yields fewer or different months than asked, first problem only."""
    counts = month_windows(series).groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    b = _request_bounds(series).join(counts, "series_id", "left")
    n = F.coalesce("n", F.lit(0))
    problem = (
        F.when(F.col("_start").isNull() | F.col("_end").isNull(), "bad_date")
        .when(F.col("_start") > F.col("_end"), "reversed")
        .when(n == 0, "no_whole_month")
        .when(F.dayofmonth("_start") != 1, "mid_month_start")
        .when(F.col("_end") != F.last_day("_end"), "cut_final_month")
    )
    return (
        b.select("series_id", problem.alias("problem"), n.cast("bigint").alias("n_windows"))
        .filter(F.col("problem").isNotNull())
    )


# ---------------------------------------------------------------- extracts


def extract_stats(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per extract: n_rows and whether any row is bad."""
    return rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(bad_extract_row("date", "value")).alias("bad"),
    )


def good_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows of extracts that are not bad, with ``date`` and ``value`` typed."""
    bad = extract_stats(rows, key).filter(F.col("bad")).select(*key)
    return rows.join(bad, key, "left_anti").select(
        *[c for c in rows.columns if c not in ("date", "value")],
        iso_day("date").alias("date"),
        interest_value("value").alias("value"),
    )


def _status(n_rows: Column, bad: Column) -> Column:
    return F.when(n_rows == 0, "no_data").when(bad, "error").otherwise("ok")


def _overall_requests(series: DataFrame) -> DataFrame:
    """The coarse extract each series with at least one window asks for."""
    has_window = month_windows(series).select("series_id").distinct()
    return series.join(has_window, "series_id", "left_semi").withColumn(
        "timeframe", F.concat_ws(" ", "start_date", "end_date")
    )


def trend_window_status(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Every requested extract reported as ok, no_data or error, with its row count."""
    windows = month_windows(series)
    dstats = extract_stats(daily, ["keyword", "geo", "window_start"])
    d = windows.join(dstats, ["keyword", "geo", "window_start"], "left").select(
        "series_id",
        F.lit("daily").alias("kind"),
        "timeframe",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.col("bad"),
    )
    ostats = extract_stats(overall, ["keyword", "geo", "timeframe"])
    o = _overall_requests(series).join(ostats, ["keyword", "geo", "timeframe"], "left").select(
        "series_id",
        F.lit("overall").alias("kind"),
        "timeframe",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.col("bad"),
    )
    both = d.unionByName(o)
    return both.select("series_id", "kind", "timeframe", _status(F.col("n_rows"), F.col("bad")).alias("status"), "n_rows")


def unrequested_extracts(series: DataFrame, daily: DataFrame) -> DataFrame:
    """Landed daily extracts that no request's month windows cover."""
    wanted = month_windows(series).select("keyword", "geo", "window_start").distinct()
    return (
        daily.join(wanted, ["keyword", "geo", "window_start"], "left_anti")
        .groupBy("keyword", "geo", "window_start")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_partial").alias("n_partial"))
    )


# ---------------------------------------------------------------- weights and scaling


def _last_in_month(coarse: DataFrame, key: list[str]) -> DataFrame:
    """Per key and month: value of the highest line_no (ties: largest value), n_rows.

    "Last" is source order, so the largest (line_no, value) struct wins; a NULL value
    sorts lowest and is still a present weight.
    """
    return coarse.groupBy(*key, F.trunc("date", "month").alias("year_month")).agg(
        F.max(F.struct("line_no", "value")).alias("_last"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(*key, "year_month", F.col("_last.value").alias("weight"), "n_rows")


def monthly_weights(series: DataFrame, overall: DataFrame) -> DataFrame:
    """Month weight of every series from its own coarse extract (skipped when bad)."""
    requests = series.filter(F.col("start_date") <= F.col("end_date")).withColumn(
        "timeframe", F.concat_ws(" ", "start_date", "end_date")
    )
    rows = overall.join(requests.select("series_id", "keyword", "geo", "timeframe"), ["keyword", "geo", "timeframe"])
    coarse = good_rows(rows, ["series_id"])
    return _last_in_month(coarse, ["series_id"]).select("series_id", "year_month", "weight", "n_rows")


def scale_by_weight(daily: DataFrame, weights: DataFrame, key: list[str]) -> DataFrame:
    """Multiply each daily value by its month's weight, or by 1 when the month is absent.

    ``weights`` has one row per key and year_month; a present NULL weight gives NULL.
    """
    w = weights.select(*key, "year_month", "weight", F.lit(True).alias("_has_weight"))
    joined = daily.withColumn("year_month", F.trunc("date", "month")).join(w, [*key, "year_month"], "left")
    factor = F.when(F.col("_has_weight"), F.col("weight")).otherwise(F.lit(1).cast("bigint"))
    return joined.withColumn("adjusted_value", F.col("value") * factor).drop("_has_weight", "weight")


def rescale_daily_trends(daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Every usable landed daily row scaled by its series' month weight, requested or not."""
    d = good_rows(daily, ["keyword", "geo", "window_start"])
    coarse = good_rows(overall, ["keyword", "geo", "timeframe"])
    weights = _last_in_month(coarse, SERIES_KEY)
    return scale_by_weight(d, weights, SERIES_KEY).select("keyword", "geo", "date", "adjusted_value")


def requested_daily_rows(series: DataFrame, daily: DataFrame) -> DataFrame:
    """Usable daily rows of requested windows (partial rows kept, flag still present)."""
    wanted = month_windows(series).select("keyword", "geo", "window_start").distinct()
    rows = daily.join(wanted, ["keyword", "geo", "window_start"], "left_semi")
    return good_rows(rows, ["keyword", "geo", "window_start"])


def requested_weights(series: DataFrame, overall: DataFrame) -> DataFrame:
    """Month weights per (keyword, geo) from the coarse extracts of requested series."""
    wanted = _overall_requests(series).select("keyword", "geo", "timeframe").distinct()
    rows = overall.join(wanted, ["keyword", "geo", "timeframe"], "left_semi")
    return _last_in_month(good_rows(rows, ["keyword", "geo", "timeframe"]), SERIES_KEY)


def with_row_index(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Add a 0-based ``row_index`` per ``key`` by ``order`` (first column a date).

    Numbering is two-level so that no task sorts a whole series: row counts per
    (key, month) are summed into month offsets over a table of at most one row per
    month, and rows are numbered within their month.

    The number of partitions and the kind of join are given, since extracts compress so well that
    adaptive execution would take all of them for one small partition, or send them to every task.
    """
    month = F.trunc(F.col(order[0]), "month")
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = rows.withColumn("_m", month).repartition(n_tasks, *key, "_m")
    counts = r.groupBy(*key, "_m").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, "_m", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*key, "_m").orderBy(*order)
    numbered = r.join(offsets.hint("shuffle_hash"), [*key, "_m"]).withColumn(
        "row_index", (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    )
    return numbered.drop("_m", "_offset")


def adjusted_rows(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Adjusted daily rows of the requested series, before numbering.

    Columns: keyword, geo, window_start, line_no, date, value, is_partial, adjusted_value.
    """
    d = requested_daily_rows(series, daily)
    return scale_by_weight(d, requested_weights(series, overall), SERIES_KEY)


def build_adjusted_trends(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Daily interest of every requested series scaled by its month weights, numbered."""
    rows = adjusted_rows(series, daily, overall)
    numbered = with_row_index(rows, SERIES_KEY, ["date", "line_no", "adjusted_value", "window_start"])
    return numbered.select("keyword", "geo", "row_index", "date", "adjusted_value")


def partial_trend_days(series: DataFrame, daily: DataFrame) -> DataFrame:
    """Adjusted days the source marked incomplete, with how many rows say so."""
    rows = requested_daily_rows(series, daily).filter(F.col("is_partial"))
    return rows.groupBy("keyword", "geo", "date").agg(F.count(F.lit(1)).alias("n_rows"))


def missing_trend_days(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Days of requested windows with no usable adjusted value, and why."""
    windows = month_windows(series)
    days = windows.select(
        "series_id",
        "keyword",
        "geo",
        "window_start",
        F.explode(F.sequence(F.to_date("window_start"), F.to_date("window_end"))).alias("day"),
    )
    dstats = extract_stats(daily, ["keyword", "geo", "window_start"])
    per_day = (
        adjusted_rows(series, daily, overall)
        .groupBy("keyword", "geo", F.col("date").alias("day"))
        .agg(F.count("adjusted_value").alias("n_values"))
    )
    j = days.join(dstats, ["keyword", "geo", "window_start"], "left").join(per_day, ["keyword", "geo", "day"], "left")
    reason = (
        F.when(F.col("n_values") > 0, F.lit(None))
        .when(F.col("n_rows").isNull(), "window_missing")
        .when(F.col("bad"), "window_failed")
        .when(F.col("n_values").isNull(), "day_absent")
        .otherwise("value_null")
    )
    return j.select("series_id", "day", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- analysis of the adjusted series


def per_date_values(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """One value per (keyword, geo, date): mean of the non-NULL adjusted values, or NULL."""
    return (
        adjusted_rows(series, daily, overall)
        .groupBy("keyword", "geo", "date")
        .agg(F.avg("adjusted_value").alias("value"))
    )


def _day_number(c: str = "date") -> Column:
    return F.unix_date(F.col(c))


def trend_rolling_7d(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean of each series' per-date values."""
    v = per_date_values(series, daily, overall).withColumn("_d", _day_number())
    w = Window.partitionBy("keyword", "geo").orderBy("_d").rangeBetween(-6, 0)
    return v.select(
        "keyword",
        "geo",
        "date",
        F.avg("value").over(w).alias("mean_7d"),
        F.count("value").over(w).alias("n_days"),
    )


def trend_monthly_totals(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Monthly totals of adjusted daily interest per series."""
    rows = adjusted_rows(series, daily, overall)
    return rows.groupBy("keyword", "geo", F.trunc("date", "month").alias("year_month")).agg(
        F.sum("adjusted_value").alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("adjusted_value").isNull()).alias("n_null"),
    )


def trend_year_over_year(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Each month's total beside the same month a year earlier."""
    totals = trend_monthly_totals(series, daily, overall).filter(F.col("total").isNotNull())
    prev = totals.select(
        "keyword",
        "geo",
        F.add_months("year_month", 12).alias("year_month"),
        F.col("total").alias("prev_total"),
    )
    return totals.join(prev, ["keyword", "geo", "year_month"]).select(
        "keyword",
        "geo",
        "year_month",
        "total",
        "prev_total",
        (F.col("total") - F.col("prev_total")).alias("change"),
        F.try_divide(F.col("total").cast("double"), F.col("prev_total")).alias("ratio"),
    )


def trend_volatility_monthly(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Spread of per-date values within each series month."""
    v = per_date_values(series, daily, overall).filter(F.col("value").isNotNull())
    agg = v.groupBy("keyword", "geo", F.trunc("date", "month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_value"),
    )
    return agg.withColumn(
        "cv", F.when(F.col("mean_value") != 0, F.col("std_value") / F.col("mean_value"))
    )


def trend_spikes(
    series: DataFrame,
    daily: DataFrame,
    overall: DataFrame,
    lookback_days: int = 28,
    min_baseline: int = 20,
    min_z: float = 3.0,
) -> DataFrame:
    """Days whose value stands ``min_z`` deviations above the preceding ``lookback_days``."""
    v = per_date_values(series, daily, overall).filter(F.col("value").isNotNull()).withColumn("_d", _day_number())
    w = Window.partitionBy("keyword", "geo").orderBy("_d").rangeBetween(-lookback_days, -1)
    b = v.select(
        "keyword",
        "geo",
        "date",
        "value",
        F.count("value").over(w).alias("_n"),
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_pop("value").over(w).alias("baseline_std"),
    )
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std")
    return (
        b.filter((F.col("_n") >= min_baseline) & (F.col("baseline_std") > 0))
        .withColumn("z", z)
        .filter(F.col("z") >= min_z)
        .select("keyword", "geo", "date", "value", "baseline_mean", "baseline_std", "z")
    )


def trend_geo_rank(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Regions of each keyword ranked by mean per-date value per calendar year."""
    v = per_date_values(series, daily, overall).filter(F.col("value").isNotNull())
    per_geo = v.groupBy("keyword", F.year("date").alias("year"), "geo").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_days")
    )
    w = Window.partitionBy("keyword", "year").orderBy(F.col("mean_value").desc(), F.col("geo").asc())
    return per_geo.select(
        "keyword", "year", F.row_number().over(w).alias("rank"), "geo", "mean_value", "n_days"
    )


def series_fetch_coverage(series: DataFrame, daily: DataFrame, overall: DataFrame) -> DataFrame:
    """Per requested series: how many of its month extracts are usable, empty or failed.

    Columns: series_id, keyword, geo, n_windows, n_ok, n_no_data, n_error, coverage
    (share of windows usable, NULL without windows), overall_status (status of the coarse
    extract, NULL when the request yields no windows).
    """
    status = trend_window_status(series, daily, overall)
    d = status.filter(F.col("kind") == "daily").groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "no_data").alias("n_no_data"),
        F.count_if(F.col("status") == "error").alias("n_error"),
    )
    o = status.filter(F.col("kind") == "overall").select("series_id", F.col("status").alias("overall_status"))
    return (
        series.select("series_id", "keyword", "geo")
        .join(d, "series_id", "left")
        .join(o, "series_id", "left")
        .select(
            "series_id",
            "keyword",
            "geo",
            F.coalesce("n_windows", F.lit(0)).alias("n_windows"),
            F.coalesce("n_ok", F.lit(0)).alias("n_ok"),
            F.coalesce("n_no_data", F.lit(0)).alias("n_no_data"),
            F.coalesce("n_error", F.lit(0)).alias("n_error"),
            F.try_divide(F.col("n_ok").cast("double"), F.col("n_windows")).alias("coverage"),
            "overall_status",
        )
    )
