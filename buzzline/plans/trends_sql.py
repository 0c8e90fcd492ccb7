"""Expected-result SQL (DuckDB dialect) stating what the search-interest jobs return.

Each constant is a complete query over views named after the landing tables. The tests
run it beside the Spark job and compare rows.
"""


def _day(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _bad(date: str = "date", value: str = "value") -> str:
    return (
        f"({_day(date)} IS NULL OR ({value} IS NOT NULL AND {value} <> '' "
        f"AND NOT regexp_full_match({value}, '[0-9]+')))"
    )


def _value(c: str = "value") -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


WINDOWS = f"""
s AS (SELECT *, {_day('start_date')} AS sd, {_day('end_date')} AS ed FROM trend_series),
w AS (
  SELECT s.*, strftime(m, '%Y-%m-%d') AS window_start, strftime(last_day(m), '%Y-%m-%d') AS window_end,
         strftime(m, '%Y-%m-%d') || ' ' || strftime(last_day(m), '%Y-%m-%d') AS timeframe
  FROM s, LATERAL (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', sd) AS TIMESTAMP),
                                                      CAST(date_trunc('month', ed) AS TIMESTAMP),
                                                      INTERVAL 1 MONTH)) AS DATE) AS m)
  WHERE sd IS NOT NULL AND ed IS NOT NULL AND sd <= ed AND last_day(m) <= ed)
"""

SERIES_MONTH_WINDOWS = f"WITH {WINDOWS} SELECT series_id, window_start, window_end, timeframe FROM w"

INVALID_SERIES_REQUESTS = f"""
WITH {WINDOWS},
n AS (SELECT series_id, count(*) AS n FROM w GROUP BY 1),
p AS (
  SELECT s.series_id, coalesce(n.n, 0) AS n_windows,
         CASE WHEN sd IS NULL OR ed IS NULL THEN 'bad_date'
              WHEN sd > ed THEN 'reversed'
              WHEN coalesce(n.n, 0) = 0 THEN 'no_whole_month'
              WHEN day(sd) <> 1 THEN 'mid_month_start'
              WHEN ed <> last_day(ed) THEN 'cut_final_month' END AS problem
  FROM s LEFT JOIN n USING (series_id))
SELECT series_id, problem, n_windows FROM p WHERE problem IS NOT NULL
"""

DAILY_STATS = f"""
dstats AS (SELECT keyword, geo, window_start, count(*) AS n_rows, bool_or({_bad()}) AS bad
           FROM trend_daily GROUP BY ALL),
ostats AS (SELECT keyword, geo, timeframe, count(*) AS n_rows, bool_or({_bad()}) AS bad
           FROM trend_overall GROUP BY ALL)
"""

TREND_WINDOW_STATUS = f"""
WITH {WINDOWS}, {DAILY_STATS},
o AS (SELECT DISTINCT s.series_id, s.keyword, s.geo, s.start_date || ' ' || s.end_date AS timeframe
      FROM s JOIN w USING (series_id)),
r AS (
  SELECT w.series_id, 'daily' AS kind, w.timeframe, coalesce(d.n_rows, 0) AS n_rows, d.bad
  FROM w LEFT JOIN dstats d ON d.keyword = w.keyword AND d.geo = w.geo AND d.window_start = w.window_start
  UNION ALL
  SELECT o.series_id, 'overall', o.timeframe, coalesce(x.n_rows, 0), x.bad
  FROM o LEFT JOIN ostats x ON x.keyword = o.keyword AND x.geo = o.geo AND x.timeframe = o.timeframe)
SELECT series_id, kind, timeframe,
       CASE WHEN n_rows = 0 THEN 'no_data' WHEN bad THEN 'error' ELSE 'ok' END AS status, n_rows
FROM r
"""

UNREQUESTED_EXTRACTS = f"""
WITH {WINDOWS}
SELECT keyword, geo, window_start, count(*) AS n_rows, count(*) FILTER (WHERE is_partial) AS n_partial
FROM trend_daily d
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.keyword = d.keyword AND w.geo = d.geo AND w.window_start = d.window_start)
GROUP BY ALL
"""

MONTHLY_WEIGHTS = f"""
WITH r AS (
  SELECT s.series_id, o.line_no, o.date, o.value
  FROM trend_series s JOIN trend_overall o
    ON o.keyword = s.keyword AND o.geo = s.geo AND o.timeframe = s.start_date || ' ' || s.end_date
  WHERE s.start_date <= s.end_date),
ok AS (SELECT series_id FROM r GROUP BY 1 HAVING NOT bool_or({_bad()})),
m AS (
  SELECT series_id, CAST(date_trunc('month', {_day('date')}) AS DATE) AS year_month, {_value()} AS v, line_no
  FROM r WHERE series_id IN (SELECT series_id FROM ok))
SELECT series_id, year_month,
       (array_agg(v ORDER BY line_no DESC, v DESC NULLS LAST))[1] AS weight, count(*) AS n_rows
FROM m GROUP BY ALL
"""

RESCALE_DAILY_TRENDS = f"""
WITH {DAILY_STATS},
d AS (SELECT t.keyword, t.geo, {_day('t.date')} AS date, {_value('t.value')} AS v
      FROM trend_daily t JOIN dstats USING (keyword, geo, window_start) WHERE NOT dstats.bad),
c AS (SELECT t.keyword, t.geo, CAST(date_trunc('month', {_day('t.date')}) AS DATE) AS ym, t.line_no,
             {_value('t.value')} AS v
      FROM trend_overall t JOIN ostats USING (keyword, geo, timeframe) WHERE NOT ostats.bad),
wt AS (SELECT keyword, geo, ym, (array_agg(v ORDER BY line_no DESC, v DESC NULLS LAST))[1] AS weight
       FROM c GROUP BY ALL)
SELECT d.keyword, d.geo, d.date,
       d.v * CASE WHEN wt.ym IS NULL THEN 1 ELSE wt.weight END AS adjusted_value
FROM d LEFT JOIN wt ON wt.keyword = d.keyword AND wt.geo = d.geo
                   AND wt.ym = CAST(date_trunc('month', d.date) AS DATE)
"""

ADJUSTED = f"""
{WINDOWS}, {DAILY_STATS},
req AS (SELECT DISTINCT keyword, geo, window_start FROM w),
d AS (SELECT t.keyword, t.geo, t.window_start, t.line_no, t.is_partial, {_day('t.date')} AS date,
             {_value('t.value')} AS v
      FROM trend_daily t JOIN req USING (keyword, geo, window_start)
      JOIN dstats USING (keyword, geo, window_start) WHERE NOT dstats.bad),
oreq AS (SELECT DISTINCT s.keyword, s.geo, s.start_date || ' ' || s.end_date AS timeframe
         FROM s JOIN w USING (series_id)),
c AS (SELECT t.keyword, t.geo, CAST(date_trunc('month', {_day('t.date')}) AS DATE) AS ym, t.line_no,
             {_value('t.value')} AS v
      FROM trend_overall t JOIN oreq USING (keyword, geo, timeframe)
      JOIN ostats USING (keyword, geo, timeframe) WHERE NOT ostats.bad),
wt AS (SELECT keyword, geo, ym, (array_agg(v ORDER BY line_no DESC, v DESC NULLS LAST))[1] AS weight
       FROM c GROUP BY ALL),
adj AS (
  SELECT d.*, d.v * CASE WHEN wt.ym IS NULL THEN 1 ELSE wt.weight END AS adjusted_value
  FROM d LEFT JOIN wt ON wt.keyword = d.keyword AND wt.geo = d.geo
                     AND wt.ym = CAST(date_trunc('month', d.date) AS DATE)),
pdv AS (SELECT keyword, geo, date, avg(adjusted_value) AS value FROM adj GROUP BY ALL)
"""

BUILD_ADJUSTED_TRENDS = f"""
WITH {ADJUSTED}
SELECT keyword, geo,
       row_number() OVER (PARTITION BY keyword, geo ORDER BY date, line_no, adjusted_value NULLS FIRST) - 1 AS row_index,
       date, adjusted_value
FROM adj
"""

PARTIAL_TREND_DAYS = f"""
WITH {ADJUSTED}
SELECT keyword, geo, date, count(*) AS n_rows FROM adj WHERE is_partial GROUP BY ALL
"""

MISSING_TREND_DAYS = f"""
WITH {ADJUSTED},
days AS (SELECT series_id, keyword, geo, window_start,
                CAST(unnest(generate_series(CAST(window_start AS TIMESTAMP), CAST(window_end AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS day
         FROM w),
per_day AS (SELECT keyword, geo, date, count(adjusted_value) AS n_values FROM adj GROUP BY ALL),
r AS (
  SELECT days.series_id, days.day,
         CASE WHEN p.n_values > 0 THEN NULL
              WHEN ds.n_rows IS NULL THEN 'window_missing'
              WHEN ds.bad THEN 'window_failed'
              WHEN p.n_values IS NULL THEN 'day_absent'
              ELSE 'value_null' END AS reason
  FROM days
  LEFT JOIN dstats ds ON ds.keyword = days.keyword AND ds.geo = days.geo AND ds.window_start = days.window_start
  LEFT JOIN per_day p ON p.keyword = days.keyword AND p.geo = days.geo AND p.date = days.day)
SELECT series_id, day, reason FROM r WHERE reason IS NOT NULL
"""

TREND_MONTHLY_TOTALS = f"""
WITH {ADJUSTED}
SELECT keyword, geo, CAST(date_trunc('month', date) AS DATE) AS year_month,
       CAST(sum(adjusted_value) AS BIGINT) AS total, count(*) AS n_rows,
       count(*) FILTER (WHERE adjusted_value IS NULL) AS n_null
FROM adj GROUP BY ALL
"""

TREND_YEAR_OVER_YEAR = f"""
WITH t AS ({TREND_MONTHLY_TOTALS})
SELECT a.keyword, a.geo, a.year_month, a.total, b.total AS prev_total, a.total - b.total AS change,
       CASE WHEN b.total <> 0 THEN a.total / b.total END AS ratio
FROM t a JOIN t b ON a.keyword = b.keyword AND a.geo = b.geo
                 AND b.year_month = CAST(a.year_month - INTERVAL 12 MONTH AS DATE)
WHERE a.total IS NOT NULL AND b.total IS NOT NULL
"""

TREND_ROLLING_7D = f"""
WITH {ADJUSTED}
SELECT a.keyword, a.geo, a.date, avg(b.value) AS mean_7d, count(b.value) AS n_days
FROM pdv a LEFT JOIN pdv b ON a.keyword = b.keyword AND a.geo = b.geo
                          AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY ALL
"""

TREND_VOLATILITY_MONTHLY = f"""
WITH {ADJUSTED}
SELECT keyword, geo, CAST(date_trunc('month', date) AS DATE) AS year_month, count(*) AS n_days,
       avg(value) AS mean_value, stddev_pop(value) AS std_value,
       CASE WHEN avg(value) <> 0 THEN stddev_pop(value) / avg(value) END AS cv
FROM pdv WHERE value IS NOT NULL GROUP BY ALL
"""

TREND_SPIKES = f"""
WITH {ADJUSTED},
v AS (SELECT * FROM pdv WHERE value IS NOT NULL),
b AS (SELECT a.keyword, a.geo, a.date, a.value, count(b.value) AS n, avg(b.value) AS m, stddev_pop(b.value) AS sd
      FROM v a JOIN v b ON a.keyword = b.keyword AND a.geo = b.geo AND b.date BETWEEN a.date - 28 AND a.date - 1
      GROUP BY ALL)
SELECT keyword, geo, date, value, m AS baseline_mean, sd AS baseline_std, (value - m) / sd AS z
FROM b WHERE n >= 20 AND sd > 0 AND (value - m) / sd >= 3
"""

TREND_GEO_RANK = f"""
WITH {ADJUSTED},
g AS (SELECT keyword, CAST(year(date) AS INTEGER) AS year, geo, avg(value) AS mean_value, count(*) AS n_days
      FROM pdv WHERE value IS NOT NULL GROUP BY ALL)
SELECT keyword, year,
       CAST(row_number() OVER (PARTITION BY keyword, year ORDER BY mean_value DESC, geo) AS INTEGER) AS rank,
       geo, mean_value, n_days
FROM g
"""

SERIES_FETCH_COVERAGE = f"""
WITH st AS ({TREND_WINDOW_STATUS}),
d AS (SELECT series_id, count(*) AS n_windows, count(*) FILTER (WHERE status = 'ok') AS n_ok,
             count(*) FILTER (WHERE status = 'no_data') AS n_no_data,
             count(*) FILTER (WHERE status = 'error') AS n_error
      FROM st WHERE kind = 'daily' GROUP BY 1),
o AS (SELECT series_id, status AS overall_status FROM st WHERE kind = 'overall')
SELECT s.series_id, s.keyword, s.geo, coalesce(d.n_windows, 0) AS n_windows, coalesce(d.n_ok, 0) AS n_ok,
       coalesce(d.n_no_data, 0) AS n_no_data, coalesce(d.n_error, 0) AS n_error,
       d.n_ok / d.n_windows AS coverage, o.overall_status
FROM trend_series s LEFT JOIN d USING (series_id) LEFT JOIN o USING (series_id)
"""
