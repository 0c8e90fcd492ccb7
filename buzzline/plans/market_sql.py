"""Expected-result SQL (DuckDB dialect) for the market jobs."""

from buzzline.plans.forum_sql import THREAD_BURST_SESSIONS, _day, _epoch

USABLE_BARS = """
SELECT asset, bar_start, close FROM (
  SELECT * FROM market_prices
  QUALIFY row_number() OVER (PARTITION BY asset, bar_start ORDER BY retrieved_utc DESC, close NULLS FIRST) = 1
) WHERE close > 0 AND isfinite(close)
"""

MARKET_REACTION_TO_BURSTS = f"""
WITH bursts AS (SELECT * FROM ({THREAD_BURST_SESSIONS}) WHERE n_comments >= 10),
bars AS (SELECT asset, bar_start + INTERVAL 1 HOUR AS ended, close FROM ({USABLE_BARS})),
each AS (SELECT b.*, a.asset FROM bursts b, (SELECT DISTINCT asset FROM bars) a),
since AS (SELECT e.*, p.close AS price_before FROM each e ASOF LEFT JOIN bars p ON p.asset = e.asset AND e.burst_start >= p.ended),
moves AS (SELECT s.*, abs(ln(n.close / s.price_before)) AS move
          FROM since s ASOF LEFT JOIN bars n ON n.asset = s.asset AND s.burst_end < n.ended)
SELECT b.post_id, b.burst_no, b.burst_start, b.burst_end, b.n_comments, count(m.move) AS n_assets, avg(m.move) AS mean_move
FROM bursts b LEFT JOIN moves m USING (post_id, burst_no) GROUP BY ALL
"""

TRAINING_SEQUENCES = f"""
WITH swings AS (
  SELECT asset, CAST(bar_start AT TIME ZONE 'UTC' AS DATE) AS day, sqrt(sum(r * r)) AS target
  FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY asset ORDER BY bar_start)) AS r FROM ({USABLE_BARS}))
  GROUP BY ALL HAVING count(r) > 0),
days AS (SELECT DISTINCT day FROM swings),
known_bars AS (
  SELECT s.asset, s.day, p.bar_start, p.close
  FROM swings s JOIN market_prices p ON p.asset = s.asset AND CAST(p.retrieved_utc AT TIME ZONE 'UTC' AS DATE) < s.day
  QUALIFY row_number() OVER (PARTITION BY s.asset, s.day, bar_start ORDER BY retrieved_utc DESC, close NULLS FIRST) = 1),
known_returns AS (
  SELECT asset, day, CAST(bar_start AT TIME ZONE 'UTC' AS DATE) AS past,
         ln(close / lag(close) OVER (PARTITION BY asset, day ORDER BY bar_start)) AS r
  FROM known_bars WHERE close > 0 AND isfinite(close)),
known_swings AS (SELECT asset, day, past, sqrt(sum(r * r)) AS v FROM known_returns GROUP BY ALL HAVING count(r) > 0),
known_posts AS (
  SELECT d.day, {_day('s')} AS past FROM days d JOIN (SELECT *, {_epoch('created_utc')} AS s FROM forum_posts) p
    ON CAST(p.retrieved_utc AT TIME ZONE 'UTC' AS DATE) < d.day WHERE s IS NOT NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.day, id ORDER BY retrieved_utc DESC, s) = 1),
known_comments AS (
  SELECT d.day, {_day('s')} AS past FROM days d JOIN (SELECT *, {_epoch('created_utc')} AS s FROM forum_comments) c
    ON CAST(c.retrieved_utc AT TIME ZONE 'UTC' AS DATE) < d.day WHERE s IS NOT NULL AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.day, id ORDER BY retrieved_utc DESC, s) = 1),
posts AS (SELECT day, past, count(*) AS n FROM known_posts GROUP BY ALL),
comments AS (SELECT day, past, count(*) AS n FROM known_comments GROUP BY ALL)
SELECT s.asset, s.day, list(k.v ORDER BY age DESC) AS volatility_seq, list(coalesce(p.n, 0) ORDER BY age DESC) AS posts_seq,
       list(coalesce(c.n, 0) ORDER BY age DESC) AS comments_seq, s.target
FROM swings s CROSS JOIN (SELECT CAST(unnest(range(1, 29)) AS INTEGER) AS age)
LEFT JOIN known_swings k ON k.asset = s.asset AND k.day = s.day AND k.past = s.day - age
LEFT JOIN posts p ON p.day = s.day AND p.past = s.day - age
LEFT JOIN comments c ON c.day = s.day AND c.past = s.day - age
GROUP BY s.asset, s.day, s.target
"""
