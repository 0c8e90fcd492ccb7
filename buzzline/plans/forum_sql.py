"""Expected-result SQL (DuckDB dialect) stating what the forum reports return.

Each constant is a complete query over views named after the landing tables. The tests
run it beside the Spark job and compare rows.
"""


def _epoch(c: str) -> str:
    """Whole epoch seconds of a text column, NULL unless a decimal number in range."""
    whole = f"TRY_CAST(regexp_extract({c}, '^([0-9]+)', 1) AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]+)?') "
        f"AND {whole} BETWEEN 0 AND 4102444800 THEN {whole} END"
    )


def _day(s: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({s} / 86400) AS INTEGER))"


def _month(s: str) -> str:
    return f"CAST(date_trunc('month', {_day(s)}) AS DATE)"


LINK = "regexp_extract(permalink, '/comments/([a-z0-9]+)/', 1)"

CURRENT_POSTS = """
cur_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC,
        title NULLS FIRST, selftext NULLS FIRST, score NULLS FIRST, created_utc NULLS FIRST,
        community NULLS FIRST) AS rn
    FROM forum_posts WHERE id IS NOT NULL) WHERE rn = 1)
"""

CURRENT_COMMENTS = """
cur_comments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC,
        body NULLS FIRST, score NULLS FIRST, created_utc NULLS FIRST, permalink NULLS FIRST,
        sentiment NULLS FIRST) AS rn
    FROM forum_comments WHERE id IS NOT NULL) WHERE rn = 1)
"""

SCAN_CLEAN_POSTS = f"""
SELECT id, title, selftext, community, to_timestamp(s) AS created_utc,
       to_timestamp(s + 86400) AS end_time, retrieved_utc
FROM (SELECT *, {_epoch('created_utc')} AS s FROM forum_posts)
WHERE s IS NOT NULL AND selftext IS NOT NULL AND selftext <> ''
"""

SCAN_CLEAN_COMMENTS = f"""
SELECT id, {LINK} AS post_id, to_timestamp(s) AS comment_created_utc, body, community, score,
       sentiment, retrieved_utc
FROM (SELECT *, {_epoch('created_utc')} AS s FROM forum_comments)
WHERE s IS NOT NULL AND permalink IS NOT NULL AND permalink <> '' AND body IS NOT NULL AND body <> ''
"""

QUARANTINE_FORUM_ROWS = f"""
SELECT * FROM (
  SELECT 'post' AS source, id AS row_id,
         CASE WHEN {_epoch('created_utc')} IS NULL THEN 'bad_created_utc'
              WHEN selftext IS NULL OR selftext = '' THEN 'no_selftext' END AS reason,
         created_utc AS raw_created_utc
  FROM forum_posts
  UNION ALL
  SELECT 'comment', id,
         CASE WHEN permalink IS NULL OR permalink = '' THEN 'no_permalink'
              WHEN body IS NULL OR body = '' THEN 'no_body'
              WHEN {_epoch('created_utc')} IS NULL THEN 'bad_created_utc' END,
         created_utc
  FROM forum_comments)
WHERE reason IS NOT NULL
"""

DEDUPE_LATEST_POSTS = f"""
WITH {CURRENT_POSTS}
SELECT id, community, created_utc, title, selftext, score, retrieved_utc FROM cur_posts
"""

MERGE_COMMENT_CRAWLS = f"""
WITH {CURRENT_COMMENTS}
SELECT id, permalink, created_utc, body, score, sentiment, retrieved_utc FROM cur_comments
"""

DAILY_FORUM_ACTIVITY = f"""
WITH p AS (
  SELECT id, community, s, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, s, community) AS rn
  FROM (SELECT *, {_epoch('created_utc')} AS s FROM forum_posts) WHERE s IS NOT NULL AND id IS NOT NULL),
c AS (
  SELECT id, community, s, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, s, community) AS rn
  FROM (SELECT *, {_epoch('created_utc')} AS s FROM forum_comments) WHERE s IS NOT NULL AND id IS NOT NULL),
pc AS (SELECT community, {_day('s')} AS day, count(*) AS n FROM p WHERE rn = 1 GROUP BY ALL),
cc AS (SELECT community, {_day('s')} AS day, count(*) AS n FROM c WHERE rn = 1 GROUP BY ALL)
SELECT coalesce(pc.community, cc.community) AS community, coalesce(pc.day, cc.day) AS day,
       coalesce(pc.n, 0) AS n_posts, coalesce(cc.n, 0) AS n_comments
FROM pc FULL JOIN cc ON pc.community = cc.community AND pc.day = cc.day
"""

REMOVED_CONTENT_DAILY = f"""
WITH {CURRENT_COMMENTS}
SELECT community, {_day('s')} AS day, count(*) AS n_comments,
       count(*) FILTER (WHERE body = '[removed]') AS n_removed,
       count(*) FILTER (WHERE body = '[deleted]') AS n_deleted,
       count(*) FILTER (WHERE body IS NULL OR regexp_full_match(body, '\\s*')) AS n_empty
FROM (SELECT *, {_epoch('created_utc')} AS s FROM cur_comments) WHERE s IS NOT NULL
GROUP BY ALL
"""

DAILY_SENTIMENT = f"""
WITH {CURRENT_COMMENTS}
SELECT community, {_day('s')} AS day, count(*) AS n_comments, count(sentiment) AS n_scored,
       avg(sentiment) AS mean_sentiment,
       count(*) FILTER (WHERE sentiment < 0) / nullif(count(sentiment), 0) AS share_negative
FROM (SELECT *, {_epoch('created_utc')} AS s FROM cur_comments) WHERE s IS NOT NULL
GROUP BY ALL
"""

LATE_ARRIVAL_REPORT = f"""
WITH r AS (
  SELECT 'forum_posts' AS source, retrieved_utc, {_epoch('created_utc')} AS s FROM forum_posts
  UNION ALL
  SELECT 'forum_comments', retrieved_utc, {_epoch('created_utc')} FROM forum_comments),
l AS (SELECT source, {_day('epoch(retrieved_utc)')} AS arrival_day,
             CAST(floor(epoch(retrieved_utc)) AS BIGINT) - s AS lag
      FROM r WHERE s IS NOT NULL)
SELECT source, arrival_day, count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 86400) AS n_late_1d,
       count(*) FILTER (WHERE lag > 604800) AS n_late_7d,
       count(*) FILTER (WHERE lag > 2592000) AS n_late_30d,
       max(lag) AS max_lag_seconds
FROM l GROUP BY ALL
"""


def _dup(table: str) -> str:
    return f"""
SELECT '{table}' AS source, count(*) AS n_rows,
       count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(DISTINCT id) AS n_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_exact_repeats,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {table})
                              WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS n_recrawled_ids
FROM {table}
"""


DUPLICATE_CRAWL_REPORT = _dup("forum_posts") + " UNION ALL " + _dup("forum_comments")

LINK_DOMAIN_COUNTS = f"""
WITH {CURRENT_POSTS}
SELECT lower(domain) AS domain, {_month('s')} AS year_month, count(*) AS n_posts,
       count(DISTINCT community) AS n_communities
FROM (SELECT *, {_epoch('created_utc')} AS s FROM cur_posts)
WHERE s IS NOT NULL AND domain IS NOT NULL AND NOT starts_with(lower(domain), 'self.')
GROUP BY ALL
"""

POST_CONTENT_STATS_MONTHLY = f"""
WITH {CURRENT_POSTS}
SELECT community, {_month('s')} AS year_month, count(*) AS n_posts,
       count(*) FILTER (WHERE NOT starts_with(domain, 'self.')) AS n_link,
       count(*) FILTER (WHERE selftext IS NULL OR regexp_full_match(selftext, '\\s*')) AS n_no_text,
       count(*) FILTER (WHERE selftext IN ('[removed]', '[deleted]')) AS n_removed,
       avg(length(title)) AS mean_title_chars
FROM (SELECT *, {_epoch('created_utc')} AS s FROM cur_posts) WHERE s IS NOT NULL
GROUP BY ALL
"""

KEPT_PER_ID = f"""
kp AS (
  SELECT id AS post_id, community, s AS post_s FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, s, permalink, community) AS rn
    FROM (SELECT *, {_epoch('created_utc')} AS s FROM forum_posts)
    WHERE s IS NOT NULL AND selftext IS NOT NULL AND selftext <> '' AND id IS NOT NULL)
  WHERE rn = 1),
kc AS (
  SELECT id AS comment_id, link AS post_id, s AS comment_s, score FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, s, link, score) AS rn
    FROM (SELECT *, {_epoch('created_utc')} AS s, {LINK} AS link FROM forum_comments)
    WHERE s IS NOT NULL AND permalink IS NOT NULL AND permalink <> '' AND body IS NOT NULL AND body <> '')
  WHERE rn = 1),
counts AS (
  SELECT kp.post_id, kp.community, kp.post_s, count(kc.comment_id) AS n_comments
  FROM kp LEFT JOIN kc ON kc.post_id = kp.post_id AND kc.comment_s BETWEEN kp.post_s AND kp.post_s + 86400
  GROUP BY ALL)
"""

POST_COMMENT_COUNTS_24H = f"""
WITH {KEPT_PER_ID}
SELECT post_id, to_timestamp(post_s) AS post_created_utc, n_comments FROM counts
"""

TOP_POSTS_BY_24H_COMMENTS = f"""
WITH {KEPT_PER_ID}
SELECT community, year_month, rank, post_id, n_comments FROM (
  SELECT community, {_month('post_s')} AS year_month, post_id, n_comments,
         CAST(row_number() OVER (PARTITION BY community, {_month('post_s')}
                                 ORDER BY n_comments DESC, post_id) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10
"""

ORPHAN_COMMENTS = f"""
WITH c AS (
  SELECT id, link FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, link) AS rn
    FROM (SELECT *, {_epoch('created_utc')} AS s, {LINK} AS link FROM forum_comments)
    WHERE s IS NOT NULL AND permalink IS NOT NULL AND permalink <> '' AND body IS NOT NULL AND body <> '')
  WHERE rn = 1)
SELECT id AS comment_id, link, CASE WHEN link = '' THEN 'no_link' ELSE 'missing_post' END AS reason
FROM c
WHERE link = '' OR link NOT IN (SELECT id FROM forum_posts WHERE id IS NOT NULL)
"""

CLEAN_COMMENTS_PER_ID = f"""
cc AS (
  SELECT id, link AS post_id, s FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, s, link) AS rn
    FROM (SELECT *, {_epoch('created_utc')} AS s, {LINK} AS link FROM forum_comments)
    WHERE s IS NOT NULL AND permalink IS NOT NULL AND permalink <> '' AND body IS NOT NULL AND body <> '')
  WHERE rn = 1 AND link <> '')
"""

THREAD_ACTIVITY_SPANS = f"""
WITH {KEPT_PER_ID}, {CLEAN_COMMENTS_PER_ID}
SELECT cc.post_id, count(*) AS n_comments, to_timestamp(min(cc.s)) AS first_comment_utc,
       to_timestamp(max(cc.s)) AS last_comment_utc,
       CASE WHEN max(kp.post_s) IS NOT NULL
            THEN count(*) FILTER (WHERE cc.s BETWEEN kp.post_s AND kp.post_s + 86400) END AS n_within_24h
FROM cc LEFT JOIN kp ON kp.post_id = cc.post_id
GROUP BY cc.post_id
"""

THREAD_BURST_SESSIONS = f"""
WITH {CLEAN_COMMENTS_PER_ID},
g AS (SELECT post_id, s, CASE WHEN s - lag(s) OVER (PARTITION BY post_id ORDER BY s) <= 3600 THEN 0 ELSE 1 END AS st
      FROM cc),
n AS (SELECT post_id, s, sum(st) OVER (PARTITION BY post_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS burst_no FROM g)
SELECT post_id, CAST(burst_no AS INTEGER) AS burst_no, to_timestamp(min(s)) AS burst_start,
       to_timestamp(max(s)) AS burst_end, count(*) AS n_comments
FROM n GROUP BY ALL
"""

COMMENT_SCORE_BY_LATENCY = f"""
WITH {KEPT_PER_ID}, {CURRENT_COMMENTS},
c AS (SELECT {LINK} AS post_id, s, score
      FROM (SELECT *, {_epoch('created_utc')} AS s FROM cur_comments)
      WHERE s IS NOT NULL AND permalink IS NOT NULL AND permalink <> '' AND body IS NOT NULL AND body <> '')
SELECT CASE WHEN c.s - kp.post_s < 3600 THEN 'lt_1h' WHEN c.s - kp.post_s < 21600 THEN '1h_6h'
            WHEN c.s - kp.post_s <= 86400 THEN '6h_24h' ELSE 'gt_24h' END AS bucket,
       count(*) AS n_comments, count(c.score) AS n_scored, avg(c.score) AS mean_score
FROM c JOIN kp ON c.post_id = kp.post_id AND c.s >= kp.post_s
GROUP BY 1
"""
