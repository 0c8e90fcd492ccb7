"""Expected-result SQL (DuckDB dialect) stating what the linking queries return.

Each constant is a complete query over views named after the landing tables
(forum_posts, forum_comments). The tests run it beside the Spark job and compare rows.
"""

# Kept posts and comments with epoch seconds; shared by the linking queries.
KEPT_ROWS = r"""
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(created_utc, '[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) END AS s
  FROM forum_posts),
c AS (
  SELECT *, CASE WHEN regexp_full_match(created_utc, '[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) END AS s,
         regexp_extract(permalink, '/comments/([a-z0-9]+)/', 1) AS link
  FROM forum_comments),
kp AS (
  SELECT id, title, community, s FROM p
  WHERE s BETWEEN 0 AND 4102444800 AND selftext IS NOT NULL AND selftext <> ''),
kc AS (
  SELECT id, link, body, s, community, score, sentiment, retrieved_utc, permalink, created_utc FROM c
  WHERE s BETWEEN 0 AND 4102444800 AND permalink IS NOT NULL AND permalink <> ''
    AND body IS NOT NULL AND body <> '')
"""


def _pairs(window_seconds: int) -> str:
    return (
        KEPT_ROWS
        + f"""
, pairs AS (
  SELECT kp.id AS post_id, kp.title AS post_title, kp.community AS post_community, kp.s AS post_s,
         coalesce(kc.body, '') AS comment_body, kc.s AS comment_s
  FROM kp LEFT JOIN kc ON kp.id = kc.link AND kc.s BETWEEN kp.s AND kp.s + {window_seconds})
"""
    )


LINK_POSTS_COMMENTS = _pairs(86400) + """
SELECT post_id, post_title, to_timestamp(post_s) AS post_created_utc, comment_body,
       to_timestamp(comment_s) AS comment_created_utc
FROM pairs
"""

LINK_POSTS_FIRST_WEEK = _pairs(604800) + """
SELECT post_id, post_title, to_timestamp(post_s) AS post_created_utc, comment_body,
       to_timestamp(comment_s) AS comment_created_utc
FROM pairs
"""

PREVIEW_PAIRS = LINK_POSTS_COMMENTS.replace(
    "FROM pairs",
    "FROM pairs ORDER BY post_id NULLS FIRST, post_title NULLS FIRST, post_s NULLS FIRST,"
    " comment_body NULLS FIRST, comment_s NULLS FIRST LIMIT 20",
)

UNMATCHED_POSTS = _pairs(86400) + """
SELECT DISTINCT post_id, post_title, to_timestamp(post_s) AS post_created_utc
FROM pairs WHERE comment_s IS NULL
"""

FIRST_COMMENT_LATENCY = _pairs(86400) + """
SELECT post_id, to_timestamp(post_s) AS post_created_utc, to_timestamp(min(comment_s)) AS first_comment_utc,
       min(comment_s) - post_s AS latency_seconds, count(*) AS n_matched
FROM pairs WHERE comment_s IS NOT NULL AND post_id IS NOT NULL
GROUP BY post_id, post_s
"""

HOURLY_COMMENT_PROFILE = _pairs(86400) + """
SELECT CAST(floor((comment_s - post_s) / 3600) AS INTEGER) AS hours_after, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER () AS share
FROM pairs WHERE comment_s IS NOT NULL
GROUP BY 1
"""

LINK_POSTS_COMMENTS_INCREMENTAL = _pairs(86400) + """
SELECT DATE '1970-01-01' + CAST(floor(post_s / 86400) AS INTEGER) AS post_day, post_id, post_title,
       to_timestamp(post_s) AS post_created_utc, comment_body, to_timestamp(comment_s) AS comment_created_utc
FROM pairs
"""
