"""Forum reports against their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import math

import pytest

from buzzline import jobs
from buzzline.plans import forum_sql, linking_sql
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (jobs.scan_clean_posts, forum_sql.SCAN_CLEAN_POSTS),
    (jobs.scan_clean_comments, forum_sql.SCAN_CLEAN_COMMENTS),
    (jobs.quarantine_forum_rows, forum_sql.QUARANTINE_FORUM_ROWS),
    (jobs.dedupe_latest_posts, forum_sql.DEDUPE_LATEST_POSTS),
    (jobs.merge_comment_crawls, forum_sql.MERGE_COMMENT_CRAWLS),
    (jobs.daily_forum_activity, forum_sql.DAILY_FORUM_ACTIVITY),
    (jobs.removed_content_daily, forum_sql.REMOVED_CONTENT_DAILY),
    (jobs.daily_sentiment, forum_sql.DAILY_SENTIMENT),
    (jobs.late_arrival_report, forum_sql.LATE_ARRIVAL_REPORT),
    (jobs.duplicate_crawl_report, forum_sql.DUPLICATE_CRAWL_REPORT),
    (jobs.link_domain_counts, forum_sql.LINK_DOMAIN_COUNTS),
    (jobs.post_content_stats_monthly, forum_sql.POST_CONTENT_STATS_MONTHLY),
    (jobs.post_comment_counts_24h, forum_sql.POST_COMMENT_COUNTS_24H),
    (jobs.top_posts_by_24h_comments, forum_sql.TOP_POSTS_BY_24H_COMMENTS),
    (jobs.orphan_comments, forum_sql.ORPHAN_COMMENTS),
    (jobs.thread_activity_spans, forum_sql.THREAD_ACTIVITY_SPANS),
    (jobs.thread_burst_sessions, forum_sql.THREAD_BURST_SESSIONS),
    (jobs.comment_score_by_latency, forum_sql.COMMENT_SCORE_BY_LATENCY),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), root, sql)


EXACT_THREADS = forum_sql.SCAN_CLEAN_COMMENTS.replace(
    "SELECT id, ", "SELECT community, CAST(comment_created_utc AS DATE) AS day, post_id FROM (SELECT id, ", 1
) + ") WHERE post_id <> '' GROUP BY ALL"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_threads_estimate_is_close(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact_sql = (
        "SELECT community, day, count(DISTINCT post_id), count(*) FROM ("
        + forum_sql.SCAN_CLEAN_COMMENTS
        + ") t, LATERAL (SELECT CAST(timezone('UTC', comment_created_utc) AS DATE) AS day)"
        " WHERE post_id <> '' GROUP BY ALL"
    )
    exact = {(r[0], r[1].isoformat()): (r[2], r[3]) for r in duck_rows(root, exact_sql)}
    got = {(r[0], r[1].isoformat()): (r[2], r[3]) for r in jobs.approx_distinct_threads_daily(spark, root).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for key, (est, n) in got.items():
        true_distinct, true_n = exact[key]
        assert n == true_n
        err = abs(est - true_distinct) / true_distinct
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    delays_sql = linking_sql._pairs(86400) + (
        "SELECT post_community, comment_s - post_s FROM pairs WHERE comment_s IS NOT NULL"
    )
    groups: dict[str, list[int]] = {}
    for community, delay in duck_rows(root, delays_sql):
        groups.setdefault(community, []).append(delay)
    got = {r[0]: r for r in jobs.approx_comment_latency_quantiles(spark, root).collect()}
    assert got.keys() == groups.keys()
    for community, delays in groups.items():
        delays.sort()
        n = len(delays)
        row = got[community]
        assert row[1] == n
        for value, p in zip(row[2:], (0.5, 0.9, 0.99)):
            target = math.ceil(p * n)
            # ranks (1-based) that hold this value
            lo = next(i for i, d in enumerate(delays) if d == value) + 1
            hi = n - next(i for i, d in enumerate(reversed(delays)) if d == value)
            slack = max(0.01 * n, 0)
            assert lo - slack <= target <= hi + slack, (community, p, value)


def test_clean_tables_and_quarantine_account_for_every_row(spark, odd, tmp_path):
    from buzzline.plans import forum
    from buzzline.sources.tables import load

    posts = load(spark, odd, "forum_posts")
    comments = load(spark, odd, "forum_comments")
    out = forum.land_clean_tables(posts, comments, str(tmp_path / "clean"))
    clean_posts = spark.read.parquet(out["clean_posts"]).count()
    clean_comments = spark.read.parquet(out["clean_comments"]).count()
    q = spark.read.parquet(out["quarantine"])
    assert clean_posts + q.filter("source = 'post'").count() == posts.count()
    assert clean_comments + q.filter("source = 'comment'").count() == comments.count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {
        "bad_created_utc", "no_selftext", "no_permalink", "no_body"
    }
