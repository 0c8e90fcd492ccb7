"""Physical plan shape of the main jobs, and independence from the session time zone."""

from __future__ import annotations

import pytest

from buzzline import jobs
from tests.compare import same_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [jobs.link_posts_comments, jobs.post_comment_counts_24h, jobs.thread_activity_spans])
def test_linking_uses_equi_joins_and_no_python(spark, sf001, job):
    text = formatted(job(spark, sf001))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_validation_filters_reach_the_scan(spark, sf001):
    text = formatted(jobs.link_posts_comments(spark, sf001))
    assert "PushedFilters: [IsNotNull(selftext), Not(EqualTo(selftext,))" in text
    assert "IsNotNull(permalink), Not(EqualTo(permalink,)), IsNotNull(body), Not(EqualTo(body,))" in text
    # only the columns the job needs are read
    assert "ReadSchema: struct<created_utc:string,permalink:string,body:string>" in text


@pytest.mark.parametrize("job", [jobs.top_posts_by_24h_comments, jobs.top_terms_monthly])
def test_top_k_limits_each_group_before_the_shuffle(spark, sf001, job):
    assert "WindowGroupLimit" in formatted(job(spark, sf001))


def test_crawl_merge_aggregates_map_side(spark, sf001):
    text = formatted(jobs.dedupe_latest_posts(spark, sf001))
    assert "Partial" in text or "partial_min" in text


@pytest.mark.parametrize(
    "job", [jobs.link_posts_comments, jobs.daily_forum_activity, jobs.thread_burst_sessions, jobs.build_adjusted_trends]
)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [tuple(r) for r in job(spark, sf001).collect()]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = [tuple(r) for r in job(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert same_rows(ny, utc) is None
