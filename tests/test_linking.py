"""Linking queries against their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from buzzline import jobs
from buzzline.plans import linking_sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.link_posts_comments, linking_sql.LINK_POSTS_COMMENTS),
    (jobs.link_posts_first_week, linking_sql.LINK_POSTS_FIRST_WEEK),
    (jobs.preview_pairs, linking_sql.PREVIEW_PAIRS),
    (jobs.unmatched_posts, linking_sql.UNMATCHED_POSTS),
    (jobs.first_comment_latency, linking_sql.FIRST_COMMENT_LATENCY),
    (jobs.hourly_comment_profile, linking_sql.HOURLY_COMMENT_PROFILE),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), root, sql)
