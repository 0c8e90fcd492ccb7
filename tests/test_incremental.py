"""Incremental linking and keyed upserts: equal to the batch result, safe to rerun."""

from __future__ import annotations

import datetime as dt

import pytest

from buzzline.plans import forum, upserts
from buzzline.sources.tables import FORUM_COMMENTS, FORUM_POSTS, read_declared
from tests.compare import same_rows

T = 1654041600  # 2022-06-01 00:00:00 UTC
DAY = 86400


def _frame(spark, columns, rows):
    schema = ", ".join(f"`{k}` {v}" for k, v in columns.items())
    return read_declared(spark.createDataFrame([tuple(r.get(k) for k in columns) for r in rows], schema), columns)


def _at(secs: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(secs, dt.timezone.utc)


def crawl(spark):
    """Made-up crawl over four days: late comments, a re-crawled post, a NULL id, junk times."""
    posts = [
        {"id": "a1", "title": "one", "selftext": "x", "created_utc": str(T), "retrieved_utc": _at(T + 100)},
        {"id": "a1", "title": "one", "selftext": "x", "created_utc": str(T), "retrieved_utc": _at(T + 100)},
        {"id": "b2", "title": "two", "selftext": "y", "created_utc": str(T + DAY - 10), "retrieved_utc": _at(T + DAY)},
        {"id": "c3", "title": "three", "selftext": "", "created_utc": str(T), "retrieved_utc": _at(T + 200)},
        {"id": None, "title": "nil", "selftext": "z", "created_utc": str(T + 5), "retrieved_utc": _at(T + 300)},
        {"id": "d4", "title": "late post", "selftext": "w", "created_utc": str(T + 2 * DAY), "retrieved_utc": _at(T + 3 * DAY + 5)},
    ]
    comments = [
        {"id": "k1", "permalink": "/c/x/comments/a1/s/k1/", "body": "hi", "created_utc": str(T + 60), "retrieved_utc": _at(T + 120)},
        # arrives on day 3 for a day-1 post: relinks day 1 and drops nothing twice
        {"id": "k2", "permalink": "/c/x/comments/a1/s/k2/", "body": "late", "created_utc": str(T + DAY), "retrieved_utc": _at(T + 3 * DAY)},
        # crawled before its post arrives
        {"id": "k3", "permalink": "/c/x/comments/d4/s/k3/", "body": "early bird", "created_utc": str(T + 2 * DAY + 9), "retrieved_utc": _at(T + 2 * DAY + 20)},
        {"id": "k4", "permalink": "/c/x/comments/b2/s/k4/", "body": "edge", "created_utc": str(T + 2 * DAY - 10), "retrieved_utc": _at(T + 2 * DAY)},
        {"id": "k5", "permalink": "/c/x/comments/b2/s/k5/", "body": "too late", "created_utc": str(T + 2 * DAY - 9), "retrieved_utc": _at(T + 2 * DAY)},
        {"id": "k6", "permalink": "/c/x/comments/a1/s/k6/", "body": "junk time", "created_utc": "n/a", "retrieved_utc": _at(T + 3 * DAY)},
    ]
    return _frame(spark, FORUM_POSTS, posts), _frame(spark, FORUM_COMMENTS, comments)


def test_post_upserts_in_any_order_equal_the_merge(spark, tmp_path, odd):
    raw = spark.read.parquet(f"{odd}/forum_posts.parquet")
    want = [tuple(r) for r in forum.dedupe_latest_posts(raw).collect()]
    table = upserts.posts_table(spark, str(tmp_path / "posts"))
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    for batch, part in ((0, halves[1]), (1, halves[0]), (2, halves[1])):
        table.upsert(part, batch)
    got = [tuple(r) for r in table.read().select(*forum.DEDUPED_POST_COLUMNS).collect()]
    assert same_rows(got, want) is None


def test_whole_history_job_matches_expected_sql(spark, data_root):
    from buzzline import jobs
    from buzzline.plans import linking_sql
    from tests.compare import assert_same_rows

    root = f"{data_root}/sf0.001"
    assert_same_rows(jobs.link_posts_comments_incremental(spark, root), root, linking_sql.LINK_POSTS_COMMENTS_INCREMENTAL)


def test_current_rows_of_some_ids_are_those_of_the_batches_before(spark, tmp_path):
    # Made-up crawls: k1 is crawled three times, k2 once and k3 only later.
    table = upserts.comments_table(spark, str(tmp_path / "comments"))
    crawls = [{"k1": "first", "k2": "other"}, {"k1": "second"}, {"k1": "third", "k3": "new"}]
    for batch, bodies in enumerate(crawls):
        rows = [{"id": i, "body": body, "retrieved_utc": _at(T + batch)} for i, body in bodies.items()]
        table.upsert(_frame(spark, FORUM_COMMENTS, rows), batch)
    ids = spark.createDataFrame([("k1",), ("k1",), ("k3",), (None,)], "id string")
    assert [(r.id, r.body) for r in table.read_ids(ids, before=2).collect()] == [("k1", "second")]
    assert table.read_ids(ids, before=0).isEmpty()
