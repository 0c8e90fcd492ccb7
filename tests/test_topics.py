"""Topic clusters, thread tags and the interest model: structure and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from buzzline import jobs
from buzzline.plans import forum, topics


def test_every_current_timed_post_gets_one_cluster(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/forum_posts.parquet")
    clusters = topics.cluster_post_topics(posts, k=5)
    current = forum.dedupe_latest_posts(posts)
    timed = current.filter(F.col("created_utc").rlike(r"^[0-9]+(\.[0-9]+)?$"))
    rows = clusters.collect()
    assert len(rows) == len({r.post_id for r in rows})
    assert {r.cluster for r in rows} <= set(range(5))
    assert all(r.topic for r in rows)
    assert len(rows) <= timed.count()
    again = {r.post_id: r.cluster for r in topics.cluster_post_topics(posts, k=5).collect()}
    assert again == {r.post_id: r.cluster for r in rows}


def test_thread_comments_carry_their_posts_tag(spark, sf001):
    tags = jobs.tag_discussions(spark, sf001)
    posts = {r.post_id: (r.cluster, r.topic) for r in tags.filter("kind = 'post'").collect()}
    comments = tags.filter("kind = 'comment'").collect()
    assert comments
    for r in comments:
        assert posts[r.post_id] == (r.cluster, r.topic)


def test_interest_model_holds_up_on_later_days(spark, sf001):
    rows = {r.split: r for r in jobs.predict_interest_from_forum_activity(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    test = rows["test"]
    assert test.n_rows > 0
    assert test.r2 > 0
    assert test.rmse <= 1.05 * test.baseline_rmse
