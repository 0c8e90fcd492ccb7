"""Topic clusters of posts and topic tags on their threads, with Spark ML.

Post text (title and selftext, placeholders removed) is split into terms as elsewhere,
stop words are dropped with Spark's built-in English list, and TF-IDF vectors of hashed
terms are clustered with k-means. Every step is a distributed Spark ML stage; k-means
trains on executors and the fitted model is a few vectors. A cluster's tag is its most
frequent terms; a post's tag is attached to every current comment linked to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzline.functions import post_link, seconds_to_month
from buzzline.functions.text import terms
from buzzline.operators.crawls import current_comments, current_posts
from buzzline.operators.validate import timed_rows
from buzzline.plans.forum import DEDUPED_POST_COLUMNS, DELETED_TEXT, MERGED_COMMENT_COLUMNS, REMOVED_TEXT
from buzzline.sinks.tables import stored

N_FEATURES = 1 << 16
TAG_TERMS = 3


def post_documents(posts_raw: DataFrame) -> DataFrame:
    """Current timed posts with their terms: post_id, community, year_month, words."""
    posts = timed_rows(current_posts(posts_raw.select(*DEDUPED_POST_COLUMNS)))
    body = F.when(~F.col("selftext").isin(REMOVED_TEXT, DELETED_TEXT), F.col("selftext"))
    text = F.concat_ws(" ", F.col("title"), body)
    return posts.select(
        F.col("id").alias("post_id"),
        "community",
        seconds_to_month("created_secs").alias("year_month"),
        terms(text).alias("words"),
    )


def cluster_post_topics(posts_raw: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Assign every current post to one of ``k`` topic clusters.

    Columns: post_id, community, year_month, cluster, n_terms, topic (the cluster's most
    frequent terms, joined by spaces).
    """
    # Each step of the pipeline and the result read them again.
    docs = stored(post_documents(posts_raw))
    pipeline = Pipeline(
        stages=[
            StopWordsRemover(inputCol="words", outputCol="content"),
            HashingTF(inputCol="content", outputCol="tf", numFeatures=N_FEATURES),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(docs)
    assigned = stored(model.transform(docs).select("post_id", "community", "year_month", "content", "cluster"))
    return assigned.join(cluster_topics(assigned), "cluster", "left").select(
        "post_id", "community", "year_month", F.col("cluster").cast("int").alias("cluster"),
        F.size("content").alias("n_terms"), "topic",
    )


def cluster_topics(assigned: DataFrame, n_terms: int = TAG_TERMS) -> DataFrame:
    """The most frequent content terms of each cluster (ties by term), as one label."""
    counts = assigned.select("cluster", F.explode("content").alias("term")).groupBy("cluster", "term").count()
    w = Window.partitionBy("cluster").orderBy(F.col("count").desc(), F.col("term"))
    top = counts.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= n_terms)
    return top.groupBy("cluster").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "term"))), lambda s: s["term"]), " ").alias(
            "topic"
        )
    )


def tag_discussions(posts_raw: DataFrame, comments_raw: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Topic tags on posts and on every current comment of their threads.

    Columns: kind ('post' or 'comment'), item_id, post_id, cluster, topic.
    """
    topics = cluster_post_topics(posts_raw, k, seed).select("post_id", "cluster", "topic")
    comments = current_comments(comments_raw.select(*MERGED_COMMENT_COLUMNS)).select(
        F.col("id").alias("item_id"), post_link("permalink").alias("post_id")
    )
    on_posts = topics.select(F.lit("post").alias("kind"), F.col("post_id").alias("item_id"), "post_id", "cluster", "topic")
    on_comments = comments.join(topics, "post_id").select(
        F.lit("comment").alias("kind"), "item_id", "post_id", "cluster", "topic"
    )
    return on_posts.unionByName(on_comments)
