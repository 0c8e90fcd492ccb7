"""Validate raw forum rows: typed clean rows for linking, and the rows set aside.

A post is kept when its creation time parses (see ``epoch_seconds``) and its selftext is
neither NULL nor ''; a NULL id or title stays. A comment is kept when its permalink and
body are neither NULL nor '' and its creation time parses. Whitespace-only text, and
placeholders such as '[removed]', pass. The filters are written as plain conjunctions
so the NULL and '' tests reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzline.functions import epoch_seconds, post_link

DAY_SECONDS = 86400


def _present(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & (c != "")


def post_reject_reason() -> Column:
    """First reason a raw post fails validation, or NULL when it passes."""
    return F.when(epoch_seconds("created_utc").isNull(), F.lit("bad_created_utc")).when(
        ~_present("selftext"), F.lit("no_selftext")
    )


def comment_reject_reason() -> Column:
    """First reason a raw comment fails validation, or NULL when it passes."""
    return (
        F.when(~_present("permalink"), F.lit("no_permalink"))
        .when(~_present("body"), F.lit("no_body"))
        .when(epoch_seconds("created_utc").isNull(), F.lit("bad_created_utc"))
    )


def clean_posts(raw: DataFrame) -> DataFrame:
    """Kept posts with ``created_secs`` (whole epoch seconds) added; repeats stay."""
    secs = epoch_seconds("created_utc")
    return (
        raw.filter(_present("selftext"))
        .withColumn("created_secs", secs)
        .filter(F.col("created_secs").isNotNull())
    )


def clean_comments(raw: DataFrame) -> DataFrame:
    """Kept comments with ``post_id`` (the permalink's post link) and ``created_secs``."""
    return (
        raw.filter(_present("permalink") & _present("body"))
        .withColumn("created_secs", epoch_seconds("created_utc"))
        .filter(F.col("created_secs").isNotNull())
        .withColumn("post_id", post_link("permalink"))
    )


def timed_rows(raw: DataFrame) -> DataFrame:
    """Rows whose creation time parses, with ``created_secs``; other columns untouched."""
    return raw.withColumn("created_secs", epoch_seconds("created_utc")).filter(
        F.col("created_secs").isNotNull()
    )


def quarantine(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Every raw row that validation drops, with the first reason it fails.

    Columns: source ('post' or 'comment'), row_id, reason, raw_created_utc. Repeated input
    rows give repeated output rows.
    """
    posts = posts_raw.select(
        F.lit("post").alias("source"),
        F.col("id").alias("row_id"),
        post_reject_reason().alias("reason"),
        F.col("created_utc").alias("raw_created_utc"),
    )
    comments = comments_raw.select(
        F.lit("comment").alias("source"),
        F.col("id").alias("row_id"),
        comment_reject_reason().alias("reason"),
        F.col("created_utc").alias("raw_created_utc"),
    )
    return posts.unionByName(comments).filter(F.col("reason").isNotNull())
