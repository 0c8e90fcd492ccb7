"""Forum crawl jobs: clean tables, crawl merges, quarantine, and activity reports.

All day and month keys are UTC calendar dates derived from epoch seconds. Counting jobs
aggregate with partial (map-side) aggregation, so a community or thread holding a large
share of the rows is pre-reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzline.functions import seconds_to_day, seconds_to_month
from buzzline.operators.crawls import current_comments, current_posts, latest_first, pick_first
from buzzline.operators.linking import DAY_SECONDS, match_in_window, moments
from buzzline.operators.validate import clean_comments, clean_posts, quarantine, timed_rows

# Placeholders a forum writes in place of text taken down by moderators or by the author.
REMOVED_TEXT = "[removed]"
DELETED_TEXT = "[deleted]"
# Whitespace-only text: Java's \s class (space, tab, line breaks, form feed).
BLANK_PATTERN = r"^\s*$"


def _blank(c: str):
    col = F.col(c)
    return col.isNull() | col.rlike(BLANK_PATTERN)


# ---------------------------------------------------------------- clean tables


def scan_clean_posts(posts_raw: DataFrame) -> DataFrame:
    """Typed kept posts with their 24-hour response window."""
    return clean_posts(posts_raw).select(
        "id",
        "title",
        "selftext",
        "community",
        F.timestamp_seconds("created_secs").alias("created_utc"),
        F.timestamp_seconds(F.col("created_secs") + DAY_SECONDS).alias("end_time"),
        "retrieved_utc",
    )


def scan_clean_comments(comments_raw: DataFrame) -> DataFrame:
    """Typed kept comments with the parent post id parsed out of the permalink."""
    return clean_comments(comments_raw).select(
        "id",
        "post_id",
        F.timestamp_seconds("created_secs").alias("comment_created_utc"),
        "body",
        "community",
        "score",
        "sentiment",
        "retrieved_utc",
    )


def quarantine_forum_rows(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Every raw post and comment row that linking drops, with its first failing reason."""
    return quarantine(posts_raw, comments_raw)


def land_clean_tables(posts_raw: DataFrame, comments_raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean posts, clean comments and the quarantine side by side as Parquet.

    The quarantine is written next to the clean data so every dropped row stays
    inspectable; each table is replaced as a whole.
    """
    out = {
        "clean_posts": f"{out_dir}/clean_posts",
        "clean_comments": f"{out_dir}/clean_comments",
        "quarantine": f"{out_dir}/quarantine",
    }
    scan_clean_posts(posts_raw).write.mode("overwrite").parquet(out["clean_posts"])
    scan_clean_comments(comments_raw).write.mode("overwrite").parquet(out["clean_comments"])
    quarantine(posts_raw, comments_raw).write.mode("overwrite").parquet(out["quarantine"])
    return out


# ---------------------------------------------------------------- crawl merges

DEDUPED_POST_COLUMNS = ["id", "community", "created_utc", "title", "selftext", "score", "retrieved_utc"]
MERGED_COMMENT_COLUMNS = ["id", "permalink", "created_utc", "body", "score", "sentiment", "retrieved_utc"]


def dedupe_latest_posts(posts_raw: DataFrame) -> DataFrame:
    """One current row per post id: the latest crawl, raw text unchanged."""
    return current_posts(posts_raw.select(*DEDUPED_POST_COLUMNS)).select(*DEDUPED_POST_COLUMNS)


def merge_comment_crawls(comments_raw: DataFrame) -> DataFrame:
    """One current row per comment id: the latest crawl, raw text unchanged."""
    return current_comments(comments_raw.select(*MERGED_COMMENT_COLUMNS)).select(*MERGED_COMMENT_COLUMNS)


def _current_comments_with(comments_raw: DataFrame, extra: list[str]) -> DataFrame:
    cols = list(dict.fromkeys(MERGED_COMMENT_COLUMNS + extra))
    return current_comments(comments_raw.select(*cols))


def _current_posts_with(posts_raw: DataFrame, extra: list[str]) -> DataFrame:
    cols = list(dict.fromkeys(DEDUPED_POST_COLUMNS + extra))
    return current_posts(posts_raw.select(*cols))


# ---------------------------------------------------------------- daily reports


def daily_forum_activity(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Distinct posts and comments created per community and UTC day.

    Each id counts once, in the community and day of its latest timed crawl.
    """

    def one_per_id(raw: DataFrame) -> DataFrame:
        timed = timed_rows(raw.select("id", "community", "created_utc", "retrieved_utc")).filter(
            F.col("id").isNotNull()
        )
        return pick_first(
            timed,
            ["id"],
            [latest_first(), F.col("created_secs"), F.col("community")],
            ["community", "created_secs"],
        ).select("community", seconds_to_day("created_secs").alias("day"))

    posts = one_per_id(posts_raw).groupBy("community", "day").agg(F.count(F.lit(1)).alias("n_posts"))
    comments = one_per_id(comments_raw).groupBy("community", "day").agg(F.count(F.lit(1)).alias("n_comments"))
    return posts.join(comments, ["community", "day"], "full").select(
        "community",
        "day",
        F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
        F.coalesce("n_comments", F.lit(0)).alias("n_comments"),
    )


def _timed_current_comments(comments_raw: DataFrame) -> DataFrame:
    current = _current_comments_with(comments_raw, ["community"])
    return timed_rows(current)


def removed_content_daily(comments_raw: DataFrame) -> DataFrame:
    """Removed, deleted and empty current comments per community and UTC day."""
    return (
        _timed_current_comments(comments_raw)
        .groupBy("community", seconds_to_day("created_secs").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count_if(F.col("body") == REMOVED_TEXT).alias("n_removed"),
            F.count_if(F.col("body") == DELETED_TEXT).alias("n_deleted"),
            F.count_if(_blank("body")).alias("n_empty"),
        )
    )


def daily_sentiment(comments_raw: DataFrame) -> DataFrame:
    """Mean source sentiment and share of negative scores per community and UTC day."""
    return (
        _timed_current_comments(comments_raw)
        .groupBy("community", seconds_to_day("created_secs").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count("sentiment").alias("n_scored"),
            F.avg("sentiment").alias("mean_sentiment"),
            F.try_divide(F.count_if(F.col("sentiment") < 0), F.count("sentiment")).alias("share_negative"),
        )
    )


def late_arrival_report(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """How late timed rows arrive after creation, per source table and UTC arrival day."""

    def lags(raw: DataFrame, source: str) -> DataFrame:
        timed = timed_rows(raw.select("created_utc", "retrieved_utc"))
        return timed.select(
            F.lit(source).alias("source"),
            seconds_to_day(F.unix_seconds("retrieved_utc")).alias("arrival_day"),
            (F.unix_seconds("retrieved_utc") - F.col("created_secs")).alias("lag"),
        )

    both = lags(posts_raw, "forum_posts").unionByName(lags(comments_raw, "forum_comments"))
    return both.groupBy("source", "arrival_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > 86400).alias("n_late_1d"),
        F.count_if(F.col("lag") > 604800).alias("n_late_7d"),
        F.count_if(F.col("lag") > 2592000).alias("n_late_30d"),
        F.max("lag").alias("max_lag_seconds"),
    )


def duplicate_crawl_report(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Repeated rows and re-crawled ids of each forum table, before any merge.

    Two aggregations per table: whole rows are counted first (so exact repeats collapse
    map-side), then the distinct row versions are counted per id.
    """

    def report(raw: DataFrame, source: str) -> DataFrame:
        versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_id = versions.groupBy("id").agg(
            F.count(F.lit(1)).alias("n_versions"), F.sum("copies").alias("n_rows")
        )
        return per_id.agg(
            F.sum("n_rows").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n_rows"))), F.lit(0)).alias("n_null_id"),
            F.count("id").alias("n_ids"),
            (F.sum("n_rows") - F.sum("n_versions")).alias("n_exact_repeats"),
            F.count_if(F.col("id").isNotNull() & (F.col("n_versions") >= 2)).alias("n_recrawled_ids"),
        ).select(F.lit(source).alias("source"), "*")

    return report(posts_raw, "forum_posts").unionByName(report(comments_raw, "forum_comments")).select(
        "source",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_null_id").cast("bigint").alias("n_null_id"),
        "n_ids",
        F.coalesce("n_exact_repeats", F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        "n_recrawled_ids",
    )


# ---------------------------------------------------------------- post content


def _timed_current_posts(posts_raw: DataFrame) -> DataFrame:
    return timed_rows(_current_posts_with(posts_raw, ["domain"]))


def link_domain_counts(posts_raw: DataFrame) -> DataFrame:
    """Current link posts per lower-cased target host and UTC month of creation."""
    posts = _timed_current_posts(posts_raw).withColumn("domain", F.lower("domain"))
    return (
        posts.filter(F.col("domain").isNotNull() & ~F.col("domain").startswith("self."))
        .groupBy("domain", seconds_to_month("created_secs").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("community").alias("n_communities"))
    )


def post_content_stats_monthly(posts_raw: DataFrame) -> DataFrame:
    """Text versus link posts, removals and title length per community and UTC month."""
    return (
        _timed_current_posts(posts_raw)
        .groupBy("community", seconds_to_month("created_secs").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_if(~F.col("domain").startswith("self.")).alias("n_link"),
            F.count_if(_blank("selftext")).alias("n_no_text"),
            F.count_if(F.col("selftext").isin(REMOVED_TEXT, DELETED_TEXT)).alias("n_removed"),
            F.avg(F.char_length("title")).alias("mean_title_chars"),
        )
    )


# ---------------------------------------------------------------- per-entity linking


def kept_posts_per_id(posts_raw: DataFrame) -> DataFrame:
    """One kept row per non-NULL post id: latest crawl, then earliest time, then link.

    Columns: post_id, community, post_secs.
    """
    kept = clean_posts(posts_raw.select("id", "community", "created_utc", "selftext", "permalink", "retrieved_utc"))
    return pick_first(
        kept.filter(F.col("id").isNotNull()),
        ["id"],
        [latest_first(), F.col("created_secs"), F.col("permalink"), F.col("community")],
        ["community", "created_secs"],
    ).select(F.col("id").alias("post_id"), "community", F.col("created_secs").alias("post_secs"))


def kept_comments_per_id(comments_raw: DataFrame) -> DataFrame:
    """One kept row per comment id: latest crawl, then earliest time, then smallest link.

    Columns: comment_id, post_id, comment_secs, score.
    """
    kept = clean_comments(
        comments_raw.select("id", "created_utc", "permalink", "body", "score", "retrieved_utc")
    )
    return pick_first(
        kept,
        ["id"],
        [latest_first(), F.col("created_secs"), F.col("post_id"), F.col("score")],
        ["post_id", "created_secs", "score"],
    ).select(
        F.col("id").alias("comment_id"),
        "post_id",
        F.col("created_secs").alias("comment_secs"),
        "score",
    )


def _counts_24h(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    posts = kept_posts_per_id(posts_raw)
    comments = moments(kept_comments_per_id(comments_raw).filter(F.col("post_id") != ""))
    matched = match_in_window(posts.select("post_id", "post_secs"), comments, DAY_SECONDS)
    counts = matched.groupBy("post_id").agg(F.sum("n").alias("n_comments"))
    return posts.join(counts, "post_id", "left").select(
        "post_id", "community", "post_secs", F.coalesce("n_comments", F.lit(0)).alias("n_comments")
    )


def post_comment_counts_24h(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Distinct comments within 24 hours of every kept post id (0 when none)."""
    return _counts_24h(posts_raw, comments_raw).select(
        "post_id", F.timestamp_seconds("post_secs").alias("post_created_utc"), "n_comments"
    )


def top_posts_by_24h_comments(posts_raw: DataFrame, comments_raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with most first-day comments per community and UTC month.

    A ``row_number() <= k`` filter lets Spark insert a partial per-group limit before the
    shuffle, so each group sends at most ``k`` rows per partition.
    """
    counts = _counts_24h(posts_raw, comments_raw).withColumn("year_month", seconds_to_month("post_secs"))
    w = Window.partitionBy("community", "year_month").orderBy(F.col("n_comments").desc(), F.col("post_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("community", "year_month", "rank", "post_id", "n_comments")
    )


def orphan_comments(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Kept comments whose post link is empty or names no crawled post id."""
    kept = clean_comments(comments_raw.select("id", "created_utc", "permalink", "body", "retrieved_utc"))
    one = pick_first(kept, ["id"], [latest_first(), F.col("post_id")], ["post_id"])
    known = posts_raw.select(F.col("id").alias("post_id")).filter(F.col("post_id").isNotNull()).distinct()
    no_link = one.filter(F.col("post_id") == "").select(
        F.col("id").alias("comment_id"), F.col("post_id").alias("link"), F.lit("no_link").alias("reason")
    )
    missing = (
        one.filter(F.col("post_id") != "")
        .join(known, "post_id", "left_anti")
        .select(F.col("id").alias("comment_id"), F.col("post_id").alias("link"), F.lit("missing_post").alias("reason"))
    )
    return no_link.unionByName(missing)


def _clean_comments_per_id(comments_raw: DataFrame) -> DataFrame:
    """Kept comments, one per id (latest crawl, then earliest time, then smallest link)."""
    kept = clean_comments(comments_raw.select("id", "created_utc", "permalink", "body", "retrieved_utc"))
    return pick_first(
        kept, ["id"], [latest_first(), F.col("created_secs"), F.col("post_id")], ["post_id", "created_secs"]
    )


def thread_activity_spans(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Each thread's whole comment life: count, first and last time, and first-day count."""
    comments = _clean_comments_per_id(comments_raw).filter(F.col("post_id") != "")
    posts = kept_posts_per_id(posts_raw).select("post_id", "post_secs")
    joined = moments(comments.withColumnRenamed("created_secs", "comment_secs")).join(posts, "post_id", "left")
    in_window = F.col("comment_secs").between(F.col("post_secs"), F.col("post_secs") + DAY_SECONDS)
    return joined.groupBy("post_id").agg(
        F.sum("n").alias("n_comments"),
        F.timestamp_seconds(F.min("comment_secs")).alias("first_comment_utc"),
        F.timestamp_seconds(F.max("comment_secs")).alias("last_comment_utc"),
        F.when(F.max("post_secs").isNotNull(), F.sum(F.when(in_window, F.col("n")).otherwise(0))).alias("n_within_24h"),
    )


def comment_score_by_latency(posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Comment scores by delay bucket after the post (current comment rows only)."""
    current = _current_comments_with(comments_raw, [])
    comments = clean_comments(current).select("post_id", F.col("created_secs").alias("comment_secs"), "score")
    posts = kept_posts_per_id(posts_raw).select("post_id", "post_secs")
    joined = comments.join(posts, "post_id").filter(F.col("comment_secs") >= F.col("post_secs"))
    delay = F.col("comment_secs") - F.col("post_secs")
    bucket = (
        F.when(delay < 3600, "lt_1h")
        .when(delay < 21600, "1h_6h")
        .when(delay <= 86400, "6h_24h")
        .otherwise("gt_24h")
    )
    return joined.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
    )


def approx_distinct_threads_daily(comments_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct threads commented on per community and UTC day (HyperLogLog++)."""
    comments = clean_comments(comments_raw.select("community", "created_utc", "permalink", "body")).filter(
        F.col("post_id") != ""
    )
    return comments.groupBy("community", seconds_to_day("created_secs").alias("day")).agg(
        F.approx_count_distinct("post_id", rsd).alias("n_threads_est"),
        F.count(F.lit(1)).alias("n_comments"),
    )


# ---------------------------------------------------------------- bursts


def thread_burst_sessions(comments_raw: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Split each thread's comments into bursts separated by gaps above ``gap_seconds``.

    A window over a whole thread would put a megathread in one task. Instead:

    1. comments collapse to distinct (thread, second) with a count;
    2. seconds are bucketed by ``gap_seconds``; a comment starts a burst when no earlier
       comment of its thread lies within ``gap_seconds`` before it, which can only be in
       its own bucket or the one before, so one window runs per (thread, bucket), at most
       ``gap_seconds`` rows;
    3. bursts are numbered with a running count over per-bucket summaries; starts are
       more than ``gap_seconds`` apart, so a thread has at most one bucket row per
       ``gap_seconds`` of its life, whatever its comment volume.
    """
    comments = _clean_comments_per_id(comments_raw).filter(F.col("post_id") != "")
    secs = comments.groupBy("post_id", F.col("created_secs").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    secs = secs.withColumn("b", F.floor(F.col("t") / gap_seconds))
    in_bucket = Window.partitionBy("post_id", "b").orderBy("t")
    secs = secs.withColumn("prev_local", F.lag("t").over(in_bucket))
    bucket_last = secs.groupBy("post_id", "b").agg(F.max("t").alias("prev_bucket_last"))
    bucket_last = bucket_last.withColumn("b", F.col("b") + 1)
    secs = secs.join(bucket_last, ["post_id", "b"], "left")
    prev = F.coalesce("prev_local", "prev_bucket_last")
    secs = secs.withColumn("is_start", (prev.isNull() | (F.col("t") - prev > gap_seconds)).cast("int"))
    secs = secs.withColumn(
        "local_no",
        F.sum("is_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    per_bucket = secs.groupBy("post_id", "b").agg(F.sum("is_start").alias("starts"))
    over_buckets = Window.partitionBy("post_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("before", F.coalesce(F.sum("starts").over(over_buckets), F.lit(0)))
    numbered = secs.join(per_bucket.select("post_id", "b", "before"), ["post_id", "b"]).withColumn(
        "burst_no", (F.col("before") + F.col("local_no")).cast("int")
    )
    return numbered.groupBy("post_id", "burst_no").agg(
        F.timestamp_seconds(F.min("t")).alias("burst_start"),
        F.timestamp_seconds(F.max("t")).alias("burst_end"),
        F.sum("n").alias("n_comments"),
    )
