"""Keep the post/comment pairs table current as crawl batches land, one crawl date at a time.

State lives under one folder:

* ``posts`` and ``comments``: the kept rows of every processed crawl date, partitioned
  by ``landing``, the crawl date, so a rerun of a date overwrites just its own folder. A crawl
  reaches months back, so folders for creation days inside it would be many and small;
  relinking skips the files whose range of creation times lies outside the relinked days;
* ``pairs``: the pairs table, partitioned by ``post_day`` (UTC date of the post);
* ``done``: one marker row per finished crawl date.

An increment stores its kept rows, works out which post days its rows can change (the
days of its posts, and for each comment the post days its window reaches back to),
relinks just those days from the stored rows and overwrites their partitions, and
finally marks its crawl dates done. Pairs depend only on the stored rows, so a rerun of
any batch, or a restart in the middle of one, leaves the table as it was; a post that
gains a late comment loses its unmatched row when its day is relinked.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions import seconds_to_day
from buzzline.operators.linking import DAY_SECONDS, link_in_window
from buzzline.operators.validate import clean_comments, clean_posts
from buzzline.sinks.tables import overwrite_partitions, path_exists


# Schemas of the state tables, so that reads need no inference and work before the
# first write of a table.
STATE_SCHEMAS = {
    "posts": "post_id string, post_title string, post_secs bigint, landing string",
    "comments": "post_id string, comment_body string, comment_secs bigint, landing string",
    "pairs": "post_id string, post_title string, post_created_utc timestamp, comment_body string,"
    " comment_created_utc timestamp, post_day date",
}


def crawl_date(col: str = "retrieved_utc") -> F.Column:
    """UTC date of a crawl timestamp."""
    return seconds_to_day(F.unix_seconds(F.col(col)))


def _made_on(seconds: str, days: list[dt.date]) -> F.Column:
    """Whether a time lies on one of the sorted ``days``; its range lets Parquet skip other files."""
    first, last = ((day - dt.date(1970, 1, 1)).days * DAY_SECONDS for day in (days[0], days[-1]))
    return F.col(seconds).between(first, last + DAY_SECONDS - 1) & seconds_to_day(seconds).isin(days)


class IncrementalLinker:
    """Incrementally maintained pairs table under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, window_seconds: int = DAY_SECONDS):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.window = window_seconds
        self.posts_path = f"{self.state}/posts"
        self.comments_path = f"{self.state}/comments"
        self.pairs_path = f"{self.state}/pairs"
        self.done_path = f"{self.state}/done"

    # ---------------------------------------------------------------- progress

    def done_dates(self) -> set[dt.date]:
        """Crawl dates already processed (a small set: one entry per calendar day)."""
        if not path_exists(self.spark, self.done_path):
            return set()
        rows = (
            self.spark.read.option("recursiveFileLookup", "true")
            .parquet(self.done_path)
            .select("crawl_date")
            .distinct()
            .collect()
        )
        return {r.crawl_date if isinstance(r.crawl_date, dt.date) else dt.date.fromisoformat(str(r.crawl_date)) for r in rows}

    def _mark_done(self, dates: list[dt.date]) -> None:
        """Record the dates of one increment as one small file, written last."""
        marks = self.spark.createDataFrame([(d,) for d in dates], "crawl_date date").withColumn(
            "finished", F.current_timestamp()
        )
        name = f"{min(dates).isoformat()}_{max(dates).isoformat()}_{len(dates)}"
        marks.coalesce(1).write.mode("overwrite").parquet(f"{self.done_path}/{name}")

    # ---------------------------------------------------------------- one increment

    def run_increment(self, posts_batch: DataFrame, comments_batch: DataFrame, dates: list[dt.date]) -> None:
        """Process the raw rows of the crawl ``dates``; rows of other dates are ignored."""
        if not dates:
            return
        lo, hi = min(dates), max(dates)
        in_range = (F.col("retrieved_utc") >= F.lit(dt.datetime.combine(lo, dt.time(), dt.timezone.utc))) & (
            F.col("retrieved_utc") < F.lit(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
        )
        wanted = in_range & crawl_date().isin(list(dates))
        label = F.date_format(crawl_date(), "yyyy-MM-dd")
        self.apply(
            posts_batch.filter(wanted),
            comments_batch.filter(wanted),
            label,
            [d.isoformat() for d in dates],
        )
        self._mark_done(list(dates))

    def apply(self, posts_raw: DataFrame, comments_raw: DataFrame, label: F.Column, labels: list[str]) -> None:
        """Store the kept rows of one landing under ``label`` and relink the post days they touch.

        ``label`` names the landing each row belongs to (its crawl date, or a stream's
        micro-batch); rewriting a landing replaces exactly the rows it stored before.
        """
        posts = clean_posts(posts_raw).select(
            F.col("id").alias("post_id"),
            F.col("title").alias("post_title"),
            F.col("created_secs").alias("post_secs"),
            label.alias("landing"),
        )
        comments = clean_comments(comments_raw).filter(F.col("post_id") != "").select(
            "post_id",
            F.col("body").alias("comment_body"),
            F.col("created_secs").alias("comment_secs"),
            label.alias("landing"),
        )
        overwrite_partitions(posts, self.posts_path, ["landing"])
        overwrite_partitions(comments, self.comments_path, ["landing"])

        # Post days this landing can change: its posts' days, and every day a new
        # comment's window reaches back to. A small set (at most one row per calendar
        # day), so it is collected and used as a filter on the stored rows.
        reach = F.sequence(seconds_to_day(F.col("comment_secs") - self.window), seconds_to_day("comment_secs"))
        stored_posts, stored_comments = self._read(self.posts_path), self._read(self.comments_path)
        landed = F.col("landing").isin(labels)
        touched_rows = (
            stored_posts.filter(landed)
            .select(seconds_to_day("post_secs").alias("post_day"))
            .unionByName(stored_comments.filter(landed).select(F.explode(reach).alias("post_day")))
            .distinct()
            .collect()
        )
        touched = sorted(r.post_day for r in touched_rows)
        if not touched:
            return
        span = math.ceil(self.window / DAY_SECONDS)
        comment_days = sorted({d + dt.timedelta(days=k) for d in touched for k in range(span + 1)})

        all_posts = stored_posts.filter(_made_on("post_secs", touched))
        all_comments = stored_comments.filter(_made_on("comment_secs", comment_days))
        pairs = link_in_window(
            all_posts.select("post_id", "post_title", "post_secs"),
            all_comments.select("post_id", "comment_body", "comment_secs"),
            self.window,
        ).select(
            seconds_to_day("post_secs").alias("post_day"),
            "post_id",
            "post_title",
            F.timestamp_seconds("post_secs").alias("post_created_utc"),
            "comment_body",
            F.timestamp_seconds("comment_secs").alias("comment_created_utc"),
        )
        overwrite_partitions(pairs, self.pairs_path, ["post_day"])

    def _read(self, path: str) -> DataFrame:
        """A state table with its declared schema; empty before its first write."""
        schema = STATE_SCHEMAS[path.rsplit("/", 1)[-1]]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # ---------------------------------------------------------------- whole runs

    def pending_dates(self, posts_raw: DataFrame, comments_raw: DataFrame) -> list[dt.date]:
        """Crawl dates present in the inputs and not yet done, in date order."""
        dates = (
            posts_raw.select(crawl_date().alias("d"))
            .unionByName(comments_raw.select(crawl_date().alias("d")))
            .distinct()
            .filter(F.col("d").isNotNull())
            .collect()
        )
        done = self.done_dates()
        return sorted({r.d for r in dates} - done)

    def catch_up(self, posts_raw: DataFrame, comments_raw: DataFrame, dates_per_increment: int = 1) -> None:
        """Process every pending crawl date in order, ``dates_per_increment`` at a time."""
        pending = self.pending_dates(posts_raw, comments_raw)
        for i in range(0, len(pending), dates_per_increment):
            self.run_increment(posts_raw, comments_raw, pending[i : i + dates_per_increment])

    def pairs(self) -> DataFrame:
        """The pairs table."""
        return self._read(self.pairs_path).select(
            "post_day",
            "post_id",
            "post_title",
            "post_created_utc",
            "comment_body",
            "comment_created_utc",
        )
