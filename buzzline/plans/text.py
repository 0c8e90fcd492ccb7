"""Term statistics of comments and mentions of tracked search keywords.

Comments are the current crawl of each id whose creation time parses. Terms follow
``buzzline.functions.text.terms``. A keyword is the term sequence of a requested
series' keyword, so case, accents in composed or decomposed form, and spacing do not
matter; it is written as its terms joined by one space.

Mentions are found without comparing every comment with every keyword: each term of a comment is
joined to the keywords that begin with it, and the terms that follow are compared there. The
non-overlapping count per comment is taken greedily from the left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzline.functions import seconds_to_day, seconds_to_month
from buzzline.functions.text import terms
from buzzline.operators.crawls import current_comments
from buzzline.operators.validate import timed_rows
from buzzline.plans.forum import DELETED_TEXT, REMOVED_TEXT, MERGED_COMMENT_COLUMNS


def current_timed_comments(comments_raw: DataFrame) -> DataFrame:
    """Current row per comment id whose creation time parses, with ``created_secs``."""
    cols = list(dict.fromkeys(MERGED_COMMENT_COLUMNS + ["community"]))
    return timed_rows(current_comments(comments_raw.select(*cols)))


def tracked_keywords(series: DataFrame) -> DataFrame:
    """Distinct keyword term sequences of the requested series: keyword, kterms."""
    k = series.select(terms("keyword").alias("kterms")).filter(F.size("kterms") > 0)
    return k.select(F.array_join("kterms", " ").alias("keyword"), "kterms").dropDuplicates(["keyword"])


def series_keywords(series: DataFrame) -> DataFrame:
    """Each requested series (keyword, geo) with its normalised keyword as ``term_key``."""
    s = series.select("keyword", "geo").distinct()
    return s.withColumn("term_key", F.array_join(terms("keyword"), " "))


def mentions(comments: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per comment and keyword with at least one mention: id, day, keyword, n (count).

    ``comments`` needs id, day and terms.
    """
    longest = keywords.agg(F.max(F.size("kterms"))).first()[0] or 1
    # Each term with those that may belong to the same keyword.
    places = F.transform("terms", lambda _, i: F.slice("terms", i + 1, longest))
    ahead = comments.select("id", "day", F.posexplode(places).alias("start", "ahead"))
    named = keywords.select(F.col("keyword").alias("kw"), F.size("kterms").alias("klen"), "kterms")
    begins = F.get("ahead", F.lit(0)) == F.get("kterms", F.lit(0))
    full = ahead.join(named, begins & (F.slice("ahead", F.lit(1), F.col("klen")) == F.col("kterms")))
    per_comment = full.groupBy("id", "day", "kw", "klen").agg(F.array_sort(F.collect_list("start")).alias("starts"))
    greedy = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(-1).alias("next")),
        lambda acc, s: F.when(
            s >= acc["next"], F.struct((acc["n"] + 1).alias("n"), (s + F.col("klen")).alias("next"))
        ).otherwise(acc),
    )
    return per_comment.select("id", "day", F.col("kw").alias("keyword"), greedy["n"].cast("bigint").alias("n"))


def mention_base(comments_raw: DataFrame) -> DataFrame:
    """Comments that keyword mentions are counted over: id, community, day, terms."""
    c = current_timed_comments(comments_raw).filter(F.col("body").isNotNull())
    return c.select("id", "community", seconds_to_day("created_secs").alias("day"), terms("body").alias("terms"))


def keyword_mentions_daily(series: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Comments mentioning each tracked keyword, and mentions, per UTC day."""
    m = mentions(mention_base(comments_raw), tracked_keywords(series))
    return m.groupBy("keyword", "day").agg(
        F.count(F.lit(1)).alias("n_comments"), F.sum("n").alias("n_mentions")
    )


def term_comments(comments_raw: DataFrame) -> DataFrame:
    """Current timed comments whose text is still there: id, community, created_secs, terms."""
    kept = current_timed_comments(comments_raw).filter(
        F.col("body").isNotNull() & ~F.col("body").isin(REMOVED_TEXT, DELETED_TEXT)
    )
    return kept.select("id", "community", "created_secs", terms("body").alias("terms"))


def _comment_terms(comments_raw: DataFrame) -> DataFrame:
    """The terms of ``term_comments`` by community and year_month."""
    return term_comments(comments_raw).select("community", seconds_to_month("created_secs").alias("year_month"), "terms")


def top_terms_monthly(comments_raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used terms per community and UTC month, with comment counts.

    Each comment gives a row for every occurrence of a term and one for the term itself, so both
    counts come from one aggregation that starts before the shuffle; the ranking keeps a partial
    top-k per group before its own.
    """
    occurrences = F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("n"), F.lit(0).alias("c")))
    itself = F.transform(
        F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("n"), F.lit(1).alias("c"))
    )
    rows = _comment_terms(comments_raw).select(
        "community", "year_month", F.explode(F.concat(occurrences, itself)).alias("t")
    )
    per_term = rows.groupBy("community", "year_month", F.col("t.term").alias("term")).agg(
        F.sum("t.n").alias("n_occurrences"), F.sum("t.c").alias("n_comments")
    )
    w = Window.partitionBy("community", "year_month").orderBy(F.col("n_occurrences").desc(), F.col("term").asc())
    return (
        per_term.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("community", "year_month", "rank", "term", "n_occurrences", "n_comments")
    )


def approx_top_terms(comments_raw: DataFrame, support: float = 0.005) -> DataFrame:
    """Heavy-hitter terms of each UTC month: terms holding at least ``support`` of its terms.

    Counts are exact: one aggregation with map-side combining over the exploded terms,
    so ``count_est`` has no error; a term is kept when its count reaches ``support``
    times the month's total occurrences.
    """
    t = _comment_terms(comments_raw).select("year_month", F.explode("terms").alias("term"))
    counts = t.groupBy("year_month", "term").agg(F.count(F.lit(1)).alias("count_est"))
    totals = counts.groupBy("year_month").agg(F.sum("count_est").alias("_total"))
    return (
        # One row per month of the calendar, so the counts stay where they are.
        counts.join(F.broadcast(totals), "year_month")
        .filter(F.col("count_est") >= F.lit(support) * F.col("_total"))
        .select("year_month", "term", "count_est")
    )
