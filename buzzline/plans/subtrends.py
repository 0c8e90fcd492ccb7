"""Discover sub-trends: terms and phrases that communities take up, whether tracked yet or not."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.functions import seconds_to_day, seconds_to_month
from buzzline.functions.phrases import count_phrases
from buzzline.plans.text import term_comments, tracked_keywords
from buzzline.sinks.tables import stored

# The Monday before the first day of the epoch, a Thursday.
FIRST_MONDAY = -3
# Terms of comments whose phrases one task counts at a time.
PART_TERMS = 1_000_000


def _week(day: Column) -> Column:
    """Number of the week, from Monday to Sunday."""
    return F.floor((F.unix_date(day) - FIRST_MONDAY) / 7)


def rising_terms_weekly(
    comments_raw: DataFrame, least_comments: int = 5, times: int = 3, base_weeks: int = 4
) -> DataFrame:
    """Terms that a community uses far more in a week than in the weeks before.

    ``share`` is the part of the community's comments of the week that use the term, and
    ``base_share`` the same over the ``base_weeks`` calendar weeks before, taken together. Terms
    with at least ``least_comments`` comments and ``times`` the base share are kept, new ones
    included. A week that follows ``base_weeks`` weeks without any comment gives none. Columns:
    community, week_start (Monday), term, n_comments, share, base_share.
    """
    comments = stored(
        term_comments(comments_raw).select(
            "community", _week(seconds_to_day("created_secs")).alias("week"), F.array_distinct("terms").alias("terms")
        )
    )
    earlier = Window.orderBy("week").rangeBetween(-base_weeks, -1)
    # One row for each week of a community's life, and below for each week in which it uses a term.
    totals = comments.groupBy("community", "week").agg(F.count(F.lit(1)).alias("total"))
    totals = totals.withColumn("base_total", F.sum("total").over(earlier.partitionBy("community")))
    uses = comments.select("community", "week", F.explode("terms").alias("term")).groupBy("community", "term", "week")
    counted = uses.agg(F.count(F.lit(1)).alias("n_comments")).withColumn(
        "base_n", F.coalesce(F.sum("n_comments").over(earlier.partitionBy("community", "term")), F.lit(0))
    )
    frequent = counted.filter(F.col("n_comments") >= least_comments).join(totals, ["community", "week"])
    # Compared as whole numbers, so no share is rounded.
    rises = F.col("n_comments") * F.col("base_total") >= times * F.col("base_n") * F.col("total")
    return frequent.filter(rises).select(
        "community",
        F.date_from_unix_date((F.col("week") * 7 + FIRST_MONDAY).cast("int")).alias("week_start"),
        "term",
        "n_comments",
        (F.col("n_comments") / F.col("total")).alias("share"),
        (F.col("base_n") / F.col("base_total")).alias("base_share"),
    )


def _frequent_phrases(comments: DataFrame, least_comments: int, least_per_mille: int, longest: int) -> DataFrame:
    """Frequent phrases of up to ``longest`` terms: community, year_month, length, phrase, n_comments, total.

    Comments of a community and month are dealt to parts of about ``PART_TERMS`` terms. A frequent
    phrase has its share of comments in at least one part, so the phrases that have it in some part
    are counted in all parts.
    """
    month = ["community", "year_month"]
    n_terms = F.sum(F.size("terms")) + 1
    totals = comments.groupBy(*month).agg(
        F.count(F.lit(1)).alias("total"), F.ceil(n_terms / PART_TERMS).alias("parts")
    )
    totals = stored(totals)
    part = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    dealt = comments.join(totals, month).select(*month, part, "parts", "terms")

    def rows(key: tuple, found: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        lengths = [
            pa.table({"length": np.full(len(n), length, np.int32), "phrase": pa.array(phrases, pa.string()), "n": n})
            for length, (phrases, n) in enumerate(found, 1)
        ]
        table = pa.concat_tables(lengths)
        for i, name in enumerate(month):
            table = table.add_column(i, name, pa.repeat(key[i], len(table)))
        return table

    def candidates(key: tuple, part: pa.Table) -> pa.Table:
        # Only a part that is the whole month can tell that a phrase has too few comments.
        least = least_comments if key[3].as_py() == 1 else 1

        def keep(_, n: np.ndarray) -> np.ndarray:
            return (n >= least) & (n * 1000 >= least_per_mille * len(part))

        return rows(key, count_phrases(part["terms"].combine_chunks(), longest, keep))

    def recount(key: tuple, part: pa.Table, wanted: pa.Table) -> pa.Table:
        names = pd.Index(wanted["phrase"].to_pandas())
        return rows(key, count_phrases(part["terms"].combine_chunks(), longest, lambda phrases, _: names.get_indexer(phrases) >= 0))

    schema = "community string, year_month date, length int, phrase string, n bigint"
    found = stored(dealt.groupBy(*month, "part", "parts").applyInArrow(candidates, schema))
    cut = F.col("parts") > 1
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    wanted = found.select(*month, "phrase").distinct().join(totals.filter(cut), month).select(*month, every_part, "phrase")
    counted = dealt.filter(cut).groupBy(*month, "part").cogroup(wanted.groupBy(*month, "part")).applyInArrow(recount, schema)
    whole = found.join(totals.filter(~cut), month, "left_semi")
    counts = whole.unionByName(counted).groupBy(*month, "length", "phrase").agg(F.sum("n").alias("n_comments"))
    enough = (F.col("n_comments") >= least_comments) & (F.col("n_comments") * 1000 >= least_per_mille * F.col("total"))
    return counts.join(totals.drop("parts"), month).filter(enough)


def subtrend_phrases_monthly(
    series: DataFrame,
    comments_raw: DataFrame,
    least_comments: int = 5,
    least_per_mille: int = 5,
    shortest: int = 2,
    longest: int = 5,
) -> DataFrame:
    """Phrases of ``shortest`` to ``longest`` terms that a community uses often in a month.

    A phrase is frequent if at least ``least_comments`` comments of the month use it, and
    ``least_per_mille`` of a thousand. It is left out if a longer one contains it and is used by as
    many comments. Columns: community, year_month, phrase, n_comments, share and tracked, whether
    it is a keyword of ``series``.
    """
    month = ["community", "year_month"]
    comments = stored(
        term_comments(comments_raw).select("id", "community", seconds_to_month("created_secs").alias("year_month"), "terms")
    )
    found = stored(_frequent_phrases(comments, least_comments, least_per_mille, longest))

    phrases = None
    for length in range(shortest, longest + 1):
        level = found.filter(F.col("length") == length).drop("length")
        if length < longest:
            words = F.split("phrase", " ")
            parts = F.array(F.slice(words, 1, length), F.slice(words, 2, length))
            wholes = found.filter(F.col("length") == length + 1).select(*month, "n_comments", F.explode(parts).alias("part"))
            wholes = wholes.select(*month, "n_comments", F.array_join("part", " ").alias("phrase"))
            level = level.join(wholes, [*month, "phrase", "n_comments"], "left_anti").select(*level.columns)
        phrases = level if phrases is None else phrases.unionByName(level)
    keywords = tracked_keywords(series).select(F.col("keyword").alias("phrase"), F.lit(True).alias("tracked"))
    return phrases.join(keywords, "phrase", "left").select(
        *month,
        "phrase",
        "n_comments",
        (F.col("n_comments") / F.col("total")).alias("share"),
        F.coalesce("tracked", F.lit(False)).alias("tracked"),
    )
