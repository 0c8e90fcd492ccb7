"""Learning inputs and forecasts of market volatility from prices and forum activity."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.functions import seconds_to_day
from buzzline.operators.crawls import latest_first, pick_first
from buzzline.operators.validate import timed_rows
from buzzline.plans import forum, market, text
from buzzline.sinks.tables import stored

log = logging.getLogger(__name__)

SEQUENCE_DAYS = 28
DAY_MICROS = 86_400_000_000
NEVER = 2**31 - 1


def _known_from() -> Column:
    """The first day, as a number, that begins after the row was retrieved."""
    return (F.floor(F.unix_seconds("retrieved_utc") / 86400) + 1).cast("int")


def _counts_as_known(raw: DataFrame, n_days: int) -> DataFrame:
    """Rows created on a day, as counted when a later day began: ``day, age, n``.

    ``day`` is the later one and ``age`` (1 to ``n_days``) the days since the creation. Each id
    counts once, by its latest timed crawl until then. A crawl adds one from the day on which it
    is known, and the next crawl of the id takes it away again, so no row is copied for each day.
    """
    timed = timed_rows(raw.select("id", "created_utc", "retrieved_utc")).withColumn("known", _known_from())
    crawls = pick_first(
        timed.filter("id IS NOT NULL AND known IS NOT NULL"),
        ["id", "known"],
        [latest_first(), "created_secs"],
        ["created_secs"],
    )
    created = F.unix_date(seconds_to_day("created_secs"))
    until = F.lead("known").over(Window.partitionBy("id").orderBy("known"))
    spans = crawls.select(created.alias("created"), "known", until.alias("until"))

    def change(known: str, by: int) -> Column:
        return F.struct(F.greatest(F.col(known) - F.col("created"), F.lit(1)).alias("age"), F.lit(by).alias("by"))

    changes = (
        spans.select("created", F.explode(F.array(change("known", 1), F.when(F.col("until").isNotNull(), change("until", -1)))).alias("c"))
        .filter(F.col("c.age") <= n_days)
        .groupBy("created", "c.age")
        .agg(F.sum("c.by").alias("by"))
    )
    return (
        changes.select("created", "by", F.explode(F.sequence("age", F.lit(n_days))).alias("age"))
        .groupBy(F.date_from_unix_date(F.col("created") + F.col("age")).alias("day"), "age")
        .agg(F.sum("by").alias("n"))
    )


def _count_sequences(raw: DataFrame, n_days: int, name: str) -> DataFrame:
    """``day`` and the counts of the ``n_days`` days before it, oldest first, as known when it began."""
    known = F.map_from_entries(F.collect_list(F.struct("age", "n")))
    ages = F.sequence(F.lit(n_days), F.lit(1), F.lit(-1))
    return (
        _counts_as_known(raw, n_days)
        .groupBy("day")
        .agg(known.alias("known"))
        .select("day", F.transform(ages, lambda age: F.coalesce(F.col("known")[age], F.lit(0))).alias(name))
    )


def _volatility_sequences(prices: DataFrame, n_days: int) -> DataFrame:
    """``asset, day, volatility_seq`` for every day with a bar, from the downloads before it.

    An asset has one bar an hour and at most one download of it counts for a day, so its history
    is a small group.
    """
    downloads = pick_first(
        prices.filter("asset IS NOT NULL AND bar_start IS NOT NULL").withColumn("known", F.coalesce(_known_from(), F.lit(NEVER))),
        ["asset", "bar_start", "known"],
        [latest_first(), "close"],
        ["close"],
    )
    usable = (F.col("close") > 0) & (F.col("close") < float("inf"))
    bars = downloads.select("asset", F.unix_micros("bar_start").alias("micros"), "known", F.when(usable, F.col("close")).alias("close"))

    def sequences(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("known")
        starts, place = np.unique(history["micros"].to_numpy(), return_inverse=True)
        days = starts // DAY_MICROS
        known, close = history["known"].to_numpy(), history["close"].to_numpy(dtype=float)
        current = np.full(len(starts), np.nan)
        found, seen = [], 0
        for day in np.unique(days):
            # Of several downloads of a bar, the last one assigned is the latest.
            newer = np.searchsorted(known, day, side="right")
            current[place[seen:newer]] = close[seen:newer]
            seen = newer
            first, end = np.searchsorted(days, [day - n_days, day])
            bars = np.flatnonzero(~np.isnan(current[:end]))
            # The first return of the period needs the usable bar before it, however old.
            bars = bars[max(np.searchsorted(bars, first) - 1, 0) :]
            squares = np.diff(np.log(current[bars])) ** 2
            at = days[bars[1:]] - (day - n_days)
            totals = np.bincount(at, weights=squares, minlength=n_days)
            counts = np.bincount(at, minlength=n_days)
            found.append([float(t) ** 0.5 if n else None for t, n in zip(totals, counts)])
        return pd.DataFrame({"asset": history["asset"].iloc[0], "number": np.unique(days), "volatility_seq": found})

    made = bars.groupBy("asset").applyInPandas(sequences, "asset string, number int, volatility_seq array<double>")
    return made.select("asset", F.date_from_unix_date("number").alias("day"), "volatility_seq")


def training_sequences(posts_raw: DataFrame, comments_raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Per asset and day with a volatility: the 28 days before it, as known when it began.

    Columns: asset, day, volatility_seq, posts_seq, comments_seq (oldest day first) and target, the
    day's volatility from all downloads. Later corrections, crawls and arrivals are left out of the
    sequences, so a model trained on them sees what it would have seen on that day. Days without a
    volatility are NULL, days without posts or comments 0. Rows without a retrieval time are never
    known.
    """
    nothing = F.array_repeat(F.lit(0).cast("bigint"), SEQUENCE_DAYS)
    targets = market.volatility_daily(prices).select("asset", "day", F.col("volatility").alias("target"))
    return (
        targets.join(_volatility_sequences(prices, SEQUENCE_DAYS), ["asset", "day"])
        .join(_count_sequences(posts_raw, SEQUENCE_DAYS, "posts_seq"), "day", "left")
        .join(_count_sequences(comments_raw, SEQUENCE_DAYS, "comments_seq"), "day", "left")
        .select(
            "asset",
            "day",
            "volatility_seq",
            F.coalesce("posts_seq", nothing).alias("posts_seq"),
            F.coalesce("comments_seq", nothing).alias("comments_seq"),
            "target",
        )
    )


MARKET_FEATURES = ["naive", "week", "month"]
FORUM_FEATURES = [f"{what}_{span}" for what in ("posts", "comments", "mentions") for span in ("day", "week")]


def _forum_by_day(series: DataFrame, posts_raw: DataFrame, comments_raw: DataFrame) -> DataFrame:
    """Posts, comments and keyword mentions of each day; at most one row for each day of the calendar."""
    activity = forum.daily_forum_activity(posts_raw, comments_raw).groupBy("day").agg(
        F.sum("n_posts").alias("posts"), F.sum("n_comments").alias("comments")
    )
    mentions = text.keyword_mentions_daily(series, comments_raw).groupBy("day").agg(F.sum("n_comments").alias("mentions"))
    return activity.join(mentions, "day", "left").fillna(0)


def forecast_inputs(series: DataFrame, posts_raw: DataFrame, comments_raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Per asset and day with a volatility above 0 on it and on the day before: what a model may use.

    ``actual`` is the logarithm of the day's volatility. All other columns come from earlier days:
    ``naive`` (the day before), means over 7 and 28 days, and the logarithms of forum counts on the
    day before and over 7 days.
    """
    swings = market.volatility_daily(prices).filter("volatility > 0").select(
        "asset", F.unix_date("day").alias("number"), F.ln("volatility").alias("actual")
    )
    by_asset = Window.partitionBy("asset").orderBy("number")

    def past(n_days: int) -> Column:
        return F.avg("actual").over(by_asset.rangeBetween(-n_days, -1))

    market_side = swings.select("*", past(1).alias("naive"), past(7).alias("week"), past(28).alias("month"))
    # Each day's counts go to the seven days that may use them.
    counts = _forum_by_day(series, posts_raw, comments_raw).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("age")
    )
    forum_side = counts.groupBy((F.unix_date("day") + F.col("age")).alias("number")).agg(
        *[
            F.ln(1 + F.coalesce(F.sum(n), F.lit(0))).alias(f"{what}_{span}")
            for what in ("posts", "comments", "mentions")
            for span, n in (("day", F.when(F.col("age") == 1, F.col(what))), ("week", F.col(what)))
        ]
    )
    return market_side.filter("naive IS NOT NULL").join(forum_side, "number", "left").fillna(0.0, FORUM_FEATURES)


def _forecast(rows: DataFrame, training: DataFrame, features: list[str], name: str) -> DataFrame:
    """``rows`` with the forecast of a linear model fitted to ``training``."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = LinearRegression(labelCol="actual", predictionCol=name, regParam=0.01).fit(assembler.transform(training))
    return model.transform(assembler.transform(rows)).drop("features")


def forecast_market_volatility(
    series: DataFrame, posts_raw: DataFrame, comments_raw: DataFrame, prices: DataFrame
) -> DataFrame:
    """Forecasts of each asset's volatility on the last fifth of the days, with and without the forum.

    Columns: asset, day, actual, naive (the day before), predicted and predicted_without_forum, all
    as logarithms. The models learn from the days before the held-out ones only. Their mean absolute
    errors are logged. With nothing to learn from, both forecasts are the naive one.
    """
    swings = market.volatility_daily(prices).filter("volatility > 0")
    first, last = swings.agg(F.min(F.unix_date("day")), F.max(F.unix_date("day"))).first()
    rows = stored(forecast_inputs(series, posts_raw, comments_raw, prices))
    held_out_from = F.lit(None if first is None else last + 1 - (last + 1 - first) // 5)
    training, later = rows.filter(F.col("number") < held_out_from), rows.filter(F.col("number") >= held_out_from)
    names = {"predicted": MARKET_FEATURES + FORUM_FEATURES, "predicted_without_forum": MARKET_FEATURES}
    learnable = not training.isEmpty()
    for name, features in names.items():
        later = _forecast(later, training, features, name) if learnable else later.withColumn(name, F.col("naive"))
    found = later.select("asset", F.date_from_unix_date("number").alias("day"), "actual", "naive", *names)
    log.info("mean absolute errors on held-out days: %s", forecast_errors(found).first())
    return found


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row with the mean absolute error of each forecast."""
    return forecasts.agg(
        *[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in ("naive", "predicted", "predicted_without_forum")]
    )
