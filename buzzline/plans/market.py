"""Market side of the analysis: how much traded assets swing each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.operators.crawls import latest_first, pick_first
from buzzline.plans.forum import thread_burst_sessions
from buzzline.sinks.tables import stored

HOUR_MICROS = 3_600_000_000


def current_bars(prices: DataFrame) -> DataFrame:
    """The latest download of each hourly bar whose close is a usable price: asset, bar_start, close.

    An earlier download never stands in for a bar whose latest one has no usable price.
    """
    bars = pick_first(prices, ["asset", "bar_start"], [latest_first(), F.col("close")], ["close"])
    return bars.filter((F.col("close") > 0) & (F.col("close") < float("inf")))


def volatility_daily(prices: DataFrame) -> DataFrame:
    """Per asset and UTC day with a return: asset, day, n_returns, volatility, last_close.

    A return is the logarithm of a bar's close over that of the usable bar before it. An asset
    has one bar an hour, so its whole history is a small group.
    """
    in_time = Window.partitionBy("asset").orderBy("bar_start")
    returns = current_bars(prices).select(
        "asset",
        F.date_from_unix_date(F.floor(F.unix_seconds("bar_start") / 86400).cast("int")).alias("day"),
        "bar_start",
        "close",
        F.ln(F.col("close") / F.lag("close").over(in_time)).alias("change"),
    )
    days = returns.groupBy("asset", "day").agg(
        F.count("change").alias("n_returns"),
        F.sqrt(F.sum(F.col("change") * F.col("change"))).alias("volatility"),
        F.max_by("close", "bar_start").alias("last_close"),
    )
    return days.filter(F.col("n_returns") > 0)


def _hour(micros: Column) -> Column:
    return F.floor(micros / HOUR_MICROS)


def reaction_to_bursts(comments_raw: DataFrame, prices: DataFrame, least_comments: int = 10) -> DataFrame:
    """How far prices moved across each burst of at least ``least_comments`` comments of a thread.

    A price holds from the end of its bar to the end of the asset's next one. An asset's move is
    the absolute logarithm of the first price after the burst over the last one before it, whatever
    lies between them. Columns: those of ``thread_burst_sessions``, n_assets (with both prices)
    and mean_move.

    Each price is listed for every hour in which it is the last or the next one, so bursts find
    theirs by equality on the hour and neither side is compared with the whole other one.
    """
    bursts = stored(thread_burst_sessions(comments_raw).filter(F.col("n_comments") >= least_comments))
    times = bursts.select(F.unix_micros("burst_start").alias("start"), F.unix_micros("burst_end").alias("end")).distinct()
    first_start, last_end = (F.lit(x).cast("bigint") for x in times.agg(F.min("start"), F.max("end")).first())

    in_time = Window.partitionBy("asset").orderBy("ended")
    bars = current_bars(prices).select("asset", "close", (F.unix_micros("bar_start") + HOUR_MICROS).alias("ended"))
    bars = bars.select(
        "*", F.lag("ended").over(in_time).alias("previous"), F.lead("ended").over(in_time).alias("following")
    )

    def listed(since: Column, until: Column) -> DataFrame:
        """Prices by hour from ``since`` to just before ``until``, within the time of the bursts."""
        first, last = F.greatest(since, first_start), F.least(until - 1, last_end)
        needed = bars.filter((since <= last_end) & (until > first_start))
        hours = F.explode(F.sequence(_hour(first), _hour(last)))
        return needed.select("asset", "close", since.alias("since"), until.alias("until"), hours.alias("hour"))

    always = F.lit(1 << 62)
    before = listed(F.col("ended"), F.coalesce("following", always)).alias("p")
    after = listed(F.coalesce("previous", -always), F.col("ended")).alias("n")
    t = times.alias("t")
    at_start = (_hour(F.col("start")) == F.col("p.hour")) & (F.col("start") >= F.col("p.since")) & (F.col("start") < F.col("p.until"))
    at_end = (
        (F.col("p.asset") == F.col("n.asset"))
        & (_hour(F.col("end")) == F.col("n.hour"))
        & (F.col("end") >= F.col("n.since"))
        & (F.col("end") < F.col("n.until"))
    )
    moves = (
        t.join(before, at_start)
        .join(after, at_end)
        .groupBy("start", "end")
        .agg(F.count(F.lit(1)).alias("n_assets"), F.avg(F.abs(F.ln(F.col("n.close") / F.col("p.close")))).alias("mean_move"))
    )
    found = (F.unix_micros("burst_start") == F.col("start")) & (F.unix_micros("burst_end") == F.col("end"))
    return bursts.join(moves, found, "left").select(
        *bursts.columns, F.coalesce("n_assets", F.lit(0)).alias("n_assets"), "mean_move"
    )
