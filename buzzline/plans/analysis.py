"""Correlation of forum activity with search interest.

Series values are the per-date adjusted values of ``trends.per_date_values``. The day
range of the forum side is expanded into a day table with ``sequence``; it holds at most
one row per day of the accepted epoch range (about 47,500), so it is broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.functions.student import two_sided_p
from buzzline.operators.ordering import ordered
from buzzline.plans import forum, market, text, trends
from buzzline.session import shared_dir
from buzzline.sinks.tables import stored

# Lags, in days, between forum activity and search interest.
MIN_LAG = -7
MAX_LAG = 7


def day_range(days: DataFrame, col: str = "day") -> DataFrame:
    """Every calendar day from the first to the last value of ``col`` (one column, ``d``)."""
    bounds = days.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return F.broadcast(bounds.select(F.explode(F.sequence("lo", "hi")).alias("d")))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation, NULL for fewer than three pairs or a constant side."""
    varies = (F.count(F.lit(1)) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def keyword_mentions_vs_trend(
    series: DataFrame, comments_raw: DataFrame, daily: DataFrame, overall: DataFrame
) -> DataFrame:
    """Correlation of daily keyword mentions with the series' interest, per lag.

    x(d) is the number of comments mentioning the series' keyword on day d (0 if none);
    y is the series' per-date value; for lag L, x(d) pairs with y(d + L) over the days d
    of the comment range where y(d + L) exists. One row per series and lag.
    """
    base = text.mention_base(comments_raw)
    days = day_range(base)
    x = (
        text.mentions(base, text.tracked_keywords(series))
        .groupBy(F.col("keyword").alias("term_key"), F.col("day").alias("d"))
        .agg(F.count(F.lit(1)).alias("x"))
    )
    keys = text.series_keywords(series)
    y = trends.per_date_values(series, daily, overall).filter(F.col("value").isNotNull())
    y = y.join(keys, ["keyword", "geo"]).select(
        "keyword",
        "geo",
        "term_key",
        "date",
        F.col("value").alias("y"),
        F.explode(F.sequence(F.lit(MIN_LAG), F.lit(MAX_LAG))).alias("lag_days"),
    )
    y = y.withColumn("d", F.date_sub("date", F.col("lag_days")))
    paired = y.join(days, "d").join(x, ["term_key", "d"], "left").withColumn("x", F.coalesce("x", F.lit(0)).cast("double"))
    stats = paired.groupBy("keyword", "geo", "lag_days").agg(
        F.count(F.lit(1)).alias("n_days"), pearson("x", "y").alias("corr")
    )
    grid = keys.select("keyword", "geo", F.explode(F.sequence(F.lit(MIN_LAG), F.lit(MAX_LAG))).alias("lag_days"))
    return grid.join(stats, ["keyword", "geo", "lag_days"], "left").select(
        "keyword",
        "geo",
        F.col("lag_days").cast("int").alias("lag_days"),
        F.coalesce("n_days", F.lit(0)).alias("n_days"),
        "corr",
    )


def _community_mentions(base: DataFrame, series: DataFrame) -> DataFrame:
    """Comments of a community that mention a keyword, per day with any: community, term_key, d, x."""
    named = base.withColumn("id", F.struct("id", "community"))
    return (
        text.mentions(named, text.tracked_keywords(series))
        .groupBy(F.col("id.community").alias("community"), F.col("keyword").alias("term_key"), F.col("day").alias("d"))
        .agg(F.count(F.lit(1)).cast("double").alias("x"))
    )


def _sparse_pearson(x: DataFrame, y: DataFrame, pairs: DataFrame, of_x: list[str], of_y: list[str]) -> DataFrame:
    """``pairs`` with ``n_days`` and ``corr``, the correlation over all days ``d`` of its ``y``.

    Days without a row in ``x`` count as 0 there. They add nothing to the sums over x, so no row
    is made for them; ``x`` and ``y`` share those columns of ``pairs`` that they both have.
    """
    about = y.groupBy(*of_y).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("y").alias("mean_y"),
        F.stddev_pop("y").alias("sd_y"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    centred = y.join(about, of_y).select(*of_y, "d", (F.col("y") - F.col("mean_y")).alias("from_mean"))
    both = [c for c in of_x if c in of_y]
    sums = x.join(centred, [*both, "d"]).groupBy(*of_x, *[c for c in of_y if c not in both]).agg(
        F.count(F.lit(1)).alias("n_x"),
        F.sum("x").alias("sum_x"),
        F.sum(F.col("x") * F.col("x")).alias("sum_xx"),
        F.sum(F.col("x") * F.col("from_mean")).alias("sum_xy"),
        (F.min("x") < F.max("x")).alias("x_varies"),
    )
    n = F.col("n_days")
    varies = F.col("y_varies") & (F.col("x_varies") | (F.col("n_x") < n)) & (n >= 3)
    sd_x = F.sqrt(F.col("sum_xx") / n - (F.col("sum_x") / n) * (F.col("sum_x") / n))
    found = pairs.join(about, of_y, "left").join(sums, [*of_x, *[c for c in of_y if c not in both]], "left")
    return found.select(
        *pairs.columns,
        F.coalesce("n_days", F.lit(0)).alias("n_days"),
        F.when(varies, F.try_divide(F.col("sum_xy") / n, sd_x * F.col("sd_y"))).alias("corr"),
    )


def community_keywords_vs_trend(
    series: DataFrame, comments_raw: DataFrame, daily: DataFrame, overall: DataFrame
) -> DataFrame:
    """Correlation of a community's daily mentions of a keyword with its search interest.

    One row per community and series whose keyword the community mentions at all:
    community, keyword, geo, n_comments, n_days, corr.
    """
    base = text.mention_base(comments_raw)
    x = _community_mentions(base, series)
    keys = text.series_keywords(series)
    y = (
        trends.per_date_values(series, daily, overall)
        .filter(F.col("value").isNotNull())
        .join(keys, ["keyword", "geo"])
        .select("keyword", "geo", "term_key", F.col("date").alias("d"), F.col("value").cast("double").alias("y"))
        .join(day_range(base), "d")
    )
    pairs = x.groupBy("community", "term_key").agg(F.sum("x").cast("bigint").alias("n_comments")).join(keys, "term_key")
    found = _sparse_pearson(x, y, pairs, ["community", "term_key"], ["keyword", "geo", "term_key"])
    return found.select("community", "keyword", "geo", "n_comments", "n_days", "corr")


def subtrends_vs_market_volatility(series: DataFrame, comments_raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Correlation of a community's daily mentions of a keyword with market volatility, per lag.

    The market's volatility is the mean over its assets. With a positive lag the forum comes
    first. One row per lag, community and keyword that it mentions: community, keyword,
    lag_days, n_days, corr.
    """
    base = text.mention_base(comments_raw)
    x = _community_mentions(base, series)
    lags = F.explode(F.sequence(F.lit(MIN_LAG), F.lit(MAX_LAG))).alias("lag_days")
    y = (
        market.volatility_daily(prices)
        .groupBy("day")
        .agg(F.avg("volatility").alias("y"))
        .select("day", "y", lags)
        .select("lag_days", "y", F.date_sub("day", F.col("lag_days")).alias("d"))
        .join(day_range(base), "d")
    )
    pairs = x.select("community", "term_key").distinct().select("community", "term_key", lags)
    found = _sparse_pearson(x, y, pairs, ["community", "term_key"], ["lag_days"])
    return found.select("community", F.col("term_key").alias("keyword"), "lag_days", "n_days", "corr")


def subtrends_leading_volatility(series: DataFrame, comments_raw: DataFrame, prices: DataFrame) -> DataFrame:
    """Do a community's mentions of a keyword foretell market volatility beyond the day before?

    For every community and keyword that it mentions, the next day's volatility is fitted by least
    squares to a constant, the day's volatility and the day's mentions. Columns: community,
    keyword, n_days, effect (the factor of the mentions), t_value, p_value and q_value, the
    p-value corrected for the number of pairs tested (Benjamini-Hochberg). They are NULL if there
    are fewer than four days, if the fit isn't unique or if it leaves no error.

    A fit needs only sums of products. Days without a mention add nothing to those with mentions,
    so no row is made for them, and the others are the same for all pairs.
    """
    base = text.mention_base(comments_raw)
    x = _community_mentions(base, series)
    swings = market.volatility_daily(prices).groupBy("day").agg(F.avg("volatility").alias("y"))
    following = swings.select(F.date_sub("day", 1).alias("day"), F.col("y").alias("next_y"))
    # At most one row for each day of the calendar.
    days = stored(swings.join(following, "day").withColumnRenamed("day", "d").join(day_range(base), "d"))
    n_days, mean_y, mean_next = days.agg(F.count(F.lit(1)), F.avg("y"), F.avg("next_y")).first()
    centred = days.select(
        "d", (F.col("y") - F.lit(mean_y)).alias("u"), (F.col("next_y") - F.lit(mean_next)).alias("v")
    )
    products = [F.col(a) * F.col(b) for a, b in ("uu", "uv", "vv")]
    uu, uv, vv = (F.lit(total or 0.0) for total in centred.agg(*map(F.sum, products)).first())

    def total(product: Column) -> Column:
        return F.coalesce(F.sum(product), F.lit(0.0))

    sums = x.join(F.broadcast(centred), "d", "left").groupBy("community", "term_key").agg(
        total(F.when(F.col("u").isNotNull(), F.col("x"))).alias("x"),
        total(F.when(F.col("u").isNotNull(), F.col("x") * F.col("x"))).alias("xx_raw"),
        total(F.col("x") * F.col("u")).alias("xu"),
        total(F.col("x") * F.col("v")).alias("xv"),
    )
    n, xu, xv = F.lit(n_days), F.col("xu"), F.col("xv")
    sums = sums.withColumn("xx", F.col("xx_raw") - F.try_divide(F.col("x") * F.col("x"), n))
    sums = sums.withColumn("det", uu * F.col("xx") - xu * xu)
    sums = sums.withColumn("c", F.try_divide(uu * xv - xu * uv, F.col("det")))
    sums = sums.withColumn("error", vv - F.try_divide(F.col("xx") * uv - xu * xv, F.col("det")) * uv - F.col("c") * xv)
    # Rounding leaves about this share of a sum where there should be nothing.
    nothing = 1e-11
    fits = (n >= 4) & (F.col("xx") > nothing * F.col("xx_raw")) & (F.col("det") > nothing * uu * F.col("xx")) & (
        F.col("error") > nothing * vv
    )
    t_value = F.try_divide(F.col("c"), F.sqrt(F.try_divide(F.col("error") * uu, (n - 3) * F.col("det"))))
    fitted = sums.select(
        "community",
        F.col("term_key").alias("keyword"),
        n.cast("bigint").alias("n_days"),
        F.when(fits, F.col("c")).alias("effect"),
        F.when(fits, t_value).alias("t_value"),
    ).withColumn("p_value", two_sided_p(F.col("t_value"), n - 3))
    return _with_q_values(fitted)


def _with_q_values(tests: DataFrame) -> DataFrame:
    """``tests`` with ``q_value``: the least ``p_value * m / rank`` from a row's rank on, at most 1."""
    ranks = ordered(tests.withColumn("untested", F.col("p_value").isNull()), "untested", "p_value")
    m = ranks.rows.agg(F.count("p_value")).first()[0]
    found = ranks.least_from_here(F.col("p_value") * m / F.col("rank"), "q_value")
    q_value = F.when(F.col("p_value").isNotNull(), F.least("q_value", F.lit(1.0)))
    return found.select(*tests.columns, q_value.alias("q_value"))


def interest_features(
    series: DataFrame, posts_raw: DataFrame, comments_raw: DataFrame, daily: DataFrame, overall: DataFrame
) -> DataFrame:
    """Per series and day with a value: forum activity features and the interest label.

    Features: comments mentioning the series' keyword that day and over the seven days
    before, all posts and comments created that day, and the series' mean over the
    seven days before (its recent level). Label: the per-date value.
    """
    base = text.mention_base(comments_raw)
    mentions = (
        text.mentions(base, text.tracked_keywords(series))
        .groupBy(F.col("keyword").alias("term_key"), F.col("day").alias("date"))
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    activity = (
        forum.daily_forum_activity(posts_raw, comments_raw)
        .groupBy(F.col("day").alias("date"))
        .agg(F.sum("n_posts").alias("posts"), F.sum("n_comments").alias("comments"))
    )
    keys = text.series_keywords(series)
    y = trends.per_date_values(series, daily, overall).filter(F.col("value").isNotNull()).join(keys, ["keyword", "geo"])
    rows = (
        y.join(mentions, ["term_key", "date"], "left")
        .join(F.broadcast(activity), "date", "left")
        .fillna(0, ["mentions", "posts", "comments"])
        .withColumn("_d", F.unix_date("date"))
    )
    before = Window.partitionBy("keyword", "geo").orderBy("_d").rangeBetween(-7, -1)
    return rows.select(
        "keyword",
        "geo",
        "date",
        F.col("value").alias("label"),
        F.col("mentions").cast("double").alias("mentions"),
        F.sum("mentions").over(before).cast("double").alias("mentions_7d"),
        F.col("posts").cast("double").alias("posts"),
        F.col("comments").cast("double").alias("comments"),
        F.avg("value").over(before).alias("recent_level"),
    ).fillna(0.0, ["mentions_7d"]).filter(F.col("recent_level").isNotNull())


def predict_interest_from_forum_activity(
    series: DataFrame,
    posts_raw: DataFrame,
    comments_raw: DataFrame,
    daily: DataFrame,
    overall: DataFrame,
    test_share: float = 0.2,
) -> DataFrame:
    """Fit a linear model of daily interest on forum activity and score it on later days.

    Days are split in time: the last ``test_share`` of the days form the held-out set.
    One row per split ('train', 'test') with n_rows, rmse, mae and r2 of the model, and
    baseline_rmse of predicting each series' recent level.
    """
    feats = interest_features(series, posts_raw, comments_raw, daily, overall)
    # The features feed three actions (the split point, the fit, the scores); a reliable
    # checkpoint in the shared folder cuts their lineage once.
    shared_dir(feats.sparkSession)
    feats = feats.checkpoint(eager=True)
    cutoff_row = feats.agg(F.percentile_approx(F.unix_date("date"), 1.0 - test_share, 10000).alias("c")).first()
    if cutoff_row is None or cutoff_row.c is None:
        return feats.sparkSession.createDataFrame(
            [], "split string, n_rows bigint, rmse double, mae double, r2 double, baseline_rmse double"
        )
    split = F.when(F.unix_date("date") <= F.lit(cutoff_row.c), "train").otherwise("test")
    data = VectorAssembler(
        inputCols=["mentions", "mentions_7d", "posts", "comments", "recent_level"], outputCol="features"
    ).transform(feats.withColumn("split", split))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(
        data.filter(F.col("split") == "train")
    )
    scored = model.transform(data)
    err = F.col("prediction") - F.col("label")
    base_err = F.col("recent_level") - F.col("label")
    stats = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("label").alias("_var"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
    )
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n_rows")))
    return stats.select("split", "n_rows", "rmse", "mae", r2.alias("r2"), "baseline_rmse")
