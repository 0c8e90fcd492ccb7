"""Entry points: each job reads the landing tables from a folder and returns its result.

Every function takes ``(spark, root)`` where ``root`` is a folder holding the landing
tables as ``<name>.parquet``. The returned DataFrame is lazy; nothing runs until the
caller acts on it, except where a job's purpose is to write files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline import exports
from buzzline.functions import seconds_to_month
from buzzline.plans import analysis, change_points, forecasting, forum, linking, market, subtrends, text, topics, trends
from buzzline.plans.incremental import IncrementalLinker
from buzzline.session import fresh_dir
from buzzline.sources.tables import load


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "forum_posts")


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "forum_comments")


def _series(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "trend_series")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "trend_daily")


def _overall(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "trend_overall")


def link_posts_comments(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of each kept post with its comments from the first 24 hours."""
    return linking.link_posts_comments(_posts(spark, root), _comments(spark, root))


def link_posts_first_week(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of each kept post with its comments from the first seven days."""
    return linking.link_posts_first_week(_posts(spark, root), _comments(spark, root))


def preview_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 pairs in column order, for a quick look."""
    return linking.preview_pairs(link_posts_comments(spark, root))


def unmatched_posts(spark: SparkSession, root: str) -> DataFrame:
    """Kept posts that drew no comment within 24 hours."""
    return linking.unmatched_posts(_posts(spark, root), _comments(spark, root))


def first_comment_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delay to the first comment of each post that drew one within 24 hours."""
    return linking.first_comment_latency(_posts(spark, root), _comments(spark, root))


def hourly_comment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of 24-hour comments per hour after posting."""
    return linking.hourly_comment_profile(_posts(spark, root), _comments(spark, root))


def approx_comment_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay quantiles per community."""
    return linking.approx_comment_latency_quantiles(_posts(spark, root), _comments(spark, root))



def scan_clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed kept posts with their 24-hour response window."""
    return forum.scan_clean_posts(_posts(spark, root))


def scan_clean_comments(spark: SparkSession, root: str) -> DataFrame:
    """Typed kept comments with the parent post id parsed out."""
    return forum.scan_clean_comments(_comments(spark, root))


def quarantine_forum_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that validation drops, with the first reason."""
    return forum.quarantine_forum_rows(_posts(spark, root), _comments(spark, root))


def dedupe_latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """One current row per post id."""
    return forum.dedupe_latest_posts(_posts(spark, root))


def merge_comment_crawls(spark: SparkSession, root: str) -> DataFrame:
    """One current row per comment id."""
    return forum.merge_comment_crawls(_comments(spark, root))


def daily_forum_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts and comments created per community and UTC day."""
    return forum.daily_forum_activity(_posts(spark, root), _comments(spark, root))


def removed_content_daily(spark: SparkSession, root: str) -> DataFrame:
    """Removed, deleted and empty comments per community and day."""
    return forum.removed_content_daily(_comments(spark, root))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean comment sentiment per community and day."""
    return forum.daily_sentiment(_comments(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Crawl delay profile per source table and arrival day."""
    return forum.late_arrival_report(_posts(spark, root), _comments(spark, root))


def duplicate_crawl_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and re-crawled ids of each forum table."""
    return forum.duplicate_crawl_report(_posts(spark, root), _comments(spark, root))


def link_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Link posts per target host and month."""
    return forum.link_domain_counts(_posts(spark, root))


def post_content_stats_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Post content profile per community and month."""
    return forum.post_content_stats_monthly(_posts(spark, root))


def post_comment_counts_24h(spark: SparkSession, root: str) -> DataFrame:
    """Distinct first-day comments of every kept post id."""
    return forum.post_comment_counts_24h(_posts(spark, root), _comments(spark, root))


def top_posts_by_24h_comments(spark: SparkSession, root: str) -> DataFrame:
    """Top ten posts by first-day comments per community and month."""
    return forum.top_posts_by_24h_comments(_posts(spark, root), _comments(spark, root))


def orphan_comments(spark: SparkSession, root: str) -> DataFrame:
    """Kept comments whose post cannot be found."""
    return forum.orphan_comments(_posts(spark, root), _comments(spark, root))


def thread_activity_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each thread's whole comment life."""
    return forum.thread_activity_spans(_posts(spark, root), _comments(spark, root))


def thread_burst_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of thread activity split by quiet hours."""
    return forum.thread_burst_sessions(_comments(spark, root))


def comment_score_by_latency(spark: SparkSession, root: str) -> DataFrame:
    """Comment scores by delay after the post."""
    return forum.comment_score_by_latency(_posts(spark, root), _comments(spark, root))


def approx_distinct_threads_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct threads commented per community and day."""
    return forum.approx_distinct_threads_daily(_comments(spark, root))


def series_month_windows(spark: SparkSession, root: str) -> DataFrame:
    """Whole calendar months each requested series must cover."""
    return trends.series_month_windows(_series(spark, root))


def invalid_series_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose range gives fewer or different months than asked."""
    return trends.invalid_series_requests(_series(spark, root))


def trend_window_status(spark: SparkSession, root: str) -> DataFrame:
    """Every requested extract as ok, no_data or error."""
    return trends.trend_window_status(_series(spark, root), _daily(spark, root), _overall(spark, root))


def unrequested_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Landed daily extracts no request covers."""
    return trends.unrequested_extracts(_series(spark, root), _daily(spark, root))


def monthly_weights(spark: SparkSession, root: str) -> DataFrame:
    """Month weights of every series from its coarse extract."""
    return trends.monthly_weights(_series(spark, root), _overall(spark, root))


def rescale_daily_trends(spark: SparkSession, root: str) -> DataFrame:
    """Every usable landed daily row scaled by its month weight."""
    return trends.rescale_daily_trends(_daily(spark, root), _overall(spark, root))


def build_adjusted_trends(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted daily interest of every requested series, numbered."""
    return trends.build_adjusted_trends(_series(spark, root), _daily(spark, root), _overall(spark, root))


def partial_trend_days(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted days the source marked incomplete."""
    return trends.partial_trend_days(_series(spark, root), _daily(spark, root))


def missing_trend_days(spark: SparkSession, root: str) -> DataFrame:
    """Requested days without a usable adjusted value, and why."""
    return trends.missing_trend_days(_series(spark, root), _daily(spark, root), _overall(spark, root))


def trend_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of adjusted interest per series."""
    return trends.trend_monthly_totals(_series(spark, root), _daily(spark, root), _overall(spark, root))


def trend_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals beside the same month a year earlier."""
    return trends.trend_year_over_year(_series(spark, root), _daily(spark, root), _overall(spark, root))


def trend_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day mean of each adjusted series."""
    return trends.trend_rolling_7d(_series(spark, root), _daily(spark, root), _overall(spark, root))


def trend_volatility_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Spread of adjusted interest within each series month."""
    return trends.trend_volatility_monthly(_series(spark, root), _daily(spark, root), _overall(spark, root))


def trend_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days far above the series' recent level."""
    return trends.trend_spikes(_series(spark, root), _daily(spark, root), _overall(spark, root))


def trend_geo_rank(spark: SparkSession, root: str) -> DataFrame:
    """Regions of each keyword ranked by mean interest per year."""
    return trends.trend_geo_rank(_series(spark, root), _daily(spark, root), _overall(spark, root))


def keyword_mentions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Comments mentioning each tracked search keyword per UTC day."""
    return text.keyword_mentions_daily(_series(spark, root), _comments(spark, root))


def top_terms_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most used comment terms per community and month."""
    return text.top_terms_monthly(_comments(spark, root))


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter comment terms of each month."""
    return text.approx_top_terms(_comments(spark, root))


def keyword_mentions_vs_trend(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of keyword mentions with search interest per series and lag."""
    return analysis.keyword_mentions_vs_trend(
        _series(spark, root), _comments(spark, root), _daily(spark, root), _overall(spark, root)
    )


def export_pairs_portable_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the pairs as portable CSV under the shared folder; return the rows read back."""
    path = exports.export_pairs_portable_csv(
        _posts(spark, root), _comments(spark, root), fresh_dir(spark, "pairs_portable_csv")
    )
    return exports.read_csv_back(spark, path)


def export_adjusted_trends_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the indexed adjusted-trend CSV under the shared folder; return the rows read back."""
    path = fresh_dir(spark, "adjusted_trends_csv")
    written = exports.export_adjusted_trends_csv(
        _series(spark, root), _daily(spark, root), _overall(spark, root), path
    )
    if not written:
        return spark.createDataFrame([], "index string, keyword string, geo string, date string, adjusted_value string")
    return exports.read_csv_back(spark, path)


def link_posts_comments_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Pairs table maintained crawl date by crawl date in a fresh state folder.

    Dates are processed in order, four months of crawl dates per increment to catch up on
    a whole history; each date's rows and each post day's pairs are still kept in their
    own partitions, so later runs can go one crawl date at a time.
    """
    linker = IncrementalLinker(spark, fresh_dir(spark, "link_incremental"))
    linker.catch_up(_posts(spark, root), _comments(spark, root), dates_per_increment=122)
    return linker.pairs()


def cluster_post_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic cluster of every current post (TF-IDF and k-means)."""
    return topics.cluster_post_topics(_posts(spark, root))


def tag_discussions(spark: SparkSession, root: str) -> DataFrame:
    """Topic tags on posts and their comment threads."""
    return topics.tag_discussions(_posts(spark, root), _comments(spark, root))


def predict_interest_from_forum_activity(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of a linear model of search interest on forum activity."""
    return analysis.predict_interest_from_forum_activity(
        _series(spark, root), _posts(spark, root), _comments(spark, root), _daily(spark, root), _overall(spark, root)
    )


def series_fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Usable, empty and failed extracts per requested series."""
    return trends.series_fetch_coverage(_series(spark, root), _daily(spark, root), _overall(spark, root))


def market_volatility_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily volatility of every traded asset, from its hourly prices."""
    return market.volatility_daily(load(spark, root, "market_prices"))


def community_keywords_vs_trend(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each community's mentions of a keyword with its search interest."""
    return analysis.community_keywords_vs_trend(
        _series(spark, root), _comments(spark, root), _daily(spark, root), _overall(spark, root)
    )


def subtrends_vs_market_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each community's mentions of a keyword with market volatility, per lag."""
    return analysis.subtrends_vs_market_volatility(
        _series(spark, root), _comments(spark, root), load(spark, root, "market_prices")
    )


def market_reaction_to_bursts(spark: SparkSession, root: str) -> DataFrame:
    """How far market prices moved across each burst of comments."""
    return market.reaction_to_bursts(_comments(spark, root), load(spark, root, "market_prices"))


def subtrends_leading_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Communities and keywords whose mentions foretell the next day's market volatility."""
    return analysis.subtrends_leading_volatility(
        _series(spark, root), _comments(spark, root), load(spark, root, "market_prices")
    )


def rising_terms_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Terms that a community uses far more in a week than in the four before."""
    return subtrends.rising_terms_weekly(_comments(spark, root))


def subtrend_phrases_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Phrases that a community uses often in a month, and whether they are tracked."""
    return subtrends.subtrend_phrases_monthly(_series(spark, root), _comments(spark, root))


def trend_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Each series cut where its interest moved to a new level."""
    return change_points.trend_change_points(_series(spark, root), _daily(spark, root), _overall(spark, root))


def build_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's volatility with the 28 days before it, as they were known then."""
    return forecasting.training_sequences(_posts(spark, root), _comments(spark, root), load(spark, root, "market_prices"))


def forecast_market_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the next day's volatility, with and without forum activity."""
    return forecasting.forecast_market_volatility(
        _series(spark, root), _posts(spark, root), _comments(spark, root), load(spark, root, "market_prices")
    )
