"""Declared schemas of the landing tables and a reader that binds them by column name.

Crawls and extracts arrive as Parquet or as CSV exports. Either way the reader selects
the declared columns by *name* (an explicit CSV schema would bind by position), casts
them with ``try_cast`` so that one malformed field becomes NULL instead of failing the
job, fills a missing column with NULL and ignores extra columns. Because only the
declared columns are selected, Parquet scans read just the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw forum posts: one row per crawled post; a post may be crawled more than once.
FORUM_POSTS = {
    "id": "string",
    "type": "string",
    "community_id": "string",
    "community": "string",
    "community_nsfw": "boolean",
    "created_utc": "string",
    "permalink": "string",
    "domain": "string",
    "url": "string",
    "title": "string",
    "selftext": "string",
    "score": "bigint",
    "retrieved_utc": "timestamp",
}

# Raw forum comments: one row per crawled comment; the permalink is the only link to the post.
FORUM_COMMENTS = {
    "id": "string",
    "type": "string",
    "community_id": "string",
    "community": "string",
    "community_nsfw": "boolean",
    "created_utc": "string",
    "permalink": "string",
    "body": "string",
    "sentiment": "double",
    "score": "bigint",
    "retrieved_utc": "timestamp",
}

# Requested search-interest series; (keyword, geo) names the series.
TREND_SERIES = {
    "series_id": "bigint",
    "keyword": "string",
    "geo": "string",
    "start_date": "string",
    "end_date": "string",
    "requested_at": "timestamp",
}

# Daily extracts: one extract per (keyword, geo, window_start) month window.
TREND_DAILY = {
    "keyword": "string",
    "geo": "string",
    "window_start": "string",
    "line_no": "int",
    "date": "string",
    "value": "string",
    "is_partial": "boolean",
}

# Coarse extracts: one per (keyword, geo, timeframe) covering a whole requested range.
TREND_OVERALL = {
    "keyword": "string",
    "geo": "string",
    "timeframe": "string",
    "line_no": "int",
    "date": "string",
    "value": "string",
    "is_partial": "boolean",
}

# Hourly price bars of traded assets; a bar may be downloaded more than once.
MARKET_PRICES = {
    "asset": "string",
    "bar_start": "timestamp",
    "close": "double",
    "volume": "double",
    "retrieved_utc": "timestamp",
}

TABLES = {
    "market_prices": MARKET_PRICES,
    "forum_posts": FORUM_POSTS,
    "forum_comments": FORUM_COMMENTS,
    "trend_series": TREND_SERIES,
    "trend_daily": TREND_DAILY,
    "trend_overall": TREND_OVERALL,
}


def read_declared(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Project ``df`` onto the declared columns, bound by name and cast to their types."""
    present = {c.lower(): c for c in df.columns}
    out = []
    for name, dtype in columns.items():
        if name.lower() in present:
            src = F.col(f"`{present[name.lower()]}`")
            out.append(src.try_cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def read_table(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    fmt: str = "parquet",
) -> DataFrame:
    """Read a landing table at ``path`` as Parquet or CSV with declared columns.

    CSV is read with a header, as multi-line records with doubled quotes, every field as
    text, and then cast by name; no schema-inference pass is made.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported landing format: {fmt}")
    return read_declared(raw, columns)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a landing table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def load(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known landing tables from a folder of tables."""
    return read_table(spark, table_path(root, name, fmt), TABLES[name], fmt)
