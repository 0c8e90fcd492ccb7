"""Readers for the landing tables, with declared column types bound by name."""

from buzzline.sources.tables import (
    FORUM_COMMENTS,
    FORUM_POSTS,
    TREND_DAILY,
    TREND_OVERALL,
    TREND_SERIES,
    read_declared,
    read_table,
)

__all__ = [
    "FORUM_COMMENTS",
    "FORUM_POSTS",
    "TREND_DAILY",
    "TREND_OVERALL",
    "TREND_SERIES",
    "read_declared",
    "read_table",
]
