"""Parse raw crawl and extract text into typed values, as JVM-side column expressions.

Every function here returns a ``Column`` built from ``pyspark.sql.functions`` only, so it
stays inside whole-stage code generation and can be pushed down or folded by Catalyst.
Day and month keys are computed from epoch seconds, so they are UTC dates whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latest accepted creation time, 2100-01-01T00:00:00Z, in epoch seconds.
MAX_EPOCH_SECONDS = 4102444800
# Epoch seconds as text: digits with an optional fraction, which is truncated.
EPOCH_TEXT_PATTERN = r"^([0-9]+)(\.[0-9]+)?$"
# The parent post id inside a comment permalink: lower-case base 36 between '/comments/' and '/'.
POST_LINK_PATTERN = r"/comments/([a-z0-9]+)/"
# A calendar day written as yyyy-MM-dd.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An interest value: digits only.
DIGITS_PATTERN = r"^[0-9]+$"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds from text, or NULL.

    The text must be a decimal number; a fraction is truncated toward zero, and the result
    must lie in [0, MAX_EPOCH_SECONDS]. '', junk such as 'NaN' or 'n/a', and out-of-range
    digits all give NULL, so one bad row never fails a job.
    """
    whole = F.regexp_extract(_col(c), EPOCH_TEXT_PATTERN, 1).try_cast("bigint")
    return F.when((whole >= 0) & (whole <= MAX_EPOCH_SECONDS), whole)


def post_link(permalink: Column | str) -> Column:
    """The parent post id of a comment permalink: the first match, or '' when none."""
    return F.regexp_extract(_col(permalink), POST_LINK_PATTERN, 1)


def seconds_to_day(secs: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(secs) / SECONDS_PER_DAY).cast("int"))


def seconds_to_month(secs: Column | str) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(seconds_to_day(secs), "month")


def iso_day(c: Column | str) -> Column:
    """A yyyy-MM-dd text as a date, or NULL when malformed or not a calendar day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def interest_value(c: Column | str) -> Column:
    """An interest value as bigint; NULL for NULL, '' or anything but digits."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def bad_extract_row(date: Column | str, value: Column | str) -> Column:
    """True for an extract row that spoils its whole extract.

    A row is bad when its date is not a valid yyyy-MM-dd day, or when its value is present
    (neither NULL nor '') but is not digits only.
    """
    value = _col(value)
    bad_value = value.isNotNull() & (value != "") & ~value.rlike(DIGITS_PATTERN)
    return iso_day(date).isNull() | bad_value
