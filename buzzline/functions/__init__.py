"""Column expressions shared by the sources, operators and plans."""

from buzzline.functions.parsing import (
    MAX_EPOCH_SECONDS,
    bad_extract_row,
    epoch_seconds,
    interest_value,
    iso_day,
    post_link,
    seconds_to_day,
    seconds_to_month,
)

__all__ = [
    "MAX_EPOCH_SECONDS",
    "bad_extract_row",
    "epoch_seconds",
    "interest_value",
    "iso_day",
    "post_link",
    "seconds_to_day",
    "seconds_to_month",
]
