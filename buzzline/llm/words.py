"""Word columns shared by the operators that run inside the JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII that is neither a digit nor a letter separates words.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was.

    A text as long in bytes as in characters is all ASCII and takes the fast function.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def pieces(text: Column) -> Column:
    """The lower-cased words of a text in order, possibly with an empty one at either end.

    Where positions matter but not their start, this saves copying the array.
    """
    return F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_BREAK)


def count_pieces(found: Column) -> Column:
    """How many of ``pieces`` are words.

    It is never NULL, and says so, or a filter on it would have Spark split every text again to
    look for NULL.
    """
    n = F.size(found) - (F.get(found, F.lit(0)) == "").cast("int") - (
        (F.size(found) > 1) & (F.element_at(found, -1) == "")
    ).cast("int")
    return F.coalesce(n, F.lit(0))


def words(text: Column) -> Column:
    """The lower-cased words of a text in order; a NULL text has none."""
    return F.array_remove(pieces(text), "")
