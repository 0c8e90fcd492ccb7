"""Terms of a text: Unicode NFC form, lower case, maximal runs of letters or digits.

Spark has no built-in Unicode normalisation, so NFC and lower-casing run in a vectorised
pandas UDF (one Arrow batch at a time); splitting into terms runs in the JVM with a
regular expression over letter and number classes of any script.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text made of ASCII characters only.
ASCII_PATTERN = r"^[\x00-\x7F]*$"
# A term: a maximal run of Unicode letters or numbers.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def _nfc_lower(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC").str.lower()


@functools.cache
def _nfc_lower_udf():
    # Marked non-deterministic only so that the optimizer never copies the call into
    # several consumers of its result, which would run the Python step more than once.
    return F.pandas_udf(_nfc_lower, "string").asNondeterministic()


def nfc_lower(text: Column) -> Column:
    """NFC-normalised, lower-cased text (NULL stays NULL).

    ASCII text is already in NFC form and lower-cases the same in the JVM, so only
    non-ASCII text is sent to Python; the rest stays in generated code.
    """
    ascii_only = text.rlike(ASCII_PATTERN)
    return F.when(ascii_only, F.lower(text)).otherwise(_nfc_lower_udf()(F.when(~ascii_only, text)))


def terms(text: Column | str) -> Column:
    """Array of the terms of a text, in order; NULL text gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(nfc_lower(c), F.lit(TERM_PATTERN), 0)
