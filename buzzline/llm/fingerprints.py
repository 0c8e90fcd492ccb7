"""Fingerprints that stay alike when a text is edited (I-Match with randomised lexicons).

The lexicon holds the terms whose inverse document frequency lies in a band: neither words
that every text has nor words that hardly any other text has. Terms are counted under
``SLOTS`` hash slots over all documents, so neither the count table nor the lexicon grows with
the vocabulary. A fingerprint has one hash for each of several random subsets of the lexicon:
the hash of the text's distinct terms in it, in sorted order. Small subsets survive large
edits of short texts and very small ones those of long texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzline.llm.bitset import bit_set, may_contain

SLOTS = 1 << 20
IDF_BAND = (4.0, 7.0)
# Subsets as (number of bits, first bit): a term is in one if those bits of its hash are 0.
SUBSETS = [(3, 7 * i) for i in range(6)] + [(6, 3 * i) for i in range(16)] + [(9, 6 * i) for i in range(8)]


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text, which are what stands between spaces or lines."""
    spaced = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"), F.lit(" "))
    return F.array_distinct(F.transform(F.split(spaced, " "), lambda term: F.xxhash64(term)))


def lexicon(documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Column:
    """The set of terms in the band, for ``with_signature``; every document is counted."""
    term = F.col("term")
    slot = F.shiftrightunsigned(term, 32).bitwiseAND(F.lit(SLOTS // 64 - 1)) * 64 + term.bitwiseAND(F.lit(63))
    n_documents = documents.count()
    low, high = (n_documents / math.exp(idf) for idf in reversed(idf_band))
    counted = (
        documents.select(F.explode(_terms(F.col("text"))).alias("term"))
        .groupBy(slot.alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("term").alias("term"))
    )
    return bit_set(counted.filter(F.col("n").between(low, high)), "term", SLOTS)


def _subset(terms: Column, n_bits: int, first: int) -> Column:
    mask = ((1 << n_bits) - 1) << first
    return F.filter(terms, lambda term: term.bitwiseAND(F.lit(mask)) == 0)


def with_signature(rows: DataFrame, text: str, known: Column, name: str) -> DataFrame:
    """``rows`` with the fingerprint of column ``text`` by the lexicon ``known`` as column ``name``.

    It is an array of one hash for the whole text, then one for each subset, NULL where the
    text has no term of the subset. The first hash covers the terms in the lexicon, or all
    terms if there are none, so equal texts always have equal fingerprints. A NULL text counts
    as empty.
    """
    steps = {
        "_terms": _terms(F.col(text)),
        "_chosen": F.filter("_terms", lambda term: may_contain(known, term, SLOTS)),
        # Hashed again, because the bits that place a term in the lexicon aren't free any more.
        "_own": F.array_sort(F.transform("_chosen", lambda term: F.xxhash64(term))),
        "_parts": F.array(*[_subset(F.col("_own"), *bits) for bits in SUBSETS]),
    }
    for step, value in steps.items():
        rows = rows.withColumn(step, value)
    whole = F.xxhash64(F.when(F.size("_own") > 0, F.col("_own")).otherwise(F.array_sort("_terms")))
    parts = F.transform("_parts", lambda part: F.when(F.size(part) > 0, F.xxhash64(part)))
    return rows.withColumn(name, F.concat(F.array(whole), parts)).drop(*steps)


def as_text(found: Column) -> Column:
    """A signature as hexadecimal fields joined by points, empty where a subset has no term."""
    fields = F.transform(found, lambda h: F.coalesce(F.lower(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8))), F.lit("")))
    return F.array_join(fields, ".")


def likeness(one: Column, other: Column) -> Column:
    """The share of subsets with terms of either text whose hashes agree, from 0 to 1."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    return F.transform(
        F.array(pairs), lambda p: F.size(F.filter(p, lambda x: x["a"] == x["b"])).cast("double") / F.size(p)
    )[0]
