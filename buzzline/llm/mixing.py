"""Fit how often each document is taken, so that domains get their target shares of tokens.

A document need not belong to one domain: a naive Bayes classifier, learned from labelled
documents, gives it a probability for each. The rates are then the solution of a least-squares
problem with a lower bound, found by projected gradient steps: each step sums the expected
tokens of every domain over all documents and moves all rates by what is still missing.
Nothing but those sums, one number or row per domain, reaches the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzline.llm.stored import stored

SLOTS = 1 << 13
TRAINING_ROWS = 20_000
# A text's words aren't independent, so no text counts for more than this many.
EVIDENCE = 20
STEPS = 50
TOLERANCE = 1e-4
# With a lower bound the targets may be out of reach; a step that moves less than this share is the last.
SETTLED = 1e-5


def _terms(text: Column) -> Column:
    spaced = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"), F.lit(" "))
    return F.split(spaced, " ")


def _slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SLOTS)).cast("int")


def _sum(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def term_weights(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Log-probabilities of the hashed terms: ``slot`` and one column ``w<i>`` per domain.

    ``labelled`` has ``text`` and ``domain``; ``TRAINING_ROWS`` of its rows are used, chosen by
    hash. The result has ``SLOTS`` rows.
    """
    chosen = labelled.filter(F.col("domain").isin(domains)).select("text", "domain")
    chosen = chosen.withColumn("order", F.xxhash64("text")).orderBy("order").limit(TRAINING_ROWS)
    terms = chosen.select("domain", F.explode(_terms(F.col("text"))).alias("term"))
    counts = stored(
        terms.groupBy(_slot(F.col("term")).alias("slot")).agg(
            *[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
        )
    )
    totals = counts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains))]).first()
    slots = labelled.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    return slots.join(counts, "slot", "left").select(
        "slot",
        *[
            (F.log(F.coalesce(f"n{i}", F.lit(0)) + 1.0) - math.log(total + SLOTS)).alias(f"w{i}")
            for i, total in enumerate(totals)
        ],
    )


def memberships(documents: DataFrame, weights: DataFrame, n_domains: int) -> DataFrame:
    """Per distinct id and text: ``doc_id, text_hash, n_tokens`` and probabilities ``p0, p1, ...``."""
    terms = _terms(F.col("text"))
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), terms.alias("terms")).select(
        "doc_id", "text_hash", F.size("terms").alias("n_tokens"), F.explode("terms").alias("term")
    )
    means = (
        words.select("doc_id", "text_hash", "n_tokens", _slot(F.col("term")).alias("slot"))
        .join(F.broadcast(weights), "slot")
        .groupBy("doc_id", "text_hash", "n_tokens")
        .agg(*[F.avg(f"w{i}").alias(f"w{i}") for i in range(n_domains)])
    )
    best = F.greatest(*[F.col(f"w{i}") for i in range(n_domains)]) if n_domains > 1 else F.col("w0")
    odds = [F.exp((F.col(f"w{i}") - best) * F.least("n_tokens", F.lit(EVIDENCE))) for i in range(n_domains)]
    return means.select(
        "doc_id", "text_hash", "n_tokens", *[(odd / _sum(odds)).alias(f"p{i}") for i, odd in enumerate(odds)]
    )


def fit_rates(members: DataFrame, shares: list[float], least: float = 0.0) -> Column:
    """The rate of each row of ``memberships`` at which expected tokens match ``shares``.

    Rates start at 1 and never fall below ``least``. The tokens aimed at are as many as there
    are or, with a ``least`` above 0, as many as it takes for every document to reach it.
    """
    chances = [F.col(f"p{i}") for i in range(len(shares))]
    tokens = F.col("n_tokens")
    pairs = [F.sum(tokens * p * q) for p in chances for q in chances]
    first = members.agg(*pairs, *[F.sum(tokens * p) for p in chances]).first()
    if first[0] is None:
        return F.lit(1.0)
    curvature = np.array(first[: len(pairs)]).reshape(len(shares), -1)
    present = np.array(first[len(pairs) :])
    wanted = np.array(shares) / sum(shares)
    total = max(present.sum(), max(least * n / w for n, w in zip(present, wanted) if w > 0))
    rate = F.lit(1.0)
    for _ in range(STEPS):
        missing = wanted * total - present
        if np.abs(missing).max() <= TOLERANCE * total:
            break
        # Scaled by the curvature over all documents, no step can overshoot.
        step = np.linalg.lstsq(curvature, missing, rcond=1e-9)[0]
        rate = F.greatest(F.lit(float(least)), rate + _sum([F.lit(float(s)) * p for s, p in zip(step, chances)]))
        before, present = present, np.array(members.agg(*[F.sum(rate * tokens * p) for p in chances]).first())
        if np.abs(present - before).max() <= SETTLED * total:
            break
    return rate


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Per distinct id and text: ``doc_id, n_tokens, domain, chances, rate, copies, text_hash``.

    ``domain`` is the likeliest, ``chances`` the probabilities in the order of ``targets``, and
    ``copies`` the rate rounded up or down by the hash of the id, so that it holds on average.
    NULL texts count as empty. Without labelled rows all domains are equally likely.
    """
    domains = list(targets)
    members = stored(memberships(documents, term_weights(labelled, domains), len(domains)))
    rate = fit_rates(members, list(targets.values()), least)
    chances = F.array(*[f"p{i}" for i in range(len(domains))])
    likeliest = F.get(F.array(*map(F.lit, domains)), F.array_position(chances, F.array_max(chances)).cast("int") - 1)
    draw = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1 << 20)) / float(1 << 20)
    return members.select(
        "doc_id", "n_tokens", likeliest.alias("domain"), chances.alias("chances"), rate.alias("rate"), "text_hash"
    ).select(
        "doc_id", "n_tokens", "domain", "chances", "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"), "text_hash"
    )


def mix(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """The rows of ``documents``, each as often as its rate says."""
    rates = mixing_rates(documents, labelled, targets, least).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("copies").alias("_copies")
    )
    same = documents["doc_id"].eqNullSafe(rates["_id"]) & (F.xxhash64(documents["text"]) == rates["_hash"])
    taken = documents.join(rates, same).filter(F.col("_copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(
        *[documents[c] for c in documents.columns]
    )
