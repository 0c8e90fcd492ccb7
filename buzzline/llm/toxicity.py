"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are the words of a text and their beginnings, which catches inflected and made-up forms. All
of them are hashed into a table of fixed size. Each place has a weight, and a short vector whose
product with another's is the weight of both occurring together; so an insult may count for more
beside the mention of a group.

A term enters with a value that grows with the evidence about it: how far its share of toxic texts
is from that of all texts, after adding ``PRIOR_TEXTS`` ordinary ones. Terms of a few texts thus have
values near 0, and a long text gains no score from having many of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzline.llm.hashing import NOT_ALPHANUMERIC, Words, batches

FACTORS = 4
BEGINNINGS = (4, 5, 6, 7)
TABLE_BITS = 22
# At most so many labelled rows are learned from, chosen by the hash of their text.
TRAINING_ROWS = 20_000
PRIOR_TEXTS = 30
# A smaller value couldn't change a score, so the term is left out.
LEAST_VALUE = 0.01
# Passes over the labelled texts: as many as make up so many texts, within these limits.
LEARNED_TEXTS = 50_000
PASSES = (4, 10)
TEXTS_PER_STEP = 100
LEARNING_RATE = 0.1
# Pulls weights to 0 that the texts don't hold up.
PENALTY = 1e-3


@dataclass
class Model:
    """``places`` in the table, sorted, and for each a column of ``values``: its weight, then its vector."""

    bias: float
    places: np.ndarray
    values: np.ndarray

    def __post_init__(self):
        self.used = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.used[self.places] = True

    def odds(self, texts: list[bytes]) -> np.ndarray:
        """Log-odds of each text."""
        text, place = terms(texts, self.used)
        return self.bias + _sums(self.values[:, np.searchsorted(self.places, place)], text, len(texts))[0]


def _sums(values: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """What the terms of each of ``n`` texts add to its log-odds, and the sums of their vectors."""
    weights, *vectors = (np.bincount(text, v, n) for v in values)
    own = np.bincount(text, (values[1:] ** 2).sum(0), n)
    return weights + 0.5 * (np.square(vectors).sum(0) - own), np.array(vectors)


def terms(texts: list[bytes], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, or those in ``used`` places: the text's index and the place."""
    words = Words(texts, NOT_ALPHANUMERIC)
    found = []
    for n in (None, *BEGINNINGS):
        long = slice(None) if n is None else words.end - words.start > n
        place = ((words.hashes(n) ^ np.uint64(n or 0))[long] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        text = words.text[long]
        kept = slice(None) if used is None else used[place]
        found.append(text[kept] << TABLE_BITS | place[kept])
    together = np.unique(np.concatenate(found))
    return together >> TABLE_BITS, together & ((1 << TABLE_BITS) - 1)


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> Model:
    """Fit the machine to the places of each text's terms, with adaptive gradient steps."""
    share = float(np.clip(toxic.mean(), 0.01, 0.99))
    bias, bias_speed = float(np.log(share / (1 - share))), 1e-2
    lengths = np.array([len(t) for t in texts])
    # The places are numbered by table, since sorting the terms of all texts takes far more memory.
    place = np.concatenate(texts)
    present = np.zeros(1 << TABLE_BITS, dtype=bool)
    present[place] = True
    places, term = np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[place]
    n_toxic = np.bincount(term, np.repeat(toxic, lengths), len(places))
    n_other = np.bincount(term, minlength=len(places)) - n_toxic
    odds = (n_toxic + PRIOR_TEXTS * share) / (n_other + PRIOR_TEXTS * (1 - share))
    evidence = (np.log(odds) - bias) ** 2
    counts = evidence >= LEAST_VALUE
    kept = counts[term]
    lengths = np.bincount(np.repeat(np.arange(len(texts)), lengths)[kept], minlength=len(texts))
    starts = np.cumsum(lengths) - lengths
    term, places, evidence = (np.cumsum(counts) - 1)[term[kept]], places[counts], evidence[counts]

    rng = np.random.default_rng(seed)
    values = np.concatenate([np.zeros((1, len(places))), rng.normal(0, 0.05, (FACTORS, len(places)))])
    speed = np.full(values.shape, 1e-2)
    for _ in range(int(np.clip(LEARNED_TEXTS // max(1, len(texts)), *PASSES))):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // TEXTS_PER_STEP)):
            own = np.repeat(np.arange(len(batch)), lengths[batch])
            here, at = np.unique(np.concatenate([term[starts[i] : starts[i] + lengths[i]] for i in batch]), return_inverse=True)
            entered = values[:, here] * evidence[here]
            sums, vectors = _sums(entered[:, at], own, len(batch))
            error = (1 / (1 + np.exp(-np.clip(bias + sums, -30, 30))) - toxic[batch]) / len(batch)
            slopes = [error[own], *(error[own] * (v[own] - e[at]) for v, e in zip(vectors, entered[1:]))]
            gradient = np.stack([np.bincount(at, slope, len(here)) for slope in slopes]) * evidence[here]
            speed[:, here] += gradient**2
            step = LEARNING_RATE / np.sqrt(speed[:, here])
            moved = values[:, here] - step * gradient
            values[:, here] = np.sign(moved) * np.maximum(np.abs(moved) - PENALTY * step, 0)
            bias_speed += error.sum() ** 2
            bias -= LEARNING_RATE * error.sum() / np.sqrt(bias_speed)
    values = (values * evidence).astype(np.float32)
    used = values.any(axis=0)
    return Model(float(bias), places[used], values[:, used])


def fit(labelled: DataFrame) -> Model:
    """A model from ``text`` and ``toxic`` (0 or 1; NULL is left out).

    Up to ``TRAINING_ROWS`` rows are learned from. Their terms are found by many tasks; a single one
    learns from these. Without labelled rows every text scores 0.
    """
    rows = labelled.filter(F.col("toxic").isNotNull()).select("text", "toxic", F.xxhash64("text").alias("order"))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for batch in batches(frame["text"]):
                text, place = terms(batch)
                found += np.split(place.astype(np.int32), np.searchsorted(text, np.arange(1, len(batch))))
            yield frame[["toxic", "order"]].assign(terms=[f.tobytes() for f in found])

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [f for f in frames if len(f)]
        if seen:
            rows = pd.concat(seen).sort_values(["order", "toxic"])
            model = train([np.frombuffer(t, dtype=np.int32) for t in rows["terms"]], rows["toxic"].to_numpy(float))
            parts = {"places": [model.places.astype(np.int64).tobytes()], "table": [model.values.tobytes()]}
            yield pd.DataFrame({"bias": [model.bias], **parts})

    bounded = rows.orderBy("order").limit(TRAINING_ROWS)
    known = bounded.mapInPandas(find, "toxic int, order long, terms binary").coalesce(1)
    found = known.mapInPandas(learn, "bias double, places binary, table binary").first()
    if not found:
        return Model(-30.0, np.zeros(0, dtype=np.int64), np.zeros((FACTORS + 1, 0)))
    places = np.frombuffer(found.places, dtype=np.int64)
    return Model(found.bias, places, np.frombuffer(found.table, dtype=np.float32).reshape(FACTORS + 1, -1))


def score(text: Column, model: Model) -> Column:
    """The probability that a text is toxic; a NULL text is scored like an empty one."""

    @F.pandas_udf("double")
    def scores(part: pd.Series) -> pd.Series:
        odds = np.concatenate([*(model.odds(batch) for batch in batches(part)), []])
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return scores(text)


def drop_toxic(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents``, unchanged, that score below ``limit``."""
    return documents.filter(score(documents["text"], model) < limit)
