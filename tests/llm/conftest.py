"""Small tables with rows of every odd kind; their texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n_words int, items string, rate double"


def random_text(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """NULL, empty, blank, short, repeated, very long and non-ASCII texts among ordinary ones."""
    rng = random.Random(3)
    odd = [None, "", "  \n ", "One.", "One.", "É à É", "...!", "a" * 5000, random_text(rng, 30_000), "same words here", "same words here"]
    return odd + [random_text(rng, rng.randrange(1, 200)) for _ in range(60)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts under ids that leave gaps, with extra columns whose names the operators use."""
    rows = [(3 * i, t, "en", "s", None, 1, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)
