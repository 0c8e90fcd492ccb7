"""Count the phrases of a set of texts that fits in memory, as whole columns of numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def count_phrases(
    texts: pa.Array, longest: int, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``, the phrases kept and how many of ``texts`` use them.

    ``texts`` are lists of terms. ``keep`` chooses among phrases by their counts. A phrase is only
    looked at if both phrases of one term less in it were kept.
    """
    text = np.repeat(np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    encoded = texts.flatten().dictionary_encode()
    words = encoded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    word = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Where phrases begin, and which of ``phrases`` begins there.
    place, phrases, phrase = np.arange(len(word)), words, word
    for length in range(1, longest + 1):
        uses = np.unique(phrase * len(texts) + text[place])
        counts = np.bincount(uses // max(len(texts), 1), minlength=len(phrases))
        kept = keep(phrases, counts)
        yield phrases[kept], counts[kept]
        alive = kept[phrase]
        place, phrase = place[alive], phrase[alive]
        follows = (place[1:] == place[:-1] + 1) & (text[place[1:]] == text[place[:-1]])
        place, phrase = place[:-1][follows], phrase[:-1][follows]
        longer, phrase = np.unique(phrase * len(words) + word[place + length], return_inverse=True)
        phrases = phrases[longer // max(len(words), 1)] + " " + words[longer % max(len(words), 1)]
