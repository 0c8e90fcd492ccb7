"""Words of many texts at once, as numpy arrays of positions and hashes.

The texts of a batch lie in one array of UTF-8 bytes. With running sums of each byte times a
power of an odd base, the hash of any stretch of bytes is a difference of two sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Batches are cut after about this many bytes; a longer text is a batch by itself.
BATCH_BYTES = 1 << 20
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def batches(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, NULL as empty, in lists of about ``BATCH_BYTES``."""
    batch, n_bytes = [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "surrogatepass"))
        n_bytes += len(batch[-1])
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


class Words:
    """The words of a batch with A-Z lower-cased: ``text`` (its index), ``start`` and ``end``."""

    def __init__(self, batch: list[bytes], separators: bytes):
        data = _LOWER[np.frombuffer(b" ".join([*batch, b""]), dtype=np.uint8)]
        apart = np.zeros(256, dtype=bool)
        apart[list(separators)] = True
        inside = np.concatenate([[False], ~apart[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        ends = np.cumsum([len(text) + 1 for text in batch])
        self.text = np.searchsorted(ends, self.start, side="right")
        self.n_texts = len(batch)
        powers = np.full(len(data) + 1, BASE, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
        powers[1:] = INVERSE
        self._inverses = np.multiply.accumulate(powers, out=powers)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A hash for each word, or for its first bytes."""
        end = self.end if first_bytes is None else np.minimum(self.end, self.start + first_bytes)
        return mixed((self._sums[end] - self._sums[self.start]) * self._inverses[self.start])
