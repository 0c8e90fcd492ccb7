"""Count the tokens of texts as a byte-level BPE tokenizer makes them.

The different pre-tokens of a batch are merged together: their symbols lie in one array, and in
each round every pre-token applies its pair of lowest rank wherever it occurs. The symbols left
at the end are the tokens.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pre-tokens whose counts a worker remembers; then it starts anew.
MOST_REMEMBERED = 500_000
BATCH_CHARS = 1 << 21
# Longer pre-tokens are merged one by one, by the places of their pairs.
LONG_CHARS = 250


@dataclass
class Merges:
    """The merges of a tokenizer: ``pairs`` (left symbol << 32 | right symbol), sorted, with rank and result."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    symbols: np.ndarray
    special: list[str]


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_merges(path: str) -> Merges:
    """Read a tokenizer file in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    kind, split = content["model"]["type"], content["pre_tokenizer"]
    if kind != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or content["normalizer"]:
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    ids = content["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs)
    results = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
    symbols = np.array([ids[letter] for letter in _byte_letters()], dtype=np.int64)
    special = [t["content"] for t in content["added_tokens"]]
    return Merges(pairs[order], order.astype(np.int64), results[order], symbols, special)


def count_symbols(pre_tokens: list[str], merges: Merges) -> np.ndarray:
    """How many tokens each pre-token becomes."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in pre_tokens]
    counts = np.array([len(e) for e in encoded], dtype=np.int64)
    symbol = merges.symbols[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(encoded)), counts)
    never = len(merges.pairs)
    while len(symbol) > 1:
        pair = symbol[:-1] << 32 | symbol[1:]
        at = np.minimum(np.searchsorted(merges.pairs, pair), never - 1)
        known = (merges.pairs[at] == pair) & (owner[:-1] == owner[1:])
        rank = np.where(known, merges.ranks[at], never)
        starts = np.flatnonzero(np.concatenate([[True], owner[1:-1] != owner[:-2]]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.concatenate([starts, [len(rank)]])))
        chosen = known & (rank == lowest)
        # Of pairs that overlap, as in a run of one symbol, every second applies, from the left.
        places = np.flatnonzero(chosen)
        if not len(places):
            break
        run = np.concatenate([[True], np.diff(places) > 1])
        first = np.flatnonzero(run)
        places = places[(np.arange(len(places)) - first[np.cumsum(run) - 1]) % 2 == 0]
        symbol[places] = merges.results[at[places]]
        counts -= np.bincount(owner[places], minlength=len(counts))
        stays = np.ones(len(symbol), dtype=bool)
        stays[places + 1] = False
        # Pre-tokens without any merge left are done.
        active = np.zeros(len(counts), dtype=bool)
        active[owner[places]] = True
        stays &= active[owner]
        symbol, owner = symbol[stays], owner[stays]
    return counts


def _ranks(left: np.ndarray, right: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Rank and result of each pair of symbols; one rank beyond all others if they don't merge."""
    pair = left << 32 | right
    at = np.minimum(np.searchsorted(merges.pairs, pair), len(merges.pairs) - 1)
    return np.where(merges.pairs[at] == pair, merges.ranks[at], len(merges.pairs)), merges.results[at]


def count_long(pre_token: str, merges: Merges) -> int:
    """How many tokens a long pre-token becomes.

    The places of all pairs are kept by rank. A round touches only those of the lowest rank and
    the pairs that their merges form, whose ranks are always higher.
    """
    symbol = merges.symbols[np.frombuffer(pre_token.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    n = len(symbol)
    # One more place at the end stands for the end, and for what lies before the start.
    symbol = np.concatenate([symbol, [-1]])
    after, before = np.arange(1, n + 2) % (n + 1), np.arange(-1, n) % (n + 1)
    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def add(places: np.ndarray) -> None:
        places = places[(places < n) & (after[places] < n)]
        rank = _ranks(symbol[places], symbol[after[places]], merges)[0]
        order = np.argsort(rank, kind="stable")
        found, starts = np.unique(rank[order], return_index=True)
        for value, group in zip(found.tolist(), np.split(places[order], starts[1:])):
            if value < len(merges.pairs):
                if value not in waiting:
                    heapq.heappush(ranks, value)
                waiting.setdefault(value, []).append(group)

    add(np.arange(n))
    left = n
    while ranks:
        rank = heapq.heappop(ranks)
        places = np.unique(np.concatenate(waiting.pop(rank)))
        # Places whose symbol is gone, or has another neighbour by now, don't count.
        places = places[(symbol[places] >= 0) & (after[places] < n)]
        found, results = _ranks(symbol[places], symbol[after[places]], merges)
        places, results = places[found == rank], results[found == rank]
        if not len(places):
            continue
        # Of pairs that overlap, every second applies, from the left.
        first = np.flatnonzero(np.concatenate([[True], after[places[:-1]] != places[1:]]))
        run = np.repeat(first, np.diff([*first, len(places)]))
        chosen = (np.arange(len(places)) - run) % 2 == 0
        places, results = places[chosen], results[chosen]
        gone = after[places]
        symbol[places], symbol[gone] = results, -1
        after[places] = after[gone]
        before[after[places]] = places
        left -= len(places)
        add(np.unique(np.concatenate([places, before[places]])))
    return left


class Counter:
    """Counts tokens of texts and remembers the pre-tokens it has seen."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.find = regex.compile(PRE_TOKENS).findall
        longest_first = sorted(merges.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self.known: dict[str, int] = {}

    def _count_batch(self, texts: list[str]) -> list[int]:
        found, extra = [], []
        for text in texts:
            pieces = self.special.split(text) if self.special else [text]
            found.append([token for piece in pieces for token in self.find(piece)])
            extra.append(len(pieces) - 1)
        new = list(set().union(*found) - self.known.keys())
        if new:
            short = [token for token in new if len(token) <= LONG_CHARS]
            self.known.update(zip(short, count_symbols(short, self.merges).tolist()))
            self.known.update((token, count_long(token, self.merges)) for token in new if token not in self.known)
        counts = [sum(map(self.known.__getitem__, tokens)) + n for tokens, n in zip(found, extra)]
        if len(self.known) > MOST_REMEMBERED:
            self.known = {}
        return counts

    def count(self, texts: Iterable[str | None]) -> list[int]:
        counts, batch, size = [], [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= BATCH_CHARS:
                counts += self._count_batch(batch)
                batch, size = [], 0
        return counts + self._count_batch(batch)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Per row: ``doc_id, n_bytes, n_tokens`` and ``over_limit``, whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a tokenizer file that the driver can read. Special tokens in a
    text count as one token each and none are added. A NULL text counts as empty and has none.
    Repeated rows give repeated results.
    """
    merges = documents.sparkSession.sparkContext.broadcast(read_merges(tokenizer))

    @F.pandas_udf("long")
    def tokens(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(merges.value)
        for part in parts:
            yield pd.Series(counter.count(part), dtype="int64")

    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return documents.select("doc_id", n_bytes.alias("n_bytes"), tokens("text").alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
