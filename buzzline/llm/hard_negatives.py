"""Mine hard negatives: rows of another label that score almost as high for an anchor as its positives.

Scores are inner products. Rows lie in buckets of similar length, each with its rows sorted by the
value of every coordinate. Whoever scores at least ``t`` for an anchor encloses an angle with it
that the lengths bound, which leaves a range of values for each coordinate. The ranges of the
anchor's largest coordinates are looked up in the sorted lists and intersected, and the rows left
are scored exactly. ``t`` rises with the best rows found so far. For anchors whose ranges leave
much of a bucket, the whole bucket is scored in one product.

Anchors are taken in blocks of bounded size, each of which is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.llm.stored import stored

BUCKET_ROWS = 4096
# Rows that a task of a large table searches, in buckets.
TASK_ROWS = 64 * BUCKET_ROWS
BLOCK_ANCHORS = 8192
# So many anchors are compared with a bucket at once.
PART_ANCHORS = 1024
FOCUS = 4
# Ranges are intersected if the shortest leaves less than this share of a bucket.
NARROW = 1 / 8
NOTHING, NO_ROW = -(1 << 62), (1 << 63) - 1
FOUND = "slot int, row_id bigint, score bigint"


@dataclass
class Anchors:
    """A block of anchors, or a part of it: ``vectors`` has a row for each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.lengths = np.linalg.norm(self.vectors.astype(float), axis=1)
        directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(directions), axis=1, kind="stable")[:, :FOCUS]
        self.angles = np.arccos(np.clip(np.take_along_axis(directions, self.focus, 1), -1, 1))

    def part(self, start: int) -> Anchors:
        end = start + PART_ANCHORS
        return Anchors(self.ids[start:end], self.labels[start:end], self.vectors[start:end])


class Bucket:
    """Rows of similar length. ``order`` lists them for each coordinate by its share of their length."""

    def __init__(self, row):
        self.ids = np.frombuffer(row.ids, dtype=np.int64)
        self.labels = np.frombuffer(row.labels, dtype=np.int64)
        self.vectors = np.frombuffer(row.vectors, dtype=np.int32).reshape(len(self.ids), -1)
        self.order = np.frombuffer(row.orders, dtype=np.uint16).reshape(-1, len(self.ids))
        self.directions, lengths = _directions(self.vectors)
        self.longest = lengths.max()
        self.lists = np.take_along_axis(self.directions.T, self.order.astype(np.int64), 1)

    def scores(self, anchors: np.ndarray, vectors: np.ndarray, longest_anchor: float) -> np.ndarray:
        """Exact inner products, in the smallest kind of number that holds all sums."""
        most = longest_anchor * self.longest
        kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
        return anchors.astype(kind) @ vectors.T.astype(kind)

    def reaching(self, anchors: Anchors, least: np.ndarray, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs that score at least ``least``, by anchor, and whose labels agree or not."""
        most = anchors.lengths * self.longest
        # The widest angle at which a row of this bucket can reach the score; none if it never can.
        cosine = np.where(most > 0, least / np.maximum(most, 1e-300), np.where(least > 0, 2.0, -1.0)) - 1e-9
        possible = cosine <= 1
        angle = np.where(cosine > 0, np.arccos(np.clip(cosine, 0, 1)), np.pi)[:, None] + 1e-7
        low = np.cos(np.minimum(np.pi, anchors.angles + angle)) - 1e-9
        high = np.cos(np.maximum(0, anchors.angles - angle)) + 1e-9
        start, end = np.zeros(low.shape, dtype=np.int64), np.zeros(low.shape, dtype=np.int64)
        for coordinate in np.unique(anchors.focus):
            here = anchors.focus == coordinate
            start[here] = np.searchsorted(self.lists[coordinate], low[here])
            end[here] = np.searchsorted(self.lists[coordinate], high[here], side="right")
        shortest = np.argmin(end - start, axis=1)
        narrow = np.take_along_axis(end - start, shortest[:, None], 1)[:, 0] < NARROW * len(self.ids)
        found = []

        wide = np.flatnonzero(possible & ~narrow)
        if len(wide):
            scores = self.scores(anchors.vectors[wide], self.vectors, anchors.lengths.max())
            hit = (scores >= least[wide, None]) & ((anchors.labels[wide, None] == self.labels) == same_label)
            anchor, row = np.nonzero(hit)
            found.append((wide[anchor], row, scores[anchor, row].astype(np.int64)))
        for anchor in np.flatnonzero(possible & narrow):
            first = shortest[anchor]
            rows = self.order[anchors.focus[anchor, first], start[anchor, first] : end[anchor, first]]
            values = self.directions[rows[:, None], anchors.focus[anchor]]
            rows = rows[((values >= low[anchor]) & (values <= high[anchor])).all(axis=1)]
            rows = rows[(self.labels[rows] == anchors.labels[anchor]) == same_label]
            scores = self.vectors[rows].astype(np.int64) @ anchors.vectors[anchor].astype(np.int64)
            hit = scores >= least[anchor]
            found.append((np.full(hit.sum(), anchor), rows[hit].astype(np.int64), scores[hit]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3


class Best:
    """The first ``n`` rows of each slot: highest score, then smallest id. A row offered twice counts once."""

    def __init__(self, slots: int, n: int):
        self.scores = np.full((slots, n), NOTHING, dtype=np.int64)
        self.ids = np.full((slots, n), NO_ROW, dtype=np.int64)

    def offer(self, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        last_score, last_id = self.scores[slot, -1], self.ids[slot, -1]
        better = (scores > last_score) | ((scores == last_score) & (ids < last_id))
        touched, n = np.unique(slot[better]), self.scores.shape[1]
        slot = np.concatenate([np.repeat(touched, n), slot[better]])
        scores = np.concatenate([self.scores[touched].ravel(), scores[better]])
        ids = np.concatenate([self.ids[touched].ravel(), ids[better]])
        rows = np.stack([slot, -scores, ids])[:, np.lexsort((ids, -scores, slot))]
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[: rows.shape[1]]]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        slot, scores, ids = rows[:, place < n]
        self.scores[touched], self.ids[touched] = NOTHING, NO_ROW
        self.scores[slot, place[place < n]], self.ids[slot, place[place < n]] = -scores, ids

    def frame(self) -> pd.DataFrame:
        slot, place = np.nonzero(self.ids != NO_ROW)
        return pd.DataFrame(
            {"slot": slot.astype(np.int32), "row_id": self.ids[slot, place], "score": self.scores[slot, place]}
        )


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each bucket, from rows in order of length."""
    for frame in frames:
        for start in range(0, len(frame), BUCKET_ROWS):
            rows = frame.iloc[start : start + BUCKET_ROWS]
            vectors = np.stack(rows["vector"].to_list()).astype(np.int32)
            order = np.argsort(_directions(vectors)[0], axis=0, kind="stable").T
            yield pd.DataFrame(
                {
                    "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                    "labels": [rows["label"].to_numpy(np.int64).tobytes()],
                    "vectors": [vectors.tobytes()],
                    "orders": [order.astype(np.uint16).tobytes()],
                }
            )


def _search(buckets: DataFrame, anchors: Anchors, start: Callable[[], Search]) -> DataFrame:
    """The best rows of each slot, from those that every task found in its buckets."""
    sent = buckets.sparkSession.sparkContext.broadcast(anchors)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(at, sent.value.part(at)) for at in range(0, len(sent.value.ids), PART_ANCHORS)]
        state = start()
        for frame in frames:
            for row in frame.itertuples():
                bucket = Bucket(row)
                for at, part in parts:
                    state.look(bucket, part, at)
        yield state.best.frame()

    return buckets.mapInPandas(search, FOUND)


class Positives:
    """Looks for the highest-scoring other rows of each anchor's label; an anchor is a slot."""

    def __init__(self, n_anchors: int, n: int):
        self.best = Best(n_anchors, n)

    def look(self, bucket: Bucket, anchors: Anchors, at: int) -> None:
        least = self.best.scores[at : at + len(anchors.ids), -1]
        anchor, row, scores = bucket.reaching(anchors, least, same_label=True)
        other = bucket.ids[row] != anchors.ids[anchor]
        self.best.offer(at + anchor[other], bucket.ids[row[other]], scores[other])


class Negatives:
    """Looks for rows of other labels that score up to a positive's score, and not much less.

    ``positives`` has the scores of each anchor's positives, ``NOTHING`` for missing ones; each is a slot.
    """

    def __init__(self, positives: np.ndarray, n: int, share: int):
        self.positives, self.share = positives, share
        self.best = Best(positives.size, n)

    def look(self, bucket: Bucket, anchors: Anchors, at: int) -> None:
        limits = self.positives[at : at + len(anchors.ids)]
        n = limits.shape[1]
        last = self.best.scores[at * n : at * n + limits.size, -1].reshape(limits.shape)
        # Only positives of at least 0 can have such rows.
        lowest = np.where(limits >= 0, np.maximum(-(-self.share * limits // 100), last), -NOTHING)
        anchor, row, scores = bucket.reaching(anchors, lowest.min(axis=1), same_label=False)
        for place in range(n):
            fits = (scores >= lowest[anchor, place]) & (scores <= limits[anchor, place])
            self.best.offer((at + anchor[fits]) * n + place, bucket.ids[row[fits]], scores[fits])


Search = Positives | Negatives


def _first(found: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of each slot, numbered by ``rank``, from the best of all tasks."""
    order = Window.partitionBy("slot").orderBy(F.col("score").desc(), "row_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; NULL if one is missing, not finite or beyond 32 bits."""
    scaled = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).try_cast("int"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < float(1 << 31)))
    return F.when(finite, scaled)


def mine(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, share: int = 80
) -> DataFrame:
    """Per anchor, positive and rank: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (integers). An anchor's positives are the
    ``n_positives`` rows of its label that score highest; its negatives for one of them are the
    first ``n_negatives`` rows of other labels that score at most as high and at least ``share``
    percent of it. Ties go to the smaller id.

    Rows with a NULL in any of the three columns take no part. Shorter vectors are filled up with
    zeros. A repeated row counts once; rows that share an id but not a vector count by themselves,
    and none of them is a positive of its own id. Without anchors, or rows for them, the result is
    empty. Searching takes time in proportion to anchors times rows, memory in proportion to neither.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "vector", is_anchor.alias("is_anchor")
    ).dropna(subset=["vec_id", "label", "vector"])
    n_rows, n_anchors, width = usable.agg(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))).cast("array<int>")
    rows = usable.withColumn("vector", filled)

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n_tasks = max(2 * spark.sparkContext.defaultParallelism, n_rows // TASK_ROWS)
    by_length = rows.withColumn("square", square).repartitionByRange(n_tasks, F.desc("square"), "vec_id")
    by_length = by_length.sortWithinPartitions(F.desc("square"), "vec_id").select("vec_id", "label", "vector")
    buckets = stored(by_length.mapInPandas(_pack, "ids binary, labels binary, vectors binary, orders binary"))

    n_blocks = -(-n_anchors // BLOCK_ANCHORS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_blocks)))
    anchors = stored(rows.filter("is_anchor").drop("is_anchor").distinct().withColumn("block", block))
    names = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    found = spark.createDataFrame([], names)
    for number in range(n_blocks):
        # A block and its positives are bounded by BLOCK_ANCHORS, whatever the size of the table.
        chosen = anchors.filter(F.col("block") == number).toPandas()
        if not len(chosen):
            continue
        sent = Anchors(chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), np.stack(chosen["vector"].to_list()))
        positives = _first(_search(buckets, sent, lambda: Positives(len(chosen), n_positives)), n_positives).toPandas()
        limits = np.full((len(chosen), n_positives), NOTHING, dtype=np.int64)
        limits[positives["slot"], positives["rank"] - 1] = positives["score"]
        positives["anchor_id"] = sent.ids[positives["slot"]]
        positives["slot"] = positives["slot"] * n_positives + positives["rank"] - 1

        negatives = _first(_search(buckets, sent, lambda: Negatives(limits, n_negatives, share)), n_negatives)
        named = spark.createDataFrame(
            positives[["slot", "anchor_id", "row_id", "score"]],
            "slot int, anchor_id bigint, positive_id bigint, positive_score bigint",
        )
        pairs = negatives.withColumnsRenamed({"row_id": "negative_id", "score": "negative_score"})
        found = found.unionByName(stored(pairs.join(F.broadcast(named), "slot").select(*found.columns)))
    return found
