"""Link documents whose sets of word shingles have at least a given Jaccard similarity.

Documents with equal sets are one class and meet the others once. Two similar sets share an
element among the first few of each in any common order, so classes are dealt to blocks by those
elements, with elements that many documents have put last. If very many share an element, they
are cut into parts, and each two parts meet in a block of their own. Within a block:

1. An element falls into one of ``GROUPS`` groups by its hash; how many of a class's elements
   are in each group makes it a point in space. The sum of the smaller coordinates of two points
   bounds the overlap of their sets.
2. Points lie in an R-tree: leaves of points of similar size, each with the largest coordinates
   inside it. Leaves whose bound is too low for every pair are skipped whole.
3. Classes that may be similar form candidate groups.

The points of long texts lie close together whatever the texts have in common, since their counts
differ less, relative to their size, the larger they are. Within a candidate group long texts are
therefore compared again by points with more coordinates, in proportion to their size. What is
still a candidate group then has its sets compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.llm.bitset import bit_set, may_contain
from buzzline.llm.components import components
from buzzline.llm.hashing import WHITE_SPACE, Words, batches, mixed
from buzzline.llm.stored import stored

# Words in a shingle, and the least similarity of linked documents in hundredths.
SHINGLE = 3
LIKE = 90
GROUPS = 64
SLOTS = 1 << 17
# Blocks up to this length are compared row by row, longer ones in a tree.
SHORT_RUN = 16
LEAF = 64
# Classes that share an element are cut into parts of about so many, two of which meet in a block.
# How many share it is estimated from one class in SAMPLE.
RUN_PART = 1 << 15
SAMPLE = 64
# Candidate groups are compared in parts of about so many elements, each class counting for
# CLASS_COST more, so that neither long texts nor many short ones fill a task's memory.
PART = 1_000_000
CLASS_COST = 1_000
# Finer points are a small fraction of their texts and are compared in larger parts.
POINTS_PART = 32_000_000
FILTER_BITS = 1 << 20


def shingles(batch: list[bytes], length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of ``length`` words of each text: the text's index and the hash, sorted by both.

    A text with fewer words than a shingle has all of them as its only one.
    """
    words = Words(batch, WHITE_SPACE)
    hashes, text = words.hashes(), words.text
    found = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(length):
        found[: len(found) - i] = mixed(found[: len(found) - i] + hashes[i:] * np.uint64(2 * i + 1))
    whole = text == np.concatenate([text[length - 1 :], np.full(min(len(text), length - 1), -1)])
    n_words = np.bincount(text, minlength=len(batch))
    first = np.searchsorted(text, np.arange(len(batch)))
    for n in range(1, length):
        for t in np.flatnonzero(n_words == n):
            value = np.uint64(n)
            for h in hashes[first[t] : first[t] + n]:
                value = mixed(np.array([value ^ h]))[0]
            found[first[t]], whole[first[t]] = value, True
    text, found = text[whole], found[whole]
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]


def _common_slots(documents: DataFrame, length: int) -> np.ndarray:
    """Slots of hashed shingles that hold clearly more than their share, counted over all texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for frame in frames:
            for batch in batches(frame["text"]):
                counts += np.bincount((shingles(batch, length)[1] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots, "n": counts[slots]})

    counted = documents.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counted = stored(counted)
    mean = (counted.agg(F.sum("n")).first()[0] or 0) / SLOTS
    common = np.zeros(SLOTS, dtype=bool)
    common[[r.slot for r in counted.filter(F.col("n") > mean + 8 * mean**0.5 + 8).select("slot").collect()]] = True
    return common


def _per_coordinate(like: int) -> int:
    """The most elements to a coordinate of a finer point; the fewest are half as many.

    Points of unrelated sets differ by a share that falls with the root of this number. It has to
    stay well above the share by which similar sets may differ.
    """
    return max(1, round(32 * ((100 + like) / (19 * max(1, 100 - like))) ** 2))


def _finer_groups(n: int, like: int) -> int:
    """How many coordinates the finer point of a set of ``n`` elements has, a power of two."""
    return max(GROUPS, 1 << (max(n - 1, 0) // _per_coordinate(like)).bit_length())


def _finer_point(found: np.ndarray, like: int = LIKE) -> bytes:
    """Counts of the elements by group for a set that needs more than ``GROUPS`` of them."""
    groups = _finer_groups(len(found), like)
    if groups == GROUPS:
        return b""
    counts = np.bincount((found >> np.uint64(32)).astype(np.int64) % groups, minlength=groups)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _points(documents: DataFrame, common: np.ndarray, length: int, like: int) -> DataFrame:
    """Per row: id, size and digest of its set, the counts by group, and its first elements.

    ``finer`` has the counts of a long text by more groups. ``levels`` are the numbers of groups at
    which to compare a text with others: its own, and that of the smallest sets similar to it.
    """

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            first = 0
            for batch in batches(frame["text"]):
                text, found = shingles(batch, length)
                n = np.bincount(text, minlength=len(batch))
                starts = np.concatenate([[0], np.cumsum(n)])
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(found + np.uint64(k)))]) for k in (1, 2)]
                group = (found >> np.uint64(40)).astype(np.int64) % GROUPS
                counts = np.bincount(text * GROUPS + group, minlength=len(batch) * GROUPS).reshape(-1, GROUPS)
                order = np.lexsort((found, common[(found % np.uint64(SLOTS)).astype(np.int64)], text))
                ordered = found[order].view(np.int64)
                needed = n - (like * n + 99) // 100 + 1
                yield pd.DataFrame(
                    {
                        "doc_id": frame["doc_id"].iloc[first : first + len(batch)].to_numpy(),
                        "n": n,
                        "a": (sums[0][starts[1:]] - sums[0][starts[:-1]]).view(np.int64),
                        "b": (sums[1][starts[1:]] - sums[1][starts[:-1]]).view(np.int64),
                        "counts": [c.tobytes() for c in np.minimum(counts, 255).astype(np.uint8)],
                        "elements": [ordered[s : s + k] for s, k in zip(starts, np.minimum(needed, n))],
                        "finer": [_finer_point(found[s:e], like) for s, e in zip(starts, starts[1:])],
                        "levels": [
                            sorted({_finer_groups(m, like), _finer_groups((like * m + 99) // 100, like)})
                            for m in n.tolist()
                        ],
                    }
                )
                first += len(batch)

    kinds = "doc_id long, n long, a long, b long, counts binary, elements array<long>, finer binary, levels array<int>"
    return documents.select("doc_id", "text").mapInPandas(describe, kinds)


def _may_be_like(n: np.ndarray, m: np.ndarray, apart: np.ndarray, like: int = LIKE) -> np.ndarray:
    """Whether sets of sizes ``n`` and ``m`` can be similar if their points lie ``apart``.

    The summed minima of two points are half of their sizes less the distance between them.
    """
    overlap = (n + m - apart) / 2
    return 100 * overlap >= like * (n + m - overlap)


def tree_links(n: np.ndarray, points: np.ndarray, like: int = LIKE) -> Iterator[tuple[int, int]]:
    """Links that join all points that may be similar, as many as it takes and no more."""
    order = np.lexsort((*points.T[:3], n))
    n, points = n[order], points[order].astype(np.int32)
    starts = np.arange(0, len(n), LEAF)
    upper = np.maximum.reduceat(points, starts)
    least, most = np.minimum.reduceat(n, starts), np.maximum.reduceat(n, starts)
    label = np.arange(len(n))
    for leaf, start in enumerate(starts):
        overlap = np.minimum(upper[leaf], upper[leaf:]).sum(1)
        possible = ((100 + like) * overlap >= like * (least[leaf] + least[leaf:])) | (upper[leaf:].max(1) >= 255)
        possible &= 100 * most[leaf] >= like * least[leaf:]
        others = np.concatenate([np.arange(s, min(s + LEAF, len(n))) for s in starts[leaf:][possible]] or [np.zeros(0, int)])
        if (label[others] == label[start]).all():
            continue
        for i in range(start, min(start + LEAF, len(n))):
            far = others[label[others] != label[i]]
            near = far[_may_be_like(n[i], n[far], np.abs(points[far] - points[i]).sum(1), like)]
            for other, at in zip(*np.unique(label[near], return_index=True)):
                yield int(order[i]), int(order[near[at]])
                label[label == other] = label[i]


def _blocks(classes: DataFrame) -> DataFrame:
    """``doc_id, n, counts, block``: classes that share one of their first elements share a block.

    A block has about twice ``RUN_PART`` rows at most, however many classes share an element.
    """
    elements = classes.select("doc_id", F.explode("elements").alias("element"))
    sampled = elements.filter(F.xxhash64("doc_id") % SAMPLE == 0).groupBy("element").count()
    parts = F.ceil(F.col("count") * SAMPLE / RUN_PART).cast("int")
    long = stored(sampled.select(F.col("element").alias("long"), parts.alias("parts")).filter("parts > 2"))
    shared = classes.select("doc_id", "n", "counts", F.explode("elements").alias("element"))
    own = F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts").cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), own)
    met = F.transform(others, lambda other: F.xxhash64("element", F.least(own, other), F.greatest(own, other)))
    block = F.when(F.col("parts").isNull(), F.array("element")).otherwise(met)
    dealt = shared.join(F.broadcast(long), F.col("element") == F.col("long"), "left")
    return dealt.select("doc_id", "n", "counts", F.explode(block).alias("block"))


def _candidates(frames: Iterator[pd.DataFrame], like: int) -> Iterator[pd.DataFrame]:
    """Links between classes that share a block and may be similar; rows come sorted by block."""
    kept = None
    frames = iter(frames)
    while True:
        frame = next(frames, None)
        rows = pd.concat([x for x in (kept, frame) if x is not None]) if kept is not None or frame is not None else None
        if rows is None:
            return
        block = rows["block"].to_numpy()
        # The last run may go on in the next frame.
        end = len(rows) if frame is None else int(np.searchsorted(block, block[-1])) if len(rows) else 0
        kept, rows = (rows.iloc[end:] if frame is not None else None), rows.iloc[:end]
        if len(rows):
            yield _block_links(rows, like)
        if frame is None:
            return


def _block_links(rows: pd.DataFrame, like: int) -> pd.DataFrame:
    block, ids, n = (rows[c].to_numpy() for c in ("block", "doc_id", "n"))
    points = np.frombuffer(b"".join(rows["counts"]), dtype=np.uint8).reshape(-1, GROUPS)
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    lengths = np.diff(np.concatenate([starts, [len(block)]]))
    links = []
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for step in range(1, min(SHORT_RUN, lengths.max())):
        i = np.flatnonzero(short[:-step] & (block[:-step] == block[step:]))
        apart = np.abs(points[i].astype(np.int16) - points[i + step]).sum(1)
        i = i[_may_be_like(n[i], n[i + step], apart, like)]
        links.append(np.stack([ids[i], ids[i + step]], 1))
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        run = slice(start, start + length)
        links.append(ids[run][np.array(list(tree_links(n[run], points[run], like)), dtype=int).reshape(-1, 2)])
    found = np.unique(np.sort(np.concatenate([*links, np.zeros((0, 2), dtype=np.int64)]), axis=1), axis=0)
    return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})


def exact_links(texts: list[str], length: int = SHINGLE, like: int = LIKE) -> np.ndarray:
    """For each text, the first that it is linked with, over one or several exact links."""
    parts = [shingles(batch, length) for batch in batches(texts)]
    sizes = np.cumsum([0] + [len(batch) for batch in batches(texts)])
    text = np.concatenate([t + first for (t, _), first in zip(parts, sizes)])
    _, element, times = np.unique(np.concatenate([f for _, f in parts]), return_inverse=True, return_counts=True)
    n = np.bincount(text, minlength=len(texts))
    shared = times > 1
    column = np.cumsum(shared) - 1
    text, column = text[shared[element]], column[element[shared[element]]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    overlap = np.zeros((len(texts), len(texts)), dtype=np.float32)
    n_shared = int(shared.sum())
    for first in range(0, n_shared, 4096):
        here = slice(*np.searchsorted(column, [first, first + 4096]))
        has = np.zeros((len(texts), min(4096, n_shared - first)), dtype=np.float32)
        has[text[here], column[here] - first] = 1
        overlap += has @ has.T
    overlap = overlap.astype(np.int64)
    linked = (100 * overlap >= like * (n[:, None] + n[None] - overlap)) | np.eye(len(texts), dtype=bool)
    label = np.arange(len(texts))
    while True:
        nearest = np.where(linked, label[None], len(texts)).min(1)
        nearest = nearest[nearest]
        if (nearest == label).all():
            return label
        label = nearest


def _exact_star(members: list[tuple[int, int, str]], length: int, like: int) -> list[tuple[int, int]]:
    """Each id with the first that it is linked with, but for those that are the first."""
    if len(members) < 2:
        return []
    ids = [doc_id for doc_id, _, _ in members]
    firsts = exact_links([text for *_, text in members], length, like)
    return [(ids[i], ids[first]) for i, first in enumerate(firsts) if i != first]


def _finer_links(members: list[tuple[int, int, bytes]], like: int = LIKE) -> list[tuple[int, int]]:
    """Links that join all ids whose sets may be similar by their finer points.

    The longest points have twice as many coordinates as the others at most. Those are folded.
    """
    if len(members) < 2:
        return []
    ids, n, points = zip(*members)
    groups = min(map(len, points))
    folded = np.stack([np.frombuffer(p, dtype=np.uint8).reshape(-1, groups).sum(0, dtype=np.int32) for p in points])
    return [(ids[i], ids[j]) for i, j in tree_links(np.array(n), folded, like)]


def _compared(
    members: DataFrame,
    keys: list[str],
    cost: Column,
    part: int,
    contents: DataFrame,
    links: Callable[[list], list],
    like: int,
) -> DataFrame:
    """The ``links`` within each group of ``members``, which have ``node``, ``n`` and the ``keys`` of a group.

    Groups are cut by size into parts that cost about ``part``. Each pair of parts with similar
    sizes is a unit of work, to which ``contents``, with ``doc_id`` and ``content``, are sent.
    """
    by_size = Window.partitionBy(*keys).orderBy("n", "node").rowsBetween(Window.unboundedPreceding, 0)
    members = stored(members.withColumn("part", F.floor(F.sum(cost).over(by_size) / part).cast("int")))
    parts = members.groupBy(*keys, "part").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    smaller = parts.select(*keys, F.col("part").alias("one"), F.col("most").alias("most_of_one"))
    larger = parts.select(*keys, F.col("part").alias("two"), F.col("least").alias("least_of_two"))
    pairs = smaller.join(larger, keys).filter(
        (F.col("one") <= F.col("two")) & (100 * F.col("most_of_one") >= like * F.col("least_of_two"))
    )
    sides = pairs.select(*keys, "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("part"))
    units = contents.join(members, F.col("doc_id") == F.col("node")).join(sides, [*keys, "part"])
    unit_keys = [*keys, "one", "two"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within each unit; its rows come one after the other, perhaps in several frames."""
        key, held = None, []
        for frame in frames:
            found = []
            for *unit, doc_id, n, content in zip(*(frame[c].tolist() for c in frame.columns)):
                if unit != key:
                    found += links(held)
                    key, held = unit, []
                held.append((doc_id, n, content))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(links(held), columns=["a", "b"], dtype="int64")

    dealt = units.select(*unit_keys, "doc_id", "n", "content").repartition(*unit_keys).sortWithinPartitions(*unit_keys)
    return dealt.mapInPandas(compare, "a long, b long")


def _refined(candidates: DataFrame, classes: DataFrame, like: int) -> DataFrame:
    """Candidate groups in which long texts are joined by their finer points only."""
    sized = candidates.join(classes.select("doc_id", "n", "levels"), F.col("node") == F.col("doc_id"))
    members = stored(sized.select("node", "component", "n", F.explode("levels").alias("level")))
    short = members.filter(F.col("level") == GROUPS).select(F.col("node").alias("a"), F.col("component").alias("b"))
    long = members.filter(F.col("level") > GROUPS)
    points = classes.filter(F.octet_length("finer") > 0).select("doc_id", F.col("finer").alias("content"))
    links = partial(_finer_links, like=like)
    return components(
        short.union(_compared(long, ["component", "level"], F.col("n"), POINTS_PART, points, links, like))
    )


def _verified(documents: DataFrame, candidates: DataFrame, sizes: DataFrame, length: int, like: int) -> DataFrame:
    """Exact links between the classes of each candidate group."""
    members = candidates.join(sizes, F.col("node") == F.col("doc_id")).select("node", "component", "n")
    known = bit_set(candidates.select(F.xxhash64("node").alias("key")), "key", FILTER_BITS)
    likely = documents.filter(may_contain(known, F.xxhash64("doc_id"), FILTER_BITS))
    texts = likely.select("doc_id", F.col("text").alias("content"))
    links = partial(_exact_star, length=length, like=like)
    return _compared(members, ["component"], F.col("n") + CLASS_COST, PART, texts, links, like)


def near_duplicates(documents: DataFrame, length: int = SHINGLE, like: int = LIKE) -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id``, the smallest id reachable by links.

    Documents are linked if their sets of shingles of ``length`` words have a similarity of
    ``like`` hundredths, 50 to 100, or more.
    Texts without words, NULL included, have no shingles and no links. Rows that repeat an id
    count as one document with links of each. A row without id has no component.
    """
    points = stored(_points(documents, _common_slots(documents, length), length, like))
    with_id = points.filter(F.col("doc_id").isNotNull() & (F.col("n") > 0))
    first = F.min(F.struct("doc_id", "n", "counts", "elements", "finer", "levels")).alias("first")
    classes = stored(with_id.groupBy("a", "b").agg(first).select("a", "b", "first.*"))
    blocks = _blocks(classes).repartition("block").sortWithinPartitions("block", "n")
    candidates = components(blocks.mapInPandas(partial(_candidates, like=like), "a long, b long"))
    links = _verified(documents, _refined(candidates, classes, like), classes.select("doc_id", "n"), length, like)
    linked = components(links)
    of_class = classes.select("a", "b", F.col("doc_id").alias("first_id")).join(
        linked, F.col("first_id") == F.col("node"), "left"
    )
    joined = points.select("doc_id", "n", "a", "b").join(
        of_class.select("a", "b", F.coalesce("component", "first_id").alias("component")), ["a", "b"], "left"
    )
    return joined.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, length: int = SHINGLE, like: int = LIKE) -> DataFrame:
    """The row of each linked group with the smallest id, unchanged, and all rows without links.

    The list of the others is stored first, so Spark knows its size and shuffles the texts only
    if it is long.
    """
    groups = near_duplicates(documents, length, like)
    others = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_id")).distinct()
    others = stored(others)
    return documents.join(others, documents["doc_id"] == others["_id"], "left_anti")
