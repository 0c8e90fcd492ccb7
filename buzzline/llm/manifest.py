"""A Merkle manifest of a document table: one root digest, and a proof for every row.

The rows of a source, ordered by id, are the leaves of a tree whose nodes hash up to ``FANOUT``
children; the roots of all sources, ordered by name, form a tree of the same kind. Nodes are kept
as records from their digest to those of their children. A proof is found from the root down:
at each record the digit of the leaf's rank picks one child, and the digests of the others are
collected. Rows share the way down for as long as their digits agree, so the descent handles
every node once, and no task or record grows with the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.llm.stored import stored

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Digests before and after the chosen one among the children of a record.
SIBLINGS = "array<struct<left: string, right: string>>"


def sha256(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    return sha256(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their place in their ``tree`` by ``order``, and ``size``, the rows of the tree.

    Rows are dealt out by ranges of all these columns, so a large tree spreads over many tasks;
    a place is the place in its range plus the rows in the ranges before it.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of these ids are the number of the range, the lower 33 count its rows.
    placed = stored(spread.withColumn("at", F.monotonically_increasing_id())).withColumn("range", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy("tree", "range")
        .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
        .select(
            "tree",
            "range",
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("size"),
        )
    )
    return placed.join(ranges, ["tree", "range"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _run_of(rank: str) -> Column:
    return F.floor(F.col(rank) / FANOUT).alias("rank")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The levels of all trees, from the given nodes up: ``tree, size, rank, digest, children``.

    ``size`` stays that of the lowest level, so it tells on which level a tree has its root.
    """
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while FANOUT ** (len(levels) - 1) < largest:
        grows = levels[-1].filter(F.col("size") > FANOUT ** (len(levels) - 1))
        runs = grows.groupBy("tree", "size", _run_of("rank")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children")
        )
        levels.append(stored(runs.withColumn("digest", sha256(F.array_join("children", "")))))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree: ``tree, height, digest``."""
    found = [
        level.filter(F.col("size") <= FANOUT**height).select("tree", F.lit(height).alias("height"), "digest")
        for height, level in enumerate(levels)
    ]
    roots = found[0]
    for more in found[1:]:
        roots = roots.unionByName(more)
    # A higher level has only the trees that have outgrown the level below.
    return roots


def _beside(children: str, place: str) -> Column:
    """The digests left and right of the child at ``place``."""
    left = F.slice(children, F.lit(1), F.col(place))
    right = F.slice(children, F.col(place) + 2, F.lit(FANOUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """From ``roots`` to the nodes of the lowest level, looking up each digest's children.

    ``roots`` has a ``path`` for what lies above them. A node's path is that of its parent and
    the digests beside the node. Other columns of ``roots`` are handed down.
    """
    here = None
    for height in reversed(range(len(levels))):
        arrived = roots.filter(F.col("height") == height).drop("height").withColumn("rank", F.lit(0).cast("bigint"))
        if here is not None:
            records = levels[height + 1].select("digest", "children").dropDuplicates(["digest"])
            kept = [c for c in here.columns if c not in ("digest", "rank", "path")]
            opened = here.join(records, "digest").select("*", F.posexplode("children").alias("digit", "child"))
            children = opened.select(
                *kept,
                F.col("child").alias("digest"),
                (F.col("rank") * FANOUT + F.col("digit")).alias("rank"),
                F.concat("path", F.array(_beside("children", "digit"))).alias("path"),
            )
            arrived = arrived.unionByName(children)
        here = arrived
    return here


@dataclass
class Manifest:
    """``runs`` has the leaves of each lowest node, ``levels`` the nodes of every source's tree and
    ``top`` those of the tree over all sources."""

    runs: DataFrame
    levels: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole table; None if it has no rows."""
        found = _roots(self.top).first()
        return found.digest if found else None

    def proofs(self) -> DataFrame:
        """Per row: ``doc_id, leaf, presented, subroot, root, siblings``.

        ``siblings`` has, from the leaf up to the root, the digests left and right of the way.
        """
        top = _descend(self.top, _roots(self.top).withColumn("root", F.col("digest")).withColumn("path", F.array().cast(SIBLINGS)))
        # The nodes that the upper tree ends in are the sources' roots, found by their place.
        places = self.top[0].select("rank", F.col("source_tree").alias("tree"))
        above = top.join(places, "rank").select(places["tree"], "root", "path")
        starts = _roots(self.levels).withColumn("subroot", F.col("digest")).join(above, "tree")
        ways = _descend(self.levels, starts).select("tree", "rank", "subroot", "root", "path")
        leaves = (
            self.runs.join(ways, ["tree", "rank"])
            .withColumn("digests", F.col("members.leaf"))
            .select("*", F.posexplode("members").alias("digit", "member"))
        )
        # A source with a single row has no node above it: the leaf is its root.
        own = F.when(F.col("n_leaves") > 1, F.array(_beside("digests", "digit"))).otherwise(F.array().cast(SIBLINGS))
        return leaves.select(
            "member.doc_id",
            "member.leaf",
            "member.presented",
            "subroot",
            "root",
            F.concat(own, F.reverse("path")).alias("siblings"),
        )


def build(documents: DataFrame, presented: Column | None = None) -> Manifest:
    """The manifest of ``documents``, over the columns ``FIELDS``; other columns are ignored.

    ``presented`` is the digest of each row as someone else holds it, for ``Manifest.proofs`` to
    hand on and ``folded`` to check; by default the row's own. NULL values of any column have a
    digest of their own. The NULL source comes first and rows without an id come first in their
    source. Repeated rows are leaves of their own, side by side. An empty table has no root.
    """
    leaf = row_digest(*[F.col(c) for c in FIELDS])
    rows = documents.select(
        # No source's name can be taken for a missing one, and names keep their order.
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
        "doc_id",
        leaf.alias("leaf"),
        F.coalesce(leaf if presented is None else presented, F.lit("")).alias("presented"),
    )
    leaves = _numbered(rows, ["doc_id", "leaf", "presented"])
    members = F.array_sort(F.collect_list(F.struct("rank", "doc_id", "leaf", "presented")))
    runs = leaves.groupBy("tree", F.col("size").alias("n_leaves"), _run_of("rank")).agg(members.alias("members"))
    digest = F.when(F.col("n_leaves") > 1, sha256(F.array_join("members.leaf", ""))).otherwise(F.col("members")[0]["leaf"])
    runs = stored(runs.withColumn("digest", digest))
    levels = _climb(runs.select("tree", F.ceil(F.col("n_leaves") / FANOUT).alias("size"), "rank", "digest"))
    sources = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    return Manifest(runs, levels, _climb(stored(_numbered(sources, ["source_tree"]))))


def joined(siblings: str) -> Column:
    """The digests of a proof as one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "")


def folded(leaf: str, siblings: str) -> Column:
    """The root that ``leaf`` leads to with the ``siblings`` of a proof."""
    return F.aggregate(siblings, F.col(leaf), lambda digest, s: sha256(s["left"], digest, s["right"]))
