"""Manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from buzzline.llm import manifest

COLUMNS = "text string, doc_id long, lang string, source string, n_chars long, root string, rank int, digest double"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``digests``, and for each what lies left and right of its way up."""
    ways = [[] for _ in digests]
    level = [(digest, [i]) for i, digest in enumerate(digests)]
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1 :])))
        level = [(sha(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], ways


def proofs(rows) -> list[tuple]:
    sources = {}
    for row in rows:
        sources.setdefault(row.source, []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        leaves = sorted((r.doc_id is not None, r.doc_id or 0, leaf(r)) for r in sources[name])
        trees.append((leaves, *tree([digest for _, _, digest in leaves])))
    root, tops = tree([subroot for _, subroot, _ in trees])
    return sorted(
        (str(doc_id if known else None), digest, subroot, root, way + top)
        for (leaves, subroot, ways), top in zip(trees, tops)
        for (known, doc_id, digest), way in zip(leaves, ways)
    )


@pytest.fixture(scope="module")
def table(spark):
    """Sources of 1 to 600 rows, names that sort bytewise, NULLs everywhere and repeated rows."""
    rows = [(f"Text {i}", i * 7 % 601, "en", "many", i, "x", 1, 0.5) for i in range(600)]
    rows += [("One", 5, "de", f"s{i}", None, None, None, None) for i in range(20)]
    rows += [(None, None, None, None, None, None, None, None)] * 3 + [("", 1, "", "", 0, "", 0, 0.0)] * 18
    rows += [("é", 2, "fr", "É", 1, "", 0, 0.0), ("z" * 70_000, 3, "fr", "\U0001f600", 70_000, "", 0, 0.0)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def test_proofs_equal_those_of_plain_trees(table):
    found = manifest.build(table).proofs().collect()
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in found)
    assert got == proofs(table.collect())


def test_only_rows_as_recorded_lead_to_the_root(table):
    changed = F.col("doc_id") % 3 == 0
    text = F.when(changed, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    presented = manifest.row_digest(*[text if c == "text" else F.col(c) for c in manifest.FIELDS])
    built = manifest.build(table, presented)
    found = built.proofs().select("*", (manifest.folded("presented", "siblings") == F.col("root")).alias("holds"))
    assert {(r.doc_id is not None and r.doc_id % 3 == 0, r.holds) for r in found.collect()} == {(True, False), (False, True)}
    assert built.root() == found.first().root


def test_small_tables(spark, table, nothing):
    one = table.filter("source = 's3'")
    (row,) = manifest.build(one).proofs().collect()
    assert row.leaf == row.subroot == row.root and row.siblings == []
    empty = manifest.build(nothing)
    assert empty.root() is None and empty.proofs().count() == 0
