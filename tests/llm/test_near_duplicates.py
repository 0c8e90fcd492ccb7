"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from buzzline.llm import near_duplicates as nd
from tests.llm.conftest import random_text


def shingle_set(text: str | None, length: int = 3) -> frozenset:
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))) if w else frozenset()


def all_pairs(texts: list[str | None], length: int = 3, like: int = 90) -> list[int]:
    sets = [shingle_set(t, length) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= like * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.fixture(scope="module")
def copies(texts) -> list[str | None]:
    """Besides the odd texts, one hot passage and edited copies near the limit of similarity."""
    rng = random.Random(9)
    line = random_text(rng, 12)
    made = [f"{line} {random_text(rng, 40)}" for _ in range(60)]
    for size in (40, 120, 400, 2_200, 4_300):
        base = random_text(rng, size, 10_000).split()
        for edits in range(1, 8):
            for _ in range(6):
                changed = list(base)
                for _ in range(edits * size // 160 + 1):
                    changed[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
                made.append(" ".join(changed))
    # A chain of long texts, each linked with the next, over sizes compared at different levels.
    chain = random_text(rng, 4_600, 10_000).split()
    made += [" ".join(chain[:size]) for size in range(1_800, 4_600, 150)]
    return [*texts, *made, *made[:5]]


@pytest.mark.parametrize("length, like, run_part", [(3, 90, nd.RUN_PART), (5, 80, 4)])
def test_equals_comparison_of_all_pairs(spark, copies, monkeypatch, length, like, run_part):
    monkeypatch.setattr(nd, "RUN_PART", run_part)
    monkeypatch.setattr(nd, "SAMPLE", 1)
    documents = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(documents, length, like).collect()}
    want = all_pairs(copies, length, like)
    assert got == {i: (len(shingle_set(t, length)), want[i]) for i, t in enumerate(copies)}


def test_blocks_stay_small_when_all_classes_share_an_element(spark, monkeypatch):
    monkeypatch.setattr(nd, "RUN_PART", 50)
    monkeypatch.setattr(nd, "SAMPLE", 1)
    rows = [(i, 9, b"", [7, 1_000 + i // 2]) for i in range(600)]
    classes = spark.createDataFrame(rows, "doc_id long, n long, counts binary, elements array<long>")
    blocks = {}
    for row in nd._blocks(classes).collect():
        blocks.setdefault(row.block, set()).add(row.doc_id)
    assert max(map(len, blocks.values())) < 200
    assert {(i, j) for ids in blocks.values() for i in ids for j in ids} == {(i, j) for i in range(600) for j in range(600)}


def test_tree_links_join_all_that_may_be_similar():
    rng = np.random.default_rng(1)
    centres = rng.poisson(6, (12, nd.GROUPS))
    points = np.maximum(0, centres[rng.integers(0, 12, 500)] + rng.integers(-1, 2, (500, nd.GROUPS)) * (rng.random((500, nd.GROUPS)) < 0.2))
    n = points.sum(1)

    def groups(links) -> list[int]:
        label = list(range(len(n)))
        for i, j in links:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
        return label

    near = [(i, j) for i in range(500) for j in range(i) if nd._may_be_like(n[i], n[j], np.abs(points[i] - points[j]).sum())]
    found = list(nd.tree_links(n, points))
    assert groups(found) == groups(near) and len(found) < len(n)


def test_finer_points_part_long_texts_without_much_in_common():
    rng = np.random.default_rng(2)
    common, sets = rng.integers(0, 1 << 63, 1_000, dtype=np.uint64), []
    for _ in range(20):
        own = rng.integers(0, 1 << 63, 6_000, dtype=np.uint64)
        sets += [np.concatenate([common, own]), np.concatenate([common, own[:-200]])]
    members = [(i, len(found), nd._finer_point(found)) for i, found in enumerate(sets)]
    assert {tuple(sorted(link)) for link in nd._finer_links(members)} == {(i, i + 1) for i in range(0, 40, 2)}


def test_drop_keeps_one_of_each_group(spark, documents, nothing):
    kept = nd.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() - 2
    assert nd.near_duplicates(nothing).count() == 0


def test_training_data_keeps_no_copies_with_scattered_edits(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [f"e{i}" if i % 50 == 25 else w for i, w in enumerate(words)]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert nd.drop_near_duplicates(documents).count() == 2
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()] == [1]
