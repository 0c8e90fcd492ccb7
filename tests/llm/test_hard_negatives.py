"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from buzzline.llm import hard_negatives

COLUMNS = "vector array<int>, vec_id long, label int, score string, rank int"


def all_pairs(rows: list[tuple], every: int) -> list[tuple]:
    usable = list({(i, label, tuple(v)) for v, i, label in rows if None not in (v, i, label)})
    width = max(len(v) for *_, v in usable)
    ids, labels = (np.array(x, dtype=np.int64) for x in list(zip(*usable))[:2])
    vectors = np.array([v + (0,) * (width - len(v)) for *_, v in usable], dtype=np.int64)
    found = []
    for anchor in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and ids[i] != ids[anchor]][:5]:
            most = scores[positive]
            near = [i for i in order if labels[i] != labels[anchor] and 80 * most <= 100 * scores[i] <= 100 * most][:5]
            found += [(ids[anchor], ids[positive], n + 1, ids[i], most, scores[i]) for n, i in enumerate(near)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clusters, so that ranges narrow; many equal vectors; lengths from zero to very large; odd rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 100, (12, 16))
    vectors = [centres[i % 12] + rng.normal(0, 3, 16) for i in range(700)]
    vectors += [centres[3]] * 150 + [rng.normal(0, 100, 16) * 10.0 ** (i % 6) for i in range(200)] + [np.zeros(16)] * 5
    found = [(np.floor(v).astype(int).tolist(), i, int(rng.integers(3))) for i, v in enumerate(vectors)]
    found += [(None, 2000, 1), ([1] * 16, None, 1), ([1] * 16, 2010, None), ([5, 7], 2020, 1), ([], 2030, 2)]
    return found + found[10:14] + found[10:12]


def test_equals_a_search_of_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    table = spark.createDataFrame([(*r, "x", 9) for r in rows], COLUMNS).repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    want = all_pairs(rows, 10)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == want


def test_narrow_ranges_lose_no_row():
    rng = np.random.default_rng(1)
    vectors = np.floor(np.concatenate([rng.normal(c, 1, (200, 8)) for c in rng.normal(0, 50, (10, 8))])).astype(int)
    table = pd.DataFrame({"vec_id": np.arange(len(vectors)), "label": 0, "vector": list(vectors)})
    frame = next(hard_negatives._pack(iter([table])))
    bucket = hard_negatives.Bucket(next(frame.itertuples()))
    anchors = hard_negatives.Anchors(np.arange(50), np.zeros(50), vectors[:2000:40])
    scores = anchors.vectors @ vectors.T
    least = np.sort(scores, axis=1)[:, -20]
    anchor, row, found = bucket.reaching(anchors, least, same_label=True)
    assert sorted(zip(anchor, row)) == sorted(zip(*np.nonzero(scores >= least[:, None])))
    assert (found == scores[anchor, row]).all()


def test_without_anchors_or_rows(spark, rows):
    table = spark.createDataFrame([(*r, "x", 9) for r in rows], COLUMNS)
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_components_are_rounded_down(spark):
    table = spark.sql("select explode(array(array(0.5f, -0.001f), array(1f, null), array(1f, float('nan')), array(1f, float('inf')), null)) as v")
    assert [r[0] for r in table.select(hard_negatives.quantised(F.col("v"))).collect()] == [[128, -1], None, None, None, None]
