"""Connected components of links that differ between two runs of their plan."""

from __future__ import annotations

import numpy as np
import pandas as pd

from buzzline.llm.components import components


def test_links_whose_direction_changes_with_each_run(spark):
    def either_way(frames):
        rng = np.random.default_rng()
        for frame in frames:
            pairs = rng.permuted(np.stack([2 * frame["id"], 2 * frame["id"] + 1], 1), axis=1)
            yield pd.DataFrame(pairs, columns=["a", "b"])

    found = components(spark.range(200).mapInPandas(either_way, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: i - i % 2 for i in range(400)}
