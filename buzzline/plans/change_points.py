"""Find the days on which a series moved to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzline.plans.trends import per_date_values

LEAST_VALUES = 14


def best_cuts(values: np.ndarray, least: int = LEAST_VALUES) -> list[int]:
    """Where the segments of the cheapest cut start.

    A segment costs the sum of its squared distances from its mean and a penalty, the variance of
    all values times the logarithm of their number. The cheapest way to end a segment at each
    place is built on those to end one before it.
    """
    n = len(values)
    if n < 2 * least or values.min() == values.max():
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
    penalty = squares[-1] / n * math.log(n)
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = 0.0
    for end in range(least, n + 1):
        begins = np.arange(end - least + 1)
        spread = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        total = cost[begins] + spread + penalty
        start[end] = np.argmin(total)
        cost[end] = total[start[end]]
    cuts, end = [], n
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def trend_change_points(
    series: DataFrame, daily: DataFrame, overall: DataFrame, least_values: int = LEAST_VALUES
) -> DataFrame:
    """Segments of each series between its changes of level: the cut with the least cost of all.

    Columns: keyword, geo, start_date, end_date, n_days, mean_value. Days without a value are
    skipped; a segment has at least ``least_values`` of them. A series has one value for each day of
    the calendar at most, so it is cut as a whole.
    """

    def segments(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("date", ignore_index=True)
        values = part["value"].to_numpy(float)
        cuts = best_cuts(values, least_values)
        ends = [*cuts[1:], len(values)]
        return pd.DataFrame(
            {
                "keyword": part["keyword"][0],
                "geo": part["geo"][0],
                "start_date": part["date"][cuts].to_numpy(),
                "end_date": part["date"][[end - 1 for end in ends]].to_numpy(),
                "n_days": np.diff([*cuts, len(values)]),
                "mean_value": [values[a:b].mean() for a, b in zip(cuts, ends)],
            }
        )

    known = per_date_values(series, daily, overall).filter(F.col("value").isNotNull())
    return known.groupBy("keyword", "geo").applyInPandas(
        segments, "keyword string, geo string, start_date date, end_date date, n_days bigint, mean_value double"
    )
