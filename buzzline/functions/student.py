"""Probabilities of Student's t distribution, which Spark doesn't offer."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 300


def _beta_fraction(a: np.ndarray, b: float, x: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function, by the modified Lentz method."""
    tiny = 1e-300
    c, d = np.ones_like(x), 1 - (a + b) * x / (a + 1)
    d = 1 / np.where(np.abs(d) < tiny, tiny, d)
    value = d.copy()
    for m in range(1, STEPS):
        for part in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + part * d
            c = 1 + part / c
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = np.where(np.abs(c) < tiny, tiny, c)
            value = value * d * c
        if np.all(np.abs(d * c - 1) < 1e-15):
            break
    return value


def _incomplete_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta function of ``x``; ``y`` is ``1 - x``."""
    gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        front = np.exp(gamma(a + b) - gamma(a) - gamma(b) + a * np.log(x) + b * np.log(y))
    low = x < (a + 1) / (a + b + 2)
    return np.where(low, front * _beta_fraction(a, b, x) / a, 1 - front * _beta_fraction(b, a, y) / b)


def two_sided(t: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """The probability of a value at least as far from 0 as ``t``."""
    square = t * t
    x, y = degrees / (degrees + square), square / (degrees + square)
    return _incomplete_beta(degrees / 2, np.full_like(x, 0.5), x, y)


def two_sided_p(t: Column, degrees: Column) -> Column:
    """``two_sided`` as a column; NULL where ``t`` is NULL."""

    @F.pandas_udf("double")
    def p(values: pd.Series, freedom: pd.Series) -> pd.Series:
        known = values.notna()
        found = pd.Series(np.nan, index=values.index)
        if known.any():
            found[known] = two_sided(values[known].to_numpy(float), freedom[known].to_numpy(float))
        return found.astype(object).where(known, None)

    return p(t, degrees.cast("double"))
