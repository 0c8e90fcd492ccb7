"""Merge repeated crawls of the same entity into one current row.

A crawler fetches a post or comment several times; the current row of an id is chosen by
an ordering (for example latest ``retrieved_utc`` first, then a tie-break on the other
columns). The choice is made with a grouped ``min`` over a struct whose leading fields are
the ordering, which Spark aggregates map-side before the shuffle: a hot id that holds a
third of all rows still reaches the reducer as one partial row per input partition,
unlike a window ``row_number`` that would shuffle and sort every row of that id in one
task. Because the result depends only on the set of rows, merging crawl batches in any
order, or twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorts last in ascending order; stands in for a missing retrieval time.
_LONG_MAX = 9223372036854775807


def latest_first(ts: str = "retrieved_utc") -> Column:
    """Ordering field that puts the latest timestamp first (NULL last)."""
    return F.coalesce(-F.unix_micros(F.col(ts)), F.lit(_LONG_MAX))


def pick_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, NULLs first).

    ``order`` has expressions, then names of carried columns. ``columns`` are carried from the
    chosen row; those not named break the remaining ties, so the choice is deterministic. A
    column that is both ordered by and carried takes part once, so long texts aren't doubled.
    """
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order) if not isinstance(o, str)]
    named = [o for o in order if isinstance(o, str) and o not in keys]
    carried = [F.col(c).alias(c) for c in [*named, *(c for c in columns if c not in keys and c not in named)]]
    best = df.groupBy(*keys).agg(F.min(F.struct(*ordering, *carried)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in keys])


def current_posts(raw: DataFrame) -> DataFrame:
    """Current row per non-NULL post id: latest retrieval, then the smallest columns."""
    return pick_first(
        raw.filter(F.col("id").isNotNull()),
        ["id"],
        [
            latest_first(),
            "title",
            "selftext",
            "score",
            "created_utc",
            "community",
        ],
        [c for c in raw.columns],
    )


def current_comments(raw: DataFrame) -> DataFrame:
    """Current row per non-NULL comment id: latest retrieval, then the smallest columns."""
    return pick_first(
        raw.filter(F.col("id").isNotNull()),
        ["id"],
        [
            latest_first(),
            "body",
            "score",
            "created_utc",
            "permalink",
        ],
        [c for c in raw.columns],
    )
