"""Give each row the text of the row that follows it by id, over any number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.llm.stored import stored

# Ranges for each shuffle partition of the session, however many rows there are.
RANGES_PER_PARTITION = 4


def _range_of(key: Column, bounds: Column, n_bounds: int) -> Column:
    """The position in the sorted array ``bounds`` of the last value up to ``key``, by bisection."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n_bounds.bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= key, at + step).otherwise(at)
    )


def with_next(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` from the row after it by ``order``; after the last comes the first.

    Rows are dealt to a fixed number of ranges by quantiles of ``order``, and the first rows of
    each range are also given to the range before, so every row meets its successor and is
    shuffled once. A range is sorted on disk if need be; the plan doesn't grow with the rows. NULL comes first; ties are ordered by ``columns``.
    """
    spark = rows.sparkSession
    key = F.coalesce(F.col(order).cast("bigint"), F.lit(-(1 << 63)))
    n_ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.split(F.lit(",".join(str(i / n_ranges) for i in range(n_ranges))), ",").cast("array<double>")
    quantiles = F.percentile_approx(key, shares, F.lit(max(10_000, 10 * n_ranges)))
    bounds = stored(rows.agg(F.array_sort(F.array_distinct(quantiles)).alias("bounds"))).scalar()

    # Lambdas can't hold a subquery, only a column with its value.
    held = rows.withColumn("_key", key).withColumn("_bounds", bounds)
    dealt = held.withColumn("_range", _range_of(F.col("_key"), F.col("_bounds"), n_ranges))
    home = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("_range") - 1, F.size("_bounds")).alias("range"), F.lit(True).alias("guest"))
    starts = F.col("_key") == F.get("_bounds", F.col("_range"))
    placed = dealt.withColumn("_place", F.explode(F.when(starts, F.array(home, before)).otherwise(F.array(home))))
    order_by = Window.partitionBy("_place.range").orderBy("_place.guest", "_key", *columns)
    return (
        placed.select("*", *[F.lead(c).over(order_by).alias(f"next_{c}") for c in columns])
        .filter(~F.col("_place.guest"))
        .drop("_key", "_bounds", "_range", "_place")
    )
