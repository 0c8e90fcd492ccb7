"""Number rows in a global order without bringing them together in one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.sinks.tables import stored

PLACE = "_place"


@dataclass
class Ordered:
    """``rows`` with their ``rank`` from 1, in ranges (``range``) that follow each other in the order."""

    rows: DataFrame

    def least_from_here(self, value: Column, name: str) -> DataFrame:
        """``rows`` with the least ``value`` among each row and all that follow it."""
        rows = self.rows.withColumn(name, value)
        onwards = Window.partitionBy("range").orderBy("rank").rowsBetween(0, Window.unboundedFollowing)
        # One row for each range, so this window is small.
        later = Window.orderBy("range").rowsBetween(1, Window.unboundedFollowing)
        ranges = rows.groupBy("range").agg(F.min(name).alias("_least"))
        ranges = ranges.select("range", F.min("_least").over(later).alias("_later"))
        found = rows.withColumn(name, F.min(name).over(onwards)).join(ranges, "range")
        return found.withColumn(name, F.least(name, "_later")).drop("_later")


def ordered(df: DataFrame, *order: str) -> Ordered:
    """Number the rows of ``df`` by ``order``; ties are numbered in any order."""
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of these ids are the number of the range, the lower 33 count its rows.
    placed = stored(spread.withColumn(PLACE, F.monotonically_increasing_id()))
    placed = placed.withColumn("range", F.shiftright(PLACE, 33))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("range").agg(F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first"))
    ranges = ranges.select("range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return Ordered(placed.join(ranges, "range").withColumn("rank", F.col(PLACE) + F.col("_shift")).drop(PLACE, "_shift"))
