"""File outputs of the two jobs: pair CSVs and the indexed adjusted-trend CSV."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzline.plans import linking, trends
from buzzline.session import shared_dir
from buzzline.sinks import write_csv, write_indexed_csv, write_portable_csv


def read_csv_back(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """Read a written CSV folder back as text columns (for checks and previews).

    ``escape`` is '"' for the portable dialect and a backslash for Spark's default one.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", escape)
        .csv(path)
    )


def export_pairs(
    pairs: DataFrame, spark_csv: str, portable_csv: str, preview_rows: int = 20, single_file: bool = False
) -> DataFrame:
    """Write the pairs twice (Spark's CSV dialect, portable dialect) and return a preview.

    The pairs are persisted so the two writes and the preview share one evaluation of
    the join; blocks spill to disk when memory is short and are recomputed from the
    inputs if an executor is lost.
    """
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(pairs, spark_csv)
        write_portable_csv(pairs, portable_csv, single_file)
        preview = linking.preview_pairs(pairs, preview_rows).collect()
    finally:
        pairs.unpersist()
    return pairs.sparkSession.createDataFrame(preview, pairs.schema)


def export_pairs_portable_csv(
    posts_raw: DataFrame, comments_raw: DataFrame, path: str, single_file: bool = False
) -> str:
    """Write the 24-hour pairs as CSV in the portable dialect; returns the folder."""
    write_portable_csv(linking.link_posts_comments(posts_raw, comments_raw), path, single_file)
    return path


def table_index(rows: DataFrame, series_order: list[str]) -> DataFrame:
    """Replace per-series ``row_index`` with a 0-based index over the whole table.

    Series are laid end to end in ``series_order``; each series' offset is the running row
    count of the series before it. Series are dealt to ranges, so a running count covers either
    the series of one range or the totals of all ranges, never all series at once. Ranges are
    checkpointed, since their bounds are sampled and must not move between the two counts.
    """
    shared_dir(rows.sparkSession)
    counts = rows.groupBy(*series_order).agg(F.count(F.lit(1)).alias("_n"))
    ranges = counts.repartitionByRange(*series_order).withColumn("_range", F.spark_partition_id()).checkpoint()

    def rows_before(window) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = ranges.groupBy("_range").agg(F.sum("_n").alias("_n"))
    starts = totals.select("_range", rows_before(Window.orderBy("_range")).alias("_start"))
    within = ranges.withColumn("_before", rows_before(Window.partitionBy("_range").orderBy(*series_order)))
    offsets = within.join(starts, "_range").select(*series_order, (F.col("_start") + F.col("_before")).alias("_offset"))
    # By their compressed size the rows may seem small enough to be sent to every task; the offsets are smaller.
    return rows.join(offsets.hint("shuffle_hash"), series_order).withColumn(
        "index", F.col("_offset") + F.col("row_index")
    ).drop("_offset")


def export_adjusted_trends_csv(
    series: DataFrame, daily: DataFrame, overall: DataFrame, path: str, single_file: bool = False
) -> bool:
    """Write the adjusted series with a leading unnamed index; nothing when empty.

    Returns whether anything was written.
    """
    adjusted = trends.build_adjusted_trends(series, daily, overall)
    indexed = table_index(adjusted, ["keyword", "geo"]).select(
        "index", "keyword", "geo", "date", "adjusted_value"
    )
    return write_indexed_csv(indexed, path, "index", single_file)
