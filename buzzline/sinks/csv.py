"""CSV writers.

* ``write_csv`` replaces a folder with header CSV parts written in parallel.
* ``write_portable_csv`` uses the dialect that single-machine tools read back unchanged:
  quotes doubled inside quoted fields, '' written as an empty field, text not trimmed,
  and times as ``yyyy-MM-dd HH:mm:ss`` in UTC.
* ``write_indexed_csv`` puts an unnamed 0-based row index first and writes nothing at
  all for an empty result, leaving whatever the target holds.

Each writes a single file on request, for tools that can't read a folder. One task then writes
all rows, after a shuffle so that the plan above stays parallel.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An indexed table has a part for each so many rows, up to the session's number of shuffle partitions.
ROWS_PER_PART = 1_000

PORTABLE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def _parts(df: DataFrame, single_file: bool) -> DataFrame:
    return df.repartition(1) if single_file else df


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV in Spark's default dialect."""
    _parts(df, single_file).write.mode("overwrite").option("header", "true").csv(path)


def write_portable_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV in the portable dialect."""
    writer = _parts(df, single_file).write.mode("overwrite")
    for key, value in PORTABLE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def write_indexed_csv(df: DataFrame, path: str, index_col: str, single_file: bool = False) -> bool:
    """Write ``df`` as portable CSV ordered by ``index_col``, renamed to '' and first.

    Returns False, writing nothing, when ``df`` has no rows. The parts, in the order of their
    names, hold consecutive ranges of the index. Their number is given, because adaptive execution
    would sort rows that compress well in one task.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = df.count()
        if not n_rows:
            return False
        rest = [c for c in df.columns if c != index_col]
        most = 1 if single_file else int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_parts = min(most, math.ceil(n_rows / ROWS_PER_PART))
        ordered = df.repartitionByRange(n_parts, index_col).sortWithinPartitions(index_col)
        write_portable_csv(ordered.select(F.col(index_col).alias(""), *rest), path)
        return True
    finally:
        df.unpersist()
