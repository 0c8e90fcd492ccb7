"""Intermediate tables that outlive the executors which made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from buzzline.session import fresh_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder under the cluster's shared folder, and read back.

    Later reads need neither the plan behind it nor the executors that ran it.
    """
    path = fresh_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
