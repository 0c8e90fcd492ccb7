"""Read search-interest extracts landed as CSV files into the long trend tables.

The service returns one wide table per request: a ``date`` column, one column named
after each keyword, and an ``isPartial`` flag. Extracts land as files in partitioned
folders, for example ``daily/geo=US/window_start=2020-01-01/part.csv``. Reading them is one
scan over every file (no loop over windows). A file holds one extract, or those of one series with
their timeframe in a column, so it is read as one record and its rows never leave the task: the
partition folders become columns, the keyword columns are unpivoted to ``(keyword, value)``, and
``line_no`` numbers the rows in source order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzline.functions import bad_extract_row, interest_value, iso_day

# Columns of a wide extract that are not keywords.
DATE_COLUMN = "date"
PARTIAL_COLUMN = "isPartial"
# In files of several extracts: the timeframe of the extract that a row belongs to.
TIMEFRAME_COLUMN = "extractTimeframe"
EXTRACT_FILES = "*.{csv,txt}"
# A line of CSV, which may hold line breaks inside quotes.
LINE_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
# What identifies an extract.
EXTRACT = ["kind", "keyword", "geo", "timeframe"]


def _fields(line: Column) -> Column:
    """The fields of a CSV line, unquoted; an empty one is NULL."""
    # A comma separates fields if the quotes after it pair up.
    parts = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    plain = F.transform(parts, lambda p: F.replace(F.regexp_replace(p, '^"|"$', ""), F.lit('""'), F.lit('"')))
    return F.transform(plain, lambda p: F.nullif(p, F.lit("")))


def _unescaped(text: Column) -> Column:
    """The text with ``%XX`` decoded; as it is where that isn't possible."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_extract_files(spark: SparkSession, path: str, folders: dict[str, str]) -> DataFrame:
    """Long rows of every CSV extract under ``path``.

    Columns: keyword, those of ``folders``, line_no, date (text), value (text) and is_partial.
    ``folders`` gives for each column a pattern whose group finds its value in a file's path;
    values are unescaped as for partitioned tables. A file's own ``extractTimeframe`` goes before the
    timeframe (or window_start) of its path. Cells are bound by the header of their own
    file, so files may differ in keywords and order.
    """
    reader = spark.read.option("pathGlobFilter", EXTRACT_FILES).option("recursiveFileLookup", "true")
    lines = F.filter(F.regexp_extract_all("value", F.lit(LINE_PATTERN), 0), lambda line: F.trim(line) != "")
    files = reader.text(path, wholetext=True).select(F.input_file_name().alias("_file"), lines.alias("_lines"))
    # The header is taken before the lines are spread, or each line would carry its whole file along.
    files = files.withColumn("header", _fields(F.get("_lines", F.lit(0))))
    rows = files.select("_file", "header", F.posexplode("_lines").alias("line_no", "_line")).filter(F.col("line_no") > 0)
    rows = rows.withColumn("fields", _fields(F.col("_line")))

    def field(name: str) -> Column:
        return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)

    # Writers of partitioned folders escape some characters, and file names are escaped once more here.
    found = {c: _unescaped(_unescaped(F.regexp_extract("_file", pattern, 1))) for c, pattern in folders.items()}
    for name in found.keys() & {"timeframe", "window_start"}:
        found[name] = F.coalesce(field(TIMEFRAME_COLUMN), found[name])
    cells = rows.select(
        *[value.alias(name) for name, value in found.items()],
        "line_no",
        field(DATE_COLUMN).alias("date"),
        F.coalesce(F.lower(field(PARTIAL_COLUMN)) == "true", F.lit(False)).alias("is_partial"),
        F.explode(F.arrays_zip(F.col("header").alias("keyword"), F.col("fields").alias("value"))).alias("cell"),
    )
    return cells.filter(~F.col("cell.keyword").isin(DATE_COLUMN, PARTIAL_COLUMN, TIMEFRAME_COLUMN)).select(
        "cell.keyword", *folders, "line_no", "date", "cell.value", "is_partial"
    )


def read_daily_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Daily extracts landed under ``<root>/daily/geo=<geo>/window_start=<day>/``."""
    folders = {"geo": "/geo=([^/]+)/", "window_start": "/window_start=([^/]+)/"}
    return read_extract_files(spark, f"{root.rstrip('/')}/daily", folders)


def read_overall_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Coarse extracts landed under ``<root>/overall/geo=<geo>/timeframe=<start end>/``."""
    folders = {"geo": "/geo=([^/]+)/", "timeframe": "/timeframe=([^/]+)/"}
    return read_extract_files(spark, f"{root.rstrip('/')}/overall", folders)


@dataclass
class LoadedExtracts:
    """``rows`` of the usable extracts, and one row for each extract ``left_out``."""

    rows: DataFrame
    left_out: DataFrame


def load_extracts(spark: SparkSession, root: str, table: str) -> LoadedExtracts:
    """Read all daily and coarse extracts under ``root`` once, into the new folder ``table``.

    ``rows``: kind ('daily' or 'overall'), keyword, geo, timeframe (the month window or the whole
    range, as its folder or file names it), date, value. An extract with any bad row (see
    ``bad_extract_row``) is left out whole, over all of its files; ``left_out`` has kind, keyword,
    geo, timeframe, n_rows, n_bad, and the date and value of its first bad row.
    """
    folders = {
        "kind": "/(daily|overall)/geo=[^/]+/",
        "geo": "/geo=([^/]+)/",
        "timeframe": "/(?:window_start|timeframe)=([^/]+)/",
    }
    bad = bad_extract_row("date", "value")
    whole = Window.partitionBy(*EXTRACT)
    read = read_extract_files(spark, root, folders).withColumn("bad", bad)
    read.withColumn("usable", ~F.max("bad").over(whole)).write.partitionBy("usable").parquet(table)

    schema = "keyword string, kind string, geo string, timeframe string, line_no int, date string, value string, bad boolean, usable boolean"
    loaded = spark.read.schema(schema).parquet(table)
    first_bad = F.min(F.when(F.col("bad"), F.struct("line_no", "date", "value")))
    left_out = loaded.filter(~F.col("usable")).groupBy(*EXTRACT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("bad").alias("n_bad"),
        first_bad["date"].alias("bad_date"),
        first_bad["value"].alias("bad_value"),
    )
    typed = [iso_day("date").alias("date"), interest_value("value").alias("value")]
    return LoadedExtracts(loaded.filter("usable").select(*EXTRACT, *typed), left_out)
