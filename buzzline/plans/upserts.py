"""Current posts and comments over all the crawl batches stored so far.

A batch stores the current row of each of its ids. Reading chooses among all batches by the same
ordering, so newer crawls replace older ones and older never replace newer. Storing batches in
any order, or one of them again, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from buzzline.operators.crawls import current_comments, current_posts
from buzzline.plans.forum import DEDUPED_POST_COLUMNS, MERGED_COMMENT_COLUMNS
from buzzline.sinks.tables import BatchTable, stored
from buzzline.sources.tables import FORUM_COMMENTS, FORUM_POSTS


class CrawlTable:
    """The current row of every non-NULL id; ``choose`` picks it from a set of crawled rows."""

    def __init__(self, table: BatchTable, columns: list[str], choose: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.columns = columns
        self.choose = choose

    def upsert(self, crawled: DataFrame, batch: int) -> None:
        self.table.write(self.choose(crawled.select(*self.columns)).select(*self.columns), batch)

    def read(self, before: int | None = None) -> DataFrame:
        return self.choose(self.table.read(before)).select(*self.columns)

    def read_ids(self, ids: DataFrame, before: int) -> DataFrame:
        """The current rows of ``ids``, as of the batches before ``before``.

        Most ids of a crawl are new. Those that aren't are found first, without the texts.
        """
        rows = self.table.read(before)
        known = stored(ids.select("id").distinct().join(rows.select("id"), "id", "left_semi"))
        return self.choose(rows.join(known, "id", "left_semi")).select(*self.columns)


def _columns(names: list[str], declared: dict[str, str]) -> str:
    return ", ".join(f"{name} {declared[name]}" for name in names)


def posts_table(spark: SparkSession, path: str) -> CrawlTable:
    table = BatchTable(spark, path, _columns(DEDUPED_POST_COLUMNS, FORUM_POSTS), merge=current_posts)
    return CrawlTable(table, DEDUPED_POST_COLUMNS, current_posts)


def comments_table(spark: SparkSession, path: str) -> CrawlTable:
    table = BatchTable(spark, path, _columns(MERGED_COMMENT_COLUMNS, FORUM_COMMENTS), merge=current_comments)
    return CrawlTable(table, MERGED_COMMENT_COLUMNS, current_comments)
