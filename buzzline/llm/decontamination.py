"""Find documents that contain passages of a benchmark.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole item if it is
shorter. Documents are searched for whole windows with a prefix-filtered set join:

1. A window is a set of word shingles. Containment must be exact, so one shingle of each
   window is a sufficient prefix. The rarest over all documents is taken; a window with a
   shingle that no document has is dropped at once.
2. Shingles of documents pass a fixed-size bit set of benchmark shingles, so only matching
   text is ever shuffled. It is joined with the prefixes on the shingle's hash.
3. Position and length bounds drop windows that would start before the text or end after it,
   and the words themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzline.llm.bitset import bit_set, may_contain
from buzzline.llm.stored import stored
from buzzline.llm.words import count_pieces, pieces, words

WINDOW = 13
SHINGLE = 5
FILTER_BITS = 1 << 20
SALTS = 8
# A document is contaminated if hits make up at least one in so many of its words.
HIT_SHARE = 20


def _shingle(of: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(of, at + i) for i in range(length)])


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows with the ids of the items that hold them (``words``, ``items``)."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w")
    ).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1))
    return (
        items.select("item", "w", F.explode(starts).alias("at"))
        .groupBy(F.slice("w", F.col("at"), F.lit(window)).alias("words"))
        .agg(F.collect_set("item").alias("items"))
    )


def _window_shingles(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Each shingle of each window: ``shingle``, ``offset``, ``words``, ``items``."""
    choice = None
    size = F.size("words")
    for length in lengths:
        value = _shingle(F.col("words"), F.col("offset"), length)
        here = F.least(size, F.lit(SHINGLE)) == length
        choice = F.when(here, value) if choice is None else choice.when(here, value)
    offsets = F.sequence(F.lit(0), size - F.least(size, F.lit(SHINGLE)))
    return windows.withColumn("offset", F.explode(offsets)).withColumn("shingle", choice)


def _document_shingles(texts: DataFrame, lengths: list[int], known: Column, first: int = 0) -> DataFrame:
    """Shingles of the texts that may be in ``known``: the columns of ``texts``, ``at``, ``shingle``.

    With ``first`` at -1 each text also has a row for that position, whose shingle is NULL.
    """
    positions = F.sequence(F.lit(first), F.greatest(F.lit(first), F.size("w") - lengths[0]))
    at = texts.withColumn("at", F.explode(positions))
    hashes = F.array(*[_shingle(F.col("w"), F.col("at"), k) for k in lengths])
    found = at.withColumn("shingle", F.explode(F.when(F.col("at") >= 0, hashes).otherwise(F.array(F.lit(None).cast("bigint")))))
    return found.filter(F.col("shingle").isNull() | may_contain(known, F.col("shingle"), FILTER_BITS))


def rarest_shingles(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """For each window that may occur, its rarest shingle: ``words, shingle, offset, items``."""
    shingles = _window_shingles(windows, lengths)
    common = _document_shingles(texts.select("w"), lengths, bit_set(shingles, "shingle", FILTER_BITS))
    ranked = shingles.join(common.groupBy("shingle").count(), "shingle", "left")
    best = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "shingle", "offset", "items")).alias("best")
    return ranked.groupBy("words").agg(best).select("words", "best.*").filter(F.col("n") > 0).drop("n")


def _covered(spans: Column) -> Column:
    """How many words a sorted array of (start, stop) covers."""
    begin = F.struct(F.lit(0).alias("reached"), F.lit(0).alias("covered"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], state["reached"]))
        return F.struct(
            F.greatest(state["reached"], span["stop"]).alias("reached"), (state["covered"] + new).alias("covered")
        )

    return F.aggregate(spans, begin, add)["covered"]


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans, items, text_hash``.

    ``spans`` holds the start and stop of each distinct occurrence in the text, ``n_hit``
    counts the words inside any of them, and ``items`` are the items with such windows;
    ``items_sha256`` is the digest of their ids, sorted and joined by commas. NULL and empty
    texts have no words and are never contaminated. Rows that repeat both id and text give one
    row. An item without id counts under the id ``''``; without benchmark words no document is
    hit.
    """
    windows = item_windows(benchmark, window)
    sizes = windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct()
    lengths = sorted(r[0] for r in sizes.collect()) or [SHINGLE]
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), pieces(F.col("text")).alias("w")
    )
    rarest = stored(rarest_shingles(texts, windows, lengths))

    first = F.greatest(F.col("at") - window + 1, F.lit(0))
    hits = _document_shingles(texts, lengths, bit_set(rarest, "shingle", FILTER_BITS), first=-1).select(
        "doc_id",
        "text_hash",
        count_pieces(F.col("w")).alias("n_words"),
        # The row that each text has in any case matches nothing, so any hash spreads them.
        F.coalesce("shingle", "text_hash").alias("key"),
        # A passage may be in a third of all documents; its rows go to several tasks.
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
        "at",
        (F.col("at") - first).alias("before"),
        F.when(F.col("at") >= 0, F.slice("w", first + 1, F.lit(2 * window - 1))).alias("around"),
    )
    salts = F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))
    prefixes = rarest.select("*", F.explode(salts).alias("prefix_salt"))
    offset, size = F.col("before") - F.col("offset"), F.size("words")
    fits = (offset >= 0) & (F.size("around") >= offset + size)
    same = F.slice("around", F.greatest(offset, F.lit(0)) + 1, size) == F.col("words")
    matched = hits.join(
        prefixes, (F.col("key") == F.col("shingle")) & (F.col("salt") == F.col("prefix_salt")) & fits & same, "left"
    )
    start = F.col("at") - F.col("offset")
    span = F.when(F.col("words").isNotNull(), F.struct(start.alias("start"), (start + size).alias("stop")))
    found = matched.groupBy("doc_id", "text_hash", "n_words").agg(
        F.sort_array(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    n_hit = _covered(F.col("spans")).cast("bigint")
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
        "spans",
        "items",
        "text_hash",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, that are not contaminated.

    The list of contaminated ones is stored first, so Spark knows its size and shuffles the texts
    only if it is long.
    """
    bad = stored(
        contamination(documents, benchmark)
        .filter("contaminated")
        .select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash"))
    )
    same = documents["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(documents["text"]) == bad["bad_hash"])
    return documents.join(bad, same, "left_anti")
