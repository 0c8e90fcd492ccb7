"""Put documents into shards of near-equal size, keeping equal texts together.

Groups of equal texts are scheduled longest first, each to the shard with the least so far.
Only groups above a fixed share of all bytes are scheduled alone; the others travel in bundles
chosen by hash. So the schedule has at most ``2 * n_shards * BUNDLES`` entries at any input size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUNDLES = 400
# Slots are numbered within parts of about this many rows.
PART_ROWS = 20_000


def schedule(sizes: list[int], n_shards: int) -> list[int]:
    """The shard of each group: longest first, always to the least-loaded shard."""
    loads = [(0, shard) for shard in range(n_shards)]
    shards = [0] * len(sizes)
    for group in sorted(range(len(sizes)), key=lambda g: (-sizes[g], g)):
        load, shard = heapq.heappop(loads)
        shards[group] = shard
        heapq.heappush(loads, (load + sizes[group], shard))
    return shards


def assign(documents: DataFrame, n_shards: int) -> DataFrame:
    """Per row: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's bytes plus 8 and ``slot`` numbers the rows of a shard from 0 without
    gaps. Rows with equal texts share a shard, whatever their number; a NULL text counts as
    empty. Repeated rows get a slot each.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("a"),
        F.xxhash64(F.lit(1), text).alias("b"),
    )
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    bundle = F.pmod("a", F.lit(n_shards * BUNDLES)).cast("int")
    groups = rows.groupBy("a", "b").agg(F.sum("size").alias("bytes"))
    alone = F.col("bytes") * (n_shards * BUNDLES) > total
    entries = (
        groups.groupBy(bundle.alias("bundle"), F.when(alone, F.col("a")).alias("a"), F.when(alone, F.col("b")).alias("b"))
        .agg(F.sum("bytes").alias("bytes"))
        .orderBy("bundle", "a", "b")
        .collect()
    )
    shards = schedule([entry.bytes for entry in entries], n_shards)
    planned = [(e.bundle, e.a, e.b, shard) for e, shard in zip(entries, shards)]
    single = spark.createDataFrame([p[1:] for p in planned if p[1] is not None], "a bigint, b bigint, own_shard int")
    bundled = spark.createDataFrame([(p[0], p[3]) for p in planned if p[1] is None], "bundle int, its_shard int")
    placed = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(single), ["a", "b"], "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "its_shard"))
    )

    # A shard grows with the input, so each is numbered in parts, after the parts before.
    n_parts = 1 + n_rows // (n_shards * PART_ROWS)
    parts = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "a"), F.lit(max(16, n_parts))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "a", "b"))
    return parts.withColumn("number", number).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).cast("bigint").alias("slot")
    )
