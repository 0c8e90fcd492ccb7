"""Structured Streaming jobs over crawl and extract files as they land.

Sources are file streams over landing folders. Every job is checkpointed, and each
micro-batch is handled by ``foreachBatch`` steps that are idempotent per batch id (keyed
merges, counters that record the last batch applied, per-batch output folders), so a
restart neither loses nor repeats rows. Per-key state lives in bucketed Parquet tables,
and every per-key choice inside a batch is a map-side aggregate, so a key holding a
large share of the rows is reduced before any shuffle.
"""
