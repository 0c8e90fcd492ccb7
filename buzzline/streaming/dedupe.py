"""First-arrival dedupe of a crawl stream, one micro-batch at a time.

Within a micro-batch each id's first row is chosen with a grouped ``min`` over a struct
(aggregated map-side, so an id with a huge number of rows never lands whole in one task). What
earlier batches emitted tells which ids are known, so no other state is kept and a replayed
batch emits exactly what it emitted before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzline.operators.crawls import pick_first
from buzzline.sinks.tables import BatchTable


def emit_first_arrivals(emitted: BatchTable, batch: DataFrame, batch_id: int, key: str, order: Sequence[str]) -> None:
    """Store each key's first row of the batch by ``order``, unless an earlier batch had the key."""
    firsts = pick_first(batch.filter(F.col(key).isNotNull()), [key], order, batch.columns)
    known = emitted.read(before=batch_id).select(key)
    emitted.write(firsts.join(known, key, "left_anti").select(*batch.columns), batch_id)
