"""Deduplication of messages and reports, which may be delivered any number of times."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, assuming that rows with the same key are identical.

    For batch input, Spark deduplicates map-side before the shuffle. For streaming input it does
    not, so each Arrow batch is deduplicated first to keep a hot key from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])
