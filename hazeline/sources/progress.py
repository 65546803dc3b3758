"""Progress tracking for batch jobs that process an append-only log incrementally."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.reuse import checkpointed
from hazeline.sources.store import Store, TableSpec

# Progress is tracked per log segment: a range of positions that differ only in this many low-order bits.
SEGMENT_BITS = 16


@contextmanager
def unhandled(
    log: DataFrame, position: str, store: Store, job: str
) -> Iterator[DataFrame]:
    """Yield the log starting at the first segment that has changed since ``job`` last completed this block.

    Segments are compared by row count and a checksum of their positions, which avoids reading payloads and still
    detects late-arriving rows with low positions. Some rows are reprocessed, so the block must be idempotent.
    Progress is committed only if the block succeeds.
    """
    schema_ddl = "segment bigint, entries bigint, checksum bigint"
    progress_table = store[
        TableSpec(f"{job}_progress", schema_ddl, key=("segment",), mutable=True)
    ]
    segments = log.groupBy(F.shiftright(position, SEGMENT_BITS).alias("segment"))
    segment_checksums = segments.agg(
        F.count("*").alias("entries"), F.bit_xor(F.xxhash64(position)).alias("checksum")
    )
    if progress_table.exists():
        changed_segments = checkpointed(
            segment_checksums.subtract(progress_table.read())
        )
        first_segment = changed_segments.agg(F.min("segment")).first()[0]
        yield (
            log.limit(0)
            if first_segment is None
            else log.where(F.col(position) >= first_segment << SEGMENT_BITS)
        )
    else:
        changed_segments = checkpointed(segment_checksums)
        yield log
    progress_table.upsert(changed_segments)
