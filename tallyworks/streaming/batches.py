"""Write streams to a ``TableStore`` and replay stored tables as ordered streams."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.sources.scratch import create_scratch_folder, scratch_scope
from tallyworks.sources.store import TableStore, TableWrite


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query with ``every`` as its trigger interval, such as ``"10 seconds"``.
    Without an interval, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def commit_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    build_writes: Callable[[DataFrame], Sequence[TableWrite]],
    *,
    every: str | None = None,
    output_mode: str = "append",
    revised: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Commit the writes that ``build_writes`` returns for each micro-batch, exactly once.

    Spark may reprocess the last batch after a restart. Each commit records its batch ID, so an
    already committed batch writes nothing. The checkpoint is kept in the store under ``name``
    so that it stays consistent with the commits.

    Appended folders are compacted between batches to limit their number. ``revised`` maps table names to
    key columns; for those tables, compaction drops rows superseded by a later ``revision`` of the same key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            if store.is_done(name, batch_id):
                # Stateful operators commit their state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                writes = build_writes(batch_df)
                store.commit(*writes, step=name, number=batch_id)
                for write in writes:
                    store.merge_appends(write.table, (revised or {}).get(write.table))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(writer, store.checkpoint(name), every)


def split_by_range(df: DataFrame, column: str, num_ranges: int = 3) -> list[DataFrame]:
    """Split ``df`` into up to ``num_ranges`` disjoint, equal-width ranges of ``column`` that cover all rows.

    The column must be integral or temporal. Equal values share a range, and nulls go in the first range.
    """
    value = col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low == high:
        return [df]
    bounds = sorted(
        {low + (high - low) * i // num_ranges for i in range(1, num_ranges)}
    )
    above_bounds = [
        value.isNotNull() & (value > lit(str(bound)).cast(df.schema[column].dataType))
        for bound in bounds
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise([lit(True), *above_bounds, lit(False)])
    ]


def replay(df: DataFrame, column: str, num_increments: int = 2) -> Iterator[DataFrame]:
    """Replay a stored table as a stream ordered by ``column``, as required for a backfill.

    A file stream orders its input by modification time, which is unrelated to row order. This writes
    one increment at a time and yields a stream over the same folder after each write. Run the job
    to completion before advancing the iterator.
    """
    folder = create_scratch_folder(df.sparkSession, "replay")
    for increment in split_by_range(df, column, num_increments):
        increment.write.mode("append").parquet(folder)
        yield df.sparkSession.readStream.schema(df.schema).parquet(folder)
