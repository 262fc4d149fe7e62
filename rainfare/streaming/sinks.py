"""Streaming table sinks built on `foreachBatch`, including idempotent upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rainfare.operators.joins import null_safe_anti_join
from rainfare.operators.merge import merge_into_partitions
from rainfare.sources.tables import Table


def for_each_batch(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows. The last batch may be replayed on restart."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", table.side_folder("progress").path
    ).start()


def upsert_into(
    table: Table, aggregates: DataFrame, keys: Sequence[str], every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table` by key. A key must always map to the same date partition."""

    def upsert_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return null_safe_anti_join(stored, updates, keys).unionByName(updates)

    stream_df = aggregates.selectExpr(*table.spec.columns)
    return for_each_batch(
        table,
        stream_df,
        lambda updates, _: merge_into_partitions(table, updates, upsert_rows),
        every,
    )
