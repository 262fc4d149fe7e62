"""Deduplicate a stream, keeping the first message for each key.

Spark's built-in streaming deduplication keeps an arbitrary row within a micro-batch and shuffles all duplicates of
a key to one task. This module uses a windowed aggregation instead: it is deterministic, duplicates are combined
before the shuffle, and the watermark still evicts each key's state.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from rainfare.functions.times import utc_date
from rainfare.session import materialize, materialize_with_metrics
from rainfare.sources.tables import Table
from rainfare.streaming import sinks

log = logging.getLogger(__name__)

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def configure_state_store(spark: SparkSession) -> None:
    """Use RocksDB for new streams unless a state store is configured, since per-key state soon outgrows the heap."""
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        spark.conf.set(STATE_STORE_SETTING, _ROCKSDB_PROVIDER)


def track_first_seen(
    df: DataFrame, window: Column, key_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Track the first row per window and key, by batch time then `order_cols`. Pass updates to `filter_newly_seen`."""
    value_cols = [name for name in df.columns if name not in (key_col, *order_cols)]
    first_row = F.min(struct("batch_time", *order_cols, *value_cols))
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(window, key_col)
        .agg(first_row.alias("first"), F.max("batch_time").alias("last_batch_time"))
    )


def merge_window_updates(updates: DataFrame, key_col: str) -> DataFrame:
    """Merge a micro-batch's updates across overlapping windows, so a key is new only if it is new in all of them."""
    return updates.groupBy(key_col).agg(
        F.min("first").alias("first"), F.max("last_batch_time").alias("last_batch_time")
    )


def filter_newly_seen(updates: DataFrame) -> DataFrame:
    """Return the rows whose key was first seen in the current micro-batch."""
    newly_seen = updates.filter(col("first.batch_time") == col("last_batch_time"))
    return newly_seen.select("*", "first.*").drop(
        "first", "batch_time", "last_batch_time"
    )


def start_with_late_capture(
    table: Table,
    late_table: Table,
    messages: DataFrame,
    window: Column,
    aggregated: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes updates of `aggregated` to `write_batch` and saves late messages to `late_table`.

    Spark silently drops rows behind the watermark. To detect them, a copy of each message bypasses the aggregation,
    and messages with no update in any of their windows are treated as late. The first batch has no watermark yet.
    """
    message_cols = [name for name in late_table.spec.columns if name != "msg_date"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch) if batch_id else batch
        updates = batch.filter(col("first").isNotNull()).select(*aggregated.columns)
        if batch_id:
            batch_messages = batch.filter(col("first").isNull()).select(
                "window", *message_cols
            )
            update_counts = (
                batch_messages.join(updates, ["window", "trip_id"], "left")
                .groupBy(*message_cols)
                .agg(count("first").alias("n"))
            )
            late_messages, metrics = materialize_with_metrics(
                update_counts.filter(col("n") == 0), rows=count("*")
            )
            if metrics["rows"]:
                late_table.add_batch(
                    late_messages.withColumn("msg_date", utc_date("msg_ts")), batch_id
                )
                log.warning(
                    "Set %d messages aside in %s; allow more lag",
                    metrics["rows"],
                    late_table.spec.name,
                )
        write_batch(updates, batch_id)

    combined_stream = aggregated.unionByName(
        messages.select(window, *message_cols), allowMissingColumns=True
    )
    return sinks.for_each_batch(table, combined_stream, process_batch, trigger_interval)
