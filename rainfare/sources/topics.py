"""Message topics backed by Kafka or by a Parquet directory that emulates it.

Both are read with the `MESSAGE_COLUMNS` schema, and both send rows that have `msg_key` and `msg_value` columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from rainfare.functions.payloads import to_json_object, parse_json_struct
from rainfare.operators.joins import broadcast_if_small, null_safe_anti_join
from rainfare.schemas import MESSAGE_COLUMNS, Schema, to_ddl
from rainfare.session import materialize
from rainfare.sources.tables import Table

# Maps each message column to its name in the Kafka connector.
_KAFKA_COLUMNS = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_ts": "timestamp",
}
# Consumer settings: start at the earliest offset, and split the topic's few partitions into tasks of bounded size.
_CONSUMER_OPTIONS = {"startingOffsets": "earliest", "maxRecordsPerPartition": "1000000"}
# Producer settings: wait for all replicas, batch briefly, compress.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "lz4",
}
# The lower 33 bits of monotonically_increasing_id hold the row index within a Spark partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def decode(messages: DataFrame, fields: Schema) -> DataFrame:
    """Parse each JSON payload and add its fields as typed columns. Malformed messages are kept with all fields null."""
    return messages.select(
        "*", inline(array(parse_json_struct(col("msg_value"), fields)))
    )


def encode(df: DataFrame, fields: Schema, key_col: str) -> DataFrame:
    """Add `msg_key` from `key_col`, and serialize `fields` as a JSON object in `msg_value`."""
    return df.withColumns(
        {"msg_key": col(key_col).cast("string"), "msg_value": to_json_object(fields)}
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. `files_per_batch` limits the files read per micro-batch."""

    name: str
    table: Table
    files_per_batch: int | None = None
    partitions: int = 6

    def read(self) -> DataFrame:
        """Read all messages in the topic."""
        return self.table.read_or_empty()

    def read_stream(self) -> DataFrame:
        """Read messages as a stream, oldest file first."""
        reader = self.table.spark.readStream.schema(to_ddl(MESSAGE_COLUMNS))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so the path can be a directory, a single file or not exist yet.
        parent, _, name = (self.table.inherited or self.table.location).path.rpartition(
            "/"
        )
        return reader.parquet(f"{parent}/{{{name}}}")

    def send(self, messages: DataFrame) -> int:
        """Append messages and return the count written. Extra columns are stored with them for auditing.

        Replayed messages keep their partition, offset and timestamp, and are skipped if that partition and offset
        already exist. New messages are hash-partitioned by key (round-robin for null keys) and get the partition's
        next offsets in row order, so a later message with the same key always has a higher offset.
        """
        if "msg_offset" not in messages.columns:
            messages = self._placed_at_the_end(messages)
        elif self.table.exists():
            messages = null_safe_anti_join(
                messages, self.read(), ["msg_partition", "msg_offset"]
            )
        binary_cols = {
            name: col(name).cast("binary") for name in ("msg_key", "msg_value")
        }
        return self.table.append(
            messages.withColumns(binary_cols | {"topic": lit(self.name)})
        )

    def _placed_at_the_end(self, messages: DataFrame) -> DataFrame:
        """Assign partitions and offsets. Rows are numbered locally; only counts per task and partition are shuffled."""
        key = col("msg_key").cast("binary")
        routing_value = when(key.isNull(), col("_row")).otherwise(xxhash64(key))
        numbered = materialize(
            messages.withColumn("_row", monotonically_increasing_id())
            .withColumn(
                "msg_partition", pmod(routing_value, lit(self.partitions)).cast("int")
            )
            .sortWithinPartitions("msg_partition", "_row")
            .withColumn("_task", spark_partition_id())
            .withColumn(
                "_row", monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
            )
        )
        task_ranges = numbered.groupBy("msg_partition", "_task").agg(
            F.min("_row").alias("first"), count("*").alias("size")
        )
        next_offsets = (
            self.read()
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("size"))
        )
        end_offset = F.sum("size").over(
            Window.partitionBy("msg_partition").orderBy(asc_nulls_first("_task"))
        )
        offset_shifts = task_ranges.unionByName(
            next_offsets, allowMissingColumns=True
        ).select(
            "msg_partition",
            "_task",
            (end_offset - col("size") - col("first")).alias("_shift"),
        )
        return (
            numbered.join(broadcast_if_small(offset_shifts), ["msg_partition", "_task"])
            .withColumns(
                {
                    "msg_offset": col("_row") + col("_shift"),
                    "msg_ts": current_timestamp(),
                }
            )
            .drop("_row", "_task", "_shift")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's Kafka connector on the classpath."""

    name: str
    spark: SparkSession
    servers: str
    messages_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all messages retained by the brokers."""
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Read messages as a stream, from the earliest offsets or the stream's checkpointed offsets."""
        reader = self.spark.readStream
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return self._load(reader)

    def send(self, messages: DataFrame) -> int:
        """Send messages with at-least-once delivery and return the count. Kafka assigns partitions and offsets."""
        observation = Observation()
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
        }
        records.observe(observation, count(lit(1)).alias("messages")).write.save(
            format="kafka", **options
        )
        return observation.get["messages"]

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            **_CONSUMER_OPTIONS,
        }
        records = reader.load(format="kafka", **options)
        return records.select(
            [
                col(kafka_col).alias(msg_col)
                for msg_col, kafka_col in _KAFKA_COLUMNS.items()
            ]
        )


Topic = FolderTopic | KafkaTopic
