"""Helpers for processing Arrow batches and NumPy arrays in Python tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

Batches = Iterator[pa.RecordBatch]

MAX_TASKS_SETTING = "spark.rainfare.maxShardTasks"
DEFAULT_MAX_TASKS = 100_000


def split_batches(batches: Iterable[pa.RecordBatch], max_text_bytes: int) -> Batches:
    """Split batches so that each has at most `max_text_bytes` in its `text` column, not counting its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in find_runs(cumulative_offsets(sizes)[:-1] // max_text_bytes):
            yield batch.slice(start, end - start)


def decode_texts(batch: pa.RecordBatch) -> list[str]:
    """Decode the `text` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]


def get_task_count(spark: SparkSession, shards: int) -> int:
    """Return the number of tasks: one per shard, capped at the configured maximum.

    Shards are sized to fit in task memory, so a large corpus has millions, too many to use as shuffle partitions.
    """
    return min(shards, int(spark.conf.get(MAX_TASKS_SETTING, str(DEFAULT_MAX_TASKS))))


def map_shards(
    df: DataFrame,
    shards: int,
    func: Callable[[Batches], Batches],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Stream each non-empty `shard` through `func`, sorted by `order`. Each task processes its shards sequentially."""

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in find_runs(batch["shard"].to_numpy())
        )
        for _, shard_batches in groupby(
            chunks, lambda chunk: chunk["shard"][0].as_py()
        ):
            yield from func(shard_batches)

    num_tasks = get_task_count(df.sparkSession, shards)
    partitioned_df = df.repartitionById(num_tasks, col("shard") % num_tasks)
    return partitioned_df.sortWithinPartitions("shard", *order).mapInArrow(
        process_partition, schema
    )


def probe_shards(
    df: DataFrame,
    shards: int,
    probe: Callable[[pa.Table, Batches], Batches],
    schema: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Load the build side of each `shard` into memory and stream its probe side (`visitor` rows) through `probe`."""

    def process_shard(batches: Batches) -> Batches:
        build_batches, probe_batches = [], []
        for batch in batches:
            num_build_rows = batch["visitor"].false_count
            if num_build_rows:
                build_batches.append(batch.slice(0, num_build_rows))
            if num_build_rows < len(batch):
                probe_batches = [batch.slice(num_build_rows)]
                break
        if build_batches:
            yield from probe(
                pa.Table.from_batches(build_batches), chain(probe_batches, batches)
            )

    return map_shards(df, shards, process_shard, schema, ["visitor", *order])


def cumulative_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each segment's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the indices covered by the given ranges, concatenated in input order."""
    offsets = cumulative_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(values: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)]) if len(values) else ()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_struct_list_array(
    sizes: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow `list<struct>` array from list sizes and flattened field arrays."""
    elements = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        cumulative_offsets(sizes).astype(np.int32), elements
    )
