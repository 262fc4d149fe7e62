"""Variable-capacity best-fit bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., 2024). The chunks are hash-partitioned
into shards of bounded size, which are packed independently. Packing shuffles only ids, lengths and hashes.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rainfare.llm.batches import Batches, map_shards, get_task_count
from rainfare.session import materialize_with_metrics

_LAYOUT_SCHEMA = (
    "sequence_id long, capacity int, position int, "
    "doc_id long, token_start long, n_tokens int, tokens_hash long, copy long"
)
_COPIES_PER_LOT = 10_000


class PackingResult(NamedTuple):
    """The bin index and offset of each chunk, and the capacity of each bin."""

    bins: list[int]
    positions: list[int]
    capacities: list[int]


def transformer_costs(
    lengths: Iterable[int], overhead: float = 32, attention_scale: float = 5e4
) -> dict[int, float]:
    """Estimate the training cost in tokens of each sequence length: fixed overhead, linear cost and attention."""
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


def measure(tokenized: DataFrame) -> DataFrame:
    """Return the token metadata that `plan_sequence_layout` needs: `doc_id`, `n_tokens` and `tokens_hash`."""
    return tokenized.select(
        "doc_id",
        F.size("tokens").alias("n_tokens"),
        xxhash64("tokens").alias("tokens_hash"),
    )


def plan_sequence_layout(
    docs: DataFrame, costs: Mapping[int, float], pieces_per_shard: int = 20_000
) -> DataFrame:
    """Assign the documents from `measure` to sequences. `costs` maps each allowed sequence length to its cost.

    Returns one row per chunk: its `sequence_id`, the sequence `capacity`, its `position` in the sequence, and its token
    range (`doc_id`, `token_start`, `n_tokens`). Every token is assigned exactly once, and the layout is independent of
    input partitioning. Rows with a null or non-positive token count are skipped. Ties in length are broken by id, and
    extra input columns are ignored.

    Duplicate and null ids are supported. `tokens_hash` distinguishes different texts with the same id, and `copy`
    numbers identical rows from 0 so that they are also distributed across shards.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and each must be positive."
        )
    max_len = max(costs)
    keys = ("doc_id", "n_tokens", "tokens_hash")
    counts = docs.select([col(name).cast("long") for name in keys]).filter(
        col("n_tokens") > 0
    )
    counts, metrics = materialize_with_metrics(
        counts, pieces=F.sum(ceil(col("n_tokens") / max_len))
    )
    num_shards = max(math.ceil((metrics["pieces"] or 0) / pieces_per_shard), 1)
    batched = _batch_duplicate_rows(counts).repartition(
        get_task_count(docs.sparkSession, num_shards), *keys, "first_copy"
    )
    copies = batched.withColumn("copy", explode(sequence("first_copy", "last_copy")))
    offsets = explode(sequence(lit(0), col("n_tokens") - 1, lit(max_len)))
    chunks = copies.withColumn("token_start", offsets).select(
        pmod(xxhash64(*keys, "copy", "token_start"), lit(num_shards))
        .cast("int")
        .alias("shard"),
        "doc_id",
        "token_start",
        least(col("n_tokens") - col("token_start"), lit(max_len))
        .cast("int")
        .alias("n_tokens"),
        "tokens_hash",
        "copy",
    )
    sort_order = [desc("n_tokens"), "doc_id", "token_start", "tokens_hash", "copy"]
    return map_shards(
        chunks,
        num_shards,
        partial(_pack_shard, costs=dict(costs)),
        _LAYOUT_SCHEMA,
        sort_order,
    )


def assemble_sequences(
    layout: DataFrame, tokenized: DataFrame, costs: Mapping[int, float], pad_token: int
) -> DataFrame:
    """Build the sequences for a layout: `sequence_id`, `tokens` padded to capacity, and chunk `boundaries`.

    `tokenized` and `costs` must be the ones used to plan the layout. Duplicate and null ids are supported. Chunks whose
    document is missing or has changed are replaced with padding, so the other chunks keep their positions.
    """
    max_len = max(costs)
    offsets = sequence(lit(0), F.size("tokens") - 1, lit(max_len))
    slices = transform(
        offsets,
        lambda i: struct(
            i.cast("long").alias("token_start"),
            F.slice("tokens", i + 1, max_len).alias("own"),
        ),
    )
    hashed = tokenized.select(
        col("doc_id").cast("long"), xxhash64("tokens").alias("tokens_hash"), "tokens"
    )
    batched = _batch_duplicate_rows(
        hashed.filter(F.size("tokens") > 0).select(
            "doc_id", "tokens_hash", inline(slices)
        )
    )

    join_key = struct("doc_id", "tokens_hash", "token_start", "first_copy").alias(
        "piece"
    )
    assignments = layout.withColumn(
        "first_copy", col("copy") - col("copy") % _COPIES_PER_LOT
    )
    assignments = assignments.select(
        "sequence_id", "capacity", "position", "n_tokens", join_key
    )
    chunks = assignments.join(
        batched.select(join_key, "own").hint("merge"), "piece", "left"
    )

    chunk_tokens = coalesce("own", array_repeat(lit(pad_token), col("n_tokens"))).alias(
        "tokens"
    )
    sorted_chunks = sort_array(collect_list(struct("position", chunk_tokens))).alias(
        "pieces"
    )
    flattened = flatten("pieces.tokens")
    padded = concat(
        flattened, array_repeat(lit(pad_token), col("capacity") - F.size(flattened))
    )
    sequences = chunks.groupBy("sequence_id", "capacity").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        padded.alias("tokens"),
        col("pieces.position").alias("boundaries"),
    )


def best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> PackingResult:
    """Pack chunks into bins using best-fit decreasing. `sizes` must be sorted in descending order.

    Each chunk goes to the open bin with the tightest fit. If none has room, a new bin is opened with the capacity that
    has the lowest cost per token when filled with this chunk and the following ones. Finally, each bin is resized to
    the cheapest capacity that fits its contents. Small bins can leave unusable gaps, so packing is repeated with each
    capacity as the minimum for new bins, and the cheapest result is returned.
    """
    results = (_best_fit(sizes, costs, min_capacity) for min_capacity in sorted(costs))
    return min(
        results,
        key=lambda result: sum(costs[capacity] for capacity in result.capacities),
    )


def _best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], min_capacity: int
) -> PackingResult:
    cumsum = [0, *accumulate(sizes)]
    bins, positions, loads = [], [], []
    gaps, bins_by_gap = [], defaultdict(list)
    for i, size in enumerate(sizes):
        gap_index = bisect_left(gaps, size)
        if gap_index < len(gaps):
            gap = gaps[gap_index]
            bin_id = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        else:
            _, gap = min(
                (
                    cost
                    / (
                        cumsum[bisect_right(cumsum, cumsum[i] + capacity) - 1]
                        - cumsum[i]
                    ),
                    capacity,
                )
                for capacity, cost in costs.items()
                if capacity >= max(size, min_capacity)
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if not bins_by_gap[gap - size]:
            insort(gaps, gap - size)
        bins_by_gap[gap - size].append(bin_id)
    sizes_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    return PackingResult(
        bins,
        positions,
        [next(size for size in sizes_by_cost if size >= load) for load in loads],
    )


def _batch_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Group identical rows into bounded batches, returning one row per batch with its `first_copy` and `last_copy`."""
    max_copy = col("count") - 1
    counts = rows.groupBy(*rows.columns).count()
    batched = counts.withColumn(
        "first_copy", explode(sequence(lit(0), max_copy, lit(_COPIES_PER_LOT)))
    )
    return batched.withColumn(
        "last_copy", least(col("first_copy") + _COPIES_PER_LOT - 1, max_copy)
    ).drop("count")


def _pack_shard(batches: Batches, costs: Mapping[int, float]) -> Batches:
    chunks = pa.Table.from_batches(batches)
    bins, positions, capacities = best_fit(chunks["n_tokens"].to_pylist(), costs)
    columns = {
        "sequence_id": (chunks["shard"][0].as_py() << 32) + np.array(bins, np.int64),
        "capacity": np.array(capacities, np.int32)[bins],
        "position": np.array(positions, np.int32),
    }
    columns |= {name: chunks[name] for name in chunks.column_names if name != "shard"}
    yield from pa.table(columns).to_batches()
