"""Test that chunk serialization round-trips values regardless of compression or batching."""

import numpy as np
import pyarrow as pa
import pytest

from rainfare.llm.batches import cumulative_offsets
from rainfare.llm.parcels import deserialize_chunks, serialize_chunks


@pytest.mark.parametrize("sizes", [[], [1], [1000], [1, 63, 64, 2, 500, 1]])
def test_serialization_round_trip_preserves_values(sizes):
    lengths = np.array(sizes, np.int64)
    values = np.arange(sum(sizes), dtype="u4") % 5
    chunks = serialize_chunks(values, cumulative_offsets(lengths), lengths)
    assert (
        deserialize_chunks(
            pa.chunked_array([chunks[:2], chunks[2:]]), lengths, "u4"
        ).tolist()
        == values.tolist()
    )
    assert (
        deserialize_chunks(chunks[2:], lengths[2:], "u4").tolist()
        == values[sum(sizes[:2]) :].tolist()
    )


def test_small_chunk_has_no_overhead_and_large_chunk_is_compressed():
    lengths = np.array([1, 1000])
    small, large = serialize_chunks(
        np.ones(1001, "u4"), cumulative_offsets(lengths), lengths
    ).to_pylist()
    assert len(small) == 4 and len(large) < 100
