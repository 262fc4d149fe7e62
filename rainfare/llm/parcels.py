"""Serialize NumPy arrays into binary chunks for a shuffle, and deserialize them afterwards.

The more shards a task writes to, the fewer items each chunk contains. Only chunks with many items are worth
compressing. The rest are split and concatenated with vectorized operations to avoid per-chunk Python overhead.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_MIN_ITEMS_TO_COMPRESS = 64


def serialize_chunks(
    values: np.ndarray, offsets: np.ndarray, item_counts: np.ndarray
) -> pa.Array:
    """Split `values` into binary chunks at `offsets`. `item_counts` is the number of logical items in each chunk."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(item_counts), buffers)
    return _transcode_large_chunks(
        chunks, item_counts, zstandard.ZstdCompressor(level=1).compress
    ).cast(pa.binary())


def deserialize_chunks(
    chunks: pa.Array | pa.ChunkedArray, item_counts: np.ndarray, dtype: str
) -> np.ndarray:
    """Decode and concatenate the chunks into one array. `item_counts` must match the counts used to serialize them."""
    chunks = pa.chunked_array(chunks.cast(pa.large_binary())).combine_chunks()
    decoded = _transcode_large_chunks(
        chunks, item_counts, zstandard.ZstdDecompressor().decompress
    )
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(decoded)], decoded),
        pa.scalar(b"", decoded.type),
    )
    return np.frombuffer(joined[0].as_buffer(), dtype)


def _transcode_large_chunks(
    chunks: pa.Array, item_counts: np.ndarray, transcode: Callable[[bytes], bytes]
) -> pa.Array:
    is_large = pa.array(item_counts >= _MIN_ITEMS_TO_COMPRESS)
    transcoded = pa.array(
        [transcode(chunk) for chunk in chunks.filter(is_large).to_pylist()], chunks.type
    )
    return pc.replace_with_mask(chunks, is_large, transcoded)
