"""Suffix-array deduplication: remove from each document the substrings that also occur in an earlier document.

A *window* is the first `min_bytes` of a suffix. Equal windows must land in the same task's suffix array, but shuffling
every window would multiply the corpus size by fifty. Windows are therefore partitioned by *anchor* (a minimizer): the
minimum hash among a window's substrings of about half its length. Adjacent windows usually share an anchor and are
shuffled together as one *segment*.

Documents are packed into blocks, and each block sends two rounds of requests to the shards that own its anchors:

1. Count each anchor. An anchor that occurs once proves its windows are unique, so they are pruned.
2. Find the windows of each segment that occur in an earlier document, using the shard's suffix array.

Hashes are only used for routing; matches are confirmed by comparing bytes. To avoid skew from duplicates and
boilerplate, each block deduplicates its segments before sending them, and the windows of a very frequent anchor are
partitioned individually by a hash of all their bytes.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from rainfare.llm.batches import (
    Batches,
    map_shards,
    cumulative_offsets,
    expand_ranges,
    find_runs,
    splitmix64,
    split_batches,
    build_struct_list_array,
    get_task_count,
)
from rainfare.llm.columns import quoted
from rainfare.llm.parcels import deserialize_chunks, serialize_chunks
from rainfare.llm.suffix_sort import Suffixes, rank_suffixes
from rainfare.session import materialize_with_metrics

_ADDED_COLUMNS_SCHEMA = "removed_spans array<struct<start:long, end:long>>, kept_bytes binary, kept_text string"
_ANCHOR_FIELDS = {"anchors": "u4", "counts": "u4"}
_SEGMENT_FIELDS = {"keys": "u4", "ids": "i8", "sizes": "u1", "data": "u1"}
_RESPONSE_TYPES = {"verdicts": "u1", "masks": "u4"}
_ROUTING_SCHEMA = "block long, shard int, items int"
_UNIQUE, _SHARED, _FREQUENT = range(3)
_WINDOWS_PER_SEGMENT = 32
_ALL_WINDOWS_MASK = np.uint32(2**_WINDOWS_PER_SEGMENT - 1)
_SIZE_BITS = _WINDOWS_PER_SEGMENT.bit_length()
_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**17
_MAX_DOC_ID = np.iinfo(np.int64).max
_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class PartitionSettings:
    """Partition sizes, which never affect the result. Worst-case memory per task is about 100 times `block_bytes` or
    20 times `shard_bytes`; for a very large corpus, increase both along with executor memory.
    """

    block_bytes: int = 2 * 2**20
    shard_bytes: int = 16 * 2**20
    max_segments_per_anchor: int = 4096


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    sizing: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Remove every byte of `text` covered by a substring of `min_bytes` that also occurs under a smaller `doc_id`.

    Every row is returned with these columns added, replacing any existing columns of the same name:

    - `removed_spans`: the maximal removed spans, as half-open offsets into the text's UTF-8 bytes;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining text, excluding characters split by a span boundary.

    Matches are computed on the original input and never cross document boundaries. Null text is treated as empty.
    Repeats within a text or between rows with the same id do not count as duplicates. Null ids sort last.
    """
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    input_columns = docs.drop(*added_schema.names).columns
    passthrough = struct(
        *map(quoted, docs.drop("text", *added_schema.names).columns)
    ).alias("others")
    docs = docs.select(col("doc_id").cast("long"), "text", passthrough)
    encoded = docs.mapInArrow(
        partial(_encode_blocks, block_bytes=sizing.block_bytes),
        "rows binary, bytes long",
    )
    blocks, metrics = materialize_with_metrics(
        encoded.withColumn("block", monotonically_increasing_id()), bytes=F.sum("bytes")
    )
    num_shards = max(math.ceil((metrics["bytes"] or 0) / sizing.shard_bytes), 1)
    num_tasks = max(
        get_task_count(docs.sparkSession, num_shards),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = blocks.select("block", "rows").repartition(num_tasks, "block")

    def query_shards(
        rows: DataFrame,
        output_column: str,
        question: Callable,
        answer: Callable,
        fields: Mapping[str, str],
    ) -> DataFrame:
        build_requests = partial(
            _build_shard_requests,
            question=question,
            min_bytes=min_bytes,
            shards=num_shards,
        )
        requests = rows.mapInArrow(
            build_requests,
            _ROUTING_SCHEMA + "".join(f", {field} binary" for field in fields),
        )
        responses = map_shards(
            requests,
            num_shards,
            partial(_process_shard_requests, answer=answer, fields=fields),
            f"{_ROUTING_SCHEMA}, reply binary",
        )
        sorted_by_shard = sort_array(collect_list(struct("shard", "items", "reply")))
        block_responses = (
            responses.repartition(num_tasks, "block")
            .groupBy("block")
            .agg(sorted_by_shard.alias(output_column))
        )
        return rows.join(block_responses.hint("merge"), "block", "left")

    classify_anchors = partial(
        _classify_anchors, frequent=sizing.max_segments_per_anchor
    )
    classified_blocks = query_shards(
        blocks, "verdicts", _Block.anchor_question, classify_anchors, _ANCHOR_FIELDS
    )
    find_duplicates = partial(_find_duplicate_windows, min_bytes=min_bytes)
    blocks_with_masks = query_shards(
        classified_blocks,
        "masks",
        _Block.segment_question,
        find_duplicates,
        _SEGMENT_FIELDS,
    )

    def remove_spans(batches: Batches) -> Batches:
        return (block.cut() for block in _decode_blocks(batches, min_bytes))

    result = blocks_with_masks.mapInArrow(
        remove_spans, StructType(docs.schema.fields + added_schema.fields)
    )
    return result.select("others.*", "text", *added_schema.names).select(
        *map(quoted, input_columns), *added_schema.names
    )


def _encode_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Serialise rows into compressed blocks, so the corpus is stored and shuffled at well under half its size."""
    for batch in split_batches(batches, block_bytes):
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"rows": [sink.getvalue().to_pybytes()], "bytes": [batch["text"].nbytes]}
        )


def _decode_blocks(batches: Batches, min_bytes: int) -> Iterator["_Block"]:
    for batch in batches:
        for row in range(len(batch)):
            responses = {
                name: np.empty(0, data_type)
                for name, data_type in _RESPONSE_TYPES.items()
            }
            for name, data_type in _RESPONSE_TYPES.items():
                if (
                    name in batch.column_names
                    and (serialized := batch[name][row].values) is not None
                ):
                    responses[name] = deserialize_chunks(
                        serialized.field("reply"),
                        serialized.field("items").to_numpy(),
                        data_type,
                    )
            yield _Block(
                min_bytes,
                batch["block"][row].as_py(),
                batch["rows"][row].as_py(),
                **responses,
            )


def _build_shard_requests(
    batches: Batches, question: Callable, min_bytes: int, shards: int
) -> Batches:
    """Build one request per block and shard. Keys are range-partitioned, so responses in shard order match key order."""
    for block in _decode_blocks(batches, min_bytes):
        keys, serialize_payloads = question(block)
        shard_ids, item_counts = np.unique(
            (keys >> 32) * shards >> 32, return_counts=True
        )
        routing = {
            "block": np.full(len(item_counts), block.id),
            "shard": shard_ids.astype("i4"),
            "items": item_counts.astype("i4"),
        }
        yield pa.record_batch(
            routing | serialize_payloads(cumulative_offsets(item_counts), item_counts)
        )


def _process_shard_requests(
    batches: Batches, answer: Callable, fields: Mapping[str, str]
) -> Batches:
    """Process all of a shard's requests together, then split the results into one response per request."""
    requests = pa.Table.from_batches(batches)
    item_counts = requests["items"].to_numpy()
    results = answer(
        **{
            name: deserialize_chunks(requests[name], item_counts, data_type)
            for name, data_type in fields.items()
        }
    )
    responses = serialize_chunks(results, cumulative_offsets(item_counts), item_counts)
    yield from requests.drop_columns(list(fields)).append_column(
        "reply", responses
    ).to_batches()


def _classify_anchors(
    anchors: np.ndarray, counts: np.ndarray, frequent: int
) -> np.ndarray:
    _, anchor_indices = np.unique(anchors, return_inverse=True)
    totals = np.bincount(anchor_indices, counts)[anchor_indices]
    return np.select(
        [totals == 1, totals <= frequent], [_UNIQUE, _SHARED], _FREQUENT
    ).astype(np.uint8)


def _find_duplicate_windows(
    keys: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    data: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return a bitmask per segment marking the windows that also occur in a document with a smaller id."""
    sizes = sizes.astype(np.int64)
    received = _Segments(
        keys.astype(np.uint64) << 32,
        ids,
        cumulative_offsets(sizes + min_bytes - 1)[:-1],
        sizes,
    )
    distinct, inverse = received.distinct(data, min_bytes)
    masks = np.zeros(len(distinct.keys), np.uint32)
    _, key_indices, key_counts = np.unique(
        distinct.keys, return_inverse=True, return_counts=True
    )
    # Different segments with the same key may still share windows. Sort them in batches that never split a key.
    candidates = np.flatnonzero(key_counts[key_indices] > 1)
    window_offsets = cumulative_offsets(
        np.bincount(key_indices[candidates], distinct.sizes[candidates])
    )
    for start, end in find_runs(
        window_offsets[key_indices[candidates]] // _SORT_BATCH_SIZE
    ):
        batch_indices = candidates[start:end]
        segments = distinct[batch_indices]
        lengths = segments.sizes + min_bytes - 1
        windows = _Segments(
            segments.keys,
            segments.ids,
            cumulative_offsets(lengths)[:-1],
            segments.sizes,
        ).windows()
        distinct_windows, window_inverse = windows.distinct(
            data[expand_ranges(segments.starts, lengths)], min_bytes
        )
        bits = (distinct_windows.ids[window_inverse] < windows.ids) << expand_ranges(
            np.zeros_like(segments.sizes), segments.sizes
        )
        masks[batch_indices] = np.add.reduceat(
            bits, cumulative_offsets(segments.sizes)[:-1]
        )
    return np.where(distinct.ids[inverse] < ids, _ALL_WINDOWS_MASK, masks[inverse])


@dataclass
class _Segments:
    """Runs of `sizes` consecutive windows beginning at `starts`, with their routing keys and document ids."""

    keys: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "_Segments":
        return _Segments(
            self.keys[index], self.ids[index], self.starts[index], self.sizes[index]
        )

    def __add__(self, other: "_Segments") -> "_Segments":
        return _Segments(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    def windows(self) -> "_Segments":
        starts = expand_ranges(self.starts, self.sizes)
        return _Segments(
            self.keys.repeat(self.sizes),
            self.ids.repeat(self.sizes),
            starts,
            np.ones_like(starts),
        )

    def distinct(
        self, data: np.ndarray, min_bytes: int
    ) -> tuple["_Segments", np.ndarray]:
        """Return the distinct segments in key order, each with its smallest document id, and the inverse indices."""
        buckets = self.keys >> _SIZE_BITS << _SIZE_BITS | self.sizes.astype(np.uint64)
        ranks = rank_suffixes(
            Suffixes(data, self.starts, self.sizes + min_bytes - 1), buckets
        )
        suffix_array = np.full(len(ranks), -1)
        suffix_array[ranks] = np.arange(len(ranks))
        distinct = self[suffix_array[suffix_array >= 0]]
        inverse = (np.cumsum(suffix_array >= 0) - 1)[ranks]
        np.minimum.at(distinct.ids, inverse, self.ids)
        return distinct, inverse


class _Block:
    """A batch of concatenated documents, with the shard responses received for it so far."""

    def __init__(
        self,
        min_bytes: int,
        block: int,
        rows: bytes,
        verdicts: np.ndarray,
        masks: np.ndarray,
    ):
        self.id, self._min_bytes = block, min_bytes
        self._rows = pa.ipc.open_stream(
            rows, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        self._texts = [
            text or b""
            for text in self._rows["text"].cast(pa.large_binary()).to_pylist()
        ]
        self._data = np.frombuffer(b"".join(self._texts), np.uint8)
        self._edges = cumulative_offsets([len(text) for text in self._texts])
        self._verdicts, self._masks = verdicts, masks

    def anchor_question(self) -> tuple[np.ndarray, Callable]:
        anchors, counts = np.unique(self._segments().keys, return_counts=True)
        fields = {"anchors": anchors.astype("u4"), "counts": counts.astype("u4")}
        return anchors, lambda offsets, item_counts: {
            name: serialize_chunks(values, offsets, item_counts)
            for name, values in fields.items()
        }

    def segment_question(self) -> tuple[np.ndarray, Callable]:
        segments, _ = self._candidates().distinct(self._data, self._min_bytes)
        lengths = segments.sizes + self._min_bytes - 1

        def serialize_payloads(
            offsets: np.ndarray, item_counts: np.ndarray
        ) -> dict[str, pa.Array]:
            return {
                "keys": serialize_chunks(
                    segments.keys.astype("u4"), offsets, item_counts
                ),
                "ids": serialize_chunks(segments.ids, offsets, item_counts),
                "sizes": serialize_chunks(
                    segments.sizes.astype("u1"), offsets, item_counts
                ),
                "data": serialize_chunks(
                    self._data[expand_ranges(segments.starts, lengths)],
                    cumulative_offsets(lengths)[offsets],
                    item_counts,
                ),
            }

        return segments.keys, serialize_payloads

    def cut(self) -> pa.RecordBatch:
        rows, starts, ends = self._removed_spans()
        fragments_by_row = [[text] for text in self._texts]
        for run_start, run_end in find_runs(rows):
            text = self._texts[rows[run_start]]
            kept_ranges = zip(
                [0, *ends[run_start:run_end].tolist()],
                [*starts[run_start:run_end].tolist(), len(text)],
            )
            fragments_by_row[rows[run_start]] = [
                text[start:end] for start, end in kept_ranges
            ]
        spans = build_struct_list_array(
            np.bincount(rows, minlength=len(fragments_by_row)), start=starts, end=ends
        )
        kept_texts = [
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
            for fragments in fragments_by_row
        ]
        return (
            self._rows.append_column("removed_spans", spans)
            .append_column(
                "kept_bytes",
                pa.array(
                    [b"".join(fragments) for fragments in fragments_by_row], pa.binary()
                ),
            )
            .append_column("kept_text", pa.array(kept_texts, pa.string()))
        )

    def _segments(self) -> _Segments:
        """Group consecutive windows with the same anchor into segments, skipping those that cross a document boundary."""
        anchors = _compute_anchors(self._data, self._min_bytes)
        window_ends = np.maximum(
            self._edges[1:] - self._min_bytes + 1, self._edges[:-1]
        )
        is_boundary = np.zeros(len(self._data) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[self._edges] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_counts = -(-np.diff(boundaries) // _WINDOWS_PER_SEGMENT)
        starts = boundaries[:-1].repeat(
            segment_counts
        ) + _WINDOWS_PER_SEGMENT * expand_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        sizes = np.diff(starts, append=len(self._data))
        rows = self._row_at(starts)
        in_bounds = starts < window_ends[rows]
        doc_ids = self._rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        return _Segments(
            splitmix64(anchors[starts[in_bounds]]),
            doc_ids[rows[in_bounds]],
            starts[in_bounds],
            sizes[in_bounds],
        )

    def _candidates(self) -> _Segments:
        """Return candidate duplicate segments. Those with frequent anchors are split into windows keyed by content hash."""
        segments = self._segments()
        anchor_classes = self._verdicts[
            np.unique(segments.keys, return_inverse=True)[1]
        ]
        frequent_windows = segments[anchor_classes == _FREQUENT].windows()
        suffixes = Suffixes(
            self._data,
            frequent_windows.starts,
            frequent_windows.sizes * self._min_bytes,
        )
        for depth in range(0, self._min_bytes, 8):
            frequent_windows.keys = splitmix64(
                frequent_windows.keys
                ^ suffixes.word(np.arange(len(frequent_windows.keys)), depth)
            )
        return segments[anchor_classes == _SHARED] + frequent_windows

    def _removed_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and end of each maximal byte span covered by windows found in an earlier document."""
        candidates = self._candidates()
        distinct, inverse = candidates.distinct(self._data, self._min_bytes)
        masks = np.where(
            distinct.ids[inverse] < candidates.ids,
            _ALL_WINDOWS_MASK,
            self._masks[inverse],
        )
        window_offsets = expand_ranges(
            np.zeros_like(candidates.sizes), candidates.sizes
        )
        is_duplicate = (masks.repeat(candidates.sizes) >> window_offsets) & 1 == 1
        starts = np.sort(
            (candidates.starts.repeat(candidates.sizes) + window_offsets)[is_duplicate]
        )
        rows = self._row_at(starts)
        starts -= self._edges[rows]
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(rows) != 0) | (np.diff(starts) > self._min_bytes)
        return (
            rows[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)] + self._min_bytes,
        )

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._edges, positions, "right") - 1


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor of the window at every position, in batches that fit the CPU cache."""
    hashes_per_window = min(min_bytes // 2 + 1, _WINDOWS_PER_SEGMENT)
    anchors = np.empty(max(len(data) - min_bytes + 1, 0), np.uint64)
    for start in range(0, len(anchors), _HASH_BATCH_SIZE):
        hashes = _BYTE_HASHES.take(
            data[start : start + _HASH_BATCH_SIZE + min_bytes - 1]
        )
        for level, step in enumerate(
            _doubling_steps(min_bytes - hashes_per_window + 1)
        ):
            hashes = hashes[:-step] * (_BYTE_HASHES[level] | 1) + hashes[step:]
        for step in _doubling_steps(hashes_per_window):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        anchors[start : start + _HASH_BATCH_SIZE] = hashes
    return anchors


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that aggregate a sliding window of `width` positions by repeated doubling."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]
