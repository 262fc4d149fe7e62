"""SimHash near-deduplication: group documents whose fingerprints are within a small Hamming distance (Charikar, 2002).

Texts are read once and never shuffled for comparison. Fingerprints are deduplicated before the search, so a group
of exact duplicates contributes only one row to it.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from rainfare.llm.batches import Batches, split_batches
from rainfare.llm.components import connected_components
from rainfare.llm.hamming_join import TreeSettings, find_spanning_edges
from rainfare.operators.joins import broadcast_if_small, null_safe_anti_join
from rainfare.operators.latest import earliest_by
from rainfare.session import materialize

_SEED = 42
_READ_BATCH_BYTES = 2**22
_VOTE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text`: the bits set in the XXH64 of more than half its shingles, counting repeats.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign each row of `docs` to a near-duplicate group, reading only `doc_id` and `text`.

    Returns one row per input row, with these columns:

    - `doc_id`, `text_hash` (distinguishes rows with the same id) and `fingerprint` (as a signed integer);
    - `component_id`: the smallest id in the connected component, where edges link fingerprints within Hamming
      distance `max_distance`;
    - `leads`: whether this id and text sort first in the group, making them its representative.

    Null and empty texts have fingerprint zero and are grouped like any other text. Null ids sort last.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    compute_fingerprints = partial(_compute_fingerprints, shingle_words=shingle_words)
    doc_fingerprints = materialize(
        texts.mapInArrow(
            compute_fingerprints, "doc_id long, text_hash long, fingerprint long"
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )

    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, settings)
    ).toDF("fingerprint", "root")
    grouped = distinct_fingerprints.join(components, "fingerprint", "left").filter(
        col("root").isNotNull() | (col("rows") > 1)
    )
    grouped = materialize(grouped.withColumn("root", coalesce("root", "fingerprint")))
    representatives = broadcast_if_small(
        grouped.groupBy("root").agg(F.min("first").alias("leader"))
    )
    representative_lookup = broadcast_if_small(
        grouped.join(representatives, "root").select("fingerprint", "leader")
    )

    representative = coalesce("leader", sort_key)
    return doc_fingerprints.join(representative_lookup, "fingerprint", "left").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the one with the smallest id.

    All columns are preserved. Ties on id and text are broken by the remaining columns. Only tied rows are shuffled,
    provided the list of dropped ids fits within the broadcast threshold.
    """
    key_columns = ["doc_id", "text_hash"]
    key_counts = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*key_columns, "leads")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter(~col("leads") | (col("count") > 1)))
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    tied_keys = broadcast_if_small(
        duplicate_keys.filter("leads").select(*key_columns).toDF("id", "hash")
    )
    join_condition = col("doc_id").eqNullSafe(col("id")) & (
        col("text_hash") == col("hash")
    )
    tied_docs = keyed_docs.join(tied_keys, join_condition, "left_semi").withColumn(
        "spelled", to_json("row")
    )
    deduplicated = (
        null_safe_anti_join(keyed_docs, duplicate_keys, key_columns)
        .select("row")
        .union(earliest_by(tied_docs, key_columns, ["spelled"]).select("row"))
    )
    return deduplicated.select("row.*")


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches(batches, _READ_BATCH_BYTES):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [fingerprint(text or b"", shingle_words) for text in texts], np.uint64
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )
