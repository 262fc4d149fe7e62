"""Joins that avoid shuffling the large side whenever that is provably safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    to_json,
    xxhash64,
)

from rainfare.functions.columns import null_safe_equal, sum_or_zero
from rainfare.session import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.rainfare.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_BYTES_PER_FIELD = 8
_BITS_PER_WORD = 64


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join and add a broadcast hint if its estimated size is within the limit.

    Above the limit, hint a sort-merge join, where adaptive query execution handles skew on the other side.
    """
    row_bytes = lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("long")
    for name, data_type in df.dtypes:
        if data_type.startswith(("array", "map", "struct")):
            row_bytes += coalesce(octet_length(to_json(name)), lit(0))
        elif data_type.startswith(("string", "binary")):
            row_bytes += coalesce(octet_length(name), lit(0))
    materialized_df, metrics = materialize_with_metrics(
        df, bytes=sum_or_zero(row_bytes)
    )
    return materialized_df.hint(
        "broadcast" if metrics["bytes"] <= _broadcast_limit(df) else "merge"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int | None = None
) -> DataFrame:
    """Drop most rows whose key is not in `keys_df`, without shuffling `df`. Rows sharing a key are all kept or all dropped.

    The keys are hashed into a Bloom-style bitmap whose size is capped by the broadcast limit, regardless of key count.
    There are no false negatives, but false positives increase as the bitmap fills, so an exact filter must follow.

    Only non-zero words are stored. If `n_keys`, the row count of `keys_df`, shows that one word per key fits the limit,
    the bitmap spans the full 64-bit hash space and false positives are negligible however large `df` is.
    """
    max_words = max(_broadcast_limit(df) // (3 * _BYTES_PER_FIELD), 1)
    position = xxhash64(key)
    if n_keys is None or n_keys > max_words:
        position = pmod(position, lit(max_words * _BITS_PER_WORD))
    word_index, mask = word_index_and_mask(position)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key does not occur in `other_df`, treating null keys as equal."""
    other_keys = [f"_other_{key}" for key in keys]
    return df.join(
        broadcast_if_small(other_df.select(*keys).toDF(*other_keys)),
        null_safe_equal(keys, other_keys),
        "left_anti",
    )


def word_index_and_mask(position: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask for a position in a bitmap of 64-bit words."""
    shift = position.bitwiseAND(_BITS_PER_WORD - 1).cast("int")
    return shiftright(position, 6), call_function(
        "shiftleft", lit(1).cast("long"), shift
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
