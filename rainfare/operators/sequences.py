"""Gap and duplicate detection in long integer sequences, such as message offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    bit_count,
    bit_or,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    split,
)

from rainfare.operators.joins import word_index_and_mask

# Ranges are first merged within blocks of 2^24 values, so no task processes more than 2^18 words of a sequence.
_BLOCK_BITS = 24


def sequence_coverage(
    df: DataFrame, keys: Sequence[str], sequence_col: str, delivery_col: str
) -> DataFrame:
    """Measure, per key, how completely `sequence_col` covers the range from its `first` to its `last` value.

    `rows` counts rows and `numbers` counts distinct values. `gaps` counts runs of missing values and `longest_gap` is
    the length of the longest. `redelivered` counts the values that occur with more than one `delivery_col` value.

    Adjacent values are packed into 64-bit words before the shuffle, which compresses a dense sequence 64-fold.
    """
    word_index, mask = word_index_and_mask(col(sequence_col))
    prior_deliveries = (
        Window.partitionBy(*keys, "_word")
        .orderBy(delivery_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bitmap = (
        df.groupBy(*keys, word_index.alias("_word"), delivery_col)
        .agg(bit_or(mask).alias("_bits"), count(lit(1)).alias("rows"))
        .withColumn(
            "_again",
            col("_bits").bitwiseAND(
                coalesce(bit_or("_bits").over(prior_deliveries), lit(0))
            ),
        )
        .groupBy(*keys, "_word")
        .agg(
            bit_or("_bits").alias("_bits"),
            bit_or("_again").alias("_again"),
            F.sum("rows").alias("rows"),
        )
    )
    bit_string = F.bin("_bits")
    trimmed_bits = btrim(bit_string, lit("0"))
    gaps = array_remove(split(trimmed_bits, "1+"), "")
    range_end = shiftleft("_word", 6) + (length(bit_string) - 1)
    ranges = bitmap.select(
        *keys,
        "rows",
        bit_count("_bits").alias("numbers"),
        bit_count("_again").alias("redelivered"),
        (range_end - (length(trimmed_bits) - 1)).alias("first"),
        range_end.alias("last"),
        size(gaps).alias("gaps"),
        coalesce(length(array_max(gaps)), lit(0)).alias("longest_gap"),
    )
    blocks = _merge_ranges(
        ranges.withColumn("_block", shiftright("first", _BLOCK_BITS)), [*keys, "_block"]
    )
    return _merge_ranges(blocks, keys)


def _merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's disjoint ranges into one, counting the gaps between them."""
    previous_end = lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    return (
        ranges.withColumn("_gap", col("first") - previous_end - 1)
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in ("rows", "numbers", "redelivered")],
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.sum("gaps") + count_if(col("_gap") > 0)).alias("gaps"),
            greatest(F.max("longest_gap"), F.max("_gap")).alias("longest_gap"),
        )
    )
