"""Exact order statistics computed from value counts instead of individual rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum

from rainfare.session import materialize

# Values with a relative difference above about 1/256 fall into different blocks.
_BLOCKS_PER_LOG_UNIT = 256


def exact_median_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` of an integer column per key, averaging the middle two values for even counts."""
    key_window = Window.partitionBy(*keys)
    counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    with_totals = counts.withColumns(
        {
            "_through": F.sum("count").over(key_window.orderBy(value_col)),
            "_total": F.sum("count").over(key_window),
        }
    )
    cumulative_count = col("_through")
    total = col("_total")
    is_middle_value = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - col("count")) <= total
    )
    return (
        with_totals.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def ks_distance(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    first_col: str,
    second_col: str,
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic (`ks_distance`) and both sample sizes per key.

    `counts` has one row per non-null key and value, with each sample's frequency in `first_col` and `second_col`.
    Keys with an empty sample are dropped. Cumulative sums are computed within narrow blocks of values, and only
    a key's block totals go to a single task, so this scales to any number of distinct values.
    """
    count_cols = (first_col, second_col)
    signed_log = signum(value_col) * log1p(F.abs(value_col))
    with_blocks = materialize(counts).withColumn(
        "_block", floor(signed_log * _BLOCKS_PER_LOG_UNIT)
    )

    key_window = Window.partitionBy(*keys)
    block_offsets = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *keys,
            "_block",
            *[
                (F.sum(name).over(key_window.orderBy("_block")) - col(name)).alias(
                    f"_before_{name}"
                )
                for name in count_cols
            ],
            *[
                F.sum(name).over(key_window).alias(f"_size_{name}")
                for name in count_cols
            ],
        )
        .filter((col(f"_size_{first_col}") > 0) & (col(f"_size_{second_col}") > 0))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    first_cdf, second_cdf = (
        (col(f"_before_{name}") + F.sum(name).over(block_window)) / col(f"_size_{name}")
        for name in count_cols
    )
    return (
        with_blocks.join(block_offsets, [*keys, "_block"])
        .withColumn("_gap", F.abs(first_cdf - second_cdf))
        .groupBy(*keys)
        .agg(
            *[F.max(f"_size_{name}").alias(name) for name in count_cols],
            F.max("_gap").alias("ks_distance"),
        )
    )
