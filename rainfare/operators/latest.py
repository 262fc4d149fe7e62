"""Deduplication to one row per key.

Each map task keeps only its top-ranked row per key before the shuffle, so even a heavily skewed key
shuffles just one row per task. Null keys form one group, and nulls sort lowest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, struct, when


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ordered by the `order_by` columns. Unused columns are pruned before the shuffle."""
    return _first_row_per_key(df, keys, [desc(name) for name in order_by])


def earliest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, ordered by the `order_by` columns."""
    return _first_row_per_key(df, keys, [asc(name) for name in order_by])


def latest_values(
    order_by: Sequence[str], value_cols: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to a struct of the `order_by` and `value_cols` columns of a group's latest row matching `condition`.

    This is cheaper than `latest_by` for a few columns of large groups, and it also works on streams.
    """
    row = struct(*order_by, *value_cols)
    return F.max(row if condition is None else when(condition, row))


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
