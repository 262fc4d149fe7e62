"""Build slowly changing dimension (SCD) Type 2 history from dated snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from rainfare.operators.latest import latest_by


def build_scd2_history(
    snapshots: DataFrame, key: str, attributes: Sequence[str], date_col: str
) -> DataFrame:
    """Collapse each key's consecutive snapshots with unchanged attributes into one row per version.

    `valid_to` is exclusive and null for the current version. `seen_on` lists the version's snapshot dates.
    """
    key_window = Window.partitionBy(key).orderBy(date_col)
    state = struct(*attributes)
    has_changed = ~state.eqNullSafe(lag(state).over(key_window))
    return (
        latest_by(snapshots, [key, date_col], attributes)
        .withColumn("_changed_on", when(has_changed, col(date_col)))
        .withColumn("valid_from", F.max("_changed_on").over(key_window))
        .groupBy(key, *attributes, "valid_from")
        .agg(sort_array(collect_list(date_col)).alias("seen_on"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def merge_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    attributes: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Upsert snapshots into an existing history, handling duplicate, corrected and late-arriving snapshots."""
    existing = history.select(
        key,
        *attributes,
        explode("seen_on").alias(date_col),
        lit(False).alias("_is_new")
    )
    incoming = snapshots.select(key, *attributes, date_col, lit(True).alias("_is_new"))
    return build_scd2_history(
        latest_by(existing.unionByName(incoming), [key, date_col], ["_is_new"]),
        key,
        attributes,
        date_col,
    )


def is_valid_on(as_of_date: Column) -> Column:
    """Return whether a version was in effect on `as_of_date`."""
    return (col("valid_from") <= as_of_date) & (
        col("valid_to").isNull() | (as_of_date < col("valid_to"))
    )
