"""Upserts into a date-partitioned table that rewrite only partitions with updated or deleted rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    greatest,
    lit,
    size,
    struct,
    when,
)

from rainfare.operators.joins import prefilter_by_keys, null_safe_anti_join
from rainfare.session import materialize_with_metrics
from rainfare.sources.tables import RewriteFn, Table, is_in_dates, collect_date_set


def merge_into_partitions(
    table: Table,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[str]:
    """Overwrite the partitions affected by `updates` with `merge_fn(their existing rows, updates)` and return their dates."""
    table.recover()
    date_col = table.spec.partition_by
    updates, metrics = materialize_with_metrics(
        updates, dates=collect_date_set(date_col)
    )
    if dates := metrics["dates"]:
        table.rewrite(
            merge_fn(
                table.read_or_empty().filter(is_in_dates(date_col, dates)), updates
            ),
            dates,
        )
    return dates


@dataclass(frozen=True)
class MergePlan:
    """A planned merge: the changed keys with their `merge_action`, and the affected partition `dates`.

    Partitions in `shrinking` have an existing row updated or deleted; the others are only appended to.
    `staying` holds the unchanged existing rows of the affected partitions.
    """

    table: Table
    removed: Table
    changes: DataFrame
    dates: list[str]
    shrinking: list[str]
    staying: DataFrame
    arriving: DataFrame
    removals: int

    @property
    def rows(self) -> DataFrame:
        """The full contents of the affected partitions after the merge."""
        return self.staying.unionByName(self.arriving)

    def apply(self, rewrite_fn: RewriteFn | None = None) -> None:
        """Rewrite the `shrinking` partitions with `rewrite_fn` (default `Table.rewrite`) and append to the others.

        Replanning and reapplying the merge is idempotent, even after an interruption: rows already written are stale.
        """
        needs_rewrite = is_in_dates(self.table.spec.partition_by, self.shrinking)
        (rewrite_fn or self.table.rewrite)(
            self.rows.filter(needs_rewrite), self.shrinking
        )
        if len(self.dates) > len(self.shrinking):
            self.table.append(
                self.arriving.filter(~needs_rewrite).hint(
                    "rebalance", self.table.spec.partition_by
                )
            )
        if self.removals:
            tombstones = self.changes.filter(col("merge_action") == "removed")
            self.removed.append(
                tombstones.select(*self.removed.spec.columns).hint("rebalance")
            )


def plan_merge(
    table: Table,
    tombstone_table: Table,
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> MergePlan:
    """Plan a merge that keeps the latest version of each key by `order_by`. Rows may move between partitions.

    `updates` holds one row per key; a null date deletes the key. Deletes are recorded in `tombstone_table`
    so that a late-arriving older version cannot reinsert the key. Conflicts are resolved on keys and
    versions alone, so that step does not shuffle the other columns.
    """
    table.recover()
    date_col = table.spec.partition_by
    action = col("merge_action")
    existing = table.read_or_empty()
    updates, metrics = materialize_with_metrics(
        updates.select(*existing.columns),
        count=count(lit(1)),
        dates=collect_date_set(date_col),
        removals=count_if(col(date_col).isNull()),
    )
    upserts = updates.filter(col(date_col).isNotNull())
    if not table.dates() and not tombstone_table.exists():
        changes = updates.withColumn(
            "merge_action",
            when(col(date_col).isNull(), "removed").otherwise("inserted"),
        )
        return MergePlan(
            table,
            tombstone_table,
            changes,
            sorted(metrics["dates"]),
            [],
            existing,
            upserts,
            metrics["removals"],
        )

    classified, metrics = materialize_with_metrics(
        classify_updates(
            updates,
            existing,
            key,
            order_by,
            date_col,
            tombstone_table.read_or_empty(),
            metrics["count"],
        ),
        dates=collect_date_set(when(action != "stale", col(date_col))),
        left=flatten(collect_set(when(action != "stale", col("stored_dates")))).cast(
            "array<string>"
        ),
        removals=count_if(action == "removed"),
        stale=count_if(action == "stale"),
    )
    changes = classified.filter(action != "stale")
    rewrite_dates = sorted(set(metrics["left"]))
    dates = sorted({*metrics["dates"], *rewrite_dates})
    unchanged = existing.filter(is_in_dates(date_col, dates))
    if rewrite_dates:
        unchanged = null_safe_anti_join(
            unchanged, changes.filter(action != "inserted"), [key]
        )
    incoming = (
        null_safe_anti_join(upserts, classified.filter(action == "stale"), [key])
        if metrics["stale"]
        else upserts
    )
    return MergePlan(
        table,
        tombstone_table,
        changes,
        dates,
        rewrite_dates,
        unchanged,
        incoming,
        metrics["removals"],
    )


def classify_updates(
    updates: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: Sequence[str],
    date_col: str,
    tombstones: DataFrame | None = None,
    n_updates: int | None = None,
) -> DataFrame:
    """Return each update's key, version, date and `merge_action`, plus the `stored_dates` that currently contain the key.

    A version that is already stored is stale, unless an older one remains in another partition. Given the row count
    `n_updates`, a small batch shuffles only its own keys, regardless of the size of `existing`.
    """
    version = struct(*order_by)
    tombstones = existing.filter(lit(False)) if tombstones is None else tombstones
    known_versions = existing.select(
        key, version.alias("stored"), col(date_col).alias("stored_date")
    ).unionByName(
        tombstones.select(key, version.alias("removed")), allowMissingColumns=True
    )
    incoming_version = col("offered")
    is_applied = (incoming_version == coalesce("stored", "removed")) & (
        size("stored_dates") <= 1
    )
    action = (
        when(is_applied | (incoming_version < greatest("stored", "removed")), "stale")
        .when(col(date_col).isNull(), "removed")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    max_exprs = [
        F.max(name).alias(name) for name in ("offered", "stored", "removed", date_col)
    ]
    return (
        updates.select(key, version.alias("offered"), date_col)
        .unionByName(
            prefilter_by_keys(known_versions, updates, key, n_updates),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(*max_exprs, collect_set("stored_date").alias("stored_dates"))
        .filter(incoming_version.isNotNull())
        .select(
            key, "offered.*", date_col, "stored_dates", action.alias("merge_action")
        )
    )
