"""Read and write plain Parquet tables partitioned by date.

Each table supports one writer at a time. All writes are idempotent except `append`, which duplicates rows
on retry. Writes return a row count, observed during the write to avoid a second pass.
"""

import json
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rainfare.catalog import TableSpec
from rainfare.functions.times import DateLike
from rainfare.schemas import Schema, to_ddl
from rainfare.sources.files import Location, ManagedFolder, list_committed_folders

_STREAM_SINK_LOG = "_spark_metadata"
_STAGED_ROWS_DIR = "rows"
_STAGED_DATES_FILE = "dates.json"
_PUBLISHED_MARKER = "_PUBLISHED"

RewriteFn = Callable[[DataFrame, list[str]], int]


def empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).filter(lit(False))


def literal_df(spark: SparkSession, schema: Schema, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so reading it does not start a Python worker."""
    structs = array(*[struct(*map(lit, row)) for row in rows]).cast(
        f"array<struct<{to_ddl(schema)}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(structs))


def to_partition_values(dates: Iterable[DateLike] | None) -> list[str] | None:
    """Convert dates to sorted, distinct partition values. None (all dates) is returned unchanged."""
    return None if dates is None else sorted({str(date) for date in dates})


def is_in_dates(date_col: str, dates: Iterable[DateLike]) -> Column:
    """Return a predicate that is true when `date_col` is in `dates`."""
    return col(date_col).isin(to_partition_values(dates))


def collect_date_set(date_col: Column | str) -> Column:
    """Return an aggregate expression that collects a column's distinct dates as ISO strings."""
    return collect_set(date_col).cast("array<string>")


def distinct_dates(df: DataFrame, date_col: str) -> list[str]:
    """Collect a column's distinct dates as ISO strings, to identify the partitions affected by a write."""
    dates_df = (
        df.select(date_col).dropna().distinct().select(col(date_col).cast("string"))
    )
    return sorted(row[0] for row in dates_df.collect())


class Table:
    """A table stored as the Parquet file or directory `<root>/<name>.parquet`.

    If `base` is set, the table inherits the rows of the same-named table there, read in place and never modified.
    """

    def __init__(self, spec: TableSpec, root: Location, base: Location | None = None):
        self.spec = spec
        self.spark = root.spark
        self.location = root / f"{spec.name}.parquet"
        self.inherited = base / f"{spec.name}.parquet" if base else None
        self._root = root
        self._declarations = [
            lake_root / f"_fields/{spec.fields_of}"
            for lake_root in (base, root)
            if lake_root and spec.fields_of
        ]

    def exists(self) -> bool:
        return bool(self._stored_paths())

    def columns(self) -> dict[str, str]:
        """Return the spec's columns, followed by those added through schema evolution."""
        return {**self.spec.columns, **self.added_columns()}

    def added_columns(self) -> dict[str, str]:
        """Return the fields added for the table's topic, ignoring empty schema files left by interrupted writes."""
        files = [
            folder / name for folder in self._declarations for name in folder.names()
        ]
        return {
            name: data_type
            for file in files
            for name, data_type in json.loads(file.read_text() or "{}").items()
        }

    def widen(self, fields: Schema) -> None:
        """Add fields to the schema of every table that shares this topic. They are null for existing rows."""
        schema = self.columns()
        new_fields = {
            name: data_type
            for name, data_type in fields.items()
            if schema.get(name) != data_type
        }
        if invalid_names := [
            name
            for name in new_fields
            if name.lower() in map(str.lower, schema) or not name.isidentifier()
        ]:
            raise ValueError(
                f"{self.spec.name} cannot take these names, or not with these types: {invalid_names}"
            )
        if new_fields:
            StructType.fromDDL(to_ddl(new_fields))
            folder = self._declarations[-1]
            (folder / f"{len(folder.names()):06}.json").write_text(
                json.dumps(new_fields)
            )

    def dates(self) -> list[str]:
        """List the dates that have a partition directory."""
        prefix = f"{self.spec.partition_by}="
        return [
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        ]

    def side_folder(self, purpose: str) -> Location:
        """Return an auxiliary directory for this table that is preserved across overwrites."""
        return self._root / f"_{purpose}/{self.spec.name}"

    def read(self, extra_columns: Schema | None = None) -> DataFrame:
        """Read the declared columns and `extra_columns` without schema inference. Columns a file lacks are null."""
        schema = {**self.columns(), **(extra_columns or {})}
        reader = self.spark.read.schema(to_ddl(schema))
        dfs = (
            reader.parquet(path)
            for path in self._stored_paths() or [self.location.path]
        )
        return reduce(DataFrame.unionByName, dfs).selectExpr(*schema)

    def read_or_empty(self, extra_columns: Schema | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(extra_columns)
            if self.exists()
            else empty_df(self.spark, {**self.columns(), **(extra_columns or {})})
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self.read_or_empty())

    def append(self, df: DataFrame) -> int:
        """Append rows without repartitioning, including any undeclared columns."""
        return self._write(df, "append")["rows"]

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own `batch_id` partition under each date, so a retry overwrites it."""
        batch = df.selectExpr(*self.columns()).withColumn("batch_id", lit(batch_id))
        writer = batch.write.partitionBy(self.spec.partition_by, "batch_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location.path, "overwrite")

    def replace(
        self,
        df: DataFrame,
        dates: Iterable[DateLike] | None = None,
        *,
        clustered: bool = False,
    ) -> int:
        """Overwrite the given date partitions, or the whole table by default, with rows that can be recomputed.

        Target partitions with no new rows are truncated, and a row outside `dates` fails the write. Existing rows
        stay readable until the new ones are fully written. Rows are rebalanced into a few files per date, with
        large partitions split across tasks, unless they are already `clustered` by date.
        """
        self.recover()
        if not self.spec.partition_by:
            # Spark truncates an unpartitioned table before computing the new rows.
            return self.rewrite(df)
        return self._replace(df, to_partition_values(dates), clustered)

    def rewrite(self, df: DataFrame, dates: Iterable[DateLike] | None = None) -> int:
        """Overwrite like `replace`, with rows derived from this table. Call `recover` before reading them.

        The rows are staged first, because an interrupted overwrite would otherwise lose them permanently.
        """
        dates = to_partition_values(dates)
        needs_staging = (
            self.location.exists()
            if dates is None
            else not set(dates).isdisjoint(self.dates())
        )
        if not needs_staging:
            return self._replace(df, dates)
        staging_dir = ManagedFolder(self.side_folder("staged"))
        self._clustered(df, dates).write.parquet(
            (staging_dir / _STAGED_ROWS_DIR).path, partitionBy=self.spec.partition_by
        )
        (staging_dir / _STAGED_DATES_FILE).write_text(json.dumps(dates))
        staging_dir.seal()
        row_count = self._publish(staging_dir)
        staging_dir.remove()
        return row_count

    def recover(self) -> None:
        """Complete an interrupted `rewrite`. That run owns the staging directory, so mark it published and keep it."""
        for staging_dir in list_committed_folders(self.side_folder("staged")):
            if not (staging_dir / _PUBLISHED_MARKER).exists():
                self._publish(staging_dir)
                (staging_dir / _PUBLISHED_MARKER).write_text("")

    def _stored_paths(self) -> list[str]:
        inherited_paths = [self.inherited.path] if self.inherited else []
        return inherited_paths + (
            [self.location.path] if self.location.exists() else []
        )

    def _publish(self, staging_dir: Location) -> int:
        df = self.spark.read.schema(to_ddl(self.columns())).parquet(
            (staging_dir / _STAGED_ROWS_DIR).path
        )
        return self._replace(
            df,
            json.loads((staging_dir / _STAGED_DATES_FILE).read_text()),
            clustered=True,
        )

    def _clustered(self, df: DataFrame, dates: list[str] | None) -> DataFrame:
        df = df.selectExpr(*self.columns())
        needs_rebalance = self.spec.partition_by and (dates is None or len(dates) > 1)
        return df.hint("rebalance", self.spec.partition_by) if needs_rebalance else df

    def _replace(
        self, df: DataFrame, dates: list[str] | None, clustered: bool = False
    ) -> int:
        if self.inherited:
            raise ValueError(
                f"{self.spec.name} inherits rows from {self.inherited.path} and can only be appended to."
            )
        if dates == []:
            return 0
        date_col = self.spec.partition_by
        df = df.selectExpr(*self.columns()) if clustered else self._clustered(df, dates)
        dates_to_overwrite = set(self.dates())
        if dates is not None:
            dates_to_overwrite &= set(dates)
            invalid_date_error = raise_error(
                lit(f"A row lies outside the dates being replaced in {self.spec.name}.")
            )
            df = df.withColumn(
                date_col,
                when(is_in_dates(date_col, dates), col(date_col)).otherwise(
                    invalid_date_error
                ),
            )
        metrics = self._write(
            df,
            "overwrite",
            partitionOverwriteMode=(
                "dynamic" if dates or dates_to_overwrite else "static"
            ),
        )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
        for stale_date in dates_to_overwrite.difference(metrics.get("dates", [])):
            empty_partition = empty_df(self.spark, self.columns()).drop(date_col)
            empty_partition.write.mode("overwrite").parquet(
                (self.location / f"{date_col}={stale_date}").path
            )
        return metrics["rows"]

    def _write(self, df: DataFrame, mode: str, **options: str) -> dict:
        if (self.location / _STREAM_SINK_LOG).exists():
            raise ValueError(
                f"Spark's file sink wrote {self.location.path}; its log would hide added rows."
            )
        date_col = self.spec.partition_by
        metrics = [count(lit(1)).alias("rows")]
        if date_col:
            metrics.append(collect_date_set(date_col).alias("dates"))
        observation = Observation()
        df.observe(observation, *metrics).write.options(**options).parquet(
            self.location.path, mode, partitionBy=date_col
        )
        return observation.get
