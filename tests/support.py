"""Test helpers for comparing results and inspecting data files and query plans."""

import itertools
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from rainfare.cross_checks import build_expected_sql
from rainfare.sources.tables import Table


class Stopped(Exception):
    """Raised to simulate a killed job."""


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'Asia/Kathmandu'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def expected_result(data_dir, query_name):
    return run_sql(data_dir, build_expected_sql(query_name))


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if hasattr(result, "toArrow") else result
    rows = zip(
        *([_to_utc(value) for value in column.to_pylist()] for column in table.columns),
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(x, key=_sort_key) if isinstance(x, list) else collect_sorted_rows(x)
        for x in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_data_files(table, partition_date=None):
    """Return the Parquet file paths of a table or one date partition. A rewrite always changes them."""
    directory = Path(table.location.path) / (
        f"{table.spec.partition_by}={partition_date}" if partition_date else ""
    )
    return {str(path) for path in directory.rglob("*.parquet")}


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def shuffle_row_counts(df):
    """Return the number of rows written by each shuffle in a query, in descending order."""
    return _collect_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def scan_row_counts(df):
    """Return the number of rows read by each Parquet scan in a query, in descending order."""
    return _collect_plan_metric(df, "Scan parquet", "numOutputRows")


def _collect_plan_metric(df, node_name, metric):
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().strip() == node_name:
            counts.append(node.metrics().apply(metric).value())
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return sorted(counts, reverse=True)


@contextmanager
def stop_after_write(number):
    """Simulate a crash by raising `Stopped` immediately after `number` table writes complete."""
    write_counter = itertools.count(1)
    original_write = Table._write

    def write_then_stop(table, *args, **options):
        result = original_write(table, *args, **options)
        if next(write_counter) == number:
            raise Stopped
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_then_stop)
        yield


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row):
    return [
        (0, 0) if x is None else (1, float(f"{x:.9g}") if isinstance(x, float) else x)
        for x in row
    ]


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
