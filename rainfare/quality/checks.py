"""Declarative column checks. Nulls pass every check except `not_null` and `not_all_null`.

All row-level checks share a single pass over their table.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from rainfare.functions.columns import sum_or_zero


@dataclass(frozen=True)
class Check:
    """A column check defined by two aggregates: the number of values `checked` and the number of `failures`.

    They are evaluated over the table, or over `prepare(df, by)` for checks that compare rows with each other.
    """

    test: str
    column: str
    checked: Column
    failures: Column
    prepare: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None

    def named(self, name: str) -> "Check":
        """Return a copy of this check that is reported under the given name."""
        return replace(self, test=name)


def not_all_null(column: str) -> Check:
    """Fail every row if the column is entirely null, which indicates a field dropped upstream."""
    return Check(
        "present",
        column,
        count(column),
        when(count(column) == 0, count(lit(1))).otherwise(0),
    )


def not_null(column: str) -> Check:
    """Fail rows where the column is null."""
    return Check("not_null", column, count(column), count_if(col(column).isNull()))


def accepted_range(
    column: str, low: float | None = None, high: float | None = None
) -> Check:
    """Fail rows outside the inclusive bounds. Either bound may be omitted."""
    is_out_of_range = (col(column) < lit(low)) | (col(column) > lit(high))
    return Check("accepted_range", column, count(column), count_if(is_out_of_range))


def accepted_values(column: str, values: Iterable[object]) -> Check:
    """Count one failure for each distinct value that is not in `values`."""
    unexpected_value = when(~col(column).isin(*values), col(column))
    return Check(
        "accepted_values", column, count(column), count_distinct(unexpected_value)
    )


def matches(column: str, pattern: str) -> Check:
    """Fail rows whose value, cast to string, does not match the regular expression."""
    return Check(
        "matches",
        column,
        count(column),
        count_if(~col(column).cast("string").rlike(pattern)),
    )


def later_than(column: str, earlier_column: str) -> Check:
    """Fail rows where `column` is not strictly greater than `earlier_column`."""
    is_later = col(column) > col(earlier_column)
    return Check("later_than", column, count(is_later), count_if(~is_later))


def unique(*columns: str) -> Check:
    """Count one failure for each duplicated value or combination of values."""

    def prepare(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return _value_counts(df, columns, by)

    return Check(
        "unique",
        ", ".join(columns),
        sum_or_zero("count"),
        count_if(col("count") > 1),
        prepare,
    )


def unique_across_groups(*columns: str) -> Check:
    """Fail rows whose values are duplicated anywhere in the table, including in other report groups."""

    def prepare(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return _value_counts(df, columns, by).withColumn(
            "total", F.sum("count").over(Window.partitionBy(*columns))
        )

    duplicate_count = sum_or_zero(when(col("total") > 1, col("count")))
    return Check(
        "unshared", ", ".join(columns), sum_or_zero("count"), duplicate_count, prepare
    )


def relationships(column: str, parent_df: DataFrame, parent_column: str) -> Check:
    """Check referential integrity: fail rows whose value is missing from the parent table."""

    def prepare(df: DataFrame, by: Sequence[str]) -> DataFrame:
        parent_keys = parent_df.select(col(parent_column).alias("parent")).distinct()
        return _value_counts(df, [column], by).join(
            parent_keys, col(column) == col("parent"), "left"
        )

    orphan_count = sum_or_zero(when(col("parent").isNull(), col("count")))
    return Check("relationships", column, sum_or_zero("count"), orphan_count, prepare)


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check and `by` group, with `test`, `column_name`, `checked`, `failures` and `passed`."""
    single_pass_checks = [
        check if check.prepare is None else _placeholder_check(check)
        for check in checks
    ]
    reports = [_evaluate_checks(df, single_pass_checks, by)]
    reports += [
        _evaluate_checks(check.prepare(df, by), [check], by)
        for check in checks
        if check.prepare
    ]
    return (
        reduce(DataFrame.unionByName, reports)
        .groupBy(*by, "test", "column_name")
        .agg(F.sum("checked").alias("checked"), F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def _placeholder_check(check: Check) -> Check:
    """Return a zero-count placeholder for the single pass, so groups with no values to check are still reported."""
    return Check(check.test, check.column, lit(0), lit(0))


def _evaluate_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    results = [
        struct(
            lit(check.test).alias("test"),
            lit(check.column).alias("column_name"),
            check.checked.cast("long").alias("checked"),
            check.failures.cast("long").alias("failures"),
        )
        for check in checks
    ]
    return (
        df.groupBy(*by)
        .agg(array(*results).alias("results"))
        .select(*by, inline("results"))
    )


def _value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return df.dropna(subset=list(columns)).groupBy(*columns, *by).count()
