"""General-purpose helpers for column expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value instead of re-evaluating it.

    Catalyst inlines projected expressions into pushed-down filters, but does not inline generator output.
    """
    return explode(array(expression))


def null_safe_equal(left: Sequence[str], right: Sequence[str]) -> Column:
    """Check whether the columns are pairwise equal, treating two nulls as equal."""
    return reduce(
        and_,
        (col(lhs).eqNullSafe(col(rhs)) for lhs, rhs in zip(left, right, strict=True)),
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def snap_to_zero(value: Column, tolerance: Column | float) -> Column:
    """Replace values within `tolerance` of zero with exactly 0 to remove floating-point error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def to_exact_int(value: Column) -> Column:
    """Cast a number to int, returning null if it has a fractional part or overflows."""
    int_value = value.try_cast("int")
    return when(int_value == value, int_value)
