"""Shared column expressions for text and array columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"\s+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in an array lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def value_counts(values: Column) -> Column:
    """Count the occurrences of each value in a null-free array, returning (`value`, `n`) structs sorted by value."""

    def run_length_encode(sorted_values: Column) -> Column:
        indices = sequence(lit(0), size(sorted_values))
        return let(
            F.filter(
                indices,
                lambda i: ~get(sorted_values, i - 1).eqNullSafe(get(sorted_values, i)),
            ),
            lambda boundaries: transform(
                F.slice(boundaries, 2, size(boundaries)),
                lambda end, i: struct(
                    sorted_values[end - 1].alias("value"),
                    (end - boundaries[i]).alias("n"),
                ),
            ),
        )

    return let(sort_array(values), run_length_encode)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def nested_literal(value: object, data_type: str) -> Column:
    """Embed nested lists and dicts in the query plan as a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row: it is expanded by a generator, which blocks predicate pushdown on its fields.
    """
    expanded = inline(array(fields))
    other_columns = df.drop(*df.select(expanded).columns).columns
    return df.select(*map(quoted, other_columns), expanded)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
