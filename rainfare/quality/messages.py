"""Checks on the raw JSON of trip messages, before type casting masks what the producer sent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    col,
    explode,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    schema_of_variant,
    struct,
    substring_index,
    when,
)

from rainfare.functions.columns import evaluate_once
from rainfare.functions.payloads import parse_json_map, parse_json_struct
from rainfare.functions.times import utc_date
from rainfare.operators.joins import broadcast_if_small
from rainfare.schemas import REQUIRED_TRIP_FIELDS, TRIP_FIELDS
from rainfare.session import materialize


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that violate the contract, with a `violations` array of (`problem`, `field_name`) structs.

    `problem` is one of `not_object`, `missing`, `wrong_type` or `key_mismatch`. Unknown fields are allowed.
    """
    variant_struct = parse_json_struct(
        col("msg_value"), dict.fromkeys(TRIP_FIELDS, "variant")
    )
    payload = col("sent")
    is_keyed_by_id = (
        col("msg_key").cast("string").eqNullSafe(payload["trip_id"].cast("string"))
    )
    checks = {
        ("not_object", None): payload.isNull(),
        **{
            ("missing", name): payload.isNotNull() & payload[name].isNull()
            for name in REQUIRED_TRIP_FIELDS
        },
        **{
            ("wrong_type", name): ~_matches_type(payload[name], dtype)
            for name, dtype in TRIP_FIELDS.items()
        },
        ("key_mismatch", "trip_id"): _matches_type(payload["trip_id"], "string")
        & ~is_keyed_by_id,
    }
    violations = [
        _violation_when(col("found")[index], *check)
        for index, check in enumerate(checks)
    ]
    return (
        messages.withColumn("sent", evaluate_once(variant_struct))
        .withColumn("sent", evaluate_once(_without_json_nulls(payload)))
        .withColumn("found", evaluate_once(array(*checks.values())))
        .filter(array_contains("found", True))
        .select(
            *messages.columns, array_compact(array(*violations)).alias("violations")
        )
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count how often each top-level JSON field is present and non-null per day, and flag schema drift."""
    entries = col("entries")
    objects = messages.select(
        utc_date("msg_ts").alias("msg_date"),
        evaluate_once(parse_json_map(col("msg_value"))).alias("entries"),
    ).filter(entries.isNotNull())
    # Most objects share one of a few key sets, so aggregate by key set before exploding into field names.
    key_set_counts = materialize(
        objects.groupBy(
            "msg_date",
            map_keys(entries).alias("names"),
            map_keys(map_filter(entries, lambda _, value: value.isNotNull())).alias(
                "filled_names"
            ),
        ).count()
    )
    objects_per_day = key_set_counts.groupBy("msg_date").agg(
        F.sum("count").alias("objects")
    )

    def count_with_field(keys_column: str) -> Column:
        return F.sum(
            when(
                array_contains(keys_column, col("field_name")), col("count")
            ).otherwise(0)
        )

    is_declared = col("field_name").isin(*TRIP_FIELDS)
    status = (
        when(~is_declared, "unexpected")
        .when(col("filled") == 0, "missing")
        .otherwise("ok")
    )
    return (
        key_set_counts.withColumn(
            "field_name", explode(array_union("names", lit(list(TRIP_FIELDS))))
        )
        .groupBy("msg_date", "field_name")
        .agg(
            count_with_field("names").alias("present"),
            count_with_field("filled_names").alias("filled"),
        )
        .join(broadcast_if_small(objects_per_day), "msg_date")
        .withColumns({"declared": is_declared, "status": status})
        .select(
            "msg_date",
            "field_name",
            "declared",
            "objects",
            "present",
            "filled",
            "status",
        )
    )


def _without_json_nulls(payload: Column) -> Column:
    values = [
        when(~is_variant_null(payload[name]), payload[name]).alias(name)
        for name in TRIP_FIELDS
    ]
    return when(payload.isNotNull(), struct(*values))


def _matches_type(value: Column, dtype: str) -> Column:
    """Check whether a JSON value's type is compatible with `dtype`. Return null for null input."""
    json_type = schema_of_variant(value)
    if dtype == "string":
        return json_type == "STRING"
    if dtype == "int":
        return when(json_type == "BIGINT", value.try_cast("int").isNotNull()).when(
            value.isNotNull(), False
        )
    return substring_index(json_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")


def _violation_when(condition: Column, problem: str, field_name: str | None) -> Column:
    violation = struct(
        lit(problem).alias("problem"),
        lit(field_name).cast("string").alias("field_name"),
    )
    return when(condition, violation)
