"""Parse and serialise JSON message payloads."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from rainfare.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CHECKSUM_FIELD = "_seal"


def parse_json_struct(payload: Column, fields: Schema) -> Column:
    """Parse the given top-level fields into a struct. Return null unless the payload is one complete JSON object.

    A missing field or type mismatch nulls only that field. Unknown fields are dropped.
    """
    return _parse_strict_json(
        payload,
        f"struct<{to_ddl({**fields, _CHECKSUM_FIELD: 'string'})}>",
        lambda parsed: parsed.dropFields(_CHECKSUM_FIELD),
    )


def parse_json_map(payload: Column) -> Column:
    """Parse all top-level fields into a string map. Return null unless the payload is one complete JSON object."""
    return _parse_strict_json(payload, "map<string, string>", lambda parsed: parsed)


def to_json_object(fields: Iterable[str]) -> Column:
    """Serialise the given columns as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _parse_strict_json(
    payload: Column, data_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse a JSON payload and apply `postprocess`, returning null if the payload is malformed.

    from_json ignores trailing text and treats a malformed payload as `{}`. To detect both cases, the payload is
    wrapped in an array and followed by a sentinel object containing its checksum. A payload cannot forge its own
    checksum, and the sentinel parses as the second element only if exactly one complete value precedes it.
    """
    checksum = xxhash64(payload).cast("string")
    wrapped = concat(
        lit("["),
        payload.cast("string"),
        lit(f',{{"{_CHECKSUM_FIELD}":"'),
        checksum,
        lit('"}]'),
    )
    parsed_once = array(from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS))
    return transform(
        parsed_once,
        lambda items: when(
            get(items, 1)[_CHECKSUM_FIELD] == checksum, postprocess(items[0])
        ),
    )[0]
