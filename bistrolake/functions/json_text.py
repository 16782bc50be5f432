"""Parse JSON strings that may be truncated, malformed or have an unexpected schema."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_keys,
    try_parse_json,
    try_variant_get,
    when,
)

from bistrolake.functions.arrays import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
# Variants order their keys alphabetically, so the sentinel must also sort after "value".
_SENTINEL = f"z{uuid.uuid4().hex[:12]}"


def parse_json(
    text: Column, data_type: str, from_variant: Callable[[Column], Column] | None = None
) -> Column:
    """Parse JSON as `data_type`, returning null if it is malformed.

    A nested value that does not match the schema becomes null without affecting its siblings.
    Spark's parsers ignore trailing content after the first value, so the text is wrapped in an
    object and accepted only if the very next key is a random sentinel. The faster typed parser is
    tried first. On a schema mismatch, the text is parsed as a variant and converted with
    `from_variant`, which defaults to a cast.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"value":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )
    convert = from_variant or (lambda variant: variant.try_cast(data_type))
    variant_map = try_variant_get(
        try_parse_json(wrapped), f"$.{_SENTINEL}", "map<string,variant>"
    )

    def unwrap(entries: Column) -> Column:
        return when(
            map_keys(entries) == expr(f"array('value', '{_SENTINEL}')"),
            entries["value"],
        )

    def unwrap_with_fallback(parsed: Column) -> Column:
        fallback = convert(evaluate_once(variant_map, unwrap))
        return when(parsed["problem"].isNotNull(), fallback).otherwise(
            unwrap(parsed[_SENTINEL])
        )

    schema = f"struct<{_SENTINEL}:map<string,{data_type}>,problem:string>"
    return evaluate_once(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_with_fallback
    )


def is_json_array_or_null(text: Column) -> Column:
    """Check whether the text is SQL null, the JSON literal `null` or a well-formed JSON array."""
    is_array = parse_json(text, "array<struct<>>").isNotNull()
    return text.isNull() | text.rlike(r"^[ \t\n\r]*null[ \t\n\r]*\z") | is_array


def nested_to_json(text: Column) -> Column:
    """Return the JSON string of a nested payload field for storage, defaulting null to `[]`."""
    return coalesce(text, lit("[]"))
