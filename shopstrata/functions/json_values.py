"""Strict JSON parsing of message values."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    crc32,
    create_map,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from shopstrata.schemas import Columns, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_message"
# Matches a string value (not a key) without escapes. Its first character cannot follow a closing
# quote in valid JSON, so the pattern never matches the text between two strings.
_PLAIN_STRING_PATTERN = r'"[\w/][^"\\\x00-\x1f]*+"(?=[,}\]])'
# Matches numbers Spark may have normalized in string fields: 7.50 -> 7.5, 1e3 -> 1000.0, -0 -> 0.
_NORMALIZED_NUMBER_PATTERN = r'^(0|-?\d+\.\d+(E-?\d+)?|"-?Infinity")\z'
# Matches a JSON number that Spark may normalize. False positives only affect performance.
_NORMALIZABLE_NUMBER_PATTERN = r"\s*+(?:-0|-?\d++[.eE][\d.eE+-]*+)\s*+[,\]}]"
_STRING_TYPES = ("string", "array<string>")
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def parse_json_object(value: Column, fields: Columns) -> Column:
    """Parse bytes into a struct of `fields`, or null unless they are one complete JSON object.

    Numbers in string fields keep their original formatting.
    """

    def build_struct(elements: Column) -> Column:
        parsed = get(elements, 0)
        quoted = get(elements, 2)
        restored = [
            _restore_number_format(parsed, quoted, name, dtype)
            for name, dtype in fields.items()
        ]
        return when(parsed.isNotNull(), struct(*restored))

    object_type = f"struct<{to_ddl({**fields, _SENTINEL_FIELD: 'bigint'})}>"
    return _let(
        _parse_with_sentinel(value, object_type, _quote_numbers(value, fields)),
        build_struct,
    )


def parse_json_members(value: Column) -> Column:
    """Parse a complete JSON object into (key, variant) entries, keeping the last entry per key."""

    def deduplicate_keys(members: Column) -> Column:
        keys = map_keys(members)
        entries = map_entries(members)
        count = size(members)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~array_contains(F.slice(keys, i + 2, count), entry["key"]),
        )
        return when(size(array_distinct(keys)) == count, entries).otherwise(
            deduplicated
        )

    return _let(
        get(_parse_with_sentinel(value, "map<string,variant>"), 0), deduplicate_keys
    )


def blank_json_strings(value: Column) -> Column:
    """Replace plain JSON string values with empty strings; return null for invalid UTF-8.

    The resulting skeleton has the same keys and types, and is valid JSON only if the input is.
    Millions of messages share a few distinct skeletons, so these are much cheaper to parse.
    """
    json_str = try_validate_utf8(value.cast("string"))
    return regexp_replace(json_str, _PLAIN_STRING_PATTERN, '""').cast("binary")


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, array, object or null."""
    sql_type = lower(substring_index(schema_of_variant(variant), "<", 1))
    type_names = {name: name for name in ("string", "boolean", "array", "object")} | {
        "void": "null"
    }
    lookup = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    return coalesce(lookup[sql_type], lit("number"))


def _parse_with_sentinel(
    value: Column, object_type: str, *extra_json: Column
) -> Column:
    """Parse UTF-8 bytes as `object_type`, rejecting anything before or after the object.

    `from_json` ignores trailing content after the first object. To detect it, the value is
    wrapped in an array whose second element is a sentinel holding the value's checksum. The
    parser reaches the sentinel only if the input is exactly one JSON value. Returns the parsed
    array or null. Non-null JSON strings in `extra_json` are appended after the sentinel.
    """
    checksum = crc32(value)
    sentinel = concat(
        lit(f',{{"{_SENTINEL_FIELD}":'), checksum.cast("string"), lit("}")
    )
    json_array = concat(
        lit("["),
        try_validate_utf8(value.cast("string")),
        concat_ws(",", sentinel, *extra_json),
        lit("]"),
    )

    def validate_sentinel(elements: Column) -> Column:
        checksum_matches = (
            get(elements, 1)[_SENTINEL_FIELD].try_cast("bigint") == checksum
        )
        return when(checksum_matches, elements)

    return _let(
        from_json(json_array, f"array<{object_type}>", _STRICT_JSON_OPTIONS),
        validate_sentinel,
    )


def _quote_numbers(value: Column, fields: Columns) -> Column:
    """Quote all JSON numbers if Spark may normalize one in a string field, else return null."""
    non_string_fields = [
        name for name, dtype in fields.items() if dtype not in _STRING_TYPES
    ]
    exclusion_pattern = "".join(
        f'(?<!"{re.escape(name)}":)' for name in non_string_fields
    )
    json_str = value.cast("string")
    needs_quoting = json_str.rlike(
        rf"[:\[,]{exclusion_pattern}{_NORMALIZABLE_NUMBER_PATTERN}"
    )
    return when(
        needs_quoting, regexp_replace(json_str, _STRING_OR_NUMBER_PATTERN, '"$1$2"')
    )


def _restore_number_format(
    parsed: Column, quoted: Column, name: str, dtype: str
) -> Column:
    """Extract a field from `parsed`, or from `quoted` where Spark may have normalized a number."""
    parsed_field = parsed[name]
    quoted_field = quoted[name]
    if dtype not in _STRING_TYPES:
        return parsed_field.alias(name)

    def restore(value: Column, original: Column) -> Column:
        return when(value.rlike(_NORMALIZED_NUMBER_PATTERN), original).otherwise(value)

    restored = (
        restore(parsed_field, quoted_field)
        if dtype == "string"
        else zip_with(parsed_field, quoted_field, restore)
    )
    return when(quoted_field.isNull(), parsed_field).otherwise(restored).alias(name)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]
