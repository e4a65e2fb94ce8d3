"""Parsing of untrusted JSON, with strict syntax checks and lenient handling of type mismatches.

`from_json` alone has three limitations: it ignores trailing content after the first value, it can't distinguish
`{}` from malformed input, and a single scalar in an array of objects makes it misparse the rest of the document.
"""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_replace,
    size,
    substr,
    transform,
    transform_values,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from scorebox.functions.columns import let
from scorebox.schemas import TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}
# The field name is random so that untrusted input can't forge it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
# Matches the next object member if its value is a string without escapes or starts with an integer.
_PLAIN_MEMBER = r'\G([{,] *+"[^"\\]*+": *+)(?:(")[^"\\\x00-\x1f]*+"|-?(?:0|[1-9]\d*+))'


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` as JSON, returning null unless it is exactly one well-formed object.

    A value of the wrong type becomes null at any depth, without affecting its siblings. A string field accepts
    any value as its JSON text. Documents that match the schema (the common case) are parsed only once.
    """
    if isinstance(schema, MapType):
        return _parse_single_object(text, schema)

    def parse_with_fallback(json_str: Column) -> Column:
        parsed = let(
            _parse_single_object(json_str, struct(schema, **{_SENTINEL: TEXT})),
            lambda x: x.dropFields(_SENTINEL),
        )
        is_object = _parse_single_object(
            json_str, struct(**{_SENTINEL: TEXT})
        ).isNotNull()
        return coalesce(parsed, when(is_object, _parse_by_level(json_str, schema)))

    return let(_preserve_number_literals(text, schema), parse_with_fallback)


def _parse_single_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` as the first element of an array followed by a sentinel, to detect truncated or trailing content."""
    envelope = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}'))

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        return when(
            parsed["_fault"].isNull() & get(values, 1)[_SENTINEL].isNotNull(),
            get(values, 0),
        )

    return let(
        from_json(
            envelope,
            struct(_fault=TEXT, **{_SENTINEL: ArrayType(schema)}),
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _preserve_number_literals(text: Column, schema: StructType) -> Column:
    """Quote numbers in string fields so Spark doesn't normalize them (1.50 to 1.5, 1e2 to 100.0, -0 to 0)."""
    field_pattern = "|".join(
        re.escape(field.name) for field in schema if field.dataType == TEXT
    )
    if not field_pattern:
        return text
    quoted = regexp_replace(
        text,
        rf'("(?:{field_pattern})"\s*+:\s*+)({_NUMBER_TOKEN})(?=\s*+[,}}])',
        '$1"$2"',
    )
    return when(text.rlike(r":\s*+(?:-?\d++[.eE]|-0)"), quoted).otherwise(text)


def parse_typed(text: Column, schema: StructType) -> Column:
    """Parse like `parse_object`, but accept only JSON strings in string fields. See `parse_untyped` for the tagging."""
    return let(
        parse_object(_tag_strings(text), _tag_field_names(schema)),
        lambda tagged: _untag_strings(tagged, schema),
    )


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_TOKEN, '"s$1"')


def _tag_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_tag_field_names(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(TEXT, _tag_field_names(data_type.valueType))
    if isinstance(data_type, StructType):
        return struct(
            **{
                f"s{field.name}": _tag_field_names(field.dataType)
                for field in data_type
            }
        )
    return data_type


def _untag_strings(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _untag_strings(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = object_entries(value)
        values = _untag_strings(entries["value"], ArrayType(data_type.valueType))
        return map_from_arrays(transform(entries["key"], untyped_name), values)
    if isinstance(data_type, StructType):
        fields = [
            _untag_strings(value[f"s{field.name}"], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), F.struct(*fields))
    return (
        when(value.startswith("s"), untyped_name(value)) if data_type == TEXT else value
    )


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, StructType | ArrayType | MapType)


def _parse_by_level(text: Column, data_type: DataType) -> Column:
    """Parse one nesting level at a time, keeping deeper levels as strings, so a type mismatch nulls only that value."""
    if isinstance(data_type, ArrayType):
        items = from_json(text, ArrayType(TEXT), _STRICT_JSON_OPTIONS)
        return transform(
            items, lambda item: _parse_by_level(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = from_json(text, MapType(TEXT, TEXT), _STRICT_JSON_OPTIONS)
        return transform_values(
            entries, lambda _, value: _parse_by_level(value, data_type.valueType)
        )
    if not isinstance(data_type, StructType):
        return text
    shallow_schema = struct(
        **{f.name: TEXT if _is_nested(f.dataType) else f.dataType for f in data_type}
    )
    parsed_level = from_json(text, shallow_schema, _STRICT_JSON_OPTIONS)
    if shallow_schema == data_type:
        return parsed_level

    def parse_nested_fields(parsed: Column) -> Column:
        fields = [
            _parse_by_level(parsed[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(parsed.isNotNull(), F.struct(*fields))

    return let(parsed_level, parse_nested_fields)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null if they aren't valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def object_entries(parsed: Column) -> Column:
    """Return the `key, value` entries of an object parsed as a map, keeping the last entry for duplicate keys."""
    keys = map_keys(parsed)
    entries = map_entries(parsed)
    deduped = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(deduped)


def mask_values(text: Column) -> Column:
    """Mask an object's leading string values as "0" and integers as 0, preserving fields, types and syntax errors."""
    return regexp_replace(text, _PLAIN_MEMBER, r"$1$2\0$2")


def parse_untyped(text: Column) -> Column:
    """Parse any JSON object into a map, to be read with `untyped_name` and `untyped_json_type`.

    `"1"` and `1` are identical once read as strings, so every string token, including keys, is first prefixed with `s`.
    """
    return parse_object(_tag_strings(text), MapType(TEXT, TEXT))


def untyped_name(key: Column) -> Column:
    """Return the original field name for a key from `parse_untyped`."""
    return substr(key, lit(2))


def untyped_json_type(value: Column) -> Column:
    """Return the JSON type of a value from `parse_untyped`."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("real")
    )
