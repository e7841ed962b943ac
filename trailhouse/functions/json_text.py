"""Strict JSON object parsing, and base64 encoding and decoding.

An object is parsed as ``map<string,string>``: strings and nulls are preserved, and any other value
becomes compact JSON text. On its own, ``from_json`` ignores trailing text, resolves a duplicate key
to its first value, rounds numbers to doubles and loses track of which values were strings. The
functions here work around those limitations.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    base64,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    from_json,
    get,
    instr,
    json_object_keys,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    size,
    sort_array,
    substr,
    to_json,
    transform,
    transform_values,
    try_validate_utf8,
    unbase64,
    when,
    xxhash64,
)

from trailhouse.functions.expressions import let

STRING_MAP_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_CAPTURE_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*)\z)'
_STRING_MARKER = "s"
_NUMBER_MARKER = "<#"

# Patterns anchored with \G resume at the end of the previous match, so they never start inside a string literal.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

# The earlier value of a duplicate key is only dropped if its nesting depth is within this limit.
_MAX_DROPPED_DEPTH = 16
_NESTED_VALUE_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++|{inner})*+[\]}}]',
    range(_MAX_DROPPED_DEPTH),
    "(?!)",
)
_COMPACT_VALUE_PATTERN = (
    rf'(?>{_STRING_PATTERN}|{_NESTED_VALUE_PATTERN}|[^",\[\]{{}}]++)'
)
_NEXT_DUPLICATE_KEY_PATTERN = (
    rf'\G((?:[^"]++|(?!({_STRING_PATTERN}):{_COMPACT_VALUE_PATTERN},(?:(?!\2:){_STRING_PATTERN}:{_COMPACT_VALUE_PATTERN},)*+\2:){_STRING_PATTERN})*+)'
    rf"{_STRING_PATTERN}:{_COMPACT_VALUE_PATTERN},"
)

# Java matches individually listed characters with a lookup table, which is faster than matching ranges.
_BASE64_PATTERN = rf"\A[{string.ascii_letters}{string.digits}+/]*={{0,2}}\z"


def parse_strict_object(
    text: Column,
    object_type: str,
    sentinel_key: str,
    finalize: Callable[[Column, Callable[[Column], Column]], Column],
) -> Column:
    """Parse ``text`` as a map or struct and apply ``finalize``. Return null unless it is exactly one such object.

    The text is wrapped in an array, followed by a sentinel object that holds the text's hash under
    ``sentinel_key``. The sentinel is the second and last element only if there is no trailing text.

    Numbers with a fraction or an exponent are escaped as strings, delimited by the hash, to avoid rounding.
    ``finalize`` receives the parsed object and a function that unescapes the numbers in any of its values.
    """
    text_hash = xxhash64(text).cast("string")
    quote = lit('"')
    prefix = concat(lit(_NUMBER_MARKER), text_hash, lit("<"))
    suffix = concat(lit(">"), text_hash, lit(">"))
    escaped = regexp_replace(
        text, _NEXT_FLOAT_PATTERN, concat(lit('$1"'), prefix, lit("$2"), suffix, quote)
    )
    wrapped = concat(
        lit('{"items":['),
        escaped,
        lit(f',{{"{sentinel_key}":"'),
        text_hash,
        lit('"}]}'),
    )

    def unescape_numbers(value: Column) -> Column:
        return reduce(
            replace,
            (concat(quote, prefix), concat(suffix, quote), prefix, suffix),
            value,
        )

    def validate_and_unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["fault"].isNull()
            & (size(items) == 2)
            & (get(items, 1)[sentinel_key] == text_hash)
        )
        return when(is_valid, finalize(get(items, 0), unescape_numbers))

    return let(
        from_json(
            wrapped, f"items array<{object_type}>, fault string", _STRICT_JSON_OPTIONS
        ),
        validate_and_unwrap,
    )


def has_escaped_numbers(value: Column) -> Column:
    """Check whether a value from ``parse_strict_object`` may contain escaped numbers."""
    return value.contains(_NUMBER_MARKER)


def keep_last_values(fields: Column) -> Column:
    """Deduplicate the keys of a map returned by ``from_json``, keeping the last value for each key."""
    keys = map_keys(fields)

    def is_last(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    deduplicated = map_from_entries(F.filter(map_entries(fields), is_last))
    return when(size(array_distinct(keys)) < size(keys), deduplicated).otherwise(fields)


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a map, preserving number formatting. Return null unless it is one strict JSON object."""

    def finalize(
        fields: Column, unescape_numbers: Callable[[Column], Column]
    ) -> Column:
        def normalize_value(key: Column, value: Column) -> Column:
            has_duplicate_keys = has_overridden_members(value) & ~array_contains(
                string_valued_keys(text), key
            )
            deduplicated = when(
                has_duplicate_keys,
                regexp_replace(value, _NEXT_DUPLICATE_KEY_PATTERN, "$1"),
            ).otherwise(value)
            return when(
                has_escaped_numbers(value) | value.contains("{"),
                unescape_numbers(deduplicated),
            ).otherwise(value)

        return transform_values(keep_last_values(fields), normalize_value)

    return parse_strict_object(text, STRING_MAP_TYPE, "seal", finalize)


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON object."""
    return parse_strict_object(
        text, "struct<seal:string>", "seal", lambda *_: lit(True)
    ).isNotNull()


def has_overridden_members(value: Column) -> Column:
    """Check whether a parsed value looks like nested JSON containing an object with duplicate keys."""
    return (value.startswith("{") | value.startswith("[")) & value.rlike(
        _NEXT_DUPLICATE_KEY_PATTERN
    )


def string_valued_keys(text: Column) -> Column:
    """Return the keys of a valid JSON object whose values are strings.

    Every string is prefixed with a marker before parsing; no other JSON value can start with that marker.
    """
    marked_text = regexp_replace(text, _STRING_CAPTURE_PATTERN, f'"{_STRING_MARKER}$1"')
    marked_fields = let(from_json(marked_text, STRING_MAP_TYPE), keep_last_values)
    string_fields = map_filter(
        marked_fields, lambda _, value: value.startswith(_STRING_MARKER)
    )
    return transform(
        map_keys(string_fields), lambda key: substr(key, lit(len(_STRING_MARKER) + 1))
    )


def is_json_string(text: Column, key: Column, value: Column) -> Column:
    """Check whether ``value``, parsed from ``key`` of the object ``text``, was originally a JSON string.

    The text is only reparsed for ambiguous values, such as ``42``, that may or may not have been quoted.
    """
    return (
        when(value.isNull(), False)
        .when(
            value.rlike(_NON_STRING_PATTERN),
            array_contains(string_valued_keys(text), key),
        )
        .otherwise(True)
    )


def non_string_valued_keys(text: Column, fields: Column) -> Column:
    """Return the keys of ``fields``, parsed from the object ``text``, whose values are neither null nor strings."""
    ambiguous_keys = map_keys(
        map_filter(fields, lambda _, value: value.rlike(_NON_STRING_PATTERN))
    )
    return let(
        ambiguous_keys,
        lambda keys: when(
            size(keys) > 0, array_except(keys, string_valued_keys(text))
        ).otherwise(keys),
    )


def drop_map_keys(fields: Column, keys: Collection[str]) -> Column:
    """Remove the given keys from a map."""
    return map_filter(fields, lambda key, _: ~key.isin(*keys))


def string_map(**values: Column) -> Column:
    """Build a map column from keyword arguments, preserving their order."""
    return create_map(
        *(part for key, value in values.items() for part in (lit(key), value))
    )


def set_json_fields(text: Column, fields: Column, **values: Column) -> Column:
    """Set string fields in the JSON object ``text``, which has already been parsed into ``fields``.

    New fields are normally inserted after the opening brace. If the result would have duplicate keys,
    the object is reserialized instead, so that parsers agree on it however they resolve duplicates.
    """

    def reserialize(string_keys: Column) -> Column:
        def serialize_entry(entry: Column) -> Column:
            quoted_value = when(
                array_contains(string_keys, entry["key"]), _quote(entry["value"])
            )
            value = coalesce(quoted_value, entry["value"], lit("null"))
            return concat(lit(","), _quote(entry["key"]), lit(":"), value)

        members = transform(map_entries(drop_map_keys(fields, values)), serialize_entry)
        return concat(array_join(members, ""), lit("}"))

    original_suffix = concat(lit(","), substr(text, instr(text, "{") + 1))
    has_duplicate_keys = size(json_object_keys(text)) > size(fields)
    must_rewrite = (
        (size(fields) == 0)
        | has_duplicate_keys
        | arrays_overlap(map_keys(fields), lit(list(values)))
    )
    prefix = rtrim(to_json(string_map(**values)), lit("}"))
    return concat(
        prefix,
        when(must_rewrite, let(string_valued_keys(text), reserialize)).otherwise(
            original_suffix
        ),
    )


def format_key_value_pairs(fields: Column) -> Column:
    """Format the non-null entries of a map as ``key=value|key=value``, sorted by key in code point order."""
    entries = sort_array(map_entries(fields))
    return concat_ws(
        "|",
        transform(entries, lambda pair: concat(pair["key"], lit("="), pair["value"])),
    )


def encode_base64(text: Column) -> Column:
    """Encode UTF-8 text as standard base64 without line breaks."""
    return replace(base64(text.cast("binary")), lit("\r\n"), lit(""))


def decode_base64(payload: Column) -> Column:
    """Decode a payload to text. Return null unless it is standard, padded base64 of valid UTF-8."""
    is_base64 = (octet_length(payload) % 4 == 0) & payload.rlike(_BASE64_PATTERN)
    return try_validate_utf8(unbase64(when(is_base64, payload)).cast("string"))


def _quote(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))
