"""Strict JSON parsing and serialization using Spark's built-in functions.

By default ``from_json`` accepts single quotes and NaN, returns partial results for malformed
input, and ignores trailing content after the first value. The expressions here accept exactly one
well-formed value, and still parse each input only once.

The parser also rounds decimals to doubles and rejects very long keys. In the rare inputs that
contain either, they are wrapped as string values before parsing and unwrapped afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cadreflow.functions.times import time_text
from cadreflow.schemas import TEXT, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    # With the default limits, a long number or deep nesting marks the whole record as corrupt.
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}

# Randomized so that a message cannot spoof the envelope added by `_parse_strict`.
_SENTINEL = f"seal_{uuid4().hex}"

# A space after a quote is legal inside and outside a string, and no other value starts with one.
_STRING_TAG = " "

# Spark's parser limits keys to 50,000 UTF-16 code units, and one character can take two.
_LONG_KEY_THRESHOLD = 20_000

# A wrapped number is "<mark>1.5<mark>". A long "key" becomes "<key mark>":"key","<value mark>".
_NUMBER_MARK, _KEY_MARK, _VALUE_MARK = (
    f"{_SENTINEL}_{name}" for name in ("number", "key", "value")
)
_WRAPPER_PATTERN = f'"?{_NUMBER_MARK}"?|"{_KEY_MARK}":|,"{_VALUE_MARK}"'

# The _NEXT_* patterns resume at the end of the previous match and skip whole strings, so they never
# match inside one. Possessive quantifiers prevent a stack overflow on long input.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAYBE_FLOAT_PATTERN = r"[-.eE][-+]?[0-9]++\s*+[,\]}]"
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|(?!-0)-?[0-9]++(?![.eE])|[^-"0-9]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*+[,\]}])"
)
_NEXT_LONG_KEY_PATTERN = rf'\G((?:[^"]++|"(?:[^"\\]|\\.){{0,{_LONG_KEY_THRESHOLD}}}+"|{_STRING_PATTERN}(?!\s*+:))*+)({_STRING_PATTERN})'


def _parse_strict(
    text: Column,
    sql_type: str,
    sentinel_key: str | None,
    unwrap: Callable[[Column, Column], Column],
) -> Column:
    """Parse `text` as `sql_type`, returning null unless it is exactly one value of that type.

    The input is parsed as the first element of an array whose second element is a sentinel. The
    sentinel keeps that position only if the input is one complete value with no trailing content.
    For object types, the sentinel is stored under `sentinel_key`. `unwrap` builds the result from
    the parsed value and a flag indicating whether wrapping was applied.
    """
    sentinel_json = (
        f'{{"{sentinel_key}":"{_SENTINEL}"}}' if sentinel_key else f'"{_SENTINEL}"'
    )

    def build_envelope(payload: Column, wrapped_flag: str) -> Column:
        return F.concat(
            F.lit(f'{{"{_SENTINEL}":['),
            payload,
            F.lit(f',{sentinel_json}],"wrapped":{wrapped_flag}}}'),
        )

    wrapped = F.regexp_replace(
        text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARK}$2{_NUMBER_MARK}"'
    )
    wrapped = F.regexp_replace(
        wrapped, _NEXT_LONG_KEY_PATTERN, f'$1"{_KEY_MARK}":$2,"{_VALUE_MARK}"'
    )
    needs_wrapping = (F.octet_length(text) > _LONG_KEY_THRESHOLD) | text.rlike(
        _MAYBE_FLOAT_PATTERN
    )
    envelope = F.when(needs_wrapping, build_envelope(wrapped, "true")).otherwise(
        build_envelope(text, "false")
    )
    schema = f"{_SENTINEL} array<{sql_type}>, wrapped boolean, damaged string"

    def extract_payload(parsed: Column) -> Column:
        payload = F.get(parsed[_SENTINEL], 0)
        sentinel = F.get(parsed[_SENTINEL], 1)
        has_sentinel = (
            sentinel[sentinel_key] if sentinel_key else sentinel
        ) == _SENTINEL
        return F.when(
            parsed["damaged"].isNull() & has_sentinel,
            unwrap(payload, parsed["wrapped"]),
        )

    # Bind the result to a lambda variable so the JSON is not re-parsed for each reference.
    return F.get(
        F.transform(
            F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
            extract_payload,
        ),
        0,
    )


def _strip_wrappers(text: Column) -> Column:
    return F.regexp_replace(text, _WRAPPER_PATTERN, "")


def parse_object_fields(text: Column, field_names: tuple[str, ...]) -> Column:
    """Parse the given fields into a struct of strings; null if `text` is not a valid JSON object.

    Keys must match exactly, and duplicate keys keep the last value. Strings are unescaped; other
    values become compact JSON, with numbers in their original notation and emoji escaped.
    """

    def unwrap(fields: Column, is_wrapped: Column) -> Column:
        unwrapped = F.struct(
            *(_strip_wrappers(fields[name]).alias(name) for name in field_names)
        )
        return F.when(is_wrapped, unwrapped).otherwise(fields)

    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    return _parse_strict(text, f"struct<{fields_ddl}>", field_names[0], unwrap)


def is_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON value of any type."""
    is_null_literal = F.btrim(text, F.lit(" \t\r\n")).eqNullSafe("null")
    value = _parse_strict(text, "string", None, lambda parsed, is_wrapped: parsed)
    return is_null_literal | value.isNotNull()


def parse_tagged_members(text: Column) -> Column:
    """Parse a JSON object into ``key``/``value`` entries, including duplicate keys.

    Returns null if `text` is not a JSON object. Strings are prefixed with a tag to distinguish "7"
    from 7, so read keys and values with `strip_tag` and `json_kind`.
    """

    def unwrap(members: Column, is_wrapped: Column) -> Column:
        def unwrap_entry(entry: Column, index: Column) -> Column:
            original_key = F.get(F.map_values(members), index - 1)
            key = F.when(entry["key"] == _VALUE_MARK, original_key).otherwise(
                entry["key"]
            )
            return F.struct(
                key.alias("key"), _strip_wrappers(entry["value"]).alias("value")
            )

        entries = F.map_entries(members)
        unwrapped = F.filter(
            F.transform(entries, unwrap_entry), lambda entry: entry["key"] != _KEY_MARK
        )
        return F.when(is_wrapped, unwrapped).otherwise(entries)

    tagged = F.replace(text, F.lit('"'), F.lit(f'"{_STRING_TAG}'))
    # Unicode-escaped quotes also need the tag, because `strip_tag` removes one after every quote.
    escapes_tagged = F.regexp_replace(
        tagged, r"(?<!\\)(?:\\\\)*+\\u0022", f"$0{_STRING_TAG}"
    )
    tagged = F.when(text.contains("u0022"), escapes_tagged).otherwise(tagged)
    return _parse_strict(tagged, "map<string, string>", "seal", unwrap)


def strip_tag(tagged: Column) -> Column:
    """Remove the string tags from a key or value returned by `parse_tagged_members`."""
    text = F.when(tagged.startswith(_STRING_TAG), F.substr(tagged, F.lit(2))).otherwise(
        tagged
    )
    return F.replace(text, F.lit(f'"{_STRING_TAG}'), F.lit('"'))


def json_kind(tagged: Column) -> Column:
    """Return the JSON type of a value from `parse_tagged_members`."""
    first_char = F.substring(tagged, 1, 1)
    return (
        F.when(tagged.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )


def _serialize_field(field: StructField) -> Column:
    value = F.col("`{}`".format(field.name.replace("`", "``")))
    if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        return time_text(value).alias(field.name)
    if isinstance(field.dataType, DecimalType):
        return value.cast("string").alias(field.name)
    return value


def get_serialized_schema(schema: StructType) -> StructType:
    """Return `schema` with the field types produced by `to_json_object`."""
    stringified_types = (TimestampNTZType, TimestampType, DecimalType)
    return build_schema(
        {
            f.name: TEXT if isinstance(f.dataType, stringified_types) else f.dataType
            for f in schema
        }
    )


def to_json_object(schema: StructType) -> Column:
    """Serialize the columns in `schema` as one JSON object.

    Null fields are included, and timestamps and decimals are written as strings.
    """
    return F.to_json(
        F.struct(*map(_serialize_field, schema)), {"ignoreNullFields": "false"}
    )
