"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores trailing content, wraps a single object in an array, returns
partial results for malformed documents and reformats numbers. Raw files must be accepted or
rejected in full, with their values preserved verbatim.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}
_SENTINEL_KEY = f"_{uuid.uuid4().hex}"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Each match is anchored to the end of the previous one and skips over string literals.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}")*+)({_NUMBER})(?=\s*+[,\]}}])'

STRING_MARKER = "s"


def parse_document(text: Column, data_type: str) -> Column:
    """Parse exactly one well-formed JSON value of ``data_type``; return null for anything else."""
    # Wrap the input in an envelope so that trailing content either causes a syntax error or adds
    # a detectable element or key. The input cannot spoof the envelope, as its key is random.
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":{{"values":['),
            text,
            F.lit(f',null],"{_SENTINEL_KEY}":null}}}}'),
        ),
        f"{_SENTINEL_KEY} map<string, array<{data_type}>>, _broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_value(parsed: Column) -> Column:
        fields = parsed[_SENTINEL_KEY]
        has_expected_keys = F.map_keys(fields) == F.lit(["values", _SENTINEL_KEY])
        is_valid = (
            parsed["_broken"].isNull()
            & has_expected_keys
            & (F.size(fields["values"]) == 2)
        )
        return F.when(is_valid, fields["values"][0])

    # Bind the envelope to a lambda variable so it is parsed once rather than per reference.
    return F.transform(F.array(envelope), extract_value)[0]


def parse_object_array(text: Column, object_type: str) -> Column:
    """Parse a single JSON array containing only objects; return null for anything else."""
    candidates = F.array(parse_document(text, f"array<{object_type}>"))
    return F.get(F.filter(candidates, lambda objects: ~F.exists(objects, F.isnull)), 0)


def string_struct_ddl(fields: Sequence[str]) -> str:
    """Return the DDL for a struct whose fields are all strings."""
    return f"struct<{', '.join(f'{field}: string' for field in fields)}>"


def quote_numbers(text: Column, number_fields: Sequence[str] = ()) -> Column:
    """Quote JSON numbers so that ``1.50`` does not become ``1.5`` when read as a string.

    Rewriting is more expensive than parsing, so it is skipped when a cheap regex check shows
    that only ``number_fields``, whose formatting does not matter, could be affected.
    """
    safe_prefixes = "|".join(
        [r"\d:", *(f'"{re.escape(name)}":' for name in number_fields)]
    )
    needs_quoting = text.rlike(rf"[:,\[](?=\s*+(?:-0|-?\d++[.eE]))(?<!{safe_prefixes})")
    return F.when(
        needs_quoting, F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    ).otherwise(text)


def wrap_bracketed_strings(text: Column, list_fields: Sequence[str]) -> Column:
    """Wrap a string in an array wherever :func:`parse_string_list` could mistake it for one."""
    if not list_fields:
        return text
    field_pattern = "|".join(map(re.escape, list_fields))
    wrapped = F.regexp_replace(
        text, rf'("(?:{field_pattern})"\s*+:\s*+)("\[{_STRING_CONTENT}")', "$1[$2]"
    )
    return F.when(text.contains('"['), wrapped).otherwise(text)


def parse_string_list(value: Column) -> Column:
    """Parse a JSON field read as a string into an array. A scalar becomes a one-element array."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>")).when(
        value.isNotNull(), F.array(value)
    )


def mark_strings(text: Column) -> Column:
    """Prefix the content of every JSON string, including object keys, with ``STRING_MARKER``."""
    return F.regexp_replace(text, f'"({_STRING_CONTENT})"', f'"{STRING_MARKER}$1"')


def json_type_of(marked_value: Column) -> Column:
    """Return the JSON type of a value read as a string after :func:`mark_strings`."""
    first_char = F.substring(marked_value, 1, 1)
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
