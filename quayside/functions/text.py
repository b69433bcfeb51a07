"""String cleaning and normalization."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.nulls import fill_null

# Unicode whitespace and the separators U+001C to U+001F; Spark's trim only removes spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as non-empty."""
    return fill_null(text, "") != ""


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normal_name(name: Column | str) -> Column:
    """Normalize a name by trimming it, collapsing whitespace and lowercasing ASCII letters."""
    return ascii_lower(F.regexp_replace(strip(name), f"[{WHITE_SPACE}]+", " "))


def bare_code(code: Column | str) -> Column:
    """Strip a barcode's padding and leading zeros, which spreadsheets may add or drop."""
    return F.ltrim(strip(code), F.lit("0"))


def flatten_tags(tags: Column | str) -> Column:
    """Join the non-null tags of an array with commas. Returns an empty string for a null array."""
    return fill_null(F.array_join(tags, ", "), "")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in mapping order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
