"""Lenient parsers for raw strings that return null for invalid input instead of raising.

Each parser validates the format with a regex before casting, because Spark's casts also accept
values such as ``2026``, ``NaN`` and ``12f``, and are slow on invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.exact import round_to_hundredths

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+"
_ZONE = r"Z|[+-]\d\d:\d\d"
_ISO_TIMESTAMP = rf"\A\s*+({_DATE}(?:{_TIME}|(?=\s*+\z)))(?:{_ZONE})?+\s*+\z"
_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_NUMBER_WITHOUT_EXPONENT = r"\A\s*+[+-]?+\d++\.?+\d*+\s*+\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``, ignoring any UTC offset."""
    local_datetime = F.get(F.regexp_extract_all(text, F.lit(_ISO_TIMESTAMP), 1), 0)
    return local_datetime.try_cast("timestamp_ntz")


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number and round it to two decimal places."""
    return F.when(text.rlike(_NUMBER), round_to_hundredths(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal number and truncate it to a bigint. Returns null on overflow."""
    # Cast the integer part directly where possible; a double loses precision above 2**53.
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    double_value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_WITHOUT_EXPONENT), integer_part).when(
        text.rlike(_NUMBER) & (F.abs(double_value) < 2.0**63),
        double_value.try_cast("bigint"),
    )
