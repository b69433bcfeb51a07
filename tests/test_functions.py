"""Test column functions against known values and plain Python. Malformed inputs are synthetic."""

import itertools
import json
import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.functions import exact, strict_json, text
from quayside.functions.parsing import parse_amount, parse_timestamp, parse_whole_number
from quayside.functions.times import elapsed_days
from quayside.functions.money import sum_money
from tests.support import values


def apply_column_function(spark, column_fn, inputs):
    df = spark.createDataFrame(pa.table({"x": pa.array(list(inputs), pa.string())}))
    return dict(values(df.withColumn("y", column_fn(F.col("x")))))


def test_parse_timestamp_returns_null_unless_iso_format(spark):
    expected = {
        "2026-03-01": datetime(2026, 3, 1),
        "\t2026-03-01 04:05\x0b": datetime(2026, 3, 1, 4, 5),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-01T04:05:06.1234569Z": datetime(2026, 3, 1, 4, 5, 6, 123456),
        "2026-03-01T04:05-23:00": datetime(2026, 3, 1, 4, 5),
        "0001-01-01": datetime(1, 1, 1),
        **dict.fromkeys(
            [None, "", "2026", "2026-3-1", "2026-02-29", "0000-01-01", "14/03/2026"]
        ),
        **dict.fromkeys(
            ["2026-03-01T04", "2026-03-01T24:00", "2026-03-01Z", "2026-03-01 "]
        ),
        **dict.fromkeys(
            ["2026-03-01T04:05:06.", "2026-03-01T04:05 UTC", "2026-03-01T04:05+0100"]
        ),
    }
    assert apply_column_function(spark, parse_timestamp, expected) == expected


def test_parse_whole_number_truncates_toward_zero(spark):
    expected = {
        "12.7": 12,
        " -3.9\n": -3,
        "-.5": 0,
        "+7.": 7,
        "1.29e2": 129,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(
            [None, "", "abc", "NaN", "inf", "1,200", "12f", "٣", "1e19", str(2**63)]
        ),
    }
    assert apply_column_function(spark, parse_whole_number, expected) == expected


def test_parse_amount_matches_numpy_rounding(spark):
    expected = {f"{n / 1000}": np.round(n / 1000, 2) for n in range(-3000, 3000)}
    expected.update(
        dict.fromkeys([None, "", "$12.5", "Infinity", "NaN", "1e999", "0x10", "1d"])
    )
    parsed = apply_column_function(spark, parse_amount, expected)
    assert parsed == expected
    assert (parsed["0.125"], parsed["0.375"], parsed["1.015"]) == (0.12, 0.38, 1.01)
    assert math.copysign(1, parsed["-0.001"]) == 1


def test_elapsed_days_are_floored_and_ignore_daylight_saving(spark):
    start = parse_timestamp(F.lit("2026-03-08T02:30"))
    expected = {
        "2026-03-09T02:30": 1,
        "2026-03-10T02:29": 1,
        "2026-03-08T01:30": -1,
        "x": None,
    }
    assert (
        apply_column_function(
            spark, lambda x: elapsed_days(start, parse_timestamp(x)), expected
        )
        == expected
    )


def test_quotients_are_rounded_exactly(spark):
    large_tie = (10**25 + 1, 2)
    near_tie = (10**9 - 1, 2 * 10**9)
    pairs = [*itertools.product(range(-40, 41), range(1, 17)), large_tie, near_tie]
    rows = [(Decimal(a), b) for a, b in [*pairs, (5, 0)]]
    df = spark.createDataFrame(rows, "a decimal(38,0), b bigint")
    a, b = F.col("a"), F.col("b")
    rounded_df = df.select(
        exact.half_even(a, b).alias("even"), exact.half_away(a, b).alias("away")
    )

    def round_half_away(quotient):
        return math.trunc(quotient + Fraction(1 if quotient > 0 else -1, 2))

    expected = [
        (round(Fraction(*pair)), round_half_away(Fraction(*pair))) for pair in pairs
    ]
    assert values(rounded_df) == [*expected, (None, None)]


def test_sum_money_keeps_cent_precision_and_avoids_64_bit_overflow(spark):
    rows = (
        [("small", 0.1)] * 3
        + [("huge", 1e20)] * 2
        + [("absurd", -1e300), ("none", None)]
    )
    grouped = spark.createDataFrame(rows, "k string, x double").groupBy("k")
    assert dict(values(grouped.agg(sum_money("x").alias("total")))) == {
        "small": 0.3,
        "huge": 2e20,
        "absurd": -1e300,
        "none": 0.0,
    }


def test_strip_matches_python_str_strip(spark):
    inputs = [
        f"{chr(code_point)}a b{chr(code_point)}"
        for code_point in [*range(0x3001), 0xFEFF]
    ]
    assert apply_column_function(spark, text.strip, inputs) == {
        value: value.strip() for value in inputs
    }


def test_names_and_codes_are_normalized(spark):
    assert apply_column_function(spark, text.normal_name, [" É \tB c\n"]) == {
        " É \tB c\n": "É b c"
    }
    expected = {" 0070 ": "70", "000": "", "0 7": " 7", None: None}
    assert apply_column_function(spark, text.bare_code, expected) == expected


def parse_records_in_python(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            document, parse_constant=reject_constant, parse_int=str, parse_float=str
        )
    except ValueError:
        return None
    is_object_array = isinstance(parsed, list) and all(
        isinstance(item, dict) for item in parsed
    )
    return parsed if is_object_array else None


def test_json_parsing_matches_strict_parser_and_preserves_number_literals(spark):
    valid_json = r'[{"a": 1.50, "b": [1e2, {"c": null}]}, {"b": true, "a": "x\": 1.0,\\"}, {"a": -0}]'
    rng = random.Random(0)
    documents = {
        valid_json,
        "",
        "null",
        "{}",
        "[],[]",
        "[]]",
        "[{}] x",
        '[{"a": NaN}]',
        " [ ]\n",
    }
    for _ in range(3000):
        position = rng.randrange(len(valid_json))
        inserted = rng.choice(["", *"[]{},:\"'\\ 01.e-x\t"])
        documents.add(
            valid_json[:position] + inserted + valid_json[position + rng.randrange(3) :]
        )

    def extract_field_a(column):
        quoted = strict_json.quote_numbers(column)
        return strict_json.parse_object_array(quoted, "struct<a: string>")["a"]

    for document, field_values in apply_column_function(
        spark, extract_field_a, documents
    ).items():
        expected_records = parse_records_in_python(document)
        assert (field_values is None) == (expected_records is None), document
        for field_value, record in zip(field_values or [], expected_records or []):
            assert field_value == record.get("a"), document
