"""Column expressions that validate identifiers by format and checksum."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_card_number(text: Column) -> Column:
    """Check for 13 to 19 digits that pass the Luhn check, ignoring non-digit characters."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(text)
    checksum_valid = _digit_sum(F.reverse(digits), luhn_term) % 10 == 0
    return F.when(F.length(digits).between(13, 19), checksum_valid).otherwise(False)


def is_iban(text: Column) -> Column:
    """Check for 15 to 34 uppercase letters and digits that pass the ISO 13616 mod-97 check.

    Spaces are ignored.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    compact = F.replace(text, F.lit(" "))
    rotated = F.concat(F.substring(compact, 5, 30), F.left(compact, F.lit(4)))
    checksum_valid = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    return F.when(compact.rlike(r"\A[A-Z0-9]{15,34}\z"), checksum_valid).otherwise(
        False
    )


def is_routing_number(text: Column) -> Column:
    """Check for a 9-digit US routing number whose 3-7-1 checksum is a positive multiple of 10."""
    digits = _extract_digits(text)
    weights = F.lit([3, 7, 1])
    checksum = _digit_sum(digits, lambda digit, index: digit * weights[index % 3])
    return F.when(
        F.length(digits) == 9, (checksum > 0) & (checksum % 10 == 0)
    ).otherwise(False)


def is_social_security_number(text: Column) -> Column:
    """Check for a US Social Security number with valid area, group and serial numbers."""
    return text.rlike(r"\A(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\z")


def is_ip_address(text: Column) -> Column:
    """Check for a dotted-decimal IPv4 address. Leading zeros are allowed."""
    octet = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
    return text.rlike(rf"\A{octet}(?:\.{octet}){{3}}\z")


def is_phone_number(text: Column) -> Column:
    """Check for 9 to 15 digits, the length of an international phone number."""
    return F.length(_extract_digits(text)).between(9, 15)


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, index: term_fn(digit.cast("int"), index)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
