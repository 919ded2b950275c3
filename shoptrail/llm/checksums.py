"""Column expressions that validate identifiers by checksum or format to reject false positives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

_OCTET = "(?>0*(?=[0-9]))(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(extract_digits(value)).between(min_digits, max_digits)


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of `value` pass the Luhn (mod 10) checksum."""

    def weight_digit(char: Column, index: Column) -> Column:
        product = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(extract_digits(value)), ""), weight_digit)
    return (
        aggregate(weighted_digits, lit(0), lambda acc, digit: (acc + digit) % 10) == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Check the IBAN checksum: rotated left by four, with A-Z as 10-35, it must be 1 modulo 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def is_ipv4(value: Column) -> Column:
    """Check for four dot-separated octets (0-255), allowing any number of leading zeros."""
    return value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")


def is_assignable_ssn(value: Column) -> Column:
    """Check that a US SSN has no all-zero part and that its area is not 666 or above 899."""
    return ~value.rlike("^(000|666|9)|-00-|-0000")
