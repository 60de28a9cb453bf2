"""Column expressions that validate matched account numbers and addresses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


def build_iban_pattern() -> str:
    """Build a regex that matches IBANs from all `IBAN_COUNTRIES`, with or without spaces."""
    return "|".join(
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )


def has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the digit count is between `min_digits` and `max_digits`, inclusive."""
    return F.length(_extract_digits(value)).between(min_digits, max_digits)


def has_byte_parts(value: Column) -> Column:
    """Check that every dot-separated octet is an integer no greater than 255."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def passes_luhn(value: Column) -> Column:
    """Validate a card's Luhn checksum: doubling every second digit from the right gives a digit sum divisible by 10."""
    return _passes_mod10(
        value,
        lambda digit, index: digit
        + index % 2 * when(digit < 5, digit).otherwise(digit - 9),
    )


def passes_routing_check(value: Column) -> Column:
    """Validate an ABA routing number checksum, using repeating weights 1, 7 and 3 from the right."""
    return _passes_mod10(value, lambda digit, index: digit * lit([1, 7, 3])[index % 3])


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN: with the first four characters moved to the end and A-Z as 10-35, the value mod 97 is 1."""
    rearranged = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    char_values = transform(
        split(rearranged, ""), lambda char: conv(char, 36, 10).cast("int")
    )
    return (
        aggregate(
            char_values,
            lit(0),
            lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )


def is_issuable_ssn(value: Column) -> Column:
    """Check that a Social Security number has no area, group or serial number that is never issued."""
    return _extract_digits(value).rlike("^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_mod10(
    value: Column, apply_weight: Callable[[Column, Column], Column]
) -> Column:
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    return (
        aggregate(
            transform(reversed_digits, apply_weight), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )
