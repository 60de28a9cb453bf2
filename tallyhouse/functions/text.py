"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, initcap, lit, lower, trim, when

# All characters that `str.strip` removes; the ideographic space has the highest code point.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty. Tabs are not trimmed."""
    return empty_to_null(trim(text))


def to_title_case(text: Column) -> Column:
    """Capitalise the first letter of each space-separated word and lowercase the rest."""
    return initcap(lower(text))


def search_term(text: Column) -> Column:
    """Normalise a search term by lowercasing it and stripping all leading and trailing whitespace."""
    return lower(btrim(text, lit(WHITE_SPACE)))
