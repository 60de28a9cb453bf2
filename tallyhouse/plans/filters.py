"""The sales filter shared by all views."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from tallyhouse.curation.sales import PARTITION_COLUMNS, read_published_sales
from tallyhouse.functions.dates import parse_date_argument
from tallyhouse.functions.text import to_title_case, search_term
from tallyhouse.schemas import DIMENSIONS

# Sentinel for an unset filter in join keys. Neither a cleaned value nor a search term can be a space.
ANY_VALUE = " "

FilterValue = str | Sequence[str] | None


@dataclass(frozen=True)
class SalesFilter:
    """An inclusive order date range and one or more accepted values per dimension. All fields are optional.

    None and empty strings leave a filter unset. Matching ignores case and surrounding whitespace, so a
    whitespace-only value matches nothing. Malformed dates are rejected at construction.
    """

    start_date: date | str | None = None
    end_date: date | str | None = None
    region: FilterValue = None
    category: FilterValue = None
    customer_segment: FilterValue = None
    sales_channel: FilterValue = None

    def __post_init__(self) -> None:
        for name in ("start_date", "end_date"):
            raw_value = getattr(self, name)
            object.__setattr__(
                self, name, parse_date_argument(raw_value) if raw_value else None
            )

    @classmethod
    def from_lists(
        cls,
        start_date: date | str | None = None,
        end_date: date | str | None = None,
        regions: Sequence[str] = (),
        categories: Sequence[str] = (),
        customer_segments: Sequence[str] = (),
        sales_channels: Sequence[str] = (),
    ) -> SalesFilter:
        """Build a filter from a dashboard request, using only the first value of each list."""
        return cls(
            start_date, end_date, regions, categories, customer_segments, sales_channels
        ).first_choices()

    def first_choices(self) -> SalesFilter:
        """Return a copy with only the first value of each list, matching how the dashboard applies filters."""
        selections = {
            name: getattr(self, name)
            for name in DIMENSIONS
            if not isinstance(getattr(self, name), str)
        }
        return replace(
            self,
            **{
                name: values[0] if values else None
                for name, values in selections.items()
            },
        )

    def condition(self) -> Column:
        """Build the predicate for cleaned sales. Date bounds also apply to `year_month` to prune stored sales."""
        predicates = [
            _matches(name, self._chosen(name))
            for name in DIMENSIONS
            if self._chosen(name)
        ]
        if self.start_date:
            predicates += [
                col("order_date") >= _date_literal(self.start_date),
                col("year_month") >= _format_month(self.start_date),
            ]
        if self.end_date:
            predicates += [
                col("order_date") <= _date_literal(self.end_date),
                col("year_month") <= _format_month(self.end_date),
            ]
        return reduce(and_, predicates, lit(True))

    def apply(self, sales: DataFrame) -> DataFrame:
        """Return the cleaned sales rows that match this filter."""
        return sales.filter(self.condition())

    def read_published(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the published sales that match this filter, pruning partitions by region and category."""
        selections = {name: self._chosen(name) for name in PARTITION_COLUMNS}
        partitions = {
            name: _normalize_values(values)
            for name, values in selections.items()
            if values and _are_ascii(values)
        }
        return self.apply(read_published_sales(spark, path, **partitions))

    def _chosen(self, dimension: str) -> list[str]:
        selection = getattr(self, dimension) or []
        return (
            [selection]
            if isinstance(selection, str)
            else [value for value in selection if value]
        )


NO_FILTER = SalesFilter()


def _date_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def _format_month(value: date) -> str:
    return value.isoformat()[: len("yyyy-MM")]


def _are_ascii(values: list[str]) -> bool:
    return all(value.isascii() for value in values)


def _normalize_values(values: list[str]) -> list[Column]:
    return [to_title_case(search_term(lit(value))) for value in values]


def _matches(dimension: str, values: list[str]) -> Column:
    # Normalizing the values to the column's format enables Parquet predicate pushdown.
    # Case conversion is not always reversible for non-ASCII values, so for those the column is lowercased instead.
    if _are_ascii(values):
        return col(dimension).isin(_normalize_values(values))
    return lower(dimension).isin([search_term(lit(value)) for value in values])
