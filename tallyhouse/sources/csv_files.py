"""CSV readers for the sales export and the ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trim

from tallyhouse.functions.numbers import parse_double, parse_int
from tallyhouse.schemas import (
    DOUBLE,
    RAW_COLUMNS,
    RAW_SALES_SCHEMA,
    STRING,
    INTEGER,
    make_schema,
)
from tallyhouse.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "recursiveFileLookup": True,
}
_STRING_SCHEMA = make_schema(**dict.fromkeys(RAW_COLUMNS, STRING))
_PARSERS = {INTEGER: parse_int, DOUBLE: parse_double}
_CSV_SUFFIX_GLOB = ".[cC][sS][vV]{,.gz,.bz2,.zst}"
# Lines of whitespace and control characters, which Spark's CSV reader skips as blank. Excludes space-only lines.
_UNPRINTABLE_LINE = r"\A *+[\x00-\x1F][\x00-\x20]*+\z"


def require_csv(spark: SparkSession, source: str) -> None:
    """Fail fast if the source is missing or contains a hidden CSV file that Spark would skip."""
    files.require_exists(spark, source)
    files.check_no_hidden_files(spark, source, _CSV_SUFFIX_GLOB)


def read_sales_csv(
    spark: SparkSession, source: str, *, every_line: bool = True
) -> DataFrame:
    """Read a sales export file or directory into the 21 raw columns.

    Fields map to columns by position. Each file's header and space-only lines are skipped; every other
    line produces a row. A missing, empty or malformed field becomes null without affecting other fields.

    Lines of only tabs or other control characters require a second, plain-text scan. They contain no sales, so
    jobs that only need cleaned data can skip that scan with `every_line=False`.
    """
    require_csv(spark, source)
    return read_sales_files(spark, [source], every_line=every_line).drop("path")


def read_sales_files(
    spark: SparkSession, paths: Sequence[str], *, every_line: bool = True
) -> DataFrame:
    """Read the given exports like `read_sales_csv`, adding a `path` column with each row's source file."""
    patterns = [files.literal(path) for path in paths]
    raw_df = spark.read.schema(_STRING_SCHEMA).options(**_CSV_OPTIONS).csv(patterns)
    numeric_columns = {
        field.name: _PARSERS[field.dataType](trim(field.name))
        for field in RAW_SALES_SCHEMA
        if field.dataType != STRING
    }
    # The file path is a URI, so escape literal plus signs to stop url_decode from turning them into spaces.
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    parsed_df = raw_df.withColumns({**numeric_columns, "path": path})
    if not every_line:
        return parsed_df
    skipped_lines_df = spark.read.text(patterns, recursiveFileLookup=True).filter(
        col("value").rlike(_UNPRINTABLE_LINE)
    )
    recovered_df = skipped_lines_df.select(
        col("value").alias(RAW_COLUMNS[0]), path.alias("path")
    )
    return parsed_df.unionByName(recovered_df, allowMissingColumns=True)


def read_csv_cells(
    spark: SparkSession, source: str, *, multiline: bool = False
) -> DataFrame:
    """Read CSV files as string columns, taking column names from the header.

    `multiline` allows line breaks in quoted fields, but makes files unsplittable, so each is read by one task.
    """
    require_csv(spark, source)
    return spark.read.options(**_CSV_OPTIONS, multiLine=multiline).csv(
        files.literal(source)
    )
