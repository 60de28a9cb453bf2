"""Outputs for downstream systems: partitioned or unpartitioned Parquet, JSON and CSV.

Writes are idempotent: each replaces the whole output using Spark's overwrite mode, so rerunning a job,
even after a partial failure, leaves exactly one copy of the current data. Directories containing anything
other than Spark output are rejected, so a mistyped path cannot delete unrelated files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    lit,
    octet_length,
    regexp_count,
    rint,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import is_finite
from tallyhouse.schemas import STRING, make_schema
from tallyhouse.sources import files, parquet

_MAX_FOLDER_NAME_LENGTH = 255
# Characters that Spark percent-encodes in partition directory names, taking three bytes each.
_ESCAPED_CHARS = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Marker and checksum files, staging directories, data files and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"_.*|\..*\.crc|\.spark-staging.*|part-.*|\w+=.*", re.DOTALL
)


def check_no_path_overlap(spark: SparkSession, source: str, output: str) -> None:
    """Raise if overwriting `output` would modify `source` or add to the next run's input."""
    source_prefix, output_prefix = (
        f"{files.qualify_path(spark, path).rstrip('/')}/" for path in (source, output)
    )
    if source_prefix.startswith(output_prefix) or output_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"The output {output} must lie apart from the source {source}")


def write_table(df: DataFrame, output: str) -> DataFrame:
    """Overwrite `output` with unpartitioned Parquet and read the result back."""
    _check_only_spark_output(df.sparkSession, output)
    parquet.writer(df).parquet(output, mode="overwrite")
    return parquet.read(df.sparkSession, output, df.schema)


def write_partitioned(df: DataFrame, output: str, by: Sequence[str]) -> int:
    """Write Parquet partitioned by the string columns `by` and return the number of rows written.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Invalid partition values,
    mainly those exceeding 255 bytes once escaped and prefixed with the column name, are replaced by their SHA-384
    hash. The original value is stored in `<name>_in_full`, which is null for all other values.
    """
    _check_only_spark_output(df.sparkSession, output)
    original_values = {
        f"{name}_in_full": when(~_is_valid_partition_value(name, col(name)), col(name))
        for name in by
    }
    output_df = df.withColumns(
        {**original_values, **{name: _partition_value(name, col(name)) for name in by}}
    )
    writer = parquet.writer(output_df.hint("rebalance", *by)).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(output, mode="overwrite", partitionBy=list(by))
    return parquet.read(df.sparkSession, output, output_df.schema).count()


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: Sequence[str],
    **partition_filters: str | list[Column],
) -> DataFrame:
    """Read the output of `write_partitioned`, pruning partitions to the values given in `partition_filters`.

    The explicit schema prevents partition type inference from reading a region such as '007' as a number.
    """
    stored_schema = StructType(
        [*schema, *make_schema(**{f"{name}_in_full": STRING for name in by})]
    )
    df = parquet.read(spark, path, stored_schema)
    for name, filter_value in partition_filters.items():
        values = [lit(filter_value)] if isinstance(filter_value, str) else filter_value
        df = df.filter(
            col(name).isin([_partition_value(name, value) for value in values])
        )
    return df.selectExpr(
        *(
            f"coalesce({name}_in_full, {name}) AS {name}" if name in by else name
            for name in schema.names
        )
    )


def format_for_export(df: DataFrame) -> DataFrame:
    """Format records for client compatibility: yyyy-MM-dd dates, two decimal places, and 0 for NaN and infinities."""
    return df.select(
        *(
            format_export_value(col(name), dtype).alias(name)
            for name, dtype in df.dtypes
        )
    )


def format_export_value(value: Column, dtype: str) -> Column:
    """Format a column of SQL type `dtype` as described in `format_for_export`."""
    if dtype == "date":
        return date_format(value, "yyyy-MM-dd")
    if dtype == "double":
        is_rounded = rint(100 * value) / 100 == value
        return (
            when(~is_finite(value), 0.0)
            .when(is_rounded, value + 0.0)
            .otherwise(F.round(value, 2))
        )
    return value


def write_json(df: DataFrame, output: str) -> DataFrame:
    """Apply `format_for_export`, write JSON Lines including null fields, and read the result back."""
    _check_only_spark_output(df.sparkSession, output)
    df = format_for_export(df)
    df.write.json(output, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(
        files.literal(output), mode="FAILFAST"
    )


def iter_json_chunks(df: DataFrame) -> Iterator[str]:
    """Yield chunks of a JSON array of records formatted as in `write_json`, fetching one partition at a time."""
    json_df = format_for_export(df).select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    yield "["
    for index, (record_json,) in enumerate(json_df.toLocalIterator()):
        yield f", {record_json}" if index else record_json
    yield "]"


def write_documents(df: DataFrame, output: str, key: str) -> DataFrame:
    """Write one JSON file per row, partitioned by the unique column `key`, and read the result back."""
    _check_only_spark_output(df.sparkSession, output)
    writer = df.write.partitionBy(key).option("partitionOverwriteMode", "static")
    writer.json(output, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(
        files.literal(output), mode="FAILFAST"
    )


def write_csv(df: DataFrame, output: str) -> None:
    """Write rows unchanged as CSV with a header, in the format expected by the CSV readers."""
    _check_only_spark_output(df.sparkSession, output)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(
        output, mode="overwrite", header=True, escape='"', **whitespace_options
    )


def _check_only_spark_output(spark: SparkSession, output: str) -> None:
    if unexpected := [
        name
        for name in files.names(spark, output)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{output} is not replaced, because it holds {unexpected[0]}, which is no earlier output"
        )


def _is_valid_partition_value(name: str, value: Column) -> Column:
    escaped_length = (
        len(f"{name}=")
        + octet_length(value)
        + 2 * regexp_count(value, lit(_ESCAPED_CHARS))
    )
    fits_fully_escaped = 3 * octet_length(value) < _MAX_FOLDER_NAME_LENGTH - len(name)
    return (
        (fits_fully_escaped | (escaped_length <= _MAX_FOLDER_NAME_LENGTH))
        & (value != _NULL_PARTITION_VALUE)
        & ~value.contains("\0")
    )


def _partition_value(name: str, value: Column) -> Column:
    return when(_is_valid_partition_value(name, value), value).otherwise(
        sha2(value, 384)
    )
