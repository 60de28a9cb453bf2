"""Curation jobs that run on a data directory. Jobs that write use a scratch path unless `output` is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.curation import audits, ledger, trial_export
from tallyhouse.curation.duplicates import deduplicate
from tallyhouse.curation.sales import (
    get_cleaned_sales,
    export_sales,
    load_sales,
    publish_sales,
    read_published_sales,
    to_client_records,
    get_materialized_subset,
)
from tallyhouse.functions.money import total
from tallyhouse.operators.grouping import aggregate
from tallyhouse.plans import views
from tallyhouse.schemas import RAW_SALES_SCHEMA, STRING
from tallyhouse.sources.published import write_table
from tallyhouse.sources.tables import (
    ledger_entries,
    raw_transactions,
    resolve_output_path,
)


def curate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, clean, validate and enrich the sales lines, and materialize them for downstream views."""
    return to_client_records(load_sales(spark, data_dir).read(spark))


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm that the cleaned table can be served and count its records. Raises if the source is invalid."""
    return views.load_status(get_cleaned_sales(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw export by transaction id, leaving its values unchanged."""
    return deduplicate(raw_transactions(spark, data_dir)).drop("id_may_repeat")


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run cleaning: return each raw line's normalized text and date, and the first rule it violates."""
    string_columns = [
        field.name for field in RAW_SALES_SCHEMA if field.dataType == STRING
    ]
    return audits.preview_cleaning(raw_transactions(spark, data_dir)).selectExpr(
        *string_columns, "reason"
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected lines to a quarantine table, and return their identifying columns and rejection reasons."""
    rejected_df = audits.get_rejected_lines(raw_transactions(spark, data_dir))
    quarantined_df = write_table(
        rejected_df, resolve_output_path(spark, data_dir, output)
    )
    return quarantined_df.select(
        "transaction_id", "order_date", "customer_id", "product_id", "reason"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines each cleaning rule rejects and how many remain."""
    return audits.count_rule_violations(raw_transactions(spark, data_dir))


def revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines whose reported revenue is missing or incorrect."""
    return audits.find_revenue_mismatches(get_cleaned_sales(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction ids: exact duplicates, conflicting rows, and ids still duplicated after cleaning."""
    return audits.summarize_duplicate_ids(raw_transactions(spark, data_dir))


def spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that cleaning normalizes or fills in for each dimension."""
    return audits.summarize_normalized_values(raw_transactions(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality, skew and min/max of each column in the raw export."""
    return audits.profile_columns(raw_transactions(spark, data_dir))


def customer_name_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who appear in the ranking more than once because their name or segment varies across lines."""
    return audits.find_inconsistent_customers(get_cleaned_sales(spark, data_dir))


def export_records_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the cleaned sales as portable JSON and return the written records."""
    return export_sales(
        get_cleaned_sales(spark, data_dir), resolve_output_path(spark, data_dir, output)
    )


def publish_curated_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned sales partitioned by region and category, then read back and summarize each partition."""
    output = resolve_output_path(spark, data_dir, output)
    publish_sales(get_cleaned_sales(spark, data_dir), output)
    return aggregate(
        read_published_sales(spark, output),
        ["region", "category"],
        row_count="count(*)",
        revenue=total("revenue"),
        profit=total("profit"),
        min_date="min(order_date)",
        max_date="max(order_date)",
    )


def generate_sales_export(
    spark: SparkSession,
    data_dir: str,
    lines: int | None = None,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Write a reproducible synthetic CSV export with injected faults. `lines` defaults to the cleaned sales row count."""
    output = resolve_output_path(spark, data_dir, output)
    sales = get_materialized_subset(spark, data_dir, trial_export.SAMPLED_COLUMNS)
    generated_df = trial_export.generate_lines(
        sales, sales.count() if lines is None else lines, seed
    )
    trial_export.write_export(generated_df, output)
    return generated_df


def ledger_folder_report(
    spark: SparkSession,
    data_dir: str,
    ledger_region: str = "South",
    output: str | None = None,
) -> DataFrame:
    """Publish the ledger, then summarize one region by month and category, reading only that region's partitions."""
    output = resolve_output_path(spark, data_dir, output)
    ledger.publish_ledger(ledger_entries(spark, data_dir), output)
    return ledger.summarize_ledger_by_month(
        ledger.read_published_ledger(spark, output, region=ledger_region)
    )
