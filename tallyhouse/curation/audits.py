"""Data quality audits showing what cleaning rejects or modifies and why, so that source data can be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    trim,
    when,
)

from tallyhouse.curation.cleaning import (
    CASE_NORMALIZED_COLUMNS,
    REPORTED_REVENUE,
    REVENUE_ERROR,
    normalize_and_validate,
    clean_text,
    with_rejection_reason,
)
from tallyhouse.curation.duplicates import split_by_id_uniqueness
from tallyhouse.curation.rules import (
    DUPLICATE,
    STANDARD_RULES,
    UNKNOWN_CUSTOMER,
    ValidationRules,
)
from tallyhouse.functions.money import total
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import min_row_per_key, flag_min_row_per_key
from tallyhouse.sources.scratch import materialize


def get_rejected_lines(
    raw_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Return the raw lines that cleaning rejects, unmodified, with the first applicable `reason`."""
    return _set_duplicate_reason(
        with_rejection_reason(_flag_dedup_survivors(raw_df), rules)
    ).filter("reason IS NOT NULL")


def preview_cleaning(
    raw_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Return every raw line in normalized form, with its first rejection `reason`, if any."""
    return _set_duplicate_reason(
        normalize_and_validate(_flag_dedup_survivors(raw_df), rules)
    )


def _flag_dedup_survivors(raw_df: DataFrame) -> DataFrame:
    unique_df, duplicates_df = split_by_id_uniqueness(raw_df)
    return unique_df.withColumn("wins", lit(True)).unionByName(
        flag_min_row_per_key(duplicates_df, "transaction_id", "wins")
    )


def _set_duplicate_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", expr(f"if(wins, reason, '{DUPLICATE}')")).drop(
        "wins"
    )


def count_rule_violations(
    raw_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Count, per rule, the lines that fail it first, all lines that fail it, and the lines remaining after it."""
    unique_df, duplicates_df = split_by_id_uniqueness(raw_df)
    survivors_df = min_row_per_key(
        duplicates_df, "transaction_id", count("*").alias("copies")
    )
    lines = normalize_and_validate(
        unique_df.withColumn("copies", lit(1)).unionByName(survivors_df), rules
    )
    # The cost ratio is meaningless when the amounts are unreliable, so count it only if no earlier rule failed.
    failures = rules.failures() | {"cost_ratio": col("reason") == "cost_ratio"}
    counts_df = lines.agg(
        expr("coalesce(sum(copies - 1), 0) AS repeats"),
        expr("count(*) AS ids"),
        *(expr(f"count_if(reason = '{rule}') AS rejected_{rule}") for rule in failures),
        *(
            count_if(is_violated).alias(f"failing_{rule}")
            for rule, is_violated in failures.items()
        ),
    )
    stack_rows = [f"1, '{DUPLICATE}', repeats, repeats, ids"]
    remaining_sql = "ids"
    for position, rule in enumerate(failures, start=2):
        remaining_sql = f"{remaining_sql} - rejected_{rule}"
        stack_rows.append(
            f"{position}, '{rule}', rejected_{rule}, failing_{rule}, {remaining_sql}"
        )
    return counts_df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (position, rule, rejected_rows, failing_rows, rows_left)"
    )


def find_revenue_mismatches(sales: DataFrame) -> DataFrame:
    """Return cleaned lines whose reported revenue is missing or inconsistent with quantity, price and discount."""
    return sales.filter("revenue_is_valid IS NULL OR NOT revenue_is_valid").selectExpr(
        "transaction_id",
        "order_date",
        f"{REPORTED_REVENUE} AS reported_revenue",
        "revenue",
        f"{REVENUE_ERROR} AS difference",
        "revenue_is_valid",
    )


def summarize_duplicate_ids(
    raw_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Report the raw, distinct and retained row counts and the differing columns for each duplicated trimmed id.

    Duplicates are first identified from the id column alone, so full rows are compared only for those ids.
    """
    lines = raw_df.withColumn("id", trim("transaction_id")).filter("id <> ''")
    duplicate_ids_df = materialize(
        lines.groupBy("id").count().filter("count > 1").select("id")
    )
    variants_df = materialize(
        aggregate(
            lookup_join(lines, duplicate_ids_df, ["id"]),
            lines.columns,
            copies="count(*)",
        )
    )

    # Wrap values in a struct so that min and max do not ignore nulls.
    diff_sql = ", ".join(
        f"if(min(struct({name})) <> max(struct({name})), '{name}', NULL)"
        for name in raw_df.columns
    )
    summary_df = aggregate(
        variants_df,
        ["id"],
        raw_rows="sum(copies)",
        distinct_rows="count(*)",
        differing_columns=f"concat_ws(',', {diff_sql})",
    )
    survivors_df = normalize_and_validate(
        min_row_per_key(variants_df, "transaction_id"), rules
    )
    valid_counts_df = aggregate(
        survivors_df, ["id"], kept_rows="count_if(reason IS NULL)"
    )
    return summary_df.join(valid_counts_df, "id").withColumnRenamed(
        "id", "transaction_id"
    )


def summarize_normalized_values(raw_df: DataFrame) -> DataFrame:
    """List the raw dimension values that cleaning changes, including missing ones, with cleaned value and row count."""
    unpivoted_df = raw_df.unpivot(
        [], list(CASE_NORMALIZED_COLUMNS), "column_name", "raw_value"
    )
    value_counts_df = aggregate(
        unpivoted_df, ["column_name", "raw_value"], row_count="count(*)"
    )
    clean_value = coalesce(
        *(
            when(col("column_name") == name, clean_text(name, col("raw_value")))
            for name in CASE_NORMALIZED_COLUMNS
        )
    )
    mappings_df = value_counts_df.select(
        "column_name", "raw_value", clean_value.alias("clean_value"), "row_count"
    )
    return mappings_df.filter("NOT raw_value <=> clean_value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile the null count, cardinality, skew and min/max of every string or numeric column in one scan.

    Blank strings, NaN and infinities count as unusable. For strings, min and max refer to length.
    """
    stack_args = ", ".join(
        (
            f"{position}, `{name}`, double(NULL)"
            if dtype == "string"
            else f"{position}, string(NULL), double(`{name}`)"
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (position, text, number)"
    )
    value_counts_df = aggregate(
        unpivoted_df, ["position", "text", "number"], holders="count(*)"
    )
    # Placeholder rows ensure that every column appears in the profile, even for an empty table.
    placeholders_df = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS position", "0L AS holders"
    )
    annotated_df = value_counts_df.unionByName(
        placeholders_df, allowMissingColumns=True
    ).withColumns(
        {
            "column_name": lit(df.columns)[col("position")],
            "usable": coalesce(trim("text") != "", is_finite(col("number"))),
            "size": coalesce(col("number"), length("text")),
        }
    )
    return aggregate(
        annotated_df,
        ["column_name"],
        null_rows="sum(if(usable IS NULL, holders, 0))",
        unusable_rows="sum(if(NOT usable, holders, 0))",
        distinct_values="count_if(usable)",
        top_value_rows="max(if(usable, holders, 0))",
        min_value="min(size) FILTER (WHERE usable)",
        max_value="max(size) FILTER (WHERE usable)",
    )


def find_inconsistent_customers(sales: DataFrame) -> DataFrame:
    """Return customers who appear in the ranking more than once because their name or segment varies across lines."""
    variants_df = aggregate(
        sales,
        ["customer_id", "customer_name", "customer_segment"],
        revenue=total("revenue"),
        age="-max(unix_date(order_date))",
    )
    customers_df = aggregate(
        variants_df,
        ["customer_id"],
        variants="count(*)",
        revenue=total("revenue"),
        largest_variant_revenue="max(revenue)",
        latest_name=f"min(if(customer_name = '{UNKNOWN_CUSTOMER}', NULL, struct(age, customer_name))).customer_name",
    )
    return customers_df.filter("variants > 1")
