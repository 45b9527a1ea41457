"""Data quality checks that validate the four input tables against their data dictionary."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import any_of
from lendrank.functions.numeric import coalesce_zero, sum_where
from lendrank.operators.cash_flow import is_credit, is_debit
from lendrank.schemas import EVENT_TYPES, NO_PRODUCT, OCCUPATIONS, PRODUCTS

# Inclusive ranges and nullable columns, as defined in the data dictionary.
AGE_RANGE = (21, 60)
BUREAU_SCORE_RANGE = (300, 900)
LEDGER_MONTHS = 18
EVENT_LOG_MONTHS = 6
OPTIONAL_COLUMNS = ("existing_loan_types", "true_category")


def build_quality_report(
    customers: DataFrame,
    ledger: DataFrame,
    events: DataFrame,
    outcomes: DataFrame,
    as_of: date,
) -> DataFrame:
    """Count the rows of each table that violate each rule, including zero counts. A null fails only the null check."""
    known_ids = (
        customers.select("customer_id").distinct().withColumn("is_known", F.lit(True))
    )
    reports = [
        _build_table_report("customer_master", customers, _build_customer_rules()),
        _build_table_report(
            "transaction_ledger", ledger, _build_ledger_rules(as_of), known_ids
        ),
        _build_table_report(
            "behavioral_log", events, _build_event_rules(as_of), known_ids
        ),
        _build_table_report(
            "loan_outcomes", outcomes, _build_outcome_rules(), known_ids
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _build_customer_rules() -> dict[str, Column]:
    income = F.col("declared_annual_income")
    return {
        "age_range": ~F.col("age").between(*AGE_RANGE),
        "bureau_range": ~F.col("bureau_score_proxy").between(*BUREAU_SCORE_RANGE),
        "income_not_positive": (income <= 0) | F.isnan(income),
        "occupation_value": ~F.col("occupation_type").isin(*OCCUPATIONS),
    }


def _build_ledger_rules(as_of: date) -> dict[str, Column]:
    amount = F.col("amount")
    return {
        "date_range": _is_outside_last_months(F.col("txn_date"), LEDGER_MONTHS, as_of),
        "direction_value": ~(is_credit() | is_debit()),
        "sign_mismatch": (is_credit() & (amount < 0)) | (is_debit() & (amount > 0)),
    }


def _build_event_rules(as_of: date) -> dict[str, Column]:
    return {
        "date_range": _is_outside_last_months(
            F.col("event_time").cast("date"), EVENT_LOG_MONTHS, as_of
        ),
        "event_value": ~F.col("event_type").isin(*EVENT_TYPES),
        "product_value": ~F.col("product_viewed").isin(*PRODUCTS, NO_PRODUCT),
        "negative_duration": F.col("session_duration_seconds") < 0,
    }


def _build_outcome_rules() -> dict[str, Column]:
    applied = F.col("applied_flag")
    converted = F.col("converted_flag")
    return {
        "flag_value": ~applied.isin(0, 1) | ~converted.isin(0, 1),
        "converted_without_applying": (converted == 1) & (applied == 0),
    }


def _is_outside_last_months(date_col: Column, months: int, as_of: date) -> Column:
    return ~date_col.between(
        F.add_months(F.lit(as_of.replace(day=1)), 1 - months), as_of
    )


def _build_table_report(
    table_name: str,
    df: DataFrame,
    rules: dict[str, Column],
    known_ids: DataFrame | None = None,
) -> DataFrame:
    has_null = any_of(
        F.col(column).isNull()
        for column in df.columns
        if column not in OPTIONAL_COLUMNS
    )
    rules = {"null_value": has_null} | rules
    counts = [
        F.count("*").alias("total_rows"),
        *(F.count_if(violated).alias(rule) for rule, violated in rules.items()),
    ]
    if known_ids is None:
        violation_counts = df.agg(*counts)
    else:
        # Pre-aggregate per customer so the join sees one row per id, however skewed the ids are.
        per_customer = (
            df.groupBy("customer_id")
            .agg(*counts)
            .join(known_ids, "customer_id", "left")
        )
        is_unknown = F.col("customer_id").isNotNull() & F.col("is_known").isNull()
        violation_counts = per_customer.agg(
            *(
                coalesce_zero(F.sum(column)).alias(column)
                for column in ("total_rows", *rules)
            ),
            sum_where(is_unknown, "total_rows").alias("unknown_customer"),
        )
    duplicate_counts = df.agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct(df.columns[0])).alias("repeated_id"),
    )
    checks = (
        wide.unpivot("total_rows", None, "check_name", "bad_rows")
        for wide in (violation_counts, duplicate_counts)
    )
    return reduce(DataFrame.unionByName, checks).select(
        F.lit(table_name).alias("table_name"), "check_name", "bad_rows", "total_rows"
    )
