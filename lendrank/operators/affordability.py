"""Compute the twelve affordability features in a single pass over the parsed ledger.

The ledger is first reduced to additive *partial aggregates*: per customer, one row for each month's credits and one
for all other transactions. Map-side aggregation runs before any shuffle, and the number of months bounds the partials
per customer, so even an account with a third of all rows causes no downstream skew. Batch, backfill and streaming
jobs share both the partial and the final aggregation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendrank.functions.dates import truncate_to_month
from lendrank.functions.logic import case_when
from lendrank.functions.numeric import coalesce_zero, safe_divide
from lendrank.operators.cash_flow import (
    PAISE_PER_RUPEE,
    build_credit_moment_aggs,
    is_credit,
    to_paise,
    with_volatility,
)
from lendrank.schemas import (
    AFFORDABILITY_FEATURES,
    DATE,
    LONG,
    MONEY_TOTAL,
    TEXT,
    Table,
    struct,
)

PARTIAL_AGG_KEY = ("customer_id", "credit_month")
PARTIAL_AGG_INPUT_COLUMNS = (
    "customer_id",
    "txn_date",
    "amount",
    "direction",
    "predicted_category",
)
_EXPENSE_CATEGORIES = ("emi", "rent", "discretionary")
_COUNTED_CATEGORIES = ("bounce", "window_dressing", "salary", "business_income")
_AMOUNT_COLUMNS = ("total", "turnover", *_EXPENSE_CATEGORIES)
_ADDITIVE_COLUMNS = ("n_amounts", *_AMOUNT_COLUMNS, *_COUNTED_CATEGORIES)

# Partial aggregates that support retraction. Sums are decimals, so correcting an amount leaves no rounding error.
EXACT_PARTIALS = Table(
    "features/affordability_cells",
    struct(
        customer_id=TEXT,
        credit_month=DATE,
        **{
            name: MONEY_TOTAL if name in _AMOUNT_COLUMNS else LONG
            for name in ("n_rows", *_ADDITIVE_COLUMNS)
        },
    ),
)


def aggregate_ledger_partials(
    parsed_ledger: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Reduce a batch or streaming parsed ledger to partial aggregates, with amounts in paise."""
    return _aggregate_partials(
        parsed_ledger.withColumn("amount", to_paise(F.col("amount"))),
        F.lit(1),
        split_by,
    )


def aggregate_exact_partials(parsed_ledger: DataFrame, sign: Column) -> DataFrame:
    """Aggregate rows into `EXACT_PARTIALS`, where `sign` is 1 for an insert and -1 for a retraction."""
    return _aggregate_partials(parsed_ledger, sign)


def merge_exact_partials(partials: DataFrame, other_partials: DataFrame) -> DataFrame:
    """Merge two `EXACT_PARTIALS` DataFrames by summing per key."""
    value_fields = (
        field for field in EXACT_PARTIALS.schema if field.name not in PARTIAL_AGG_KEY
    )
    sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in value_fields
    )
    return partials.unionByName(other_partials).groupBy(*PARTIAL_AGG_KEY).agg(*sums)


def compute_features_from_exact_partials(partials: DataFrame) -> DataFrame:
    """Apply `compute_features_from_partials` to exact partials. Fully retracted months do not count as active."""
    return compute_features_from_partials(
        partials.filter("n_rows > 0").withColumns(
            {name: to_paise(F.col(name)) for name in _AMOUNT_COLUMNS}
        )
    )


def compute_features_from_partials(partials: DataFrame) -> DataFrame:
    """Compute one feature row per customer from partial aggregates."""
    # A customer's few partials are spread across partitions, so shuffling them directly beats map-side aggregation.
    return _compute_features(partials.repartition("customer_id"), ["customer_id"])


def with_affordability(customers: DataFrame, parsed_ledger: DataFrame) -> DataFrame:
    """Add the twelve affordability features to every customer. All are 0 for customers with no dated credit."""
    return join_features_to_customers(
        customers,
        compute_features_from_partials(aggregate_ledger_partials(parsed_ledger)),
    )


def join_features_to_customers(
    customers: DataFrame, features: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Left join features to customers, filling missing values with 0 and dropping unknown customer IDs."""
    return customers.join(features, list(keys), "left").fillna(
        0, list(AFFORDABILITY_FEATURES)
    )


def with_affordability_history(
    snapshots: DataFrame, parsed_ledger: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Add point-in-time features to each (`customer_id`, `as_of_date`), using rows dated on or before that date."""
    first_snapshot_date = case_when(
        (F.col("txn_date") <= day, F.lit(day)) for day in sorted(as_of_dates)
    )
    bucketed_ledger = parsed_ledger.filter(
        F.col("txn_date") <= max(as_of_dates)
    ).withColumn("first_day", first_snapshot_date)
    # Each running total is valid until the key's next `first_day`, so the exploded rows need no re-aggregation.
    key_window = Window.partitionBy(*PARTIAL_AGG_KEY).orderBy("first_day")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in _ADDITIVE_COLUMNS
    }
    # Explode to snapshot dates after the shuffle, so replicating partials per snapshot adds no shuffle volume.
    partials = (
        aggregate_ledger_partials(bucketed_ledger, split_by=["first_day"])
        .repartition("customer_id")
        .withColumns(
            running_totals | {"next_day": F.lead("first_day").over(key_window)}
        )
        .withColumn("as_of_date", F.explode(F.lit(sorted(set(as_of_dates)))))
        .filter(
            "as_of_date >= first_day AND (next_day IS NULL OR as_of_date < next_day)"
        )
    )
    keys = ["customer_id", "as_of_date"]
    return join_features_to_customers(
        snapshots, _compute_features(partials, keys), keys
    )


def compute_category_ablation(parsed_ledger: DataFrame, category: str) -> DataFrame:
    """Compute features with and without a category's transactions, for each customer who has any.

    Returns two rows per customer: `is_removed` marks the ablated row, and `removed_rows` counts those transactions.
    """
    in_category = F.col("in_category")
    is_retained = ~(F.col("is_removed") & in_category)
    partials = (
        aggregate_ledger_partials(
            parsed_ledger.withColumn(
                "in_category", F.col("predicted_category") == category
            ),
            ["in_category"],
        )
        .withColumn(
            "removed_rows",
            F.sum(F.when(in_category, F.col("n_rows"))).over(
                Window.partitionBy("customer_id")
            ),
        )
        .filter(F.col("removed_rows") > 0)
        .withColumn("is_removed", F.explode(F.lit([False, True])))
        # Null out ablated partials instead of filtering them, to keep customers who have no other partials.
        .withColumns(
            {
                name: F.when(is_retained, F.col(name))
                for name in ("credit_month", *_ADDITIVE_COLUMNS)
            }
        )
    )
    keys = ["customer_id", "removed_rows", "is_removed"]
    return _compute_features(_merge_split_partials(partials, keys), keys)


def _aggregate_partials(
    parsed_ledger: DataFrame, sign: Column, split_by: Sequence[str] = ()
) -> DataFrame:
    category = F.col("predicted_category")
    amount = F.col("amount")
    count_delta = F.when(amount.isNotNull(), sign).otherwise(0)

    def apply_sign(value: Column) -> Column:
        return F.when(sign > 0, value).otherwise(-value)

    return (
        parsed_ledger.filter(F.col("customer_id").isNotNull())
        .withColumn(
            "credit_month", F.when(is_credit(), truncate_to_month(F.col("txn_date")))
        )
        .groupBy(*PARTIAL_AGG_KEY, *split_by)
        .agg(
            F.sum(sign).alias("n_rows"),
            F.sum(count_delta).alias("n_amounts"),
            F.sum(apply_sign(amount)).alias("total"),
            F.sum(apply_sign(F.abs(amount))).alias("turnover"),
            *(
                F.sum(F.when(category == name, apply_sign(amount))).alias(name)
                for name in _EXPENSE_CATEGORIES
            ),
            *(
                F.sum(F.when(category == name, count_delta).otherwise(0)).alias(name)
                for name in _COUNTED_CATEGORIES
            ),
        )
    )


def _merge_split_partials(split_partials: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate partials grouped by `split_by` into one row per key and month."""
    return split_partials.groupBy(*keys, "credit_month").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    )


def _compute_features(partials: DataFrame, keys: list[str]) -> DataFrame:
    credit = F.when(F.col("credit_month").isNotNull(), coalesce_zero(F.col("total")))
    aggregates = (
        partials.withColumn("credit", credit)
        .groupBy(*keys)
        .agg(
            *build_credit_moment_aggs(F.col("credit")),
            *(
                safe_divide(F.abs(F.sum(name)), F.sum("credit")).alias(
                    f"{name}_to_income_ratio"
                )
                for name in _EXPENSE_CATEGORIES
            ),
            F.sum("bounce").alias("bounce_count"),
            (F.sum("window_dressing") > 0).cast("int").alias("window_dressing_flag"),
            F.sum("n_amounts").alias("total_txn_count"),
            safe_divide(F.sum("turnover"), F.sum("n_amounts") * PAISE_PER_RUPEE).alias(
                "avg_txn_amount"
            ),
            F.sum("salary").alias("count_salary"),
            F.sum("business_income").alias("count_business_income"),
        )
    )
    is_active = F.col("n_active_months") > 0
    feature_columns = (
        coalesce_zero(F.when(is_active, F.col(name))).alias(name)
        for name in AFFORDABILITY_FEATURES
    )
    return with_volatility(aggregates).select(*keys, *feature_columns)
