"""Per-customer cash flow aggregates: monthly totals, category totals and income stability.

Amounts are summed exactly and divided only at the end, so results do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.dates import truncate_to_month
from lendrank.functions.numeric import (
    coalesce_zero,
    safe_divide,
    safe_divide_or_zero,
    sum_where,
)
from lendrank.schemas import CATEGORIES, MONEY_TOTAL

PAISE_PER_RUPEE = 100


def to_paise(amount: Column) -> Column:
    """Convert a rupee amount to a whole number of paise, stored as a double.

    Sums of these are exact up to 90 trillion rupees, do not overflow above that, and are far cheaper than decimal sums.
    """
    return F.rint(amount.cast("double") * PAISE_PER_RUPEE)


def is_credit() -> Column:
    """Return whether a ledger row is a credit. The direction must match 'credit' exactly."""
    return F.col("direction") == "credit"


def is_debit() -> Column:
    """Return whether a ledger row is a debit."""
    return F.col("direction") == "debit"


def compute_monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Aggregate row count, credits and debits per customer and calendar month. A total with no rows is null, not 0."""
    amount = coalesce_zero(F.col("amount"))
    return (
        ledger.filter(F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull())
        .groupBy(
            "customer_id", truncate_to_month(F.col("txn_date")).alias("month_start")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.when(is_credit(), amount)).alias("credit_total"),
            F.sum(F.when(is_debit(), amount)).alias("debit_total"),
        )
    )


def compute_monthly_credits(ledger: DataFrame) -> DataFrame:
    """Sum credits per customer and active month. A month is active if it has a credit of any category."""
    return compute_monthly_cash_flow(ledger.filter(is_credit())).select(
        "customer_id", "month_start", "credit_total"
    )


def compute_income_stability(monthly_credits: DataFrame) -> DataFrame:
    """Compute each customer's mean and volatility of monthly credits. Inactive months are skipped, not zero-filled."""
    return with_volatility(
        monthly_credits.groupBy("customer_id").agg(
            *build_credit_moment_aggs(to_paise(F.col("credit_total")))
        )
    )


def build_credit_moment_aggs(credit_paise: Column) -> list[Column]:
    """Build count, mean and standard deviation aggregates over monthly credit totals.

    The input is in paise, with null for inactive months. The mean and standard deviation are in rupees.
    """
    return [
        F.count(credit_paise).alias("n_active_months"),
        safe_divide(F.sum(credit_paise), F.count(credit_paise) * PAISE_PER_RUPEE).alias(
            "avg_monthly_credit"
        ),
        (_exact_stddev_samp(credit_paise) / PAISE_PER_RUPEE).alias(
            "std_monthly_credit"
        ),
    ]


def with_volatility(moments: DataFrame) -> DataFrame:
    """Add the coefficient of variation (0 if undefined) and a stability index (1 when there is no variation).

    Expects the columns produced by `build_credit_moment_aggs`.
    """
    income_cv = safe_divide_or_zero(
        F.col("std_monthly_credit"), F.col("avg_monthly_credit")
    )
    stability_index = safe_divide_or_zero(F.lit(1), 1 + income_cv)
    return moments.withColumns(
        {"income_cv": income_cv, "income_stability_index": stability_index}
    )


def compute_category_totals(
    parsed_ledger: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Pivot to one row per customer, with the signed total and count of non-null amounts for each category."""
    per_category = (
        parsed_ledger.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "predicted_category")
        .agg(F.sum("amount").alias("total"), F.count("amount").alias("n_amounts"))
    )
    category = F.col("predicted_category")
    return per_category.groupBy("customer_id").agg(
        *(
            sum_where(category == name, "total")
            .cast(MONEY_TOTAL)
            .alias(f"total_{name}")
            for name in categories
        ),
        *(
            sum_where(category == name, "n_amounts").alias(f"count_{name}")
            for name in categories
        ),
    )


def _exact_stddev_samp(integer_values: Column) -> Column:
    """Compute the sample standard deviation from exact sums of squares.

    On overflow, falls back to `stddev_samp`, whose last digits depend on row order.
    """

    def try_square(value: Column) -> Column:
        decimal_value = value.try_cast("long").cast("decimal(19,0)")
        return F.try_multiply(decimal_value, decimal_value)

    n = F.count(integer_values)
    square = try_square(integer_values)
    numerator = F.try_subtract(
        F.try_multiply(F.try_sum(square), n), try_square(F.sum(integer_values))
    )
    return F.coalesce(
        F.when(F.count(square) == n, F.sqrt(safe_divide(numerator, n * (n - 1)))),
        F.stddev_samp(integer_values),
    )
