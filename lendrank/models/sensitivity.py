"""Sensitivity of the income model to one-off credits (window dressing)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.functions.numeric import percent_change
from lendrank.models.saved import SavedModel
from lendrank.operators.affordability import compute_category_ablation


def compute_window_dressing_effect(
    customers_df: DataFrame, parsed_df: DataFrame, model: SavedModel
) -> DataFrame:
    """Estimate each flagged customer's income with and without window-dressing transactions, in one ledger pass."""
    is_removed = F.col("is_removed")
    estimate = F.col("estimate")
    return (
        compute_category_ablation(parsed_df, "window_dressing")
        .join(customers_df, "customer_id", "left_semi")
        .withColumn("estimate", model.output())
        .groupBy("customer_id", "removed_rows")
        .agg(
            F.max("window_dressing_flag").alias("flag"),
            F.max(F.when(~is_removed, estimate)).alias("estimated_monthly_income"),
            F.max(F.when(is_removed, estimate)).alias("estimate_without"),
        )
        .filter(F.col("flag") == 1)
        .drop("flag")
        .withColumn(
            "inflation_pct",
            percent_change(
                F.col("estimated_monthly_income"), F.col("estimate_without")
            ),
        )
    )
