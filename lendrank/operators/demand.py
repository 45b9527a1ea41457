"""Demand metrics per loan product: daily interest, customer reach and applications by preferred product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendrank.functions.dates import truncate_to_month
from lendrank.functions.numeric import finite_or_null, coalesce_zero
from lendrank.operators.behavior import is_intent_event
from lendrank.operators.copies import deduplicate
from lendrank.schemas import CALCULATOR_USE, PAGE_VIEW

# A theta sketch with 2^14 nominal entries has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_daily_product_interest(events: DataFrame) -> DataFrame:
    """Aggregate intent events and session seconds per day and product, deduplicated by event ID. Supports streaming."""
    intent_events = deduplicate(
        events.filter(is_intent_event() & F.col("event_time").isNotNull()), "event_id"
    )
    return intent_events.groupBy(
        F.col("event_time").cast("date").alias("event_date"),
        F.coalesce("product_viewed", F.lit("unknown")).alias("product"),
    ).agg(
        F.count_if(F.col("event_type") == CALCULATOR_USE).alias("calculator_uses"),
        F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
        coalesce_zero(F.sum("session_duration_seconds")).alias("session_seconds"),
    )


def estimate_product_reach(events: DataFrame) -> DataFrame:
    """Estimate the distinct customers with intent events for each product, per month and overall ('all').

    Fixed-size sketches are shuffled instead of customer IDs, and the monthly sketches are merged for the total.
    A theta sketch retains the smallest hashes, so the estimate is unaffected by row order or duplicates.
    """
    monthly_sketches = (
        events.filter(is_intent_event())
        .dropna(subset=["customer_id", "event_time", "product_viewed"])
        .groupBy(
            "product_viewed",
            truncate_to_month(F.col("event_time").cast("date")).alias("month"),
        )
        .agg(
            F.count("*").alias("n_events"),
            F.theta_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("product_viewed", "period")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", _HLL_LG_CONFIG_K)
            ).alias("approx_customers"),
        )
    )


def compare_preference_to_application(
    preferences: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Aggregate applications, conversions and disbursed amount by preferred product and product applied for."""
    is_converted = F.col("converted_flag") == 1
    pair_totals = (
        preferences.join(outcomes.filter(F.col("applied_flag") == 1), "customer_id")
        .groupBy(
            "preferred_product",
            F.coalesce("loan_type", F.lit("unknown")).alias("loan_type"),
        )
        .agg(
            F.count("*").alias("n_applied"),
            F.count_if(is_converted).alias("n_converted"),
            coalesce_zero(
                F.sum(F.when(is_converted, finite_or_null(F.col("application_amount"))))
            ).alias("converted_amount"),
        )
    )
    preference_total = F.sum("n_applied").over(Window.partitionBy("preferred_product"))
    return pair_totals.withColumn(
        "share_of_preference", F.col("n_applied") / preference_total
    )
