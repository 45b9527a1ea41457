"""Underwriting risk signals: bounced payments and window dressing (one-off credits just before assessment)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.functions.numeric import safe_divide, sum_where
from lendrank.operators.cash_flow import is_credit, is_debit, compute_monthly_credits
from lendrank.operators.joins import salted_join
from lendrank.operators.narration import classify_narrations
from lendrank.settings import DEFAULTS, NarrationSettings
from lendrank.sources.scratch import materialize

ALERT_CATEGORIES = ("bounce", "window_dressing")


def compute_risk_flags(
    customers: DataFrame, parsed_ledger: DataFrame, as_of: date, bounce_days: int = 90
) -> DataFrame:
    """Compute each customer's bounce counts, window dressing flag and debit-to-credit ratio.

    Bounces are counted both overall and over the last `bounce_days` days.
    """
    category = F.col("predicted_category")
    is_bounce = category == "bounce"
    is_recent = F.col("txn_date").between(
        as_of - timedelta(days=bounce_days - 1), as_of
    )
    recent_count_col = f"bounce_count_{bounce_days}d"
    total_debits = F.abs(sum_where(is_debit(), "amount"))
    total_credits = sum_where(is_credit(), "amount")
    signals = (
        parsed_ledger.filter(F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(is_bounce).alias("bounce_count_total"),
            F.count_if(is_bounce & is_recent).alias(recent_count_col),
            F.max(F.when(is_bounce, F.col("txn_date"))).alias("last_bounce_date"),
            F.max((category == "window_dressing").cast("int")).alias(
                "window_dressing_flag"
            ),
            safe_divide(total_debits, total_credits).alias("debit_to_credit_ratio"),
        )
    )
    risk_flags = customers.select("customer_id").join(signals, "customer_id", "left")
    return risk_flags.fillna(
        0, ["bounce_count_total", recent_count_col, "window_dressing_flag"]
    )


def detect_credit_spikes(
    ledger: DataFrame,
    as_of: date,
    settings: NarrationSettings = DEFAULTS.narration,
    days_before: tuple[int, int] = (3, 7),
    min_percent: int = 150,
) -> DataFrame:
    """Return credits in the `days_before` window that reach `min_percent` of the customer's average monthly credit.

    The window is relative to `as_of`. The average uses only months before the window, so a spike cannot inflate its
    own baseline.
    """
    window_end, window_start = (as_of - timedelta(days=days) for days in days_before)
    history = (
        compute_monthly_credits(
            ledger.filter(F.col("txn_date") < window_start.replace(day=1))
        )
        .groupBy("customer_id")
        .agg(
            F.sum("credit_total").alias("past_credit"),
            F.count("*").alias("past_months"),
        )
        .filter(F.col("past_credit") > 0)
    )
    recent_credits = ledger.filter(
        is_credit()
        & F.col("txn_date").between(window_start, window_end)
        & (F.col("amount") > 0)
    )
    output_cols = ["transaction_id", "customer_id", "txn_date", "amount"]
    avg_monthly_credit = safe_divide(F.col("past_credit"), F.col("past_months"))
    candidates = materialize(
        recent_credits.select(*output_cols, "narration_raw").distinct()
    )
    joined = salted_join(
        candidates, history, ["customer_id"], spread_by="transaction_id"
    )
    spikes = joined.filter(
        F.col("amount") * F.col("past_months") * 100
        >= F.col("past_credit") * min_percent
    )
    return classify_narrations(spikes, settings).select(
        *output_cols,
        avg_monthly_credit.alias("usual_monthly_credit"),
        safe_divide(F.col("amount"), avg_monthly_credit).alias("credit_multiple"),
        (F.col("predicted_category") == "window_dressing").alias("caught_by_rules"),
    )


def filter_risky_transactions(parsed_ledger: DataFrame) -> DataFrame:
    """Return the transactions in a batch or streaming parsed ledger that should trigger an alert."""
    alerts = parsed_ledger.filter(
        F.col("predicted_category").isin(*ALERT_CATEGORIES)
        & F.col("customer_id").isNotNull()
    )
    return alerts.select(
        "transaction_id",
        F.col("predicted_category").alias("alert_kind"),
        "customer_id",
        "txn_date",
        "amount",
    )


def with_borrower_profile(alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich alerts with the customer's occupation and existing loan count, dropping alerts for unknown customers."""
    profile_cols = ["occupation_type", "existing_loan_count"]
    enriched = salted_join(
        alerts,
        customers.select("customer_id", *profile_cols),
        ["customer_id"],
        spread_by="transaction_id",
    )
    return enriched.select(*alerts.columns, *profile_cols)
