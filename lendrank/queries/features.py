"""Customer feature queries over the ledger and the app event log. None of them require a model."""

from pyspark.sql import DataFrame, SparkSession

from lendrank import schemas
from lendrank.functions.dates import get_month_ends
from lendrank.operators import affordability, behavior, cash_flow, demand, risk
from lendrank.plans.book import LeadBook
from lendrank.plans.workspace import Source

BACKFILL_MONTHS = 6


def monthly_cash_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's inflows and outflows per calendar month."""
    return cash_flow.compute_monthly_cash_flow(LeadBook(spark, source).ledger)


def income_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Return the level and month-to-month volatility of each customer's credits."""
    return cash_flow.compute_income_stability(
        cash_flow.compute_monthly_credits(LeadBook(spark, source).ledger)
    )


def category_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total amount and transaction count per customer and narration category."""
    return cash_flow.compute_category_totals(LeadBook(spark, source).classified_ledger)


def affordability_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's twelve affordability features: income, stability, obligations, risk and activity."""
    return LeadBook(spark, source).affordability.select(*schemas.AFFORDABILITY.columns)


def recent_risk_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's total and 90-day bounce counts, window dressing flag and debit-to-credit ratio."""
    book = LeadBook(spark, source)
    return risk.compute_risk_flags(book.customers, book.classified_ledger, book.as_of)


def window_dressing_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Return unusually large credits just before the assessment date, and whether the narration rules flagged them."""
    book = LeadBook(spark, source)
    return risk.detect_credit_spikes(book.ledger, book.as_of, book.settings.narration)


def behavior_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the eleven engagement, loan research, product preference and recency features per ID in the event log."""
    book = LeadBook(spark, source)
    return behavior.compute_behavior_features(book.events, book.settings.observation)


def intent_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's profile and behavior features, with default values for inactive customers."""
    return LeadBook(spark, source).behavior.select(*schemas.INTENT.columns)


def affordability_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Return point-in-time affordability features for each of the last six month ends."""
    book = LeadBook(spark, source)
    month_ends = get_month_ends(book.as_of, BACKFILL_MONTHS)
    snapshots = book.snapshots(month_ends).select("customer_id", "as_of_date")
    return affordability.with_affordability_history(
        snapshots, book.classified_ledger, month_ends
    )


def behavior_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Return point-in-time behavior features for each of the last six month ends."""
    book = LeadBook(spark, source)
    month_ends = get_month_ends(book.as_of, BACKFILL_MONTHS)
    snapshots = book.snapshots(month_ends).select("customer_id", "as_of_date")
    return behavior.with_behavior_history(
        snapshots, book.events, month_ends, book.settings.observation
    )


def preference_vs_application(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the product applicants researched with the one they applied for, including disbursed amounts."""
    book = LeadBook(spark, source)
    return demand.compare_preference_to_application(book.behavior, book.outcomes)


def approx_product_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate distinct count of customers who researched each product, per month and overall."""
    return demand.estimate_product_reach(LeadBook(spark, source).events)
