"""Queries that replay each streaming job's full input in batches, restarting in between, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from lendrank.plans.book import LeadBook
from lendrank.plans.workspace import Source, Workspace
from lendrank.schemas import RANKED_LEADS
from lendrank.streaming import jobs
from lendrank.streaming.runner import replay


def stream_parse_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parsed ledger with transactions deduplicated."""
    return replay(jobs.PARSED_LEDGER, Workspace.scratch(spark, source))


def stream_affordability_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's affordability features."""
    return replay(jobs.AFFORDABILITY, Workspace.scratch(spark, source))


def stream_risk_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one alert per bounce or window-dressing credit, enriched with the customer's profile."""
    return replay(jobs.RISK_ALERTS, Workspace.scratch(spark, source))


def stream_behavior_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the behaviour features for each customer ID in the event log."""
    return replay(jobs.BEHAVIOR, Workspace.scratch(spark, source))


def stream_intent_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's probability of applying, as scored by the saved intent model."""
    return replay(jobs.INTENT_SCORES, Workspace.scratch(spark, source))


def stream_daily_product_interest(spark: SparkSession, source: Source) -> DataFrame:
    """Return loan research activity aggregated by day and product."""
    return replay(jobs.PRODUCT_INTEREST, Workspace.scratch(spark, source))


def stream_lead_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the ranked leads, then return the matching leads for each streamed request."""
    workspace = Workspace.scratch(spark, source)
    workspace.outputs.write(RANKED_LEADS, LeadBook(spark, source).ranked_leads)
    return replay(jobs.REQUEST_ANSWERS, workspace)
