"""Queries that validate input tables and inbound files, and upsert inbound records into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendrank import schemas
from lendrank.operators.quality import build_quality_report
from lendrank.plans import ingest
from lendrank.plans.book import LeadBook
from lendrank.plans.workspace import Source, Workspace
from lendrank.sources import deliveries


def load_ledger_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Return each inbound ledger line with its typed values or its quarantine reason."""
    return _load_line_statuses(spark, source, deliveries.LEDGER_FEED)


def load_behavior_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Return each inbound app-event line with its typed values or its quarantine reason."""
    return _load_line_statuses(spark, source, deliveries.BEHAVIOR_FEED)


def load_customer_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Return each inbound customer line with its typed values or its quarantine reason."""
    return _load_line_statuses(spark, source, deliveries.CUSTOMER_FEED)


def load_outcome_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Return each inbound loan-outcome line with its typed values or its quarantine reason."""
    return _load_line_statuses(spark, source, deliveries.OUTCOME_FEED)


def csv_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each inbound file's normalised header and whether it matches the feed's schema."""
    return deliveries.validate_headers(
        LeadBook(spark, source).inputs.read(schemas.INBOUND_LINES)
    )


def input_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in the four input tables that violate each data dictionary rule."""
    book = LeadBook(spark, source)
    return build_quality_report(
        book.customers, book.ledger, book.events, book.outcomes, book.as_of
    )


def upsert_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert inbound transactions and return the stored parsed ledger with each row's change type."""
    workspace = Workspace.scratch(spark, source)
    ingest.merge_ledger(workspace)
    return (
        ingest.get_ledger_table(workspace)
        .read()
        .select(*schemas.PARSED_LEDGER.columns, "change_kind")
    )


def upsert_customer_master(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert inbound customers and return the customer master with the source line that last changed each row."""
    workspace = Workspace.scratch(spark, source)
    ingest.merge_customers(workspace)
    return (
        ingest.get_customers_table(workspace)
        .read()
        .select(*schemas.CUSTOMERS.columns, "change_kind", "source_line_id")
    )


def refresh_affordability_features(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh the affordability table from inbound ledger files and return it with recomputed customers flagged."""
    workspace = Workspace.scratch(spark, source)
    ingest.refresh_affordability(workspace)
    return ingest.stored_affordability(workspace).read()


def rank_after_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Merge inbound files from all four feeds and return the published ranked leads with new customers flagged."""
    workspace = Workspace.scratch(spark, source)
    ingest.rank_after_deliveries(workspace)
    customers = ingest.get_customers_table(workspace).read()
    new_customer_flags = customers.select(
        "customer_id", (F.col("change_kind") == "inserted").alias("is_new")
    )
    return workspace.outputs.read(schemas.RANKED_LEADS).join(
        new_customer_flags, "customer_id"
    )


def _load_line_statuses(
    spark: SparkSession, source: Source, feed: deliveries.Feed
) -> DataFrame:
    workspace = Workspace.scratch(spark, source)
    ingest.load_feed(workspace, feed)
    return ingest.read_line_statuses(workspace, feed)
