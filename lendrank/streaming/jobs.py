"""Streaming job definitions. Each converges to the same result as its batch counterpart, in any arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lendrank import schemas
from lendrank.models.inputs import INTENT
from lendrank.models.saved import SavedModel, with_intent_probability
from lendrank.operators import affordability, behavior, demand, risk
from lendrank.operators.copies import deduplicate
from lendrank.operators.narration import classify_narrations
from lendrank.plans import console
from lendrank.plans.workspace import Workspace
from lendrank.schemas import DATE, INT, LONG, MONEY, TEXT, Table, struct
from lendrank.sources.keyed_table import KeyedTable
from lendrank.streaming.runner import StreamJob
from lendrank.streaming.sinks import (
    append_batches,
    snapshot_customer_master,
    live_folder,
    upsert_batches,
    upsert_changed_customers,
)

ALERTS = Table(
    "risk_alerts",
    struct(
        transaction_id=TEXT,
        alert_kind=TEXT,
        customer_id=TEXT,
        txn_date=DATE,
        amount=MONEY,
        occupation_type=TEXT,
        existing_loan_count=INT,
    ),
)
INTEREST = Table(
    "daily_product_interest",
    struct(
        event_date=DATE,
        product=TEXT,
        calculator_uses=LONG,
        page_views=LONG,
        session_seconds=LONG,
    ),
)
ANSWERS = Table(
    "request_answers",
    struct(request_id=LONG, list_no=LONG, customer_id=TEXT, rank=LONG),
)


def _keyed_table_factory(
    table: Table, *key_columns: str
) -> Callable[[Workspace], KeyedTable]:
    return lambda work: KeyedTable(live_folder(work), table, key_columns)


live_affordability = _keyed_table_factory(schemas.AFFORDABILITY, "customer_id")
live_behavior = _keyed_table_factory(schemas.BEHAVIOR, "customer_id")
live_intent_scores = _keyed_table_factory(schemas.INTENT_SCORES, "customer_id")
live_interest = _keyed_table_factory(INTEREST, "event_date", "product")


def append_parsed_ledger(work: Workspace, ledger: DataFrame) -> DataStreamWriter:
    """Classify incoming transactions and append them to the parsed ledger, dropping duplicates however late."""
    parsed_df = classify_narrations(
        deduplicate(ledger, "transaction_id"), work.settings.narration
    )
    writer = parsed_df.select(*schemas.PARSED_LEDGER.columns).writeStream
    return writer.format("parquet").option(
        "path", live_folder(work).path(schemas.PARSED_LEDGER)
    )


def update_affordability(work: Workspace, ledger: DataFrame) -> DataStreamWriter:
    """Incrementally update each customer's affordability features. Late rows update the month they are dated in."""
    customer_master = snapshot_customer_master(work)

    def recompute_features(
        customers_df: DataFrame, partials_df: DataFrame
    ) -> DataFrame:
        return affordability.join_features_to_customers(
            customers_df, affordability.compute_features_from_partials(partials_df)
        )

    partials_stream = affordability.aggregate_ledger_partials(
        classify_narrations(ledger, work.settings.narration)
    )
    return upsert_changed_customers(
        live_affordability(work),
        partials_stream,
        affordability.PARTIAL_AGG_KEY,
        recompute_features,
        customer_master,
    )


def raise_risk_alerts(work: Workspace, ledger: DataFrame) -> DataStreamWriter:
    """Append one alert per bounce or window-dressing credit. Only the IDs of those transactions are kept in state."""
    customer_master = snapshot_customer_master(work)

    def enrich_alerts(alerts_df: DataFrame) -> DataFrame:
        return risk.with_borrower_profile(
            alerts_df, customer_master.read(near=alerts_df)
        )

    risky_df = risk.filter_risky_transactions(
        classify_narrations(ledger, work.settings.narration)
    )
    return append_batches(
        work, ALERTS, deduplicate(risky_df, "transaction_id"), enrich_alerts
    )


def update_behavior(work: Workspace, events: DataFrame) -> DataStreamWriter:
    """Incrementally update the behavior features for every customer ID in the event log.

    Recency is measured from the end of the observation window, not from wall-clock time.
    """
    observation = work.settings.observation

    def recompute_features(
        _customers_df: DataFrame, partials_df: DataFrame
    ) -> DataFrame:
        return behavior.features_from_cells(partials_df, observation)

    partials_stream = behavior.aggregate_event_partials(events, observation)
    return upsert_changed_customers(
        live_behavior(work), partials_stream, behavior.CELL_KEY, recompute_features
    )


def update_intent_scores(work: Workspace, events: DataFrame) -> DataStreamWriter:
    """Rescore customers that have new events, applying the saved intent model to their full event history."""
    customer_master = snapshot_customer_master(work)
    observation = work.settings.observation
    model = SavedModel(work.saved_models, INTENT)

    def recompute_scores(customers_df: DataFrame, partials_df: DataFrame) -> DataFrame:
        features_df = behavior.on_population(
            customers_df,
            behavior.features_from_cells(partials_df, observation),
            observation,
        )
        return with_intent_probability(features_df, model)

    partials_stream = behavior.aggregate_event_partials(events, observation)
    return upsert_changed_customers(
        live_intent_scores(work),
        partials_stream,
        behavior.CELL_KEY,
        recompute_scores,
        customer_master,
    )


def update_product_interest(work: Workspace, events: DataFrame) -> DataStreamWriter:
    """Upsert loan research activity counts per day and product."""
    return upsert_batches(
        live_interest(work), demand.compute_daily_product_interest(events)
    )


def answer_requests(work: Workspace, requests: DataFrame) -> DataStreamWriter:
    """Answer incoming requests from the published leads. An unmatched request produces a row with `list_no` 0."""
    return append_batches(
        work,
        ANSWERS,
        requests,
        lambda batch_df: console.answer_text_requests(
            work, batch_df, keep_unmatched=True
        ),
    )


PARSED_LEDGER = StreamJob(
    "parsed-ledger",
    schemas.LEDGER,
    append_parsed_ledger,
    lambda work: live_folder(work).read(schemas.PARSED_LEDGER),
)
AFFORDABILITY = StreamJob(
    "affordability",
    schemas.LEDGER,
    update_affordability,
    lambda work: live_affordability(work).read(),
)
RISK_ALERTS = StreamJob(
    "risk-alerts",
    schemas.LEDGER,
    raise_risk_alerts,
    lambda work: live_folder(work).read(ALERTS),
)
BEHAVIOR = StreamJob(
    "behavior", schemas.EVENTS, update_behavior, lambda work: live_behavior(work).read()
)
INTENT_SCORES = StreamJob(
    "intent-scores",
    schemas.EVENTS,
    update_intent_scores,
    lambda work: live_intent_scores(work).read(),
)
PRODUCT_INTEREST = StreamJob(
    "product-interest",
    schemas.EVENTS,
    update_product_interest,
    lambda work: live_interest(work).read(),
)
REQUEST_ANSWERS = StreamJob(
    "request-answers",
    schemas.LEAD_REQUESTS,
    answer_requests,
    lambda work: live_folder(work).read(ANSWERS),
)
JOBS = {
    job.name: job
    for job in (
        PARSED_LEDGER,
        AFFORDABILITY,
        RISK_ALERTS,
        BEHAVIOR,
        INTENT_SCORES,
        PRODUCT_INTEREST,
        REQUEST_ANSWERS,
    )
}
