"""Ingest inbound CSV lines, upsert them into the stored tables and incrementally refresh the derived tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendrank import schemas
from lendrank.operators import affordability, merge
from lendrank.operators.behavior import with_behavior
from lendrank.operators.joins import filter_by_keys
from lendrank.operators.narration import classify_narrations
from lendrank.plans import stages
from lendrank.plans.workspace import Workspace
from lendrank.schemas import BOOLEAN, INT, LONG, TEXT, TIME, Table, extend_table, struct
from lendrank.session import run_concurrently
from lendrank.sources.deliveries import (
    STATUS_ACCEPTED,
    BEHAVIOR_FEED,
    CUSTOMER_FEED,
    FEEDS,
    LEDGER_FEED,
    OUTCOME_FEED,
    Feed,
    validate_headers,
    validate_records,
)
from lendrank.sources.keyed_table import KeyedTable
from lendrank.sources.scratch import materialize


def get_accepted_table(feed: Feed) -> Table:
    """Return the table definition for a feed's valid, typed records and their source line IDs."""
    return Table(
        f"accepted/{feed.name}",
        StructType([*struct(line_id=LONG, received_at=TIME), *feed.table.schema]),
    )


def get_quarantine_table(feed: Feed) -> Table:
    """Return the table definition for a feed's rejected raw lines, with the rejection reason in `status`."""
    schema = struct(
        line_id=LONG, file_name=TEXT, line_no=INT, raw_line=TEXT, status=TEXT
    )
    return Table(f"quarantine/{feed.name}", schema)


def get_ledger_table(work: Workspace) -> KeyedTable:
    """Return the parsed ledger table, which holds the latest version of each transaction."""
    return _get_table_with_provenance(
        work,
        schemas.PARSED_LEDGER,
        "transaction_id",
        affordability.PARTIAL_AGG_INPUT_COLUMNS,
    )


def get_customers_table(work: Workspace) -> KeyedTable:
    """Return the customer master table, which holds the latest profile for each customer."""
    return _get_table_with_provenance(work, schemas.CUSTOMERS, "customer_id")


def get_events_table(work: Workspace) -> KeyedTable:
    """Return the app events table, which holds the latest version of each event."""
    return _get_table_with_provenance(work, schemas.EVENTS, "event_id")


def get_outcomes_table(work: Workspace) -> KeyedTable:
    """Return the outcomes table, which holds the latest loan outcome for each customer."""
    return _get_table_with_provenance(work, schemas.OUTCOMES, "customer_id")


def stored_cells(work: Workspace) -> KeyedTable:
    """Return the table of partial ledger aggregates per customer and month, used to derive affordability features."""
    return _get_keyed_table(
        work, affordability.EXACT_PARTIALS, *affordability.PARTIAL_AGG_KEY
    )


def stored_affordability(work: Workspace) -> KeyedTable:
    """Return the table of affordability features derived from the stored ledger."""
    return _get_keyed_table(
        work, extend_table(schemas.AFFORDABILITY, was_refreshed=BOOLEAN), "customer_id"
    )


def load_feed(work: Workspace, feed: Feed) -> DataFrame:
    """Write a feed's valid records to its accepted table, quarantine the rest and read back the accepted table."""
    is_valid = F.col("status") == STATUS_ACCEPTED
    validated = validate_records(work.inputs.read(schemas.INBOUND_LINES), feed)
    validated = materialize(
        validated.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    )
    work.outputs.write(get_accepted_table(feed), validated.filter(is_valid))
    work.outputs.write(get_quarantine_table(feed), validated.filter(~is_valid))
    return work.outputs.read(get_accepted_table(feed))


def load_deliveries(work: Workspace) -> None:
    """Load all four feeds and report inbound files whose header does not match the feed's schema."""
    for feed in FEEDS.values():
        load_feed(work, feed)
    headers = validate_headers(work.inputs.read(schemas.INBOUND_LINES))
    work.outputs.report("unexpected_headers", headers.filter(~F.col("matches_schema")))


def read_line_statuses(work: Workspace, feed: Feed) -> DataFrame:
    """Return the validation status of each line processed by `load_feed`, with typed values for accepted lines."""
    accepted = work.outputs.read(get_accepted_table(feed)).withColumn(
        "status", F.lit(STATUS_ACCEPTED)
    )
    lines = accepted.unionByName(
        work.outputs.read(get_quarantine_table(feed)), allowMissingColumns=True
    )
    return lines.select("line_id", "status", *feed.table.columns)


def merge_ledger(work: Workspace) -> None:
    """Upsert inbound transactions and corrections into the stored ledger."""
    ledger = _get_or_init_ledger_table(work)
    accepted = load_feed(work, LEDGER_FEED)
    changes = merge.get_pending_changes(
        ledger.read(near=accepted),
        accepted,
        "transaction_id",
        affordability.PARTIAL_AGG_INPUT_COLUMNS,
    )
    ledger.upsert(classify_narrations(changes, work.settings.narration))


def merge_customers(work: Workspace) -> None:
    """Upsert inbound profile changes and new customers into the stored customer master."""
    _upsert_feed(work, CUSTOMER_FEED, get_customers_table(work))


def refresh_affordability(work: Workspace) -> None:
    """Merge the ledger feed, then recompute the stored features for the affected customers only.

    Customers added to the customer master since the last refresh also count as affected.
    """
    customers = work.inputs.read(schemas.CUSTOMERS)
    if not stored_affordability(work).exists():
        update_affordability(work, customers)
    merge_ledger(work)
    update_affordability(work, customers)


def rank_after_deliveries(work: Workspace) -> None:
    """Merge all four feeds, refresh both feature tables and publish a new ranking.

    Nothing is published until every merge completes, and rerunning after an interruption creates no duplicates.
    Affordability is recomputed only for affected customers. Intent features need one full scan of the stored event
    log, because event recency changes for every customer as the end of the observation window advances.
    """
    customers = get_customers_table(work)
    events = get_events_table(work)
    outcomes = get_outcomes_table(work)
    feed_tables = (
        (CUSTOMER_FEED, customers),
        (BEHAVIOR_FEED, events),
        (OUTCOME_FEED, outcomes),
    )
    run_concurrently(
        work.spark,
        [
            partial(merge_ledger, work),
            *(partial(_upsert_feed, work, *pair) for pair in feed_tables),
        ],
    )

    update_affordability(work, customers.read())
    work.outputs.write(schemas.AFFORDABILITY, stored_affordability(work).read())
    work.outputs.write(
        schemas.INTENT,
        with_behavior(customers.read(), events.read(), work.settings.observation),
    )
    stages.publish_ranking(
        work, stages.predict_from_features(work, work.saved_models), outcomes.read()
    )


def update_affordability(work: Workspace, customers: DataFrame) -> None:
    """Incrementally update the given customers' stored features from changes to the stored ledger.

    Partial aggregates are derived from the ledger, and features from the partial aggregates. Each table commits its
    last processed source version in the same write as its rows, so every change is applied exactly once regardless
    of any merges or interruptions between runs.
    """
    ledger = _get_or_init_ledger_table(work)
    partials = stored_cells(work)
    features = stored_affordability(work)
    partials.upsert(_compute_updated_partials(ledger, partials), ledger.version())

    is_refresh = features.exists()
    affected_ids = customers.select("customer_id")
    if is_refresh:
        unchanged = features.read().join(
            partials.changes_since(features.source_version()),
            "customer_id",
            "left_anti",
        )
        affected_ids = materialize(
            affected_ids.join(unchanged, "customer_id", "left_anti")
        )
    affected_partials = (
        filter_by_keys(partials.read(near=affected_ids), affected_ids)
        if is_refresh
        else partials.read()
    )
    updates = affordability.join_features_to_customers(
        affected_ids,
        affordability.compute_features_from_exact_partials(affected_partials),
    )
    features.upsert(
        updates.withColumn("was_refreshed", F.lit(is_refresh)), partials.version()
    )


def _compute_updated_partials(ledger: KeyedTable, partials: KeyedTable) -> DataFrame:
    """Return updated partial aggregates for changed customers by subtracting old row versions and adding new ones."""
    if not partials.exists():
        return affordability.aggregate_exact_partials(ledger.read(), F.lit(1))
    changelog = merge.to_signed_changelog(
        ledger.changes_since(partials.source_version()),
        affordability.PARTIAL_AGG_INPUT_COLUMNS,
    )
    deltas = materialize(
        affordability.aggregate_exact_partials(changelog, F.col("sign"))
    )
    return affordability.merge_exact_partials(
        filter_by_keys(partials.read(near=deltas), deltas.select("customer_id")), deltas
    )


def _upsert_feed(work: Workspace, feed: Feed, stored: KeyedTable) -> None:
    if not stored.exists():
        stored.fill(work.inputs.read(feed.table), merge.as_starting_rows)
    accepted = load_feed(work, feed)
    stored.upsert(
        merge.get_pending_changes(stored.read(near=accepted), accepted, *stored.key)
    )


def _get_keyed_table(work: Workspace, table: Table, *key: str) -> KeyedTable:
    return KeyedTable(work.store, table, key)


def _get_table_with_provenance(
    work: Workspace, table: Table, key: str, tracked_cols: Sequence[str] = ()
) -> KeyedTable:
    return _get_keyed_table(
        work,
        extend_table(table, **merge.get_provenance_columns(table.schema, tracked_cols)),
        key,
    )


def _get_or_init_ledger_table(work: Workspace) -> KeyedTable:
    """Return the stored ledger, initializing it from the deduplicated input ledger if it does not exist."""

    def to_initial_rows(transactions: DataFrame) -> DataFrame:
        parsed_ledger = classify_narrations(transactions, work.settings.narration)
        return merge.as_starting_rows(
            parsed_ledger, affordability.PARTIAL_AGG_INPUT_COLUMNS
        )

    ledger = get_ledger_table(work)
    if not ledger.exists():
        ledger.fill(
            work.inputs.read(schemas.LEDGER).drop("true_category"), to_initial_rows
        )
    return ledger
