"""Compute the eleven behavior features that measure loan intent in a single pass over the app event log.

The log is first reduced to additive *partial aggregates*: per customer, one row for each product's intent events and
one for all other events. Map-side aggregation runs before any shuffle, so even a bot account with a third of all
events causes no downstream skew. Batch, backfill and streaming jobs share both the partial and the final aggregation.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.dates import days_before, start_of_day, timestamp_ntz_literal
from lendrank.functions.numeric import safe_divide, safe_divide_or_zero, sum_where
from lendrank.schemas import (
    BEHAVIOR_FEATURES,
    CALCULATOR_USE,
    CARE_CHAT,
    LOGIN,
    NO_PRODUCT,
    PAGE_VIEW,
    SMS_CLICK,
)
from lendrank.settings import DEFAULTS, Observation

CELL_KEY = ("customer_id", "product")
NEVER_RESEARCHED_DAYS = 999
# Maps each count feature to its event type. Features ending in 30d count only events in the recency window.
_EVENT_COUNT_FEATURES = {
    "login_count": LOGIN,
    "calculator_use_count_30d": CALCULATOR_USE,
    "calculator_use_count_total": CALCULATOR_USE,
    "product_page_view_count_30d": PAGE_VIEW,
    "product_page_view_count_total": PAGE_VIEW,
    "customer_care_chat_count": CARE_CHAT,
    "sms_click_count": SMS_CLICK,
}
_WEIGHT_COLUMNS = ("n_events", "seconds", "n_sessions")


def is_intent_event() -> Column:
    """Return whether an event signals loan intent. Chats and SMS clicks do not, even when they name a product."""
    return F.col("event_type").isin(CALCULATOR_USE, PAGE_VIEW)


def aggregate_event_partials(
    events: DataFrame, observation: Observation = DEFAULTS.observation
) -> DataFrame:
    """Reduce batch or streaming app events to partial aggregates."""
    return _aggregate_partials(
        _to_weighted_events(events),
        ["customer_id"],
        timestamp_ntz_literal(observation.end),
        observation,
    )


def features_from_cells(
    partials: DataFrame, observation: Observation = DEFAULTS.observation
) -> DataFrame:
    """Compute one feature row per customer from partials. Events after the observation end have negative ages."""
    return _compute_features(
        partials, ["customer_id"], timestamp_ntz_literal(observation.end)
    )


def compute_behavior_features(
    events: DataFrame, observation: Observation = DEFAULTS.observation
) -> DataFrame:
    """Compute one feature row per customer ID in the event log."""
    return features_from_cells(
        aggregate_event_partials(events, observation), observation
    )


def with_behavior(
    customers: DataFrame,
    events: DataFrame,
    observation: Observation = DEFAULTS.observation,
) -> DataFrame:
    """Add the eleven behavior features to every customer, using defaults for customers with no events."""
    return on_population(
        customers, compute_behavior_features(events, observation), observation
    )


def on_population(
    customers: DataFrame,
    features: DataFrame,
    observation: Observation,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Left join features to customers, filling missing values with defaults and dropping unknown customer IDs."""
    recency_col = "days_since_last_intent_event"
    defaults = dict.fromkeys(BEHAVIOR_FEATURES, 0) | {
        "preferred_product": NO_PRODUCT,
        recency_col: NEVER_RESEARCHED_DAYS,
    }
    filled = customers.join(features, list(keys), "left").fillna(defaults)
    return (
        filled.replace(0, NEVER_RESEARCHED_DAYS, [recency_col])
        if observation.zero_recency_is_missing
        else filled
    )


def with_behavior_history(
    snapshots: DataFrame,
    events: DataFrame,
    as_of_dates: Sequence[date],
    observation: Observation = DEFAULTS.observation,
) -> DataFrame:
    """Add point-in-time features to each (`customer_id`, `as_of_date`), as of the start of that day."""
    cutoffs = [start_of_day(day) for day in as_of_dates]
    boundaries = [*cutoffs, *(ts - _get_recency_window(observation) for ts in cutoffs)]
    event_time = F.col("event_time")
    cutoff = F.col("as_of_date").cast("timestamp_ntz")
    # Pre-aggregate before the explode: every snapshot treats same-key, same-type events between two boundaries alike.
    bucketed_events = (
        _to_weighted_events(
            events.filter(event_time <= timestamp_ntz_literal(max(cutoffs)))
        )
        .groupBy(
            *CELL_KEY,
            "event_type",
            sum(
                (event_time > timestamp_ntz_literal(ts)).cast("int")
                for ts in boundaries
            ),
        )
        .agg(
            F.max(event_time).alias("event_time"),
            *(F.sum(name).alias(name) for name in _WEIGHT_COLUMNS),
        )
        .repartition(*CELL_KEY)
        .withColumn("as_of_date", F.explode(F.lit(list(as_of_dates))))
        .filter(event_time <= cutoff)
    )
    keys = ["customer_id", "as_of_date"]
    features = _compute_features(
        _aggregate_partials(bucketed_events, keys, cutoff, observation), keys, cutoff
    )
    return on_population(snapshots, features, observation, keys)


def _get_recency_window(observation: Observation) -> timedelta:
    """Return the recency window, extended by one day because event ages are floored to whole days."""
    return timedelta(days=observation.recent_days + 1)


def _to_weighted_events(events: DataFrame) -> DataFrame:
    """Add the product key and additive weight columns, so that one row can represent several events."""
    session_seconds = F.col("session_duration_seconds")
    return events.filter(F.col("customer_id").isNotNull()).withColumns(
        {
            "product": F.when(is_intent_event(), F.col("product_viewed")),
            "n_events": F.lit(1),
            "seconds": session_seconds,
            "n_sessions": session_seconds.isNotNull().cast("int"),
        }
    )


def _aggregate_partials(
    weighted_events: DataFrame,
    keys: list[str],
    cutoff: Column,
    observation: Observation,
) -> DataFrame:
    is_recent = F.col("event_time") > cutoff - _get_recency_window(observation)
    count_aggs = []
    for name, event_type in _EVENT_COUNT_FEATURES.items():
        matches_type = F.col("event_type") == event_type
        count_aggs.append(
            sum_where(
                matches_type & is_recent if name.endswith("30d") else matches_type,
                "n_events",
            ).alias(name)
        )
    return weighted_events.groupBy(*keys, "product").agg(
        *count_aggs,
        F.max(F.when(is_intent_event(), F.col("event_time"))).alias("last_research"),
        F.sum("seconds").alias("seconds"),
        F.sum("n_sessions").alias("n_sessions"),
    )


def _compute_features(
    partials: DataFrame, keys: list[str], cutoff: Column
) -> DataFrame:
    intent_count = F.col("calculator_use_count_total") + F.col(
        "product_page_view_count_total"
    )
    has_product = F.col("product").isNotNull()
    top_product = F.min(F.when(has_product, F.struct(-intent_count, "product")))[
        "product"
    ]
    recency_days = days_before(F.max("last_research"), cutoff)
    return partials.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _EVENT_COUNT_FEATURES),
        F.coalesce(top_product, F.lit(NO_PRODUCT)).alias("preferred_product"),
        safe_divide_or_zero(
            F.max(F.when(has_product, intent_count)), F.sum(intent_count)
        ).alias("product_view_concentration"),
        F.coalesce(recency_days, F.lit(NEVER_RESEARCHED_DAYS)).alias(
            "days_since_last_intent_event"
        ),
        safe_divide(F.sum("seconds"), F.sum("n_sessions")).alias(
            "avg_session_duration"
        ),
    )
