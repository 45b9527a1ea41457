from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lendrank import schemas
from lendrank.operators.behavior import compute_behavior_features, with_behavior
from lendrank.operators.demand import estimate_product_reach
from lendrank.plans.book import LeadBook
from lendrank.queries.features import approx_product_reach
from lendrank.schemas import CALCULATOR_USE, CARE_CHAT, PAGE_VIEW
from lendrank.settings import Observation
from tests.support import collect_by_key, table_of


def make_events(spark, events):
    columns = ("customer_id", "event_type", "product_viewed", "event_time")
    return table_of(
        spark, schemas.EVENTS, (dict(zip(columns, event)) for event in events)
    )


@pytest.mark.parametrize("zero_is_missing", [True, False])
def test_recency_and_30_day_view_count(spark, zero_is_missing):
    expected = {
        "2025-05-30T00:00": (0, 31),
        "2025-05-30T19:00": (1, 30),
        "2025-06-29T08:00": (1, 999 if zero_is_missing else 0),
        "2025-06-30T08:00": (1, -1),
    }
    events_df = make_events(
        spark,
        (
            (timestamp, PAGE_VIEW, "home", datetime.fromisoformat(timestamp))
            for timestamp in expected
        ),
    )
    customers_df = table_of(
        spark,
        schemas.CUSTOMERS,
        ({"customer_id": customer_id} for customer_id in [*expected, "inactive"]),
    )
    features = collect_by_key(
        with_behavior(
            customers_df,
            events_df,
            Observation(zero_recency_is_missing=zero_is_missing),
        )
    )
    feature_columns = ("product_page_view_count_30d", "days_since_last_intent_event")
    actual = {
        customer_id: tuple(row[column] for column in feature_columns)
        for customer_id, row in features.items()
    }
    assert actual == expected | {"inactive": (0, 999)}


def test_preferred_product(spark):
    events = [
        *(("tie", PAGE_VIEW, product) for product in ("personal", "auto", None, None)),
        *(("tie", CARE_CHAT, "personal"),) * 3,
        *(
            ("undecided", CALCULATOR_USE, product)
            for product in ("none", "none", "home", "auto")
        ),
        ("unnamed", PAGE_VIEW, None),
        (None, PAGE_VIEW, "home"),
    ]
    features = collect_by_key(compute_behavior_features(make_events(spark, events)))
    assert {
        customer_id: (row["preferred_product"], row["product_view_concentration"])
        for customer_id, row in features.items()
    } == {
        "tie": ("auto", 0.25),
        "undecided": ("none", 0.5),
        "unnamed": ("none", 0.0),
    }
    assert features["tie"]["avg_session_duration"] is None


def test_reach_is_exact_at_low_cardinality(spark, awkward_dir):
    customer_ids_by_key = defaultdict(list)
    for event in LeadBook(spark, awkward_dir).events.collect():
        is_complete = None not in (
            event.customer_id,
            event.event_time,
            event.product_viewed,
        )
        if is_complete and event.event_type in (CALCULATOR_USE, PAGE_VIEW):
            for period in ("all", f"{event.event_time:%Y-%m}"):
                customer_ids_by_key[event.product_viewed, period].append(
                    event.customer_id
                )
    reach = {
        row[:2]: row[2:] for row in approx_product_reach(spark, awkward_dir).collect()
    }
    assert reach == {
        key: (len(ids), len(set(ids))) for key, ids in customer_ids_by_key.items()
    }


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates_and_partitioning(
    spark,
):
    events_df = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("customer_id"),
        F.when(F.col("id") < 150_000, "2025-01-05")
        .otherwise("2025-02-05")
        .cast("timestamp_ntz")
        .alias("event_time"),
        F.lit(PAGE_VIEW).alias("event_type"),
        F.lit("home").alias("product_viewed"),
    )
    estimates, estimates_with_duplicates = (
        dict(estimate_product_reach(df).select("period", "approx_customers").collect())
        for df in (events_df, events_df.union(events_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert estimates == pytest.approx(
        {"2025-01": 150_000, "2025-02": 150_000, "all": 200_000}, rel=0.05
    )
