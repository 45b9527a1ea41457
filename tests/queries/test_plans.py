"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from lendrank import schemas
from lendrank.operators import risk
from lendrank.plans.book import LeadBook
from lendrank.queries import features, leads, narrations, requests, scores
from lendrank.sources.deliveries import LEDGER_FEED, validate_records
from tests.support import LARGE_DATA_CONFS, configured, get_physical_plan


@pytest.fixture(autouse=True)
def full_plans_of_large_tables(spark):
    with configured(
        spark, LARGE_DATA_CONFS | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


def find_table_scans(plan, table):
    return [
        line for line in plan.splitlines() if "FileScan" in line and table.name in line
    ]


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "table", "unread"),
    [
        (
            features.affordability_features,
            schemas.LEDGER,
            ["transaction_id", "channel", "true_category"],
        ),
        (features.intent_features, schemas.EVENTS, ["event_id"]),
    ],
)
def test_features_use_one_column_pruned_scan_and_two_aggregation_shuffles(
    spark, tiny_dir, query, table, unread
):
    plan = get_physical_plan(query(spark, tiny_dir))
    (scan,) = find_table_scans(plan, table)
    assert not [column for column in unread if column in scan]
    assert (
        count_shuffles(plan) == 3
    ), "two for the totals and one for the customer master"
    assert "partial_sum" in plan[plan.rindex("Exchange ") :]
    assert "EvalPython" not in plan


def test_direction_filter_is_pushed_down_to_scan(spark, tiny_dir):
    (scan,) = find_table_scans(
        get_physical_plan(features.income_stability(spark, tiny_dir)), schemas.LEDGER
    )
    assert "EqualTo(direction,credit)" in scan
    assert "narration_raw" not in scan


@pytest.mark.parametrize(
    "query", [features.affordability_backfill, scores.window_dressing_sensitivity]
)
def test_backfill_and_sensitivity_queries_scan_ledger_once(spark, tiny_dir, query):
    assert (
        len(find_table_scans(get_physical_plan(query(spark, tiny_dir)), schemas.LEDGER))
        == 1
    )


def test_filter_does_not_recompute_expensive_column(spark, tiny_dir):
    book = LeadBook(spark, tiny_dir)
    assert (
        get_physical_plan(risk.filter_risky_transactions(book.classified_ledger)).count(
            "upper("
        )
        == 1
    )
    valid_df = validate_records(
        book.inputs.read(schemas.INBOUND_LINES), LEDGER_FEED
    ).filter("status = 'ok'")
    assert get_physical_plan(valid_df).count("from_csv(") == 1


@pytest.mark.parametrize(
    "query", [scores.income_gaps, scores.intent_calibration, requests.request_tags]
)
def test_python_udfs_run_in_single_arrow_eval_node(spark, tiny_dir, query):
    assert re.findall(r"\w+EvalPython", get_physical_plan(query(spark, tiny_dir))) == [
        "ArrowEvalPython"
    ]


def test_top_n_limits_are_applied_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(narrations.misread_narration_templates(spark, tiny_dir)),
    )
    top_leads_plan = get_physical_plan(leads.top_leads(spark, tiny_dir))
    assert "TakeOrderedAndProject" in top_leads_plan
    assert count_shuffles(top_leads_plan) == 0
