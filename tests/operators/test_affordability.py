from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendrank import schemas
from lendrank.operators.affordability import (
    with_affordability,
    with_affordability_history,
)
from lendrank.operators.cash_flow import (
    compute_income_stability,
    compute_monthly_credits,
)
from lendrank.operators.risk import detect_credit_spikes, compute_risk_flags
from lendrank.plans.book import LeadBook
from tests.support import assert_same_rows, collect_by_key, get_physical_plan, table_of

AS_OF = date(2025, 6, 30)
TRANSACTIONS = [
    ("steady", "2025-01-05", 600, "salary"),
    ("steady", "2025-01-20", 400, "salary"),
    ("steady", "2025-02-05", 2000, "salary"),
    ("steady", "2025-03-05", -600, "emi"),
    ("steady", "2025-03-06", -1200, "rent"),
    ("steady", None, -300, "discretionary"),
    ("steady", "2025-03-08", -100, "bounce"),
    ("steady", "2025-04-25", 3000, "window_dressing"),
    ("indebted", "2025-02-28", 500, "business_income"),
    ("indebted", "2025-01-05", -800, "emi"),
    ("only debits", "2025-01-05", -100, "bounce"),
    ("stranger", "2025-01-05", 100, "salary"),
]


def make_parsed_ledger(spark, transactions):
    records = (
        {
            "transaction_id": str(i),
            "customer_id": customer_id,
            "txn_date": txn_date and date.fromisoformat(txn_date),
            "amount": Decimal(amount),
            "direction": "credit" if Decimal(amount) > 0 else "debit",
            "predicted_category": category,
        }
        for i, (customer_id, txn_date, amount, category) in enumerate(transactions)
    )
    return table_of(spark, schemas.PARSED_LEDGER, records)


def customers(spark, *customer_ids):
    return table_of(
        spark,
        schemas.CUSTOMERS,
        ({"customer_id": customer_id} for customer_id in customer_ids),
    ).select("customer_id")


def test_affordability_features_match_expected_values(spark):
    customers_df = customers(spark, "steady", "indebted", "only debits", "no rows")
    features = {
        row[0]: row[1:]
        for row in with_affordability(
            customers_df, make_parsed_ledger(spark, TRANSACTIONS)
        ).collect()
    }
    assert features == {
        "steady": (
            2000,
            0.5,
            pytest.approx(2 / 3),
            0.1,
            0.2,
            0.05,
            1,
            1,
            8,
            1025,
            3,
            0,
        ),
        "indebted": (500, 0, 1, 1.6, 0, 0, 0, 0, 2, 650, 0, 1),
        "only debits": (0,) * 12,
        "no rows": (0,) * 12,
    }


def test_snapshot_excludes_future_and_undated_transactions(spark):
    as_of_dates = [date(2025, 1, 10), date(2025, 3, 31)]
    snapshots_df = customers(spark, "steady", "indebted").withColumn(
        "as_of_date", F.explode(F.lit(as_of_dates))
    )
    features_df = with_affordability_history(
        snapshots_df, make_parsed_ledger(spark, TRANSACTIONS), as_of_dates
    )
    history = collect_by_key(features_df, "customer_id", "as_of_date")
    assert {
        key: (row["avg_monthly_credit"], row["total_txn_count"])
        for key, row in history.items()
    } == {
        ("steady", as_of_dates[0]): (600, 1),
        ("steady", as_of_dates[1]): (1500, 6),
        ("indebted", as_of_dates[0]): (0, 0),
        ("indebted", as_of_dates[1]): (500, 2),
    }


def test_features_are_bitwise_identical_regardless_of_row_order(spark, small_dir):
    book = LeadBook(spark, small_dir)
    reordered_df = book.classified_ledger.repartition(
        13, F.md5("transaction_id")
    ).sortWithinPartitions("amount")
    assert collect_by_key(
        with_affordability(book.customers, reordered_df)
    ) == collect_by_key(book.affordability)


def test_volatility_is_zero_for_constant_income_and_does_not_overflow(spark):
    constant_txns = [
        ("equal", f"2025-0{month}-01", "33333.33", "salary") for month in (1, 2, 3)
    ]
    large_txns = [("huge", "2025-01-01", "9999999999999999.99", "salary")] * 30 + [
        ("huge", "2025-02-01", 1, "salary")
    ]
    stability = collect_by_key(
        compute_income_stability(
            compute_monthly_credits(
                make_parsed_ledger(spark, constant_txns + large_txns)
            )
        )
    )
    assert stability["equal"]["std_monthly_credit"] == 0.0
    assert stability["huge"]["income_cv"] == pytest.approx(2**0.5)


def test_recent_bounce_window_bounds_are_inclusive(spark):
    bounces = [
        ("c", txn_date, -1, "bounce")
        for txn_date in ("2025-04-01", "2025-04-02", "2025-06-30", "2025-07-01", None)
    ]
    flags = compute_risk_flags(
        customers(spark, "c"), make_parsed_ledger(spark, bounces), AS_OF
    ).first()
    assert tuple(flags) == ("c", 5, 2, date(2025, 7, 1), 0, None)


def test_credit_spike_requires_150_percent_of_monthly_baseline_in_lookback_window(
    spark,
):
    credits = [
        ("c", "2025-04-10", "0.10", None),
        ("c", "2025-05-10", "0.10", None),
        ("c", "2025-06-22", 9, None),
        ("c", "2025-06-23", "0.15", None),
        ("c", "2025-06-24", "0.14", None),
        ("c", "2025-06-27", 9, None),
        ("c", "2025-06-28", 9, None),
        ("new", "2025-06-25", 9, None),
    ]
    assert sorted(
        row.txn_date.day
        for row in detect_credit_spikes(
            make_parsed_ledger(spark, credits), AS_OF
        ).collect()
    ) == [23, 27]


def test_mid_month_snapshots_are_exact_without_grouping_by_snapshot_and_month(spark):
    records = (
        {
            "customer_id": customer_id,
            "txn_date": txn_date and date.fromisoformat(txn_date),
            "amount": Decimal(amount),
            "direction": "credit" if amount > 0 else "debit",
            "predicted_category": category,
        }
        for customer_id, txn_date, amount, category in TRANSACTIONS
    )
    ledger_df = table_of(spark, schemas.PARSED_LEDGER, records)
    as_of_dates = [AS_OF, date(2025, 1, 10), date(2025, 3, 5)]
    customers_df = ledger_df.select("customer_id").distinct()
    history_df = with_affordability_history(
        customers_df.withColumn("as_of_date", F.explode(F.lit(as_of_dates))),
        ledger_df,
        as_of_dates,
    )
    for as_of_date in as_of_dates:
        expected_df = with_affordability(
            customers_df, ledger_df.filter(F.col("txn_date") <= as_of_date)
        )
        assert_same_rows(
            history_df.filter(F.col("as_of_date") == as_of_date).drop("as_of_date"),
            expected_df,
        )
    grouping_keys = [
        line.partition("functions=")[0]
        for line in get_physical_plan(history_df).splitlines()
        if "Aggregate(" in line
    ]
    assert not [
        keys
        for keys in grouping_keys
        if "as_of_date" in keys and "credit_month" in keys
    ]
