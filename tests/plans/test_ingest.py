from datetime import date, datetime
from decimal import Decimal

import pytest

from lendrank import schemas
from lendrank.operators.affordability import with_affordability
from lendrank.plans import ingest
from lendrank.plans.workspace import Workspace
from lendrank.sources.deliveries import LEDGER_FEED
from lendrank.sources.keyed_table import NUM_BUCKETS_CONF, KeyedTable
from lendrank.sources.scratch import ROWS_PER_TASK_CONF
from tests.support import (
    LARGE_DATA_CONFS,
    assert_same_rows,
    collect_by_key,
    configured,
    stored_plans,
    table_of,
)


@pytest.fixture
def work(spark, tmp_path):
    """Return a workspace with synthetic customers A, B and C, each with one salary credit of 100 (A's is duplicated)."""
    workspace = Workspace(spark, str(tmp_path / "inputs"), str(tmp_path / "outputs"))
    salary_txn = {
        "txn_date": date(2025, 1, 1),
        "amount": Decimal(100),
        "direction": "credit",
        "narration_raw": "SAL",
    }
    transactions = (
        {"transaction_id": f"T{customer_id}", "customer_id": customer_id} | salary_txn
        for customer_id in "AABC"
    )
    workspace.inputs.write(
        schemas.LEDGER, table_of(spark, schemas.LEDGER, transactions)
    )
    customers = ({"customer_id": customer_id, "age": 30} for customer_id in "ABC")
    workspace.inputs.write(
        schemas.CUSTOMERS, table_of(spark, schemas.CUSTOMERS, customers)
    )
    return workspace


def write_inbound_lines(workspace, feed, *lines):
    """Overwrite the inbound lines table with (line ID, day received in July 2025, raw text) tuples."""
    records = (
        dict(
            zip(
                schemas.INBOUND_LINES.columns,
                (line_id, feed, "f.csv", line_id + 1, datetime(2025, 7, day), text),
            )
        )
        for line_id, day, text in lines
    )
    workspace.inputs.write(
        schemas.INBOUND_LINES, table_of(workspace.spark, schemas.INBOUND_LINES, records)
    )


def test_upsert_keeps_latest_record_regardless_of_merge_order(work):
    def read_customers():
        rows = collect_by_key(ingest.get_customers_table(work).read())
        return {
            customer_id: (row["age"], row["change_kind"], row["source_line_id"])
            for customer_id, row in rows.items()
        }

    customer_a_versions = [
        (1, 5, "A,41,,,,,,,,,"),
        (2, 5, "A,,,,,,,,,,"),
        (3, 4, "A,43,,,,,,,,,"),
    ]
    write_inbound_lines(
        work, "customers", *customer_a_versions, (4, 5, "N,20,,,,,,,,,")
    )
    expected = {
        "A": (None, "updated", 2),
        "B": (30, "kept", None),
        "C": (30, "kept", None),
        "N": (20, "inserted", 4),
    }
    for _ in range(2):
        ingest.merge_customers(work)
        assert read_customers() == expected

    write_inbound_lines(
        work,
        "customers",
        (5, 1, "A,45,,,,,,,,,"),
        (6, 9, "N,21,,,,,,,,,"),
        (7, 9, "B,old,,,,,,,,,"),
    )
    ingest.merge_customers(work)
    assert read_customers() == expected | {"N": (21, "inserted", 6)}


def test_reassigned_transaction_refreshes_both_customers_after_interrupted_run(work):
    write_inbound_lines(work, "ledger")
    ingest.refresh_affordability(work)
    reassigned_line = (1, 1, "TA,B,2025-02-01,300,credit,,CLIENTPAY,")
    write_inbound_lines(
        work, "ledger", reassigned_line, (2, 1, "TX,stranger,,,,,,"), (3, 1, "cut")
    )
    # Run only the merge to simulate a refresh that was interrupted before writing any features.
    ingest.merge_ledger(work)

    ingest.refresh_affordability(work)
    features = collect_by_key(ingest.stored_affordability(work).read())
    assert {
        customer_id: (row["avg_monthly_credit"], row["was_refreshed"])
        for customer_id, row in features.items()
    } == {
        "A": (0, True),
        "B": (200, True),
        "C": (100, False),
    }
    ledger = collect_by_key(ingest.get_ledger_table(work).read(), "transaction_id")
    assert {
        key: (row["predicted_category"], row["change_kind"])
        for key, row in ledger.items()
    } == {
        "TA": ("business_income", "updated"),
        "TB": ("salary", "kept"),
        "TC": ("salary", "kept"),
        "TX": ("discretionary", "inserted"),
    }
    quarantined_rows = work.outputs.read(
        ingest.get_quarantine_table(LEDGER_FEED)
    ).collect()
    assert [tuple(row) for row in quarantined_rows] == [
        (3, "f.csv", 4, "cut", "bad_shape")
    ]


def assert_matches_full_rebuild(workspace):
    customers_df = workspace.inputs.read(schemas.CUSTOMERS).select("customer_id")
    rebuilt_df = with_affordability(
        customers_df, ingest.get_ledger_table(workspace).read()
    )
    assert_same_rows(
        ingest.stored_affordability(workspace).read().drop("was_refreshed"), rebuilt_df
    )


@pytest.mark.parametrize(
    "unwritten", [ingest.stored_cells, ingest.stored_affordability]
)
def test_second_reassignment_after_interrupted_run_leaves_no_stale_aggregates(
    work, unwritten, monkeypatch
):
    write_inbound_lines(work, "ledger")
    ingest.refresh_affordability(work)
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args):
        if table.root == unwritten(work).root:
            raise InterruptedError
        return original_upsert(table, *args)

    wrong_amount_line = (2, 1, "TC,C,2025-01-01,9999999999999999.99,credit,,SAL,")
    write_inbound_lines(
        work, "ledger", (1, 1, "TA,B,2025-02-01,100,credit,,SAL,"), wrong_amount_line
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        ingest.refresh_affordability(work)
    write_inbound_lines(
        work,
        "ledger",
        (3, 2, "TA,C,2025-02-01,100,credit,,SAL,"),
        (4, 2, "TC,C,2025-01-01,0.01,credit,,SAL,"),
    )
    for _ in range(2):
        ingest.refresh_affordability(work)
        assert_matches_full_rebuild(work)
    assert all(
        row.was_refreshed for row in ingest.stored_affordability(work).read().collect()
    )


def test_single_customer_update_reads_only_affected_buckets(work, monkeypatch):
    with configured(work.spark, {NUM_BUCKETS_CONF: "64"}):
        write_inbound_lines(work, "ledger")
        ingest.refresh_affordability(work)
    original_read, files_read = KeyedTable.read, set()

    def read_and_track_files(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        files_read.update(df.inputFiles())
        return df

    write_inbound_lines(work, "ledger", (1, 1, "TB,B,2025-01-01,150,credit,,SAL,"))
    with monkeypatch.context() as patch, configured(work.spark, LARGE_DATA_CONFS):
        patch.setattr(KeyedTable, "read", read_and_track_files)
        ingest.refresh_affordability(work)
    for table in (ingest.get_ledger_table(work), ingest.stored_cells(work)):
        assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 3
        assert (
            len(
                {path.split("/")[-2] for path in files_read if f"{table.root}/" in path}
            )
            == 1
        )
    assert_matches_full_rebuild(work)


def test_initial_ledger_load_deduplicates_and_buckets_in_one_shuffle(work):
    with configured(
        work.spark, {NUM_BUCKETS_CONF: "3", ROWS_PER_TASK_CONF: "1"}
    ), stored_plans(work.spark) as plans:
        ledger_table = ingest._get_or_init_ledger_table(work)
    assert [plan.count("Exchange ") for plan in plans] == [1]
    assert sorted(collect_by_key(ledger_table.read(), "transaction_id")) == [
        "TA",
        "TB",
        "TC",
    ]
    keys_df = table_of(work.spark, schemas.LEDGER, [{"transaction_id": "TB"}])
    assert "TB" in collect_by_key(ledger_table.read(near=keys_df), "transaction_id")
