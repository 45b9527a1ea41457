"""Tests for late data, duplicates and crash recovery. Parity with the batch jobs is tested separately against SQL."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from lendrank import schemas
from lendrank.plans.workspace import Workspace
from lendrank.streaming import jobs
from lendrank.streaming.runner import replay, start
from tests.support import collect_by_key, table_of

pytestmark = pytest.mark.slow


@pytest.fixture
def work(spark, tmp_path):
    work = Workspace(spark, str(tmp_path / "inputs"), str(tmp_path / "outputs"))
    write_customers(work, "A", "idle")
    return work


def write_customers(work, *customer_ids):
    customers_df = table_of(
        work.spark, schemas.CUSTOMERS, ({"customer_id": key} for key in customer_ids)
    )
    work.inputs.write(schemas.CUSTOMERS, customers_df)


def land_transactions(work, *transactions, **column_renames):
    """Write (id, customer, month, amount, narration) tuples to one landing file, applying any column renames."""
    records = (
        {
            "transaction_id": transaction_id,
            "customer_id": customer_id,
            "txn_date": date(2025, month, 1),
            "amount": Decimal(amount),
            "direction": "credit" if amount > 0 else "debit",
            "narration_raw": narration,
        }
        for transaction_id, customer_id, month, amount, narration in transactions
    )
    df = table_of(work.spark, schemas.LEDGER, records).withColumnsRenamed(
        column_renames
    )
    df.coalesce(1).write.parquet(f"{work.input_dir}/landing", mode="append")


def run_available_batches(job, work):
    query = start(job, work, f"{work.input_dir}/landing", max_files_per_batch=1)
    query.awaitTermination()
    return len(query.recentProgress)


def delete_last_commit(job, work):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(work.output_dir, "progress", job.name, "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job", [jobs.PARSED_LEDGER, jobs.RISK_ALERTS], ids=lambda job: job.name
)
def test_deduplicates_late_duplicates_and_reprocessed_batches(work, job):
    land_transactions(work, ("T1", "A", 6, -5, "BOUNCE"))
    land_transactions(
        work, ("T1", "A", 6, -5, "BOUNCE"), ("T2", "A", 1, 9, "TRANSFER-IN")
    )
    assert run_available_batches(job, work) == 2
    delete_last_commit(job, work)
    assert run_available_batches(job, work) == 1
    assert sorted(row.transaction_id for row in job.result(work).collect()) == [
        "T1",
        "T2",
    ]


def test_affordability_includes_early_debits_late_credits_and_new_customers(work):
    def collect_features():
        rows = collect_by_key(jobs.AFFORDABILITY.result(work))
        return {
            key: (row["avg_monthly_credit"], row["emi_to_income_ratio"])
            for key, row in rows.items()
        }

    land_transactions(
        work, ("T1", "A", 6, -50, "EMI"), ("T2", "joins later", 6, 70, "SAL")
    )
    run_available_batches(jobs.AFFORDABILITY, work)
    assert collect_features() == {"A": (0, 0), "idle": (0, 0)}

    land_transactions(work, ("T3", "A", 6, 300, "SAL"), ("T4", "A", 1, 100, "SAL"))
    land_transactions(work, ("T4", "A", 1, 100, "SAL"))
    run_available_batches(jobs.AFFORDABILITY, work)
    delete_last_commit(jobs.AFFORDABILITY, work)
    write_customers(work, "A", "idle", "joins later")
    run_available_batches(jobs.AFFORDABILITY, work)
    assert collect_features() == {
        "A": (250, 0.1),
        "idle": (0, 0),
        "joins later": (70, 0),
    }


def test_replay_of_empty_ledger_includes_all_customers(work):
    work.inputs.write(schemas.LEDGER, table_of(work.spark, schemas.LEDGER, []))
    assert collect_by_key(replay(jobs.AFFORDABILITY, work)).keys() == {"A", "idle"}
    assert replay(jobs.RISK_ALERTS, work).isEmpty()


def test_starting_job_does_not_modify_session_conf(work):
    land_transactions(work, ("T1", "A", 6, -5, "BOUNCE"))
    original_confs = work.spark.conf.getAll
    run_available_batches(jobs.PARSED_LEDGER, work)
    assert work.spark.conf.getAll == original_confs


def test_landing_file_allows_aliases_but_requires_all_columns(work):
    land_transactions(work, ("T1", "A", 6, 300, None), txn_date="date")
    land_transactions(work, ("T2", "A", 5, 100, "SAL"), amount="AMOUNT")
    run_available_batches(jobs.AFFORDABILITY, work)
    land_transactions(work, ("T3", "A", 4, 900, "SAL"), narration_raw="remark")
    with pytest.raises(
        StreamingQueryException, match="parquet lacks the column narration_raw"
    ):
        run_available_batches(jobs.AFFORDABILITY, work)
    assert (
        collect_by_key(jobs.AFFORDABILITY.result(work))["A"]["avg_monthly_credit"]
        == 200
    )


def test_parsed_ledger_plan_has_no_python_udfs(work, capsys):
    land_transactions(work, ("T1", "A", 6, -5, "BOUNCE"))
    query = start(jobs.PARSED_LEDGER, work, f"{work.input_dir}/landing")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan
        and "Arrow" not in plan
        and "EvalPython" not in plan
    )


def test_replay_uses_concurrent_file_writers_instead_of_sorting(work, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    max_writers = []

    def spy_write(writer, path, **options):
        if path.endswith("/waiting"):
            assert work.spark.conf.get(conf_key, None) is None
            max_writers.append(int(writer._spark.conf.get(conf_key)))
        original_write(writer, path, **options)

    ids = [f"T{i:02}" for i in range(30)]
    work.inputs.write(
        schemas.LEDGER,
        table_of(work.spark, schemas.LEDGER, ({"transaction_id": key} for key in ids)),
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert (
        sorted(
            collect_by_key(
                replay(jobs.PARSED_LEDGER, work, deliveries=2), "transaction_id"
            )
        )
        == ids
    )
    assert max_writers[0] > 2 and work.spark.conf.get(conf_key, None) is None
