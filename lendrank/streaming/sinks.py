"""Idempotent streaming sinks: replaying a micro-batch after a restart does not change the output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lendrank.plans.workspace import Workspace
from lendrank.schemas import CUSTOMERS, Table
from lendrank.sources.keyed_table import KeyedTable
from lendrank.sources.scratch import materialize, new_scratch_path
from lendrank.sources.small import create_local_df
from lendrank.sources.tables import Folder, write_table

# Takes a set of customers and all of their partial aggregates, and returns their output rows.
RecomputeFn = Callable[[DataFrame, DataFrame], DataFrame]


def live_folder(workspace: Workspace) -> Folder:
    """Return the output folder for streaming jobs."""
    return Folder(workspace.spark, f"{workspace.output_dir}/live")


def snapshot_customer_master(workspace: Workspace) -> KeyedTable:
    """Snapshot the customer master at job start, bucketed so that each micro-batch reads only the buckets it needs."""
    snapshot = KeyedTable(
        Folder(workspace.spark, new_scratch_path(workspace.spark, "master")),
        CUSTOMERS,
        ["customer_id"],
    )
    snapshot.upsert(workspace.inputs.read(CUSTOMERS))
    return snapshot


def append_batches(
    workspace: Workspace,
    table: Table,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Apply `transform` to each micro-batch and write the result to the table's `batch_no` partition for that batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = transform(materialize(batch_df)).select(*table.columns)
        write_table(
            output_df, f"{live_folder(workspace).path(table)}/batch_no={batch_id}"
        )

    return stream_df.writeStream.foreachBatch(write_batch)


def upsert_batches(target: KeyedTable, aggregates_df: DataFrame) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch."""
    return aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: target.upsert(batch_df)
    )


def upsert_changed_customers(
    target: KeyedTable,
    aggregates_df: DataFrame,
    key_columns: Sequence[str],
    recompute: RecomputeFn,
    master: KeyedTable | None = None,
) -> DataStreamWriter:
    """Incrementally maintain a per-customer table from a stream of partial aggregates.

    Spark keeps the running totals in its state store and emits those that changed in each micro-batch. These are
    upserted into an intermediate table, and each affected customer is recomputed from all of their aggregates,
    reading only those customers' buckets.
    If `master` is given, the target holds exactly the customers in it: any that are missing are backfilled first.
    """
    aggregates_table = KeyedTable(
        target.folder,
        Table(f"{target.table.name}_cells", aggregates_df.schema),
        key_columns,
    )

    def upsert_customers(customers_df: DataFrame, keys_df: DataFrame | None) -> None:
        stored_df = (
            aggregates_table.read(keys_df)
            if aggregates_table.exists()
            else create_local_df(target.spark, [], aggregates_df.schema)
        )
        target.upsert(
            recompute(
                customers_df, stored_df.join(customers_df, "customer_id", "left_semi")
            )
        )

    if master:
        missing_df = (
            master.read().join(target.read(), "customer_id", "left_anti")
            if target.exists()
            else master.read()
        )
        if not missing_df.isEmpty():
            upsert_customers(missing_df, keys_df=None)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changed_ids_df = aggregates_table.upsert(batch_df).select("customer_id")
        customers_df = (
            master.read(changed_ids_df).join(changed_ids_df, "customer_id", "left_semi")
            if master
            else changed_ids_df.distinct()
        )
        upsert_customers(customers_df, keys_df=changed_ids_df)

    return aggregates_df.writeStream.outputMode("update").foreachBatch(process_batch)
