"""Helpers for building small test DataFrames and comparing results."""

import io
import math
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendrank.queries import statements
from lendrank.schemas import Table
from lendrank.sources.small import create_local_df


def table_of(spark: SparkSession, table: Table, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema from the records, filling omitted columns with null."""
    records = list(records)
    assert all(record.keys() <= set(table.columns) for record in records)
    return create_local_df(
        spark,
        ([record.get(name) for name in table.columns] for record in records),
        table.schema,
    )


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows as dictionaries indexed by the key columns (default `customer_id`). Keys must be unique."""
    key_cols = key_cols or ("customer_id",)
    rows = df.toArrow().to_pylist()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_columns == expected_columns
    sort_cols = sorted(
        actual_columns, key=lambda column: pa.types.is_floating(column[1])
    )
    actual_rows, expected_rows = (
        t.sort_by([(name, "ascending") for name, _ in sort_cols]).to_pylist()
        for t in tables
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            mismatched_cols = [
                name
                for name in actual_row
                if not _is_close(actual_row[name], expected_row[name])
            ]
            assert (
                not mismatched_cols
            ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames that the current thread checkpoints or writes within the block."""
    df_cls = type(spark.range(0))
    plans = []
    thread = threading.current_thread()

    def capture_plan(action):
        def wrapper(df, *args):
            if threading.current_thread() is thread:
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    with patch.multiple(
        df_cls,
        checkpoint=capture_plan(df_cls.checkpoint),
        write=property(capture_plan(df_cls.write.fget)),
    ):
        yield plans


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_confs = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_confs.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_seconds: float, at_most: int = 20
) -> Iterator[None]:
    """Simulate shuffle file loss on a cluster by periodically unregistering the only executor's map outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_map_outputs():
        for _ in range(at_most):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


# Force large-data code paths on small tables: many range partitions, and salted shuffles instead of broadcasts.
LARGE_DATA_CONFS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.lendrank.maxBroadcastBytes": "0",
}


class SqlResults:
    """Results of running the SQL statements in DuckDB over a directory of Parquet tables. Each step runs only once."""

    def __init__(self, data_dir: str):
        self.database = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self.database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    def __getitem__(self, name: str) -> pa.Table:
        for step, query in statements.steps(name).items():
            self.database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {query}")
        return self.database.table(name).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the Spark metrics for its stages, excluding background jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs if job for stage_id in job.stageIds},
    )
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def shuffle_bytes_on_disk(spark: SparkSession, stages: list) -> int:
    """Return the bytes of shuffle output still on disk for these stages, matched by the task ID in each file name."""
    jvm_sc = spark.sparkContext._jsc.sc()
    task_ids = set()
    total_bytes = 0
    for stage in stages:
        tasks = jvm_sc.statusStore().taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        task_ids.update(str(tasks.apply(i).taskId()) for i in range(tasks.size()))
    for local_dir in jvm_sc.env().blockManager().diskBlockManager().localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                total_bytes += (
                    path.stat().st_size if path.name.split("_")[2] in task_ids else 0
                )
    return total_bytes
