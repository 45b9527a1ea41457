"""SparkSession setup for the command-line jobs, and a helper for running independent Spark jobs concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which codegen would otherwise emit for many narration rules.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Sizing and `spark.checkpoint.dir` are left to `spark-submit` or `config`."""
    builder = SparkSession.builder.appName("lendrank").config(
        map=_SESSION_CONF | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in order.

    Executors idle during query planning and while a stage's last tasks finish, so two jobs with many short stages
    take little longer than one. If a job fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
