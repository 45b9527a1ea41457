"""Deduplication of redelivered rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STREAM_PRE_DEDUP_CONF = "spark.lendrank.thinStreamCopies"
"""Set to true before a stream's first run if duplicates of a single row may make up a large share of the input."""


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key of a batch or streaming DataFrame, assuming rows with equal keys are exact duplicates.

    In batch, Spark deduplicates map-side before the shuffle. In streaming it does not: each duplicate costs one state
    lookup, but no extra memory, in the task that owns its key. `STREAM_PRE_DEDUP_CONF` enables a first pass salted by
    input partition ID, which reduces this skew at the cost of shuffling every row and storing every key twice.
    """
    if (
        df.isStreaming
        and df.sparkSession.conf.get(STREAM_PRE_DEDUP_CONF, "false").lower() == "true"
    ):
        df = (
            df.withColumn("_reader", F.spark_partition_id())
            .dropDuplicates([key, "_reader"])
            .drop("_reader")
        )
    return df.dropDuplicates([key])
