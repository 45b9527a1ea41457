"""Determine which incoming records to upsert into a stored table.

Each stored row tracks the delivery line it came from, and is replaced only by a record received later. Merges are
therefore idempotent, and the result does not depend on how deliveries are batched or ordered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lendrank.operators.screening import split_by_key_filter
from lendrank.schemas import LONG, TEXT, TIME

# Metadata columns that record the origin of a stored row.
PROVENANCE_COLUMNS = dict(change_kind=TEXT, source_line_id=LONG, received_at=TIME)


def get_provenance_columns(
    schema: StructType, remembered: Sequence[str] = ()
) -> dict[str, DataType]:
    """Return the names and types of the columns that a merge adds to a table."""
    return PROVENANCE_COLUMNS | {
        f"previous_{name}": schema[name].dataType for name in remembered
    }


def as_starting_rows(rows: DataFrame, remembered: Sequence[str] = ()) -> DataFrame:
    """Mark rows as part of the initial load: `change_kind` is 'kept', and they count as older than any delivery."""
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in get_provenance_columns(rows.schema, remembered).items()
    }
    return rows.withColumns(null_columns | {"change_kind": F.lit("kept")})


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record received for each key. Each task deduplicates locally before the shuffle."""
    latest_first = Window.partitionBy(key).orderBy(
        F.desc("received_at"), F.desc("line_id")
    )
    return (
        records.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def get_pending_changes(
    target: DataFrame, source: DataFrame, key: str, remembered: Sequence[str] = ()
) -> DataFrame:
    """Return the source records that are new or newer than the target row, with their provenance columns.

    `change_kind` is 'updated' for a key from the initial load and 'inserted' for any other. For each of the
    `remembered` columns, `previous_<column>` holds the value from the row being replaced.
    """
    affected, _ = split_by_key_filter(target, source.select(key))
    stored_versions = affected.select(
        key, F.struct(*remembered, *PROVENANCE_COLUMNS).alias("stored")
    )
    latest = get_latest_records(source, key).withColumnRenamed(
        "line_id", "source_line_id"
    )
    is_newer = F.struct("received_at", "source_line_id") > F.struct(
        "stored.received_at", "stored.source_line_id"
    )
    is_initial_key = F.col("stored.change_kind") != "inserted"
    return (
        latest.join(stored_versions, key, "left")
        .filter(F.col("stored.received_at").isNull() | is_newer)
        .withColumn(
            "change_kind", F.when(is_initial_key, "updated").otherwise("inserted")
        )
        .withColumns(
            {f"previous_{name}": F.col(f"stored.{name}") for name in remembered}
        )
        .drop("stored")
    )


def to_signed_changelog(changes: DataFrame, remembered: Sequence[str]) -> DataFrame:
    """Emit two rows per change: the new values of the `remembered` columns with `sign` 1, and the old ones with -1.

    For an insert, the old values are null.
    """
    versions = (
        F.struct(
            F.lit(sign).alias("sign"),
            *(F.col(prefix + name).alias(name) for name in remembered),
        )
        for sign, prefix in ((1, ""), (-1, "previous_"))
    )
    return changes.select(F.inline(F.array(*versions)))
