"""Exact row numbers, running totals and medians over tables or groups too large for one task.

A window over a whole table, or over a skewed group that holds a third of it, runs in a single task. These functions
range-partition the rows, process the partitions in parallel, and add the totals of earlier partitions as an offset.
"""

from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendrank.errors import SizeLimitError
from lendrank.functions.logic import array_literal, case_when
from lendrank.functions.numeric import floor_div
from lendrank.sources.scratch import materialize
from lendrank.sources.small import collect_bounded

# `monotonically_increasing_id` stores the row number within its partition in the lower 33 bits.
_ROW_BITS = 33
_MAX_RANGES = 1_000_000
_MAX_GROUPS = 100
RANKS_PER_BLOCK = 1 << 18


def with_position(
    df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number in the given order, and `population`, the row count, both per group.

    The order must have no ties. Groups may be of any size but must be few; use `number_by_rank` for many groups.
    The result is materialized in that order, within and across partitions.
    """
    partitioned = _RangePartitionedRows(df, order, groups, weight=F.lit(1))
    row_in_partition = F.col("_slot").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    new_columns = {
        "position": partitioned.offset() + row_in_partition,
        "population": partitioned.group_weight(),
    }
    return partitioned.rows.withColumns(new_columns).drop("_slot", "_range")


def with_running_total(
    df: DataFrame,
    weight: str,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Like `with_position`, but sum the integer column `weight` into `running_total` and `grand_total`."""
    partitioned = _RangePartitionedRows(df, order, groups, F.col(weight))
    window = (
        Window.partitionBy("_range")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_columns = {
        "running_total": partitioned.offset() + F.sum(weight).over(window),
        "grand_total": partitioned.group_weight(),
    }
    # The window's default hash partitioning would put several ranges in some tasks and none in others.
    return (
        partitioned.rows.repartitionById(partitioned.count, "_range")
        .withColumns(new_columns)
        .drop("_slot", "_range")
    )


def rank_block_id() -> Column:
    """Return the id of the row's block of consecutive ranks, usable as a salt wherever ranks are unique."""
    return floor_div(F.col("rank"), RANKS_PER_BLOCK)


def number_by_rank(
    df: DataFrame,
    groups: Sequence[str],
    name: str,
    limit: str | None = None,
    last_rank: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 by `rank`, for any number of groups of any size.

    Ranks are unique within a group, so a block of consecutive ranks has a bounded size. Group columns must not be
    null. `limit` may name a group column that holds the number of rows to keep; blocks beyond it are never sorted.
    If `last_rank` shows that there is only one block, the per-block counts are skipped.
    """
    if last_rank is not None and last_rank < RANKS_PER_BLOCK:
        keys = groups
        with_offsets = df.withColumn("_before", F.lit(0).cast("long"))
    else:
        keys = [*groups, "_block"]
        salted = df.withColumn("_block", rank_block_id())
        running_count = F.sum("count").over(
            Window.partitionBy(*groups).orderBy("_block")
        )
        offsets = (
            salted.groupBy(*keys)
            .count()
            .select(*keys, (running_count - F.col("count")).alias("_before"))
        )
        pruned_offsets = (
            offsets.filter(F.col("_before") < F.col(limit)) if limit else offsets
        )
        # Avoid a broadcast: the offsets grow with the number of groups, and the window needs this shuffle anyway.
        with_offsets = salted.join(pruned_offsets.hint("merge"), keys)
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*keys).orderBy("rank")
    )
    numbered = with_offsets.withColumn(name, row_number)
    return (numbered.filter(F.col(name) <= F.col(limit)) if limit else numbered).drop(
        "_block", "_before"
    )


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str], key: str
) -> dict[str, float | None]:
    """Return the median of each column's non-null values, averaging the two middle values if the count is even.

    Spark's built-in `median` collects all distinct values in one task. The unique `key` lets a frequent value span
    several partitions.
    """
    values = df.unpivot(key, list(columns), "measure", "value").filter(
        F.col("value").isNotNull()
    )
    numbered = with_position(values, ["value", key], groups=["measure"])
    middle = numbered.filter(
        (2 * F.col("position") - F.col("population")).between(0, 2)
    )
    medians = (
        F.avg(F.when(F.col("measure") == name, F.col("value"))).alias(name)
        for name in columns
    )
    return middle.agg(*medians).first().asDict()


class _RangePartitionedRows:
    """Sorted, range-partitioned rows with a partition id (`_range`), an increasing row id (`_slot`) and weight totals.

    The driver collects only one *run* per partition and group: its first row id and its total weight.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        groups: Sequence[str],
        weight: Column,
    ):
        # Spark picks range boundaries by sampling, so materialize the sorted rows to keep them stable across uses.
        sorted_df = materialize(
            df.orderBy(*groups, *order).withColumn(
                "_slot", F.monotonically_increasing_id()
            )
        )
        self.rows = sorted_df.withColumn(
            "_range", F.shiftright("_slot", _ROW_BITS).cast("int")
        )

        aggregates = F.min("_slot").alias("_start"), F.sum(weight).alias("_weight")
        runs = collect_bounded(
            self.rows.groupBy("_range", *groups).agg(*aggregates),
            _MAX_RANGES,
            "sort ranges",
        )
        self._runs = runs.sort_by("_start").to_pylist()
        self._groups = [
            list(group_runs)
            for _, group_runs in groupby(
                self._runs, lambda run: [run[name] for name in groups]
            )
        ]
        if len(self._groups) > _MAX_GROUPS:
            raise SizeLimitError(
                f"Cannot order within more than {_MAX_GROUPS} groups of {', '.join(groups)}."
            )
        self.count = max((run["_range"] for run in self._runs), default=0) + 1

    def offset(self) -> Column:
        """Return the offset that converts a running total within the row's partition to one within its group."""
        partition_weights = [0] * self.count
        for run in self._runs:
            partition_weights[run["_range"]] += run["_weight"]
        partition_offset = array_literal(
            list(accumulate(partition_weights, initial=0)), "long"
        )[F.col("_range")]
        return partition_offset - self._of_own_group(
            list(accumulate(self._group_weights(), initial=0))
        )

    def group_weight(self) -> Column:
        """Return the total weight of the row's group."""
        return self._of_own_group(self._group_weights())

    def _group_weights(self) -> list[int]:
        return [sum(run["_weight"] for run in runs) for runs in self._groups] or [0]

    def _of_own_group(self, values: list[int]) -> Column:
        """Look up the value for the row's group. Groups are contiguous in `_slot`, so no key comparison is needed."""
        branches = [
            (F.col("_slot") >= runs[0]["_start"], value)
            for runs, value in zip(self._groups, values)
        ][1:]
        return case_when(reversed(branches), values[0]).cast("long")
