"""Salted joins of rows to their group's aggregates, for skewed data where one key may hold a third of the rows.

A window function, or a plain join to the aggregates, would process each group in a single task. Here rows are salted
by a hash, and each group's aggregate row records the salts in use in a bitmask, so small groups are not replicated
unnecessarily. Both sides of the join are freshly shuffled, which lets Spark split any partition that is still skewed
after salting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


class SaltedDataFrame:
    """A DataFrame salted by a hash of the `spread_by` columns. Group keys must not be null."""

    def __init__(self, df: DataFrame, spread_by: Sequence[str]):
        self._rows = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(_NUM_SALTS)).cast("int")
        )

    def summarize(self, keys: Sequence[str], aggregates: Sequence[Column]) -> DataFrame:
        """Aggregate by `keys`, adding a `_salts` bitmask column that must be retained until `join`."""
        return self._rows.groupBy(*keys).agg(
            *aggregates, F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")
        )

    def join(self, summaries: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join each row to its group's aggregates."""
        salts = F.filter(
            F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
            lambda salt: F.getbit("_salts", salt) == 1,
        )
        salted_summaries = summaries.withColumn("_salt", F.explode(salts)).drop(
            "_salts"
        )
        return self._rows.join(salted_summaries, [key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    where: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups whose aggregates satisfy `where`."""
    salted = SaltedDataFrame(df, spread_by)
    return salted.join(salted.summarize([key], aggregates).filter(where), key)
