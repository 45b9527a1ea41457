"""Skew-resistant joins for data in which a hot key, such as a merchant account, holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lendrank.functions.numeric import coalesce_zero
from lendrank.sources.scratch import materialize

BROADCAST_LIMIT_CONF = "spark.lendrank.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_NUM_SALTS = 4096
_BYTES_PER_FIELD = 16


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or semi join, salted by a hash of `spread_by` to spread each key across partitions.

    Lookup rows are replicated only for the salts present in their key's facts, so rare keys add no extra replication.
    The facts are scanned twice. Nothing is broadcast, because the replicated lookup grows with the fact table.
    """
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS))
    )
    salted_lookup = (
        salted_facts.select(*keys, "_salt")
        .distinct()
        .join(lookup.hint("merge"), list(keys))
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Materialize the lookup table and broadcast join it if it is small enough, to avoid shuffling the facts.

    Otherwise fall back to `salted_join`, or to a plain join if `spread_by` is omitted because the keys are not skewed.
    """
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return (
        salted_join(facts, lookup, keys, spread_by, how)
        if spread_by
        else facts.join(lookup, list(keys), how)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Return the rows whose key appears in `keys_df`, using a left semi `lookup_join`."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, spread_by, "left_semi")


def _fits_broadcast(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_LIMIT))
    )
    row_size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += coalesce_zero(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_size += coalesce_zero(F.octet_length(F.to_json(field.name)))
    return df.agg(coalesce_zero(F.sum(row_size))).first()[0] <= max_bytes
