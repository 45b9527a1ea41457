import pytest
from pyspark.sql import functions as F

from lendrank.operators.joins import (
    BROADCAST_LIMIT_CONF,
    lookup_join,
    filter_by_keys,
    salted_join,
)
from tests.support import (
    LARGE_DATA_CONFS,
    assert_same_rows,
    configured,
    get_physical_plan,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows have key 0 and some keys are null."""
    id_col = F.col("id")
    return spark.range(4000).select(
        F.when(id_col % 2 == 0, 0).when(id_col % 9 != 0, id_col % 100).alias("key"),
        "id",
    )


@pytest.fixture
def lookup(spark):
    long_text = F.repeat(F.col("id").cast("string"), 500)
    return spark.range(60).select(
        (F.col("id") % 50).alias("key"), long_text.alias("text")
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(facts, lookup, how):
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], "id", how), facts.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("either_plan")
def test_filter_by_keys_matches_semi_join(facts, lookup):
    assert_same_rows(
        filter_by_keys(facts, lookup.select("key")),
        facts.join(lookup, "key", "left_semi"),
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, facts, lookup):
    with configured(spark, LARGE_DATA_CONFS):
        partition_counts_df = (
            salted_join(facts, lookup, ["key"], "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("100000", True), ("10000", False)]
)
def test_broadcast_decision_uses_measured_string_size(
    spark, facts, lookup, limit, is_broadcast
):
    with configured(spark, LARGE_DATA_CONFS | {BROADCAST_LIMIT_CONF: limit}):
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(lookup_join(facts, lookup, ["key"], "id"))
        ) == is_broadcast
