from pyspark.sql import functions as F

from lendrank.operators import merge
from lendrank.operators.screening import split_by_key_filter
from tests.support import LARGE_DATA_CONFS, configured, get_physical_plan


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") > 0, F.col("id")).alias("key"), "id"
    )
    keys_df = df.filter("id % 10 = 0").select(F.col("key").cast("int"))
    candidate_ids, excluded_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_key_filter(df, keys_df.union(keys_df))
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(20_000))
    assert (
        set(range(0, 20_000, 10)) <= set(candidate_ids) and len(candidate_ids) < 2_020
    )


def test_large_merge_prefilters_existing_rows_before_shuffle(spark):
    existing_df = merge.as_starting_rows(spark.range(1_000))
    updates_df = spark.range(999, 1_001).selectExpr(
        "id", "id AS line_id", "TIMESTAMP_NTZ '2025-07-01' AS received_at"
    )
    with configured(spark, LARGE_DATA_CONFS):
        changes_df = merge.get_pending_changes(existing_df, updates_df, "id")
        assert "bit_or(" in get_physical_plan(changes_df)
        assert dict(changes_df.select("id", "change_kind").collect()) == {
            999: "updated",
            1_000: "inserted",
        }
