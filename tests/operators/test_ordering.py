import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendrank.errors import SizeLimitError
from lendrank.operators import ordering
from lendrank.operators.ordering import (
    compute_exact_medians,
    number_by_rank,
    with_position,
    with_running_total,
)
from tests.support import (
    LARGE_DATA_CONFS,
    assert_same_rows,
    collect_by_key,
    configured,
    get_physical_plan,
)


@pytest.fixture
def rows(spark):
    """Return skewed rows: half are in one group, a tenth have a null group, and a third share one value."""
    id_col = F.col("id")
    return spark.range(3000, numPartitions=5).select(
        "id",
        F.when(id_col % 2 == 0, "hot")
        .when(id_col % 5 != 0, (id_col % 7).cast("string"))
        .alias("group"),
        F.when(id_col % 3 == 0, 0.5)
        .when(id_col % 11 != 0, F.sin(id_col))
        .alias("value"),
        (id_col % 4).alias("weight"),
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("groups", [[], ["group"]])
def test_positions_and_running_totals_match_window_functions(rows, groups):
    order_by = [F.desc("value"), "id"]
    group_window = Window.partitionBy(*groups)
    running_window = Window.partitionBy(*groups).orderBy(*order_by)
    position_exprs = {
        "position": F.row_number().over(running_window).cast("long"),
        "population": F.count("*").over(group_window),
    }
    total_exprs = {
        "running_total": F.sum("weight").over(running_window),
        "grand_total": F.sum("weight").over(group_window),
    }
    assert_same_rows(
        with_position(rows, order_by, groups), rows.withColumns(position_exprs)
    )
    assert_same_rows(
        with_running_total(rows, "weight", order_by, groups),
        rows.withColumns(total_exprs),
    )


def test_skewed_group_and_value_are_spread_across_partitions(spark, rows):
    with configured(spark, LARGE_DATA_CONFS):
        partition_sizes = (
            with_position(rows, ["value", "id"], ["group"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 3000 / 4


def test_with_position_handles_empty_input(rows):
    assert with_position(rows.limit(0), ["id"], ["group"]).collect() == []


def test_too_many_groups_raises_size_limit_error(rows):
    with pytest.raises(SizeLimitError, match="groups of id"):
        with_position(rows, ["value"], ["id"])


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("limit", [None, "wanted"])
def test_number_by_rank_matches_row_number_across_blocks(rows, limit, monkeypatch):
    monkeypatch.setattr(ordering, "RANKS_PER_BLOCK", 64)
    limit_col = (F.length("group") * 40).alias("wanted")
    ranked_df = rows.dropna(subset="group").select(
        "group", F.col("id").alias("rank"), limit_col
    )
    expected_df = ranked_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("group").orderBy("rank")).cast("long"),
    )
    numbered_df = number_by_rank(ranked_df, ["group", "wanted"], "place", limit).select(
        *expected_df.columns
    )
    assert_same_rows(
        numbered_df, expected_df.filter("place <= wanted") if limit else expected_df
    )


@pytest.mark.usefixtures("either_plan")
def test_medians_are_exact_for_even_odd_and_all_null_columns(rows):
    measures_df = rows.select(
        "id",
        "value",
        F.sqrt("id").alias("even"),
        F.when(F.col("id") > 0, F.sqrt("id")).alias("odd"),
        F.lit(None).cast("double").alias("none"),
    )
    records = collect_by_key(measures_df, "id").values()
    expected = {
        column: statistics.median(
            record[column] for record in records if record[column] is not None
        )
        for column in ("value", "even", "odd")
    }
    assert compute_exact_medians(
        measures_df, measures_df.columns[1:], "id"
    ) == expected | {"none": None}


def test_number_by_rank_does_not_broadcast_counts_for_many_groups(spark):
    df = spark.range(1, 601).select(
        (F.col("id") % 200).alias("list"), (F.col("id") * 1_000).alias("rank")
    )
    numbered_df = number_by_rank(df, ["list"], "place")
    assert sorted(numbered_df.collect()) == sorted(
        (i % 200, i * 1_000, (i + 199) // 200) for i in range(1, 601)
    )
    assert "Broadcast" not in get_physical_plan(numbered_df)
