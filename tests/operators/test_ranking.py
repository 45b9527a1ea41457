from math import nan

import pytest
from pyspark.sql import functions as F

from lendrank import schemas
from lendrank.errors import MissingDataError, SettingsError
from lendrank.operators import ranking
from lendrank.operators.portfolio import build_overview
from lendrank.schemas import DOUBLE, INT, TEXT, struct
from lendrank.settings import FitRule
from lendrank.sources.small import create_local_df
from tests.support import table_of

CANDIDATE_SCHEMA = struct(
    **dict(
        zip(
            ranking.CANDIDATE_COLUMNS,
            (TEXT, DOUBLE, DOUBLE, TEXT, TEXT, INT, DOUBLE, DOUBLE),
        )
    )
)
CANDIDATES = [
    ("a", 200_000.0, 0.5, "mortgage", "salaried", 1, 0.0, 0.0),
    ("b", 125_000.0, 0.8, "home", " salaried\t", 1, 0.2, 0.2),
    ("c", 100_000.0, 0.6, "mortgage", "", 1, 0.0, 0.0),
    ("d", 50_000.0, 0.4, "personal", None, 0, 0.0, 0.0),
    ("e", 80_000.0, 0.9, "home", "Salaried", 1, 1.6, 0.15),
]


def rank(spark, candidates):
    outcomes = (
        {
            "customer_id": customer_id,
            "applied_flag": 1,
            "converted_flag": int(customer_id in "ac"),
        }
        for customer_id in "abcde"
    )
    scored_df = ranking.score_leads(
        create_local_df(spark, candidates, CANDIDATE_SCHEMA)
    )
    return ranking.ranked_leads(scored_df, table_of(spark, schemas.OUTCOMES, outcomes))


@pytest.fixture(scope="module")
def leads(spark):
    return rank(spark, CANDIDATES)


def test_scores_and_ranks_match_expected_values(leads):
    factor_columns = ["affordability_score", "product_fit_multiplier"]
    columns = [
        "customer_id",
        "rank",
        *factor_columns,
        "lead_priority_score",
        "percentile",
    ]
    assert [tuple(row) for row in leads.select(*columns).collect()] == [
        pytest.approx(("a", 1, 1.0, 1.10, 0.55, 80)),
        pytest.approx(("b", 2, 0.5, 1.15, 0.46, 60)),
        pytest.approx(("c", 3, 0.5, 1.00, 0.30, 40)),
        pytest.approx(("d", 4, 0.25, 1.05, 0.105, 20)),
        pytest.approx(("e", 5, 0.0, 1.00, 0.0, 0)),
    ]


def test_overview_trims_whitespace_and_preserves_case(leads):
    metrics = {row[:2]: row.value for row in build_overview(leads).collect()}
    assert {
        item: count
        for (section, item), count in metrics.items()
        if section == "occupation"
    } == {
        "salaried": 2,
        "Salaried": 1,
        "unknown": 2,
    }
    assert (metrics["kpi", "median_income"], metrics["kpi", "top20_conversion"]) == (
        100_000,
        1.0,
    )


def test_overview_raises_on_empty_input(leads):
    with pytest.raises(MissingDataError, match="no leads"):
        build_overview(leads.limit(0))


def test_equal_repayment_capacities_yield_null_scores_ranked_by_id(spark):
    tied_df = rank(spark, [(customer_id, *CANDIDATES[0][1:]) for customer_id in "cab"])
    assert [
        (row.customer_id, row.rank, row.lead_priority_score)
        for row in tied_df.collect()
    ] == [
        ("a", 1, None),
        ("b", 2, None),
        ("c", 3, None),
    ]
    assert {
        row.approx_percentile for row in ranking.estimate_percentiles(tied_df).collect()
    } == {0.0}
    assert ranking.build_call_list(tied_df).count() == 0


def test_nan_scores_rank_last_without_affecting_other_leads(spark):
    nan_candidates = [
        ("0", 90_000.0, nan, "auto", None, 0, 0.0, 0.0),
        ("1", nan, 0.5, "auto", None, 0, 0.0, 0.0),
    ]
    assert [
        row.customer_id for row in rank(spark, nan_candidates + CANDIDATES).collect()
    ] == list("abcde01")


@pytest.mark.parametrize("condition", ["agee > 30", "existing_loan_count >"])
def test_invalid_product_fit_condition_raises_settings_error(spark, condition):
    with pytest.raises(SettingsError, match="product-fit condition"):
        ranking.score_leads(
            create_local_df(spark, CANDIDATES, CANDIDATE_SCHEMA),
            [FitRule("home", condition, 2.0)],
        )


@pytest.mark.parametrize("size", [2, 40, 30_000])
def test_approx_percentiles_are_monotonic_and_within_one_point(spark, size):
    score = F.when(F.col("id") % 3 == 0, 0.25).otherwise(F.abs(F.sin("id")) ** 3)
    scored_df = (
        spark.range(size)
        .select(F.col("id").cast("string"), score)
        .toDF("customer_id", "lead_priority_score")
    )
    percentiles_by_score = (
        ranking.estimate_percentiles(scored_df)
        .join(
            ranking.with_rank(scored_df).select("customer_id", "percentile"),
            "customer_id",
        )
        .groupBy("lead_priority_score")
        .agg(
            F.collect_set("approx_percentile"), F.min("percentile"), F.max("percentile")
        )
        .orderBy("lead_priority_score")
        .collect()
    )
    estimates = [estimate for _, (estimate,), _, _ in percentiles_by_score]
    assert estimates == sorted(estimates)
    tolerance = 1 + 100 / size
    assert all(
        low - tolerance <= estimate <= high + tolerance
        for _, (estimate,), low, high in percentiles_by_score
    )
