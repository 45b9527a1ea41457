import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from lendrank.operators import evaluation, income
from lendrank.queries.scores import approx_income_quantiles
from lendrank.schemas import DOUBLE, INT, TEXT, struct
from lendrank.sources.small import create_local_df

SCORED_SCHEMA = struct(customer_id=TEXT, occupation_type=TEXT, label=INT, score=DOUBLE)


def make_scored_df(spark, label_score_pairs):
    return create_local_df(
        spark,
        ((str(i), "salaried", *pair) for i, pair in enumerate(label_score_pairs)),
        SCORED_SCHEMA,
    )


@pytest.mark.usefixtures("either_plan")
def test_auc_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    pairs = [
        (rng.choice([0, 0, 1, 2, None]), round(rng.random(), 2)) for _ in range(600)
    ]
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for label, pos in pairs
        if label == 1
        for other_label, neg in pairs
        if other_label == 0
    ]
    result = evaluation.compute_roc_auc(
        make_scored_df(spark, pairs), "label", "score"
    ).first()
    assert result.auc == pytest.approx(sum(concordance) / len(concordance))


def test_auc_is_null_for_segment_missing_a_class(spark):
    report_df = evaluation.compute_roc_auc_by_occupation(
        make_scored_df(spark, [(1, 0.3)]), "label", "score"
    )
    assert {row.segment: row[1:] for row in report_df.collect()} == {
        "all": (1, 0, None),
        "salaried": (1, 0, None),
        "self_employed": (0, 0, None),
        "business_owner": (0, 0, None),
        "other": (0, 0, None),
    }


def test_threshold_is_inclusive_and_metrics_are_zero_without_predicted_positives(spark):
    report_df = evaluation.compute_precision_recall(
        make_scored_df(spark, [(1, 0.5), (0, 0.6), (1, 0.49)]),
        "label",
        "score",
        [50, 90],
    )
    assert [tuple(row) for row in report_df.collect()] == [
        (50, 1, 1, 1, 0, 0.5, 0.5),
        (90, 0, 0, 2, 1, 0.0, 0.0),
    ]


def test_score_of_one_falls_in_last_calibration_bucket(spark):
    report_df = evaluation.compute_calibration(
        make_scored_df(spark, [(1, 1.0), (0, 0.9), (0, 0.0)]), "label", "score"
    )
    assert {row.bucket: row.n_customers for row in report_df.collect()} == {9: 2, 0: 1}


def test_reports_return_null_metrics_for_empty_input(spark):
    empty_df = make_scored_df(spark, [])
    assert sorted(
        map(
            tuple,
            evaluation.compute_precision_at_k(empty_df, "label", "score").collect(),
        )
    ) == [(percent, 0, None, None) for percent in (10, 20, 30)]
    assert tuple(
        evaluation.compute_regression_metrics(empty_df, "label", "score").first()
    ) == (0, None, None, None)
    incomes_df = empty_df.withColumns(
        dict.fromkeys(
            ["declared_monthly_income", "estimated_monthly_income"], F.col("score")
        )
    )
    assert tuple(
        income.summarize_income_gaps(income.income_gaps(incomes_df)).first()
    ) == (0, None, None, None, None)
    assert [
        row[2:]
        for row in income.estimate_gap_quantiles(
            income.income_gaps(incomes_df)
        ).collect()
    ] == [(0, None)] * 15


def test_percentage_error_skips_zero_incomes(spark):
    metrics_df = evaluation.compute_regression_metrics(
        make_scored_df(spark, [(0, 1.0), (4, 5.0), (None, 9.0)]), "label", "score"
    )
    assert tuple(metrics_df.first()) == (2, 1.0, 25.0, 0.75)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, small_dir, small_sql):
    quantiles = approx_income_quantiles(spark, small_dir).collect()
    assert len(quantiles) == 15
    for measure, percent, count, value in quantiles:
        values = sorted(small_sql["income_gaps"][measure].drop_null().to_pylist())
        min_rank = bisect_left(values, value - 1e-6) + 1
        max_rank = bisect_right(values, value + 1e-6)
        tolerance = 0.001 * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance
