"""Out-of-sample evaluation: cross-validation for the income model and tree depth tuning for the intent model.

Both fit several models, so they default to fewer trees and a higher learning rate than the production models.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.models.boosting import (
    Categories,
    FittedModel,
    fit_income_model,
    fit_intent_model,
)
from lendrank.operators.evaluation import compute_roc_auc
from lendrank.operators.joins import lookup_join
from lendrank.operators.sampling import fold_number, in_holdout, shuffled
from lendrank.schemas import BOOLEAN, DOUBLE, INT, struct
from lendrank.session import run_concurrently
from lendrank.settings import DEFAULTS, Boosting
from lendrank.sources.scratch import materialize
from lendrank.sources.small import create_local_df

CROSS_VALIDATION_SETTINGS = replace(DEFAULTS.income_model, trees=30, learning_rate=0.2)
TUNING_SETTINGS = replace(DEFAULTS.intent_model, trees=30, learning_rate=0.1)
_TUNING_RESULT_SCHEMA = struct(
    max_depth=INT,
    n_trees=INT,
    validation_auc=DOUBLE,
    is_best=BOOLEAN,
    holdout_auc=DOUBLE,
)


def cross_validate_income(
    trusted_df: DataFrame,
    seed: int,
    settings: Boosting = CROSS_VALIDATION_SETTINGS,
    num_folds: int = 5,
) -> DataFrame:
    """Return an out-of-fold income estimate for each trusted customer, with the mean absolute error of their fold."""
    folds_df = shuffled(trusted_df, f"{seed}:folds").withColumn(
        "fold", fold_number(num_folds)
    )

    def estimate_fold(fold: int) -> DataFrame:
        model = fit_income_model(folds_df.filter(F.col("fold") != fold), settings, seed)
        return model.with_output(
            folds_df.filter(F.col("fold") == fold), "estimated_monthly_income"
        )

    fold_estimates = run_concurrently(
        trusted_df.sparkSession,
        [partial(estimate_fold, fold) for fold in range(1, num_folds + 1)],
    )
    columns = [
        "customer_id",
        "declared_monthly_income",
        "fold",
        "estimated_monthly_income",
    ]
    estimates_df = materialize(
        reduce(DataFrame.unionByName, fold_estimates).select(*columns)
    )
    abs_error = F.abs(
        F.col("estimated_monthly_income") - F.col("declared_monthly_income")
    )
    fold_mae_df = estimates_df.groupBy("fold").agg(F.avg(abs_error).alias("fold_mae"))
    return lookup_join(
        estimates_df, fold_mae_df, ["fold"], spread_by="customer_id"
    ).select(*columns, "fold_mae")


def tune_intent(
    df: DataFrame,
    categories: Categories,
    seed: int,
    settings: Boosting = TUNING_SETTINGS,
    depths: Sequence[int] = (3, 5, 7),
) -> tuple[DataFrame, FittedModel]:
    """Tune tree depth on a 20% validation split of the non-holdout `intent_rows`; return the results and best model.

    Ties go to the shallower model. Only the best model is evaluated on the holdout, after it has been selected.
    """
    spark = df.sparkSession
    train_val_df = df.filter(F.col("applied_flag").isNotNull() & ~F.col("is_holdout"))
    split_df = shuffled(train_val_df, f"{seed}:validation", ["applied_flag"])

    def compute_auc(model: FittedModel, eval_df: DataFrame) -> float | None:
        return (
            compute_roc_auc(
                model.with_output(eval_df, "log_odds"), "applied_flag", "log_odds"
            )
            .first()
            .auc
        )

    def run_trial(depth: int) -> tuple[FittedModel, float | None]:
        model = fit_intent_model(
            split_df.filter(~in_holdout()),
            categories,
            replace(settings, depth=depth),
            seed,
        )
        return model, compute_auc(model, split_df.filter(in_holdout()))

    trials = run_concurrently(
        spark, [partial(run_trial, depth) for depth in sorted(depths)]
    )
    best_model, _ = max(
        trials, key=lambda trial: -1.0 if trial[1] is None else trial[1]
    )
    holdout_auc = compute_auc(best_model, df.filter("is_holdout"))
    results = [
        (
            model.settings.depth,
            model.settings.trees,
            score,
            model is best_model,
            holdout_auc if model is best_model else None,
        )
        for model, score in trials
    ]
    return create_local_df(spark, results, _TUNING_RESULT_SCHEMA), best_model
