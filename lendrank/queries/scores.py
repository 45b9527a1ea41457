"""Queries for the saved models' predictions, evaluation metrics and explanations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lendrank import schemas
from lendrank.models import explain
from lendrank.models.inputs import ENCODED_FEATURES
from lendrank.models.sensitivity import compute_window_dressing_effect
from lendrank.models.training_sets import IMPORTANCE_SAMPLE_SIZE
from lendrank.operators import encoding, evaluation, income
from lendrank.operators.affordability import with_affordability
from lendrank.operators.behavior import with_behavior
from lendrank.operators.joins import filter_by_keys
from lendrank.operators.narration import classify_narrations
from lendrank.operators.ranking import with_outcomes
from lendrank.operators.sampling import sample_rows
from lendrank.plans.book import LeadBook
from lendrank.plans.training import write_importance
from lendrank.plans.workspace import Source, Workspace
from lendrank.sources.scratch import materialize

_LABEL_AND_SCORE_COLUMNS = ("applied_flag", "intent_probability")


def encode_saved_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each customer's categorical features with the saved intent model's codes; unseen values become -1."""
    book = LeadBook(spark, source)
    return encoding.encode(book.behavior, book.intent_model.categories).select(
        "customer_id", *ENCODED_FEATURES
    )


def income_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's declared monthly income and the estimate based on their cash flow."""
    return LeadBook(spark, source).income_estimates.select(
        *schemas.INCOME_ESTIMATES.columns
    )


def intent_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's probability of applying for a loan and their preferred product."""
    return LeadBook(spark, source).intent_scores.select(*schemas.INTENT_SCORES.columns)


def income_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compare estimated and declared income for each non-salaried customer."""
    return income.income_gaps(income_estimates(spark, source))


def income_gap_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise income understatement among non-salaried customers using exact medians."""
    return income.summarize_income_gaps(income_gaps(spark, source))


def approx_income_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of declared income, estimated income and their gap for non-salaried customers."""
    return income.estimate_gap_quantiles(income_gaps(spark, source))


def income_error_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the saved income model's error metrics on current salaried customers, who are all out of sample."""
    salaried = income_estimates(spark, source).filter(income.is_salaried())
    return evaluation.compute_regression_metrics(
        salaried, "declared_monthly_income", "estimated_monthly_income"
    )


def window_dressing_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much window-dressing credits inflate the income estimate of each affected customer."""
    book = LeadBook(spark, source)
    return compute_window_dressing_effect(
        book.customers, book.classified_ledger, book.income_model
    )


def intent_roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the saved intent model's exact ROC AUC, overall and by occupation."""
    return evaluation.compute_roc_auc_by_occupation(
        _load_intent_with_outcomes(spark, source), *_LABEL_AND_SCORE_COLUMNS
    )


def intent_precision_recall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the saved intent model's precision and recall at thresholds from 10 to 90 percent."""
    return evaluation.compute_precision_recall(
        _load_intent_with_outcomes(spark, source),
        *_LABEL_AND_SCORE_COLUMNS,
        range(10, 100, 10)
    )


def intent_precision_at_k(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precision for the top 10, 20 and 30 percent of customers by intent, alongside the base rate."""
    return evaluation.compute_precision_at_k(
        _load_intent_with_outcomes(spark, source), *_LABEL_AND_SCORE_COLUMNS
    )


def intent_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare predicted and observed application rates across 10 intent probability bins."""
    return evaluation.compute_calibration(
        _load_intent_with_outcomes(spark, source), *_LABEL_AND_SCORE_COLUMNS
    )


def feature_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose both predictions for each customer into exact additive feature contributions."""
    contribution_dfs = (
        explain.compute_feature_contributions(df, model)
        for df, model in LeadBook(spark, source).model_inputs
    )
    return reduce(DataFrame.unionByName, contribution_dfs)


def global_feature_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each model's features by mean absolute contribution across all customers."""
    importance_dfs = (
        explain.compute_feature_importance(df, model)
        for df, model in LeadBook(spark, source).model_inputs
    )
    return reduce(DataFrame.unionByName, importance_dfs).drop("sample_size")


def sampled_feature_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return feature importance for 500 random customers, processing only their transactions and events."""
    workspace = Workspace.scratch(spark, source)
    book = LeadBook(spark, source)
    sampled_customers = materialize(
        sample_rows(book.customers, IMPORTANCE_SAMPLE_SIZE, book.settings.seed)
    )
    ledger, events = (
        filter_by_keys(df, sampled_customers.select("customer_id"))
        for df in (book.ledger, book.events)
    )
    classified_ledger = classify_narrations(ledger, book.settings.narration)
    tables = [
        write_importance(
            workspace,
            with_affordability(sampled_customers, classified_ledger),
            book.income_model,
        ),
        write_importance(
            workspace,
            with_behavior(sampled_customers, events, book.settings.observation),
            book.intent_model,
        ),
    ]
    return reduce(DataFrame.unionByName, map(workspace.outputs.read, tables))


def _load_intent_with_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    book = LeadBook(spark, source)
    return with_outcomes(book.intent_scores, book.outcomes)
