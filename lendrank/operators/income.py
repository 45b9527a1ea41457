"""Compare declared and estimated income for salaried customers, whose income is verifiable, and non-salaried ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import is_true
from lendrank.functions.numeric import finite_or_null, percent_change, safe_divide
from lendrank.operators.ordering import compute_exact_medians
from lendrank.schemas import INCOME_GAPS
from lendrank.sources.scratch import materialize

UNDERSTATEMENT_THRESHOLD_PCT = 15
_MEDIAN_ALIASES = {
    "declared_monthly_income": "median_declared",
    "estimated_monthly_income": "median_estimated",
    "income_gap_pct": "median_gap_pct",
}


def is_salaried() -> Column:
    """Return whether the occupation is exactly 'salaried'. A null occupation gives false, not null."""
    return F.col("occupation_type").eqNullSafe("salaried")


def with_declared_income(customers: DataFrame) -> DataFrame:
    """Add `declared_monthly_income`, which is null unless the declared annual income is finite."""
    return customers.withColumn(
        "declared_monthly_income", finite_or_null(F.col("declared_annual_income")) / 12
    )


def income_gaps(
    estimates: DataFrame, threshold_pct: float = UNDERSTATEMENT_THRESHOLD_PCT
) -> DataFrame:
    """Compute the percentage by which estimated income exceeds declared income for each non-salaried customer."""
    gap_pct = percent_change(
        F.col("estimated_monthly_income"), F.col("declared_monthly_income")
    )
    return (
        estimates.filter(~is_salaried())
        .withColumn("income_gap_pct", gap_pct)
        .withColumn("is_understated", is_true(F.col("income_gap_pct") > threshold_pct))
        .select(*INCOME_GAPS.columns)
    )


def summarize_income_gaps(gaps: DataFrame) -> DataFrame:
    """Return one row with the cohort size, exact median incomes and gap, and the percentage who understate income."""
    gaps = materialize(gaps)
    medians = compute_exact_medians(gaps, list(_MEDIAN_ALIASES), key="customer_id")
    return gaps.agg(
        F.count("*").alias("cohort_size"),
        *(
            F.lit(medians[measure]).cast("double").alias(name)
            for measure, name in _MEDIAN_ALIASES.items()
        ),
        safe_divide(100 * F.count_if("is_understated"), F.count("*")).alias(
            "understated_pct"
        ),
    )


def estimate_gap_quantiles(
    gaps: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of both incomes and the gap in one pass, without a sort.

    The relative rank error is at most 1/`accuracy`.
    """
    probabilities = [percent / 100 for percent in percents]
    quantile_aggs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_values"),
            F.percentile_approx(measure, probabilities, accuracy).alias("quantiles"),
        )
        for measure in _MEDIAN_ALIASES
    )
    return (
        gaps.agg(F.array(*quantile_aggs).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("place", "quantile_pct"))
        .select(
            "measure",
            "quantile_pct",
            "n_values",
            F.get("quantiles", "place").alias("approx_value"),
        )
    )


def compute_covariate_shift(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each feature's salaried range and mean with the non-salaried mean and out-of-range share.

    Tree models cannot extrapolate, so a large `outside_share` indicates unreliable non-salaried estimates.
    """
    feature_values = materialize(
        customers.select(
            is_salaried().alias("is_salaried"),
            *(F.col(name).cast("double") for name in features),
        )
    )
    stat_aggs = (
        F.array(F.min(name), F.max(name), F.avg(name)).alias(name) for name in features
    )
    salaried_stats = feature_values.filter("is_salaried").agg(*stat_aggs).first()

    def compare_feature(name: str) -> Column:
        low, high, mean = (F.lit(stat).cast("double") for stat in salaried_stats[name])
        return F.struct(
            F.lit(name).alias("feature"),
            low.alias("salaried_min"),
            high.alias("salaried_max"),
            mean.alias("salaried_mean"),
            F.avg(name).alias("other_mean"),
            F.avg((~F.col(name).between(low, high)).cast("int")).alias("outside_share"),
        )

    non_salaried = feature_values.filter(~F.col("is_salaried"))
    return non_salaried.agg(
        F.array(*map(compare_feature, features)).alias("comparisons")
    ).select(F.inline("comparisons"))
