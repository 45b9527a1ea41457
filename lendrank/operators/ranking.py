"""Compute the lead priority score (intent x affordability x product fit) and rank leads by it."""

from collections.abc import Sequence
from datetime import date
from math import inf, nextafter

from pyspark.errors import AnalysisException
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendrank.errors import SettingsError
from lendrank.functions.logic import array_literal, case_when
from lendrank.functions.numeric import clip, finite_or_null, safe_divide
from lendrank.operators.ordering import number_by_rank, with_position
from lendrank.schemas import RANKED_LEADS
from lendrank.settings import DEFAULTS, FitRule
from lendrank.sources.scratch import materialize

# The columns of a candidate lead, and therefore the columns that product-fit rule conditions may reference.
CANDIDATE_COLUMNS = (
    "customer_id",
    "estimated_monthly_income",
    "intent_probability",
    "preferred_product",
    "occupation_type",
    "existing_loan_count",
    "emi_to_income_ratio",
    "rent_to_income_ratio",
)


def assemble_candidates(
    estimates: DataFrame,
    intent: DataFrame,
    affordability: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build one candidate per income estimate by left-joining the intent, affordability and customer tables."""
    return (
        estimates.join(intent, "customer_id", "left")
        .join(affordability, "customer_id", "left")
        .join(
            customers.select("customer_id", "existing_loan_count"),
            "customer_id",
            "left",
        )
        .select(*CANDIDATE_COLUMNS)
    )


def repayment_capacity() -> Column:
    """Return the estimated monthly income remaining after existing loan repayments."""
    return finite_or_null(F.col("estimated_monthly_income")) * (
        1 - clip(F.col("emi_to_income_ratio"), 0.0, 1.0)
    )


def product_fit(rules: Sequence[FitRule]) -> Column:
    """Return the multiplier of the first rule that matches the lead, or 1 if none does."""
    product = F.col("preferred_product")
    return case_when(
        (
            ((product == rule.product) & F.expr(rule.condition), rule.multiplier)
            for rule in rules
        ),
        1.0,
    )


def priority_score(multiplier: Column) -> Column:
    """Multiply intent, affordability and product fit. NaN becomes null, since Spark sorts it above every number."""
    return F.nanvl(
        F.col("intent_probability") * F.col("affordability_score") * multiplier,
        F.lit(None),
    )


def score_leads(
    candidates: DataFrame, rules: Sequence[FitRule] = DEFAULTS.product_fit
) -> DataFrame:
    """Add `affordability_score`, `product_fit_multiplier` and `lead_priority_score`.

    Affordability is the repayment capacity min-max scaled to 0..1 over all candidates, so filter after scoring,
    never before. It is null if all candidates have the same capacity.
    """
    candidates = materialize(
        _with_product_fit(candidates.select(*CANDIDATE_COLUMNS), rules)
    )
    capacity = repayment_capacity()
    bounds = candidates.agg(F.min(capacity), F.max(capacity)).first()
    min_capacity, max_capacity = (F.lit(bound).cast("double") for bound in bounds)
    scaled = candidates.withColumn(
        "affordability_score",
        safe_divide(capacity - min_capacity, max_capacity - min_capacity),
    )
    return scaled.withColumn(
        "lead_priority_score", priority_score(F.col("product_fit_multiplier"))
    )


def ranking_order(score_column: str = "lead_priority_score") -> list[Column]:
    """Return the sort order for all rankings: score descending, nulls last, ties broken by customer id."""
    return [F.desc_nulls_last(score_column), F.col("customer_id")]


def with_rank(scored: DataFrame) -> DataFrame:
    """Add `rank` (1..N), `percentile` (0 for the last lead) and `population` (N). Rows are sorted by rank."""
    ranked = with_position(scored, ranking_order()).withColumnRenamed(
        "position", "rank"
    )
    return ranked.withColumn(
        "percentile", (1 - safe_divide(F.col("rank"), F.col("population"))) * 100
    )


def with_outcomes(leads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each customer's applied and converted flags, for backtests and display. They never affect a score."""
    return leads.join(
        outcomes.select("customer_id", "applied_flag", "converted_flag"),
        "customer_id",
        "left",
    )


def ranked_leads(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the leads in the published schema, sorted by rank."""
    return with_rank(with_outcomes(scored, outcomes)).select(*RANKED_LEADS.columns)


def get_top_leads(scored: DataFrame, count: int = 10) -> DataFrame:
    """Return the top leads with their `rank`, without a global sort: each task emits only its local top `count`."""
    top_leads = scored.orderBy(*ranking_order()).limit(count)
    return top_leads.withColumn(
        "rank", F.row_number().over(Window.orderBy(*ranking_order())).cast("long")
    )


def is_in_top_quintile(rank: Column, lead_count: Column | int) -> Column:
    """Return whether a rank is in the top 20% of leads, with the cutoff rounded down."""
    return rank * 5 <= lead_count


def build_call_list(leads: DataFrame) -> DataFrame:
    """Return the top quintile of the ranked leads, numbered by `product_rank` for each product's sales team."""
    lead_count = leads.count()
    top_leads = leads.filter(is_in_top_quintile(F.col("rank"), lead_count)).withColumn(
        "_team", F.struct("preferred_product")
    )
    return number_by_rank(
        top_leads, ["_team"], "product_rank", last_rank=lead_count
    ).select(
        "customer_id",
        "rank",
        "percentile",
        "lead_priority_score",
        "preferred_product",
        "product_rank",
    )


def compute_rank_movement(
    snapshots: DataFrame,
    previous_date: date,
    current_date: date,
    rules: Sequence[FitRule] = DEFAULTS.product_fit,
) -> DataFrame:
    """Rank two `as_of_date` snapshots separately, and report which customers entered or left the top quintile."""
    snapshots = materialize(snapshots.select("as_of_date", *CANDIDATE_COLUMNS))

    def rank_snapshot(as_of: date, prefix: str) -> DataFrame:
        return with_rank(
            score_leads(snapshots.filter(F.col("as_of_date") == as_of), rules)
        ).select(
            "customer_id",
            F.col("rank").alias(f"{prefix}_rank"),
            is_in_top_quintile(F.col("rank"), F.col("population")).alias(
                f"{prefix}_top"
            ),
        )

    was_top = F.col("previous_top")
    is_top = F.col("current_top")
    joined = rank_snapshot(previous_date, "previous").join(
        rank_snapshot(current_date, "current"), "customer_id"
    )
    return joined.select(
        "customer_id",
        "previous_rank",
        "current_rank",
        (F.col("previous_rank") - F.col("current_rank")).alias("rank_gain"),
        case_when(
            [(was_top & is_top, "stayed"), (is_top, "entered"), (was_top, "left")],
            "outside",
        ).alias("movement"),
    )


def estimate_percentiles(scored: DataFrame, num_buckets: int = 500) -> DataFrame:
    """Estimate each lead's percentile from approximate quantiles, within 200/`num_buckets` points and with no shuffle."""
    score_column = "lead_priority_score"
    quantiles = scored.approxQuantile(
        score_column,
        [i / num_buckets for i in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    # A lead's percentile is that of the highest quantile strictly below its score.
    percentile_by_split = {-inf: 0.0}
    percentile_by_split |= {
        nextafter(value, inf): 100 * i / num_buckets
        for i, value in enumerate(quantiles, 1)
    }

    percentile = F.lit(0.0)
    if quantiles:
        bucketizer = Bucketizer(
            splits=[*percentile_by_split, inf], inputCol="_score", outputCol="_band"
        )
        scored = bucketizer.transform(
            scored.withColumn("_score", F.coalesce(score_column, F.lit(-inf)))
        )
        percentile = F.get(
            array_literal(percentile_by_split.values(), "double"),
            F.col("_band").cast("int"),
        )
    estimates = scored.select(
        "customer_id", score_column, percentile.alias("approx_percentile")
    )
    return estimates.withColumn("in_top_fifth", F.col("approx_percentile") >= 80)


def _with_product_fit(candidates: DataFrame, rules: Sequence[FitRule]) -> DataFrame:
    try:
        return candidates.withColumn("product_fit_multiplier", product_fit(rules))
    except AnalysisException as error:
        reason = str(error).strip().splitlines()[0]
        raise SettingsError(f"A product-fit condition is unusable: {reason}") from error
