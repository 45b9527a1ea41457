"""Build the portfolio overview: KPIs, product and occupation breakdowns, outcome counts and top leads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.errors import MissingDataError
from lendrank.functions.text import fill_unknown, strip
from lendrank.operators.ordering import compute_exact_medians
from lendrank.sources.scratch import materialize

NUM_TOP_LEADS = 10


def build_overview(leads: DataFrame) -> DataFrame:
    """Return all overview metrics as (`section`, `item`, `value`) rows. The input is read only once."""
    leads = materialize(leads)
    sections = {
        "kpi": compute_kpis(leads).unpivot([], None, "item", "value"),
        "product": count_by_category(leads, "preferred_product"),
        "occupation": count_by_category(leads, "occupation_type"),
        "outcome": count_outcomes(leads).unpivot([], None, "item", "value"),
        "top_lead": leads.filter(F.col("rank") <= NUM_TOP_LEADS).select(
            "customer_id", "lead_priority_score"
        ),
    }
    section_dfs = (
        metrics.toDF("item", "value").select(
            F.lit(name).alias("section"), "item", F.col("value").cast("double")
        )
        for name, metrics in sections.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)


def compute_kpis(leads: DataFrame) -> DataFrame:
    """Return one row of KPIs. A lead without an outcome counts as not converted, and the top quintile is never empty."""
    lead_count = leads.count()
    if lead_count == 0:
        raise MissingDataError("The ranked leads export has no leads.")
    top_count = max(1, round(lead_count / 5))
    is_converted = F.col("converted_flag") == 1
    (median_income,) = compute_exact_medians(
        leads, ["estimated_monthly_income"], key="customer_id"
    ).values()
    return leads.agg(
        F.count("*").alias("lead_count"),
        (F.count_if(is_converted) / lead_count).alias("baseline_conversion"),
        (F.count_if(is_converted & (F.col("rank") <= top_count)) / top_count).alias(
            "top20_conversion"
        ),
        F.lit(median_income).cast("double").alias("median_income"),
        F.avg("intent_probability").alias("mean_intent"),
    )


def count_by_category(leads: DataFrame, column: str) -> DataFrame:
    """Count leads per trimmed value of a string column. Blank values count as 'unknown'."""
    return leads.groupBy(fill_unknown(strip(F.col(column))).alias(column)).agg(
        F.count("*").alias("n_leads")
    )


def count_outcomes(leads: DataFrame) -> DataFrame:
    """Count converted, applied and cold leads in one row. Converted leads also applied, so the counts overlap."""
    n_applied = F.count_if(F.col("applied_flag") == 1)
    n_converted = F.count_if(F.col("converted_flag") == 1)
    return leads.agg(
        n_converted.alias("converted"),
        n_applied.alias("applied"),
        (F.count("*") - n_applied).alias("cold"),
    )
