"""Search leads by ad hoc criteria, or evaluate all of the console's saved views in one batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendrank.functions.logic import all_of
from lendrank.functions.text import strip
from lendrank.operators.joins import lookup_join
from lendrank.sources.scratch import materialize

WILDCARD = "all"
# Maps each console drop-down to the lead column it filters on.
_DROPDOWN_COLUMNS = {"product": "preferred_product", "occupation": "occupation_type"}


def search_leads(
    leads: DataFrame,
    *,
    product: str | None = None,
    occupation: str | None = None,
    min_income: float | None = None,
    max_income: float | None = None,
    applied: int | None = None,
    converted: int | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top-ranked leads matching all given criteria, numbered by `list_no`. Income bounds are inclusive."""
    income = F.col("estimated_monthly_income")
    criteria = [
        (product, F.col("preferred_product") == product),
        (occupation, F.col("occupation_type") == occupation),
        (min_income, income >= F.lit(min_income)),
        (max_income, income <= F.lit(max_income)),
        (applied, F.col("applied_flag") == applied),
        (converted, F.col("converted_flag") == converted),
    ]
    top_leads = (
        leads.filter(
            all_of(predicate for value, predicate in criteria if value is not None)
        )
        .orderBy("rank")
        .limit(limit)
    )
    return top_leads.withColumn(
        "list_no", F.row_number().over(Window.orderBy("rank")).cast("long")
    )


def filter_leads(
    leads: DataFrame,
    product: str = WILDCARD,
    occupation: str = WILDCARD,
    id_search: str = "",
) -> DataFrame:
    """Filter leads by the console's product and occupation drop-downs and its customer ID search box."""
    selections = {"preferred_product": product, "occupation_type": occupation}
    matches_selections = all_of(
        F.col(column) == value
        for column, value in selections.items()
        if value != WILDCARD
    )
    return leads.filter(
        matches_selections
        & F.col("customer_id").contains(_normalize_search_term(F.lit(id_search)))
    )


def apply_saved_views(leads: DataFrame, views: DataFrame) -> DataFrame:
    """Apply the `filter_leads` logic for every saved view, adding `shown_count` and `total_count`.

    A view with no matches yields one row with null lead columns. Each lead is exploded into the four combinations of
    its own values and the 'all' wildcard, so it joins only to views with one of those combinations.
    """
    filters = views.select(
        "view_id",
        *(F.coalesce(name, F.lit(WILDCARD)).alias(name) for name in _DROPDOWN_COLUMNS),
        _normalize_search_term(F.coalesce("id_search", F.lit(""))).alias("term"),
    )
    exploded = leads
    for name, column in _DROPDOWN_COLUMNS.items():
        exploded = exploded.withColumn(
            name, F.explode(F.array_distinct(F.array(F.lit(WILDCARD), column)))
        )
    matches = (
        lookup_join(exploded, filters, list(_DROPDOWN_COLUMNS), spread_by="customer_id")
        .filter(F.col("customer_id").contains(F.col("term")))
        .select("view_id", "customer_id", "rank")
    )
    counts = materialize(
        matches.groupBy("view_id").agg(F.count("*").alias("shown_count"))
    )
    empty_views = views.join(counts, "view_id", "left_anti").select(
        "view_id", F.lit(0).alias("shown_count")
    )
    return (
        lookup_join(matches, counts, ["view_id"], spread_by="customer_id")
        .unionByName(empty_views, allowMissingColumns=True)
        .withColumn("total_count", F.lit(leads.count()).cast("long"))
    )


def _normalize_search_term(term: Column) -> Column:
    return F.upper(strip(term))
