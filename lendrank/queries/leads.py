"""Queries over the leads ranked by the saved models: lead lists, backtests and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from lendrank import schemas
from lendrank.functions.dates import get_month_ends
from lendrank.models.explain import get_top_negative_drivers
from lendrank.operators import advice, backtest, ranking, search
from lendrank.plans import console, trials
from lendrank.plans.book import LeadBook
from lendrank.plans.workspace import Source, Workspace


def top_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 10 leads across all customers."""
    return ranking.get_top_leads(LeadBook(spark, source).scored_leads).select(
        "customer_id",
        "rank",
        "lead_priority_score",
        "intent_probability",
        "affordability_score",
        "estimated_monthly_income",
        "preferred_product",
    )


def top_fifth_call_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top quintile of leads, numbered within each product."""
    return ranking.build_call_list(LeadBook(spark, source).ranked_leads)


def approx_lead_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead's approximate percentile and top-quintile flag, avoiding the global sort of an exact rank."""
    return ranking.estimate_percentiles(LeadBook(spark, source).scored_leads)


def monthly_rank_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's rank at the last two month ends and whether they entered or left the top quintile."""
    book = LeadBook(spark, source)
    previous_month_end, current_month_end = get_month_ends(book.as_of, 2)
    candidates = book.past_candidates([previous_month_end, current_month_end])
    return ranking.compute_rank_movement(
        candidates, previous_month_end, current_month_end, book.settings.product_fit
    )


def ranking_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute conversions, applications and lift for the top 5, 10, 20 and 30 percent of leads."""
    return backtest.backtest(LeadBook(spark, source).ranked_leads)


def segment_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute top-quintile representation and lift by occupation, city tier and product."""
    book = LeadBook(spark, source)
    leads = book.ranked_leads.join(
        book.customers.select("customer_id", "city_tier"), "customer_id"
    )
    return backtest.segment_backtest(leads)


def single_signal_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gain curves for the combined score, intent alone and affordability alone."""
    return backtest.gain_curves(LeadBook(spark, source).leads_with_outcomes)


def fit_rule_what_if(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the current ranking with scenarios that remove or double the product-fit bonuses."""
    book = LeadBook(spark, source)
    factors = {"current": 1, "flat": 0, "doubled": 2}
    scenarios = {
        name: backtest.scale_bonuses(book.settings.product_fit, factor)
        for name, factor in factors.items()
    }
    return backtest.fit_scenarios(
        ranking.with_rank(book.leads_with_outcomes), scenarios
    )


def rescore_with_edited_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead's income, score and rank under the current rules and with the analysts' draft rules added."""
    workspace = Workspace.scratch(spark, source)
    trials.rescore(workspace)
    return workspace.outputs.read(trials.LEAD_CHANGES)


def call_decision_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lead counts and application and conversion rates by call decision and next action."""
    return backtest.advice_backtest(LeadBook(spark, source).leads_with_outcomes)


def why_not_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top negative driver of each of the two predictions for every lead outside the top quintile."""
    return get_top_negative_drivers(*LeadBook(spark, source).explained_leads)


def lead_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead's score bands, outcome and occupation display label."""
    return advice.describe_leads(
        LeadBook(spark, source).leads_with_outcomes, advice.bands()
    )


def lead_advice(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead's strengths, risks, next best action and call decision."""
    return advice.describe_leads(
        LeadBook(spark, source).scored_leads, advice.build_advice_columns()
    )


def lead_sentences(spark: SparkSession, source: Source) -> DataFrame:
    """Generate a rank note, a short summary and a call opening line for each lead."""
    leads = LeadBook(spark, source).ranked_leads
    return advice.describe_leads(leads, advice.build_sentence_columns(leads.count()))


def saved_view_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the leads matching each saved console view, with the displayed and total counts."""
    book = LeadBook(spark, source)
    return search.apply_saved_views(
        book.ranked_leads, book.inputs.read(schemas.SAVED_VIEWS)
    )


def search_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 10 personal-loan leads who earn at least 100,000 (one lakh) a month and have not applied."""
    leads = LeadBook(spark, source).ranked_leads
    matching_leads = search.search_leads(
        leads, product="personal", min_income=100_000, applied=0
    )
    return matching_leads.select(
        "customer_id",
        "list_no",
        "rank",
        "lead_priority_score",
        "estimated_monthly_income",
        "occupation_type",
    )


def portfolio_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Export the ranked leads to CSV and compute the portfolio overview from that export."""
    workspace = Workspace.scratch(spark, source)
    workspace.outputs.write(
        schemas.RANKED_LEADS, LeadBook(spark, source).ranked_leads, "csv"
    )
    return console.portfolio_overview(workspace)


def lead_console_briefs(spark: SparkSession, source: Source) -> DataFrame:
    """Export the ranked leads and their explanations to JSON and build one brief per lead from those exports."""
    workspace = Workspace.scratch(spark, source)
    leads, explanations = LeadBook(spark, source).explained_leads
    workspace.outputs.write(schemas.RANKED_LEADS, leads, "json")
    workspace.outputs.write(schemas.EXPLANATIONS, explanations, "json")
    return console.lead_briefs(workspace)
