"""Serving tables for the lead console, built from the published leads and explanations rather than raw tables."""

from pyspark.sql import DataFrame

from lendrank import schemas
from lendrank.operators import advice, matching, portfolio
from lendrank.operators.requests import with_filters
from lendrank.plans.workspace import Workspace
from lendrank.sources.tables import write_table

ANSWER_COLUMNS = (
    "request_id",
    "list_no",
    "customer_id",
    "rank",
    "intent_probability",
    "affordability_score",
    "estimated_monthly_income",
    "preferred_product",
)


def portfolio_overview(work: Workspace) -> DataFrame:
    """Compute portfolio metrics from the CSV export of the ranked leads."""
    return portfolio.build_overview(work.outputs.read(schemas.RANKED_LEADS, "csv"))


def lead_briefs(work: Workspace) -> DataFrame:
    """Build one brief per lead from the JSON exports of the ranked leads and explanations."""
    leads = work.outputs.read(schemas.RANKED_LEADS, "json")
    return advice.build_briefs(leads, work.outputs.read(schemas.EXPLANATIONS, "json"))


def request_answers(work: Workspace) -> DataFrame:
    """Return the top matching published leads for each request in the input lead requests table."""
    return answer_text_requests(work, work.inputs.read(schemas.LEAD_REQUESTS)).select(
        *ANSWER_COLUMNS
    )


def answer_text_requests(
    work: Workspace, requests: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Return the top matching published leads for each of the given free-text requests."""
    filters = with_filters(
        requests, work.inputs.read(schemas.TAG_PROTOTYPES), work.settings.requests
    )
    return matching.answer_requests(
        filters, work.outputs.read(schemas.RANKED_LEADS), keep_unmatched
    )


def publish_console(work: Workspace) -> None:
    """Write the portfolio overview, lead briefs and request answers to the `console` output directory."""
    for build_view in (portfolio_overview, lead_briefs, request_answers):
        write_table(
            build_view(work),
            f"{work.output_dir}/console/{build_view.__name__}.{work.settings.table_format}",
        )
