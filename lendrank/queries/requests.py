"""Queries that parse free-text lead requests from relationship managers and match them to leads."""

from pyspark.sql import DataFrame, SparkSession

from lendrank.models.request_vectors import (
    impute_embeddings,
    fit_encoder,
    evaluate_holdout,
)
from lendrank.operators import matching, requests
from lendrank.plans import console
from lendrank.plans.book import LeadBook
from lendrank.plans.workspace import Source, Workspace
from lendrank.schemas import RANKED_LEADS


def request_phrase_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Tag each request with a product and an occupation using phrase matching only."""
    book = LeadBook(spark, source)
    tagged = requests.with_phrase_tags(book.requests, book.settings.requests)
    return tagged.select("request_id", "product", "occupation")


def request_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Tag each request's product and occupation by phrase match, else by embedding similarity, noting the method."""
    book = LeadBook(spark, source)
    tagged = requests.with_tags(book.requests, book.prototypes, book.settings.requests)
    return tagged.select(
        "request_id", "product", "product_source", "occupation", "occupation_source"
    )


def request_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the result limit, income bounds and outcome filters from each request's text."""
    book = LeadBook(spark, source)
    constraints = requests.with_constraints(book.requests, book.settings.requests)
    return constraints.select(
        "request_id", "lead_limit", "min_income", "max_income", "applied", "converted"
    )


def request_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's parsed filters and its counts of matching and displayed leads."""
    book = LeadBook(spark, source)
    filters = requests.with_filters(
        book.requests, book.prototypes, book.settings.requests
    )
    return matching.summarize_requests(filters, book.ranked_leads)


def answer_lead_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the ranked leads and return the top matching leads for each request."""
    workspace = Workspace.scratch(spark, source)
    workspace.outputs.write(RANKED_LEADS, LeadBook(spark, source).ranked_leads)
    return console.request_answers(workspace)


def embed_request_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request with its supplied sentence embedding if valid, or else one imputed from its text."""
    book = LeadBook(spark, source)
    return impute_embeddings(
        book.requests, fit_encoder(book.requests, book.settings.requests.vector_size)
    )


def request_embedding_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate imputed sentence embeddings against the supplied ones on a holdout set of requests."""
    book = LeadBook(spark, source)
    return evaluate_holdout(
        book.requests, book.prototypes, book.settings.seed, book.settings.requests
    )
