import random
from math import inf

import pytest

from lendrank import schemas
from lendrank.operators import matching, ordering
from lendrank.operators.matching import answer_requests, summarize_requests
from lendrank.schemas import DOUBLE, INT, LONG, TEXT, Table, struct
from tests.support import get_physical_plan, stored_plans, table_of

REQUESTS = Table(
    "requests",
    struct(
        request_id=LONG,
        product=TEXT,
        occupation=TEXT,
        min_income=DOUBLE,
        max_income=DOUBLE,
        applied=INT,
        converted=INT,
        lead_limit=INT,
    ),
)
FILTER_PREDICATES = {
    "product": lambda value, lead: lead["preferred_product"] == value,
    "occupation": lambda value, lead: lead["occupation_type"] == value,
    "min_income": lambda value, lead: (income := lead["estimated_monthly_income"])
    is not None
    and income >= value,
    "max_income": lambda value, lead: (income := lead["estimated_monthly_income"])
    is not None
    and income <= value,
    "applied": lambda value, lead: lead["applied_flag"] == value,
    "converted": lambda value, lead: lead["converted_flag"] == value,
}


def random_case(lead_count, request_count):
    """Generate leads and requests, sampling incomes and bounds from one small set so many leads equal a bound."""
    rng = random.Random(lead_count)

    def random_income():
        return rng.choice(
            [None, 50.0, float(rng.randrange(-5, 120)), float(rng.randrange(-5, 120))]
        )

    leads = [
        {
            "customer_id": f"C{rank}",
            "rank": rank,
            "preferred_product": rng.choice(["home", "home", "auto", "none", None]),
            "occupation_type": rng.choice(["salaried", "", None]),
            "estimated_monthly_income": random_income(),
            "applied_flag": rng.choice([0, 1, None]),
            "converted_flag": rng.choice([0, 1, 2]),
        }
        for rank in range(1, lead_count + 1)
    ]
    filters = [
        {
            "product": rng.choice([None, None, "home", "auto", "gold"]),
            "occupation": rng.choice([None, None, "salaried", ""]),
            "min_income": random_income(),
            "max_income": rng.choice([random_income(), random_income(), inf]),
            "applied": rng.choice([None, None, None, 0, 1]),
            "converted": rng.choice([None, None, None, 0, 1]),
            "lead_limit": rng.choice([1, 3, 4, 10, 70, 2**31 - 1]),
        }
        for _ in range(request_count)
    ]
    filters_with_duplicates = filters + filters[:1] * (request_count // 2)
    return leads, [
        request | {"request_id": i} for i, request in enumerate(filters_with_duplicates)
    ]


def assert_matches_brute_force(spark, leads, requests):
    expected_answers, expected_counts = set(), set()
    for request in requests:
        predicates = [
            (predicate, request[name])
            for name, predicate in FILTER_PREDICATES.items()
            if request.get(name) is not None
        ]
        matches = [
            lead["customer_id"]
            for lead in leads
            if all(predicate(value, lead) for predicate, value in predicates)
        ]
        top_matches = matches[: request["lead_limit"]]
        expected_answers |= {
            (request["request_id"], position, customer_id)
            for position, customer_id in enumerate(top_matches, 1)
        }
        expected_counts.add((request["request_id"], len(matches), len(top_matches)))

    input_dfs = table_of(spark, REQUESTS, requests), table_of(
        spark, schemas.RANKED_LEADS, leads
    )
    assert sorted(row[:3] for row in answer_requests(*input_dfs).collect()) == sorted(
        expected_answers
    )
    assert sorted(
        row[:3] for row in summarize_requests(*input_dfs).collect()
    ) == sorted(expected_counts)


@pytest.mark.usefixtures("either_plan")
def test_answers_and_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANKS_PER_BLOCK", 32)
    assert_matches_brute_force(spark, *random_case(600, 400))


def test_answers_match_brute_force_above_max_constant_bounds(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_CONSTANT_BOUNDS", 10)
    assert_matches_brute_force(spark, *random_case(300, 200))


def test_span_candidates_are_pruned_to_lead_limit(spark):
    leads_df = table_of(spark, schemas.RANKED_LEADS, random_case(2_000, 0)[0])
    requests_df = table_of(
        spark,
        REQUESTS,
        [{"request_id": 1, "product": "home", "min_income": 50.0, "lead_limit": 3}],
    )
    with stored_plans(spark) as plans:
        search_index = matching._build_search_index(requests_df, leads_df)
    assert "Exchange" not in plans[-1]
    assert "Exchange" not in get_physical_plan(search_index.lead_cells)
    assert matching._get_span_candidates(search_index).count() == 3


@pytest.mark.parametrize(("lead_count", "request_count"), [(0, 5), (5, 0)])
def test_handles_empty_leads_or_requests(spark, lead_count, request_count):
    assert_matches_brute_force(spark, *random_case(lead_count, request_count))


def test_unfiltered_request_returns_top_ranked_leads(spark):
    assert_matches_brute_force(
        spark, random_case(20, 0)[0], [{"request_id": 1, "lead_limit": 10}]
    )


def test_tables_that_scale_with_input_are_not_broadcast(spark):
    leads, requests = random_case(50, 20)
    with stored_plans(spark) as plans:
        answers_df = answer_requests(
            table_of(spark, REQUESTS, requests),
            table_of(spark, schemas.RANKED_LEADS, leads),
        )
    assert not [
        plan for plan in (*plans, get_physical_plan(answers_df)) if "Broadcast" in plan
    ]
