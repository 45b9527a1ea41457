import pytest

from lendrank import schemas
from lendrank.operators.search import filter_leads, search_leads
from tests.support import table_of

COLUMNS = (
    "customer_id",
    "rank",
    "preferred_product",
    "occupation_type",
    "estimated_monthly_income",
    "applied_flag",
)
LEADS = [
    ("C_1", 3, "home", "salaried", 100.0, 0),
    ("C21", 1, "home", None, 200.0, 1),
    ("c31", 2, "auto", "salaried", None, None),
]


@pytest.fixture
def leads(spark):
    return table_of(
        spark, schemas.RANKED_LEADS, (dict(zip(COLUMNS, lead)) for lead in LEADS)
    )


@pytest.mark.parametrize(
    ("criteria", "ranks"),
    [
        ({}, [1, 2, 3]),
        ({"limit": 2}, [1, 2]),
        ({"occupation": "salaried"}, [2, 3]),
        ({"min_income": 100, "max_income": 100}, [3]),
        ({"min_income": 0}, [1, 3]),
        ({"applied": 0, "product": "home"}, [3]),
        ({"converted": 0}, []),
    ],
)
def test_search_returns_leads_matching_all_criteria(leads, criteria, ranks):
    assert [
        (row.list_no, row.rank) for row in search_leads(leads, **criteria).collect()
    ] == list(enumerate(ranks, 1))


@pytest.mark.parametrize(
    ("setting", "ranks"),
    [
        ({}, {1, 2, 3}),
        ({"product": "home", "occupation": "salaried"}, {3}),
        ({"product": "HOME"}, set()),
        ({"id_search": " c\t"}, {1, 3}),
        ({"id_search": "_"}, {3}),
    ],
)
def test_console_filters(leads, setting, ranks):
    assert {row.rank for row in filter_leads(leads, **setting).collect()} == ranks
