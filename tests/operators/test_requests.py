from math import inf, nan

from lendrank import schemas
from lendrank.operators.matching import FILTER_COLUMNS
from lendrank.operators.requests import with_constraints, with_phrase_tags, with_tags
from lendrank.settings import RequestSettings, TagPhrases
from tests.support import collect_by_key, table_of

# Synthetic request texts mapped to their expected filters. lead_limit defaults to 10 when omitted.
EXPECTED_PARSES = {
    "top 5 car loan leads for a freelancer": {
        "product": "auto",
        "occupation": "self_employed",
        "lead_limit": 5,
    },
    "Personal Loan income above 1.5 lakh not applied": {
        "product": "personal",
        "min_income": 150_000,
        "applied": 0,
    },
    "first 3 non-salaried income under 80k converted": {
        "occupation": "salaried",
        "max_income": 80_000,
        "converted": 1,
        "lead_limit": 3,
    },
    "mortgage or home loan income over 1,00,000": {
        "product": "home",
        "min_income": 100_000,
    },
    "first 4 top 0 self-employed not yet converted": {"converted": 1},
    "entrepreneur income more than 2 crores": {
        "occupation": "business_owner",
        "min_income": 20_000_000,
    },
    "laptop14 buyers who haven’t applied": {"lead_limit": 14, "applied": 1},
    "top " + "9" * 400: {"lead_limit": 2**31 - 1},
    "income above , or income above 5": {},
    "x" * 20_000
    + " who haven't applied, not converted": {"applied": 0, "converted": 0},
    None: {},
}


def test_parses_filters_from_request_text(spark):
    requests_df = table_of(
        spark,
        schemas.LEAD_REQUESTS,
        ({"request_text": text} for text in EXPECTED_PARSES),
    )
    parsed = collect_by_key(
        with_constraints(with_phrase_tags(requests_df)), "request_text"
    )
    for text, expected in EXPECTED_PARSES.items():
        actual = {
            column: parsed[text][column]
            for column in (*FILTER_COLUMNS, "lead_limit")
            if parsed[text][column] is not None
        }
        assert actual == {"lead_limit": 10} | expected


def test_tag_phrases_are_configurable(spark):
    settings = RequestSettings(
        products=(TagPhrases("gold", ("Gold Loan",)),), occupations=()
    )
    requests_df = table_of(
        spark,
        schemas.LEAD_REQUESTS,
        [{"request_text": "salaried GOLD LOAN or home loan"}],
    )
    assert with_phrase_tags(requests_df, settings).select(
        "product", "occupation"
    ).first()[:] == ("gold", None)


def test_falls_back_to_nearest_prototype_when_no_phrase_matches(spark):
    prototypes = [
        (2, "second", [1.0, 0.0]),
        (1, "first", [1.0, 0.0]),
        (3, "other", [0.0, 1.0]),
        (0, "broken", [None, 1.0]),
    ]
    prototypes_df = table_of(
        spark,
        schemas.TAG_PROTOTYPES,
        (
            dict(
                zip(
                    schemas.TAG_PROTOTYPES.columns,
                    (prototype_id, "product", tag, vector),
                )
            )
            for prototype_id, tag, vector in prototypes
        ),
    )
    unmatched_vectors = (
        [0.44, -0.9],
        [0.0, 0.0],
        [1.0],
        [],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        None,
    )
    cases = [
        ("car loan", [1.0, 0.0], ("auto", "phrase")),
        (None, [9.0, 1.0], ("first", "embedding")),
        ("vague", [0.46, -0.88], ("first", "embedding")),
        ("vague", [0.6, 0.8], ("other", "embedding")),
        *(("vague", vector, (None, "none")) for vector in unmatched_vectors),
    ]
    records = (
        dict(zip(schemas.LEAD_REQUESTS.columns, (i, *case[:2])))
        for i, case in enumerate(cases)
    )
    tagged_rows = (
        with_tags(table_of(spark, schemas.LEAD_REQUESTS, records), prototypes_df)
        .orderBy("request_id")
        .collect()
    )
    assert [(row.product, row.product_source) for row in tagged_rows] == [
        expected for _, _, expected in cases
    ]
    assert {row.occupation_source for row in tagged_rows} == {"none"}
