from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from lendrank.functions.dates import days_before, get_month_ends, timestamp_ntz_literal
from lendrank.functions.logic import all_of, any_of, case_when
from lendrank.functions.numeric import (
    ceil_div,
    clip,
    finite_or_null,
    percent_change,
    safe_divide,
    safe_divide_or_zero,
)
from lendrank.functions.text import (
    display_label,
    parse_money_amount,
    normalized_name,
    fill_unknown,
    strip,
)
from lendrank.functions.vectors import cosine_similarity, is_valid_vector


@pytest.fixture
def values_of(spark):
    return lambda columns: list(spark.range(1).select(*columns).first())


def double_lit(value):
    return F.lit(value).cast("double")


def vector_lit(values):
    return F.lit(values).cast("array<float>")


def test_division_by_zero_returns_null_or_zero(values_of):
    one, zero = F.lit(1), F.lit(0)
    results = [
        safe_divide(one, zero),
        safe_divide_or_zero(one, zero),
        percent_change(one, zero),
        percent_change(F.lit(1.5), one),
    ]
    assert values_of(results) == [None, 0.0, None, 50.0]


def test_clip_preserves_null(values_of):
    assert values_of(
        clip(double_lit(value), 0.0, 1.0) for value in (-1, 0.4, 1.6, None)
    ) == [0.0, 0.4, 1.0, None]


def test_finite_or_null_replaces_nan_and_infinity(values_of):
    assert values_of(
        finite_or_null(double_lit(value)) for value in (nan, inf, -inf, -2)
    ) == [None, None, None, -2.0]


def test_ceil_div_is_exact_beyond_double_precision(values_of):
    assert values_of(
        ceil_div(F.lit(value), 5) for value in (0, 5, 6, 5 * 2**58 + 1)
    ) == [0, 1, 2, 2**58 + 1]


def test_empty_condition_lists_return_defaults(values_of):
    assert values_of([any_of([]), all_of([]), case_when([], "fallback")]) == [
        False,
        True,
        "fallback",
    ]


@pytest.mark.parametrize(
    "moment",
    [
        "2025-05-30",
        "2025-05-30T19:00",
        "2025-06-30",
        "2025-06-30T08:00",
        "2025-07-01",
        "2025-01-01",
    ],
)
def test_days_before_rounds_down_across_dst(values_of, moment):
    moment = datetime.fromisoformat(moment)
    cutoff = datetime(2025, 6, 30)
    assert values_of(
        [days_before(timestamp_ntz_literal(moment), timestamp_ntz_literal(cutoff))]
    ) == [(cutoff - moment).days]


def test_get_month_ends_excludes_incomplete_month():
    assert get_month_ends(date(2024, 3, 31), 2) == [
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert get_month_ends(date(2025, 1, 30), 2) == [
        date(2024, 11, 30),
        date(2024, 12, 31),
    ]


def test_text_cleaning(values_of):
    cleaned = [
        strip(F.lit(" \t a  b \n")),
        normalized_name(F.lit(" Customer I.D. ")),
        fill_unknown(F.lit("")),
        fill_unknown(F.lit(" ")),
        display_label(F.lit("a"), {"a": "A"}),
        display_label(F.lit("b"), {"a": "A"}),
    ]
    assert values_of(cleaned) == ["a  b", "customer_id", "unknown", " ", "A", "b"]


def test_parse_money_amount(values_of):
    inputs = [("1,00,000", ""), ("1.5", "lakh"), ("2", "crore"), ("80", "k")]
    inputs += [("1.2.5", ""), (".5", "thousand"), (",.", "")]
    amounts = values_of(
        parse_money_amount(F.lit(digits), F.lit(unit)) for digits, unit in inputs
    )
    assert amounts == [100_000, 150_000, 20_000_000, 80_000, 1.2, 500, None]


def test_cosine_similarity_is_null_for_malformed_vectors(values_of):
    vectors = ([4.0, 3.0], [0.0, 0.0], [1.0], [1.0, None], [nan, 1.0], None)
    similarities = values_of(
        cosine_similarity(vector_lit([3.0, 4.0]), vector_lit(vector))
        for vector in vectors
    )
    assert similarities == [pytest.approx(0.96), 0.0, None, None, None, None]
    assert (
        values_of(is_valid_vector(vector_lit(vector), 2) for vector in vectors)
        == [True] + [False] * 5
    )
