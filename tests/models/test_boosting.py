import random
from dataclasses import replace
from math import inf, nan
from statistics import median

import pytest

from lendrank import schemas
from lendrank.models.inputs import FEATURES, INTENT
from lendrank.schemas import DOUBLE, INT, extend_table
from tests.support import table_of

INCOME_SCHEMA = extend_table(schemas.AFFORDABILITY, declared_monthly_income=DOUBLE)
INTENT_SCHEMA = extend_table(schemas.INTENT, applied_flag=INT)


def make_income_record(rng, index, is_salaried):
    """Generate a synthetic customer record. Non-salaried customers declare 80% of their income.

    A few salaried accounts have no salary transactions and credits inflated by transfers, so they look non-salaried.
    """
    income = rng.lognormvariate(11, 0.5)
    has_inflated_credits = is_salaried and rng.random() < 0.06
    has_stable_income = is_salaried and not has_inflated_credits
    income_cv = rng.uniform(0.01, 0.1) if has_stable_income else rng.uniform(0.2, 0.5)
    return {
        "customer_id": f"{is_salaried}-{index}",
        "avg_monthly_credit": income
        * rng.gauss(2 if has_inflated_credits else 1, 0.04),
        "income_cv": income_cv,
        "income_stability_index": 1 / (1 + income_cv),
        "count_salary": rng.randint(10, 18) if has_stable_income else 0,
        "count_business_income": 0 if is_salaried else rng.randint(20, 70),
        "declared_monthly_income": income if is_salaried else 0.8 * income,
    }


def test_features_exclude_outcome_columns():
    assert len(FEATURES[INTENT]) == 18
    assert not {name for names in FEATURES.values() for name in names} & set(
        schemas.OUTCOMES.columns
    )
