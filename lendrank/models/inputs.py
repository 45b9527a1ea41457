"""Input features of the income and intent models, and their display labels."""

from lendrank.operators.encoding import CODE_SUFFIX
from lendrank.schemas import (
    AFFORDABILITY_FEATURES,
    BEHAVIOR_FEATURES,
    PROFILE_FEATURES,
    TEXT,
)

INCOME, INTENT = "income", "intent"

_INTENT_COLUMNS = BEHAVIOR_FEATURES | PROFILE_FEATURES
CATEGORICAL_FEATURES = tuple(
    name for name, dtype in _INTENT_COLUMNS.items() if dtype == TEXT
)
ENCODED_FEATURES = tuple(name + CODE_SUFFIX for name in CATEGORICAL_FEATURES)
FEATURES = {
    INCOME: tuple(AFFORDABILITY_FEATURES),
    INTENT: (
        *(name for name in _INTENT_COLUMNS if name not in CATEGORICAL_FEATURES),
        *ENCODED_FEATURES,
    ),
}

# Saved with newly trained models; deployed models use their own stored labels.
FEATURE_LABELS = {
    "avg_monthly_credit": "Money received in a typical month",
    "income_cv": "Variation in money received",
    "income_stability_index": "Steadiness of money received",
    "emi_to_income_ratio": "Loan instalments against money received",
    "rent_to_income_ratio": "Rent against money received",
    "discretionary_to_income_ratio": "Other spending against money received",
    "bounce_count": "Payments that bounced",
    "window_dressing_flag": "One-off credit before assessment",
    "total_txn_count": "Number of transactions",
    "avg_txn_amount": "Size of a typical transaction",
    "count_salary": "Salary payments received",
    "count_business_income": "Business payments received",
    "login_count": "Visits to the app",
    "calculator_use_count_30d": "Recent loan calculations",
    "calculator_use_count_total": "All loan calculations",
    "product_page_view_count_30d": "Loan pages read recently",
    "product_page_view_count_total": "All loan pages read",
    "customer_care_chat_count": "Chats with customer care",
    "sms_click_count": "Links opened from text messages",
    "product_view_concentration": "Share of research on the favourite loan",
    "days_since_last_intent_event": "Days since the last loan research",
    "avg_session_duration": "Length of a typical visit",
    "age": "Customer's age",
    "existing_loan_count": "Loans already running",
    "relationship_tenure_years": "Years as a customer",
    "bureau_score_proxy": "Credit score",
    "preferred_product_enc": "Favourite loan",
    "occupation_type_enc": "Kind of work",
    "city_tier_enc": "Size of home city",
    "residence_type_enc": "Owning or renting",
}
