"""Schemas for all input and output tables, and the allowed values of their categorical columns."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
VECTOR = ArrayType(FloatType())

# Transaction categories, app events, loan products and occupations, as listed in the data dictionary.
CATEGORIES = (
    "bounce",
    "emi",
    "rent",
    "salary",
    "window_dressing",
    "business_income",
    "discretionary",
)
CREDIT_CATEGORIES = ("salary", "window_dressing", "business_income")
EVENT_TYPES = (
    "app_login",
    "loan_calculator_used",
    "product_page_view",
    "customer_care_chat",
    "sms_click",
)
LOGIN, CALCULATOR_USE, PAGE_VIEW, CARE_CHAT, SMS_CLICK = EVENT_TYPES
PRODUCTS = ("personal", "home", "auto", "mortgage")
NO_PRODUCT = "none"
OCCUPATIONS = ("salaried", "self_employed", "business_owner")


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: its relative path, its schema and alternative source names for its columns.

    An alias is used only when the declared column is missing. A column in `stored_as` is read only from the name
    that it maps to.
    """

    name: str
    schema: StructType
    aliases: dict[str, str] = field(default_factory=dict)
    stored_as: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def spellings(self, column: str) -> list[str]:
        """Return the candidate source names for a column, in order of preference."""
        if column in self.stored_as:
            return [self.stored_as[column]]
        return [
            column,
            *(
                alias
                for alias, canonical_name in self.aliases.items()
                if canonical_name == column
            ),
        ]


CUSTOMERS = Table(
    "customer_master",
    struct(
        customer_id=TEXT,
        age=INT,
        occupation_type=TEXT,
        employment_tenure_months=INT,
        city_tier=TEXT,
        declared_annual_income=DOUBLE,
        existing_loan_count=INT,
        existing_loan_types=TEXT,
        residence_type=TEXT,
        relationship_tenure_years=DOUBLE,
        bureau_score_proxy=INT,
    ),
)
_TRANSACTION_COLUMNS = dict(
    transaction_id=TEXT,
    customer_id=TEXT,
    txn_date=DATE,
    amount=MONEY,
    direction=TEXT,
    channel=TEXT,
    narration_raw=TEXT,
)
LEDGER = Table(
    "transaction_ledger",
    struct(**_TRANSACTION_COLUMNS, true_category=TEXT),
    aliases={"date": "txn_date"},
)
EVENTS = Table(
    "behavioral_log",
    struct(
        event_id=TEXT,
        customer_id=TEXT,
        event_time=TIME,
        event_type=TEXT,
        product_viewed=TEXT,
        session_duration_seconds=INT,
    ),
    aliases={"timestamp": "event_time"},
)
OUTCOMES = Table(
    "loan_outcomes",
    struct(
        customer_id=TEXT,
        applied_flag=INT,
        converted_flag=INT,
        loan_type=TEXT,
        application_amount=DOUBLE,
    ),
)
INBOUND_LINES = Table(
    "inbound_lines",
    struct(
        line_id=LONG,
        feed=TEXT,
        file_name=TEXT,
        line_no=INT,
        received_at=TIME,
        raw_line=TEXT,
    ),
)
LEAD_REQUESTS = Table(
    "lead_requests", struct(request_id=LONG, request_text=TEXT, embedding=VECTOR)
)
TAG_PROTOTYPES = Table(
    "tag_prototypes",
    struct(prototype_id=LONG, tag_group=TEXT, tag_name=TEXT, embedding=VECTOR),
)
SAVED_VIEWS = Table(
    "saved_views", struct(view_id=LONG, product=TEXT, occupation=TEXT, id_search=TEXT)
)
DRAFT_RULES = Table(
    "draft_rules", struct(rule_id=LONG, keyword=TEXT, direction=TEXT, category=TEXT)
)

_TREE_NODE_SCHEMA = struct(
    feature=TEXT,
    threshold=DOUBLE,
    left_node=INT,
    right_node=INT,
    null_left=BOOLEAN,
    cover=LONG,
    leaf_value=DOUBLE,
)
MODEL_TREES = Table(
    "model_trees",
    struct(tree_id=LONG, model_name=TEXT, nodes=ArrayType(_TREE_NODE_SCHEMA)),
)
MODEL_FEATURES = Table(
    "model_features",
    struct(
        feature=TEXT,
        model_name=TEXT,
        feature_no=INT,
        display_label=TEXT,
        categories=ArrayType(TEXT),
    ),
)

AFFORDABILITY_FEATURES = dict(
    avg_monthly_credit=DOUBLE,
    income_cv=DOUBLE,
    income_stability_index=DOUBLE,
    emi_to_income_ratio=DOUBLE,
    rent_to_income_ratio=DOUBLE,
    discretionary_to_income_ratio=DOUBLE,
    bounce_count=LONG,
    window_dressing_flag=INT,
    total_txn_count=LONG,
    avg_txn_amount=DOUBLE,
    count_salary=LONG,
    count_business_income=LONG,
)
BEHAVIOR_FEATURES = dict(
    login_count=LONG,
    calculator_use_count_30d=LONG,
    calculator_use_count_total=LONG,
    product_page_view_count_30d=LONG,
    product_page_view_count_total=LONG,
    customer_care_chat_count=LONG,
    sms_click_count=LONG,
    preferred_product=TEXT,
    product_view_concentration=DOUBLE,
    days_since_last_intent_event=LONG,
    avg_session_duration=DOUBLE,
)
PROFILE_FEATURES = dict(
    age=INT,
    occupation_type=TEXT,
    city_tier=TEXT,
    existing_loan_count=INT,
    residence_type=TEXT,
    relationship_tenure_years=DOUBLE,
    bureau_score_proxy=INT,
)

PARSED_LEDGER = Table(
    "parsed_ledger", struct(**_TRANSACTION_COLUMNS, predicted_category=TEXT)
)
AFFORDABILITY = Table(
    "features/affordability", struct(customer_id=TEXT, **AFFORDABILITY_FEATURES)
)
BEHAVIOR = Table("features/behavior", struct(customer_id=TEXT, **BEHAVIOR_FEATURES))
INTENT = Table(
    "features/intent", struct(customer_id=TEXT, **BEHAVIOR_FEATURES, **PROFILE_FEATURES)
)
CATEGORY_CODES = Table(
    "category_codes",
    struct(column_name=TEXT, category=TEXT, code=INT, n_customers=LONG),
)
INCOME_ESTIMATES = Table(
    "scores/income_estimates",
    struct(
        customer_id=TEXT,
        occupation_type=TEXT,
        declared_monthly_income=DOUBLE,
        estimated_monthly_income=DOUBLE,
    ),
)
INCOME_GAPS = Table(
    "scores/income_gaps",
    struct(
        customer_id=TEXT,
        declared_monthly_income=DOUBLE,
        estimated_monthly_income=DOUBLE,
        income_gap_pct=DOUBLE,
        is_understated=BOOLEAN,
    ),
)
INTENT_SCORES = Table(
    "scores/intent_scores",
    struct(customer_id=TEXT, intent_probability=DOUBLE, preferred_product=TEXT),
)
RANKED_LEADS = Table(
    "ranked_leads",
    struct(
        customer_id=TEXT,
        rank=LONG,
        percentile=DOUBLE,
        lead_priority_score=DOUBLE,
        intent_probability=DOUBLE,
        affordability_score=DOUBLE,
        estimated_monthly_income=DOUBLE,
        preferred_product=TEXT,
        product_fit_multiplier=DOUBLE,
        occupation_type=TEXT,
        applied_flag=INT,
        converted_flag=INT,
    ),
)
_DRIVERS_TYPE = ArrayType(struct(feature=TEXT, label=TEXT, shap=DOUBLE, direction=TEXT))
EXPLANATIONS = Table(
    "lead_explanations",
    struct(
        customer_id=TEXT,
        affordability_drivers=_DRIVERS_TYPE,
        intent_drivers=_DRIVERS_TYPE,
    ),
)


def extend_table(table: Table, **columns: DataType) -> Table:
    """Return a copy of the table definition with extra columns, which readers of the base table ignore."""
    return Table(
        table.name,
        StructType(table.schema.fields + struct(**columns).fields),
        table.aliases,
    )
