"""Business rules and model settings that a lender can configure without changing job code."""

import json
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import datetime
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from lendrank.errors import SettingsError


@dataclass(frozen=True)
class NarrationRule:
    """Assigns `category` to a narration that contains any of the rule's terms, ignoring case.

    Terms in `anywhere` match as substrings, `words` as whole words, and `before_digit` when immediately followed
    by a digit. `patterns` are Java regular expressions, which are about ten times as expensive as a term.
    A rule with a `direction` applies only to transactions with exactly that direction.
    """

    category: str
    anywhere: tuple[str, ...] = ()
    words: tuple[str, ...] = ()
    before_digit: tuple[str, ...] = ()
    patterns: tuple[str, ...] = ()
    direction: str | None = None


@dataclass(frozen=True)
class NarrationSettings:
    """Ordered classification rules (first match wins) and the fallback category for unmatched narrations."""

    # Keywords that banks use in the narrations of each transaction category.
    rules: tuple[NarrationRule, ...] = (
        NarrationRule("bounce", anywhere=("RETURN", "INSUFFICIENT", "BOUNCE")),
        NarrationRule(
            "emi", words=("EMI",), before_digit=("LOAN",), anywhere=("ECS-EMI",)
        ),
        NarrationRule("rent", words=("RENT",), anywhere=("LANDLORD",)),
        NarrationRule("salary", words=("SAL", "SALARY"), anywhere=("SALARY CREDIT",)),
        NarrationRule("window_dressing", anywhere=("TRANSFER-IN",)),
        NarrationRule("business_income", anywhere=("CLIENTPAY", "BUSINESS RECEIPT")),
    )
    fallback: str = "discretionary"


@dataclass(frozen=True)
class Observation:
    """The as-of timestamp for scoring customers and the lookback window for recent activity.

    The production models were trained with a recency of 0 days meaning 'no loan research'. Disable
    `zero_recency_is_missing` and retrain to distinguish customers active in the last 24 hours from inactive ones.
    """

    end: datetime = datetime(2025, 6, 30)
    recent_days: int = 30
    zero_recency_is_missing: bool = True


@dataclass(frozen=True)
class FitRule:
    """Multiplies the score of leads who prefer `product` and meet the SQL `condition`.

    The condition may reference the estimated income, the intent probability, the occupation, the loan count, and the
    rent and EMI ratios.
    """

    product: str
    condition: str
    multiplier: float


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters and training parallelism for a gradient-boosted tree model.

    Each level of each tree runs a Spark job in which every task sends histograms, so a few large partitions work best.
    Training uses one task per `rows_per_task` rows, up to `parallel_tasks`. Beyond that, partitions grow, and more
    are added only to keep each within `max_rows_per_task`. Increase `parallel_tasks` on a large cluster. It is not
    derived from the session because sampling depends on partitioning, and a seed should be reproducible on any cluster.
    """

    depth: int
    trees: int = 300
    learning_rate: float = 0.05
    row_sample: float = 1.0
    feature_sample: float = 0.8
    min_leaf_rows: int = 1
    bins: int = 256
    rows_per_task: int = 25_000
    parallel_tasks: int = 8
    max_rows_per_task: int = 500_000


@dataclass(frozen=True)
class TagPhrases:
    """A tag and the phrases that assign it to a lead request."""

    tag: str
    phrases: tuple[str, ...]


@dataclass(frozen=True)
class RequestSettings:
    """Settings for parsing free-text lead requests. Earlier tags take precedence over later ones.

    `vector_size` is the embedding dimension of the caller's sentence encoder.
    """

    # Standard phrases for each loan product and occupation.
    products: tuple[TagPhrases, ...] = (
        TagPhrases("home", ("home loan", "housing loan")),
        TagPhrases("personal", ("personal loan",)),
        TagPhrases("auto", ("auto loan", "car loan", "vehicle loan")),
        TagPhrases("mortgage", ("mortgage",)),
    )
    occupations: tuple[TagPhrases, ...] = (
        TagPhrases("salaried", ("salaried",)),
        TagPhrases(
            "self_employed", ("self employed", "freelancer", "independent professional")
        ),
        TagPhrases(
            "business_owner", ("business owner", "entrepreneur", "runs own business")
        ),
    )
    min_similarity: float = 0.45
    default_limit: int = 10
    vector_size: int = 384


@dataclass(frozen=True)
class TableSource:
    """Overrides an input table's column names and its path, which defaults to the table name in the input directory.

    A relative `path` is resolved against the input directory. `columns` maps declared names to source names.
    """

    table: str
    path: str = ""
    columns: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ModelLimits:
    """Cardinality limits for models, which every executor holds fully in memory.

    Training fails if a limit is exceeded rather than dropping values. A narration label uses about 0.5 MB, and a
    category uses the length of its name.
    """

    narration_labels: int = 500
    categories: int = 100_000


@dataclass(frozen=True)
class Settings:
    """Top-level configuration which, together with the input tables, determines a job's output."""

    observation: Observation = Observation()
    narration: NarrationSettings = NarrationSettings()
    # Score multipliers for conditions under which a product suits a customer especially well.
    product_fit: tuple[FitRule, ...] = (
        FitRule("home", "rent_to_income_ratio > 0.15", 1.15),
        FitRule("personal", "existing_loan_count = 0", 1.05),
        FitRule("mortgage", "estimated_monthly_income > 100000", 1.10),
    )
    income_model: Boosting = Boosting(depth=4, row_sample=0.8, min_leaf_rows=5)
    intent_model: Boosting = Boosting(depth=5, min_leaf_rows=20)
    requests: RequestSettings = RequestSettings()
    sources: tuple[TableSource, ...] = ()
    limits: ModelLimits = ModelLimits()
    seed: int = 42
    table_format: str = "parquet"


DEFAULTS = Settings()


def settings_from_json(text: str, base: Settings = DEFAULTS) -> Settings:
    """Apply JSON overrides to the base settings. Objects are merged field by field; lists are replaced entirely."""
    try:
        return _convert_value(json.loads(text), Settings, base, "settings")
    except (TypeError, ValueError) as error:
        raise SettingsError(f"Unusable settings: {error}") from error


def _convert_value(value: Any, target_type: Any, default: Any, path: str) -> Any:
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        if unknown_fields := sorted(
            _check_type(value, dict, path).keys() - field_types.keys()
        ):
            raise ValueError(f"{path} has no field {', '.join(unknown_fields)}")
        overrides = {
            name: _convert_value(
                item, field_types[name], getattr(default, name, None), f"{path}.{name}"
            )
            for name, item in value.items()
        }
        return (
            target_type(**overrides)
            if default is None
            else replace(default, **overrides)
        )
    if NoneType in get_args(target_type):
        return (
            None
            if value is None
            else _convert_value(value, get_args(target_type)[0], None, path)
        )
    if get_origin(target_type) is tuple:
        return tuple(
            _convert_value(item, get_args(target_type)[0], None, path)
            for item in _check_type(value, list, path)
        )
    if get_origin(target_type) is dict:
        return {
            name: _check_type(item, get_args(target_type)[1], path)
            for name, item in _check_type(value, dict, path).items()
        }
    if target_type is datetime:
        return datetime.fromisoformat(_check_type(value, str, path))
    if target_type is float and type(value) is int:
        return float(value)
    return _check_type(value, target_type, path)


def _check_type(value: Any, expected_type: type, path: str) -> Any:
    if type(value) is not expected_type:
        raise TypeError(
            f"{path} must be of type {expected_type.__name__}, not {value!r}"
        )
    return value
