"""Lead guidance for relationship managers: score bands, strengths, risks, next actions and call scripts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import case_when
from lendrank.functions.text import display_label, join_codes
from lendrank.schemas import NO_PRODUCT

# Thresholds used by the console. Each rule set maps a code to a SQL condition; the first match wins.
SCORE_BAND_RULES = {"high": "{} >= 0.65", "mid": "{} >= 0.4", "low": "true"}
OUTCOME_RULES = {
    "converted": "converted_flag != 0",
    "applied": "applied_flag != 0",
    "none": "true",
}
STRENGTH_RULES = (
    {
        "very_engaged": "intent_probability >= 0.8",
        "researching": "intent_probability >= 0.6",
    },
    {
        "excellent_capacity": "affordability_score >= 0.7",
        "healthy_capacity": "affordability_score >= 0.5",
    },
    {"high_income": "estimated_monthly_income >= 200000"},
    {"product_affinity": "product_fit_multiplier > 1.1"},
)
RISK_RULES = (
    {"low_intent": "intent_probability < 0.4"},
    {"low_affordability": "affordability_score < 0.4"},
    {"low_income": "estimated_monthly_income < 120000"},
)
NEXT_ACTION_RULES = {
    "preapproved_offer_24h": "intent_probability > 0.75 AND affordability_score > 0.6",
    "offer_and_callback": "intent_probability > 0.6",
    "digital_nurture": "true",
}
CALL_DECISION_RULES = {
    "call_today": "intent_probability > 0.7 AND affordability_score > 0.5",
    "follow_up_this_week": "intent_probability > 0.45",
    "nurture": "true",
}
WORDING_RULES = {
    "note_intent": {
        "strong": "intent_probability >= 0.6",
        "moderate": "intent_probability >= 0.4",
        "limited": "true",
    },
    "note_capacity": {
        "high": "affordability_score >= 0.6",
        "adequate": "affordability_score >= 0.35",
        "constrained": "true",
    },
    "summary_intent": {"strong": "intent_probability > 0.7", "moderate": "true"},
    "summary_capacity": {"healthy": "affordability_score > 0.6", "moderate": "true"},
}
OCCUPATION_LABELS = {
    "salaried": "Salaried",
    "self_employed": "Self-employed",
    "business_owner": "Business owner",
}


def bands() -> dict[str, Column]:
    """Build the three score band columns and the outcome and occupation labels.

    The priority score is a product of fractions and skews low, so it is doubled before applying the shared thresholds.
    """
    score_exprs = {
        "priority_band": "2 * lead_priority_score",
        "intent_band": "intent_probability",
        "affordability_band": "affordability_score",
    }
    return {
        name: _first_matching_code(SCORE_BAND_RULES, value)
        for name, value in score_exprs.items()
    } | {
        "outcome_label": _first_matching_code(OUTCOME_RULES),
        "occupation_label": display_label(F.col("occupation_type"), OCCUPATION_LABELS),
    }


def build_advice_columns() -> dict[str, Column]:
    """Build columns for a lead's strength codes, risk codes, next best action and call decision."""
    return {
        "strengths": join_codes(*map(_first_matching_code, STRENGTH_RULES)),
        "risks": F.coalesce(
            F.nullif(join_codes(*map(_first_matching_code, RISK_RULES)), F.lit("")),
            F.lit("no_risk"),
        ),
        "next_action": _first_matching_code(NEXT_ACTION_RULES),
        "call_decision": _first_matching_code(CALL_DECISION_RULES),
    }


def build_sentence_columns(lead_count: int) -> dict[str, Column]:
    """Build the rank note, summary and call opener, plus their wording columns. The opener discloses no figures."""
    wording = {
        name: _first_matching_code(codes) for name, codes in WORDING_RULES.items()
    }
    product = F.col("preferred_product")
    loan_phrase = F.when(
        product != NO_PRODUCT, F.concat(product, F.lit(" loans"))
    ).otherwise("loans")
    fit_clause = F.when(
        F.col("product_fit_multiplier") > 1,
        F.concat(F.lit(", and a good fit for "), loan_phrase),
    )
    return wording | {
        "rank_note": _concat_clauses(
            ("Lead ", F.col("rank"), f" of {lead_count}: "),
            (
                wording["note_intent"],
                " interest, ",
                wording["note_capacity"],
                " room to repay",
                fit_clause,
                ".",
            ),
        ),
        "summary": _concat_clauses(
            (
                F.col("customer_id"),
                " has ",
                wording["summary_intent"],
                " interest in our ",
                loan_phrase,
            ),
            (" and ", wording["summary_capacity"], " means to repay one."),
        ),
        "opener": _concat_clauses(
            (
                "Hello, and thank you for banking with us. Is this a good moment to tell you about our ",
                loan_phrase,
                "?",
            ),
        ),
    }


def describe_leads(leads: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select each ranked lead's ID and the columns from `bands`, `build_advice_columns` or `build_sentence_columns`."""
    return leads.select(
        "customer_id", *(column.alias(name) for name, column in columns.items())
    )


def build_briefs(leads: DataFrame, explanations: DataFrame) -> DataFrame:
    """Build one brief per lead. Leads without an explanation are kept, with empty driver lists."""
    driver_columns = {
        name: _format_signed_features(F.col(name))
        for name in ("affordability_drivers", "intent_drivers")
    }
    advice_columns = build_advice_columns()
    enriched_leads = leads.join(explanations, "customer_id", "left").withColumns(
        bands()
        | advice_columns
        | build_sentence_columns(leads.count())
        | driver_columns
    )
    return enriched_leads.select(
        *("customer_id", "rank", "preferred_product", "priority_band", "outcome_label"),
        *advice_columns,
        *driver_columns,
        *("rank_note", "summary", "opener"),
    )


def _first_matching_code(codes: Mapping[str, str], value: str = "") -> Column:
    return case_when(
        (F.expr(condition.format(value)), code) for code, condition in codes.items()
    )


def _concat_clauses(*clauses: tuple[Column | str, ...]) -> Column:
    return F.concat_ws(
        "", *(F.lit(part).cast("string") for clause in clauses for part in clause)
    )


def _format_signed_features(drivers: Column) -> Column:
    def format_driver(driver: Column) -> Column:
        return F.concat(
            F.when(driver["direction"] == "positive", "+").otherwise("-"),
            driver["feature"],
        )

    return join_codes(F.transform(drivers, format_driver))
