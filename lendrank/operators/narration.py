"""Classify bank narrations with ordered rules, and evaluate those rules against ground-truth labels."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import (
    any_of,
    array_literal,
    prevent_filter_pushdown,
    case_when,
    is_true,
)
from lendrank.functions.numeric import coalesce_zero, safe_divide, sum_where
from lendrank.functions.text import contains_before_digit, contains_term, contains_word
from lendrank.schemas import CATEGORIES, CREDIT_CATEGORIES
from lendrank.settings import DEFAULTS, NarrationRule, NarrationSettings
from lendrank.sources.scratch import materialize
from lendrank.sources.small import single_row_df

_RULES_PER_COLUMN = 63


class RuleBitmask:
    """Stores one match bit per rule and transaction, so several rule lists and reports can share one narration scan.

    A function that takes `bitmask` expects a ledger that `replace_narrations` has encoded with all the rules it uses.
    """

    def __init__(self, rules: Iterable[NarrationRule]):
        self._places = {
            rule: (
                f"_marks_{index // _RULES_PER_COLUMN}",
                1 << (index % _RULES_PER_COLUMN),
            )
            for index, rule in enumerate(dict.fromkeys(rules))
        }

    def replace_narrations(self, ledger: DataFrame) -> DataFrame:
        """Return the ledger with `narration_raw` replaced by the bitmask columns."""
        columns: dict[str, Column] = {}
        for rule, (column, bit) in self._places.items():
            match_bit = F.when(_matches_rule(rule), bit).otherwise(0)
            columns[column] = (
                columns[column].bitwiseOR(match_bit) if column in columns else match_bit
            )
        return (
            _with_upper_case(ledger)
            .withColumns(columns)
            .drop("_upper", "narration_raw")
        )

    def matches(self, rule: NarrationRule) -> Column:
        """Return whether the rule's bit is set in an encoded row."""
        column, bit = self._places[rule]
        return F.col(column).bitwiseAND(bit) != 0


def classify_narrations(
    ledger: DataFrame,
    settings: NarrationSettings = DEFAULTS.narration,
    bitmask: RuleBitmask | None = None,
) -> DataFrame:
    """Add `predicted_category`: the category of the first rule that matches `narration_raw`, or the fallback."""
    df, is_match = _prepare_rule_matcher(ledger, bitmask)
    category = case_when(
        ((is_match(rule), rule.category) for rule in settings.rules), settings.fallback
    )
    return df.withColumn("predicted_category", prevent_filter_pushdown(category)).drop(
        "_upper"
    )


def list_categories(settings: NarrationSettings) -> list[str]:
    """Return the standard categories, followed by any custom ones from the rules or the fallback."""
    return list(
        dict.fromkeys(
            [
                *CATEGORIES,
                *(rule.category for rule in settings.rules),
                settings.fallback,
            ]
        )
    )


def count_label_pairs(classified: DataFrame) -> DataFrame:
    """Count rows per true and predicted category, materialized for `compute_accuracy` and `compute_confusion_matrix`."""
    return materialize(
        classified.groupBy("true_category", "predicted_category").agg(
            F.count("*").alias("n_rows")
        )
    )


def compute_accuracy(counts: DataFrame) -> DataFrame:
    """Compute recall per true label and overall accuracy. Unlabelled rows count as incorrect in the overall figure."""
    label = F.col("true_category")
    totals = [
        coalesce_zero(F.sum("n_rows")).alias("n_rows"),
        sum_where(label == F.col("predicted_category"), "n_rows").alias("n_correct"),
    ]
    per_label = (
        counts.filter(label.isNotNull())
        .groupBy(label)
        .agg(F.lit("category").alias("scope"), *totals)
    )
    overall = counts.agg(
        F.lit("overall").alias("scope"), F.lit("all").alias("true_category"), *totals
    )
    return overall.unionByName(per_label).withColumn(
        "accuracy", safe_divide(F.col("n_correct"), F.col("n_rows"))
    )


def compute_confusion_matrix(
    counts: DataFrame, settings: NarrationSettings = DEFAULTS.narration
) -> DataFrame:
    """Return one row per true label, with an `as_<category>` count for every category, even if never predicted."""
    category_counts = (
        sum_where(F.col("predicted_category") == category, "n_rows").alias(
            f"as_{category}"
        )
        for category in list_categories(settings)
    )
    return (
        counts.filter(F.col("true_category").isNotNull())
        .groupBy("true_category")
        .agg(*category_counts)
    )


def audit_rules(
    ledger: DataFrame,
    settings: NarrationSettings = DEFAULTS.narration,
    bitmask: RuleBitmask | None = None,
) -> DataFrame:
    """Count each rule's matches, first matches, shadowed matches and errors. The fallback counts as the last rule."""
    df, is_match = _prepare_rule_matcher(ledger, bitmask)
    flags = {
        f"matches_{rule_no}": is_true(is_match(rule))
        for rule_no, rule in enumerate(settings.rules, 1)
    }
    match_counts = (
        df.withColumns(flags).groupBy(*flags, "true_category", "direction").count()
    )
    # Add a placeholder row so that every rule appears in the output even if the ledger is empty.
    match_counts = match_counts.unionByName(
        single_row_df(ledger.sparkSession), allowMissingColumns=True
    )

    categories = array_literal(
        [*(rule.category for rule in settings.rules), settings.fallback]
    )
    matches = F.array(*flags, ~F.array_contains(F.array(F.lit(False), *flags), True))
    rule_results = match_counts.select(
        "true_category",
        "direction",
        "count",
        F.array_position(matches, True).alias("winner"),
        F.posexplode(matches).alias("place", "matched"),
    ).withColumns(
        {"rule_no": F.col("place") + 1, "category": F.get(categories, "place")}
    )

    matched = F.col("matched")
    is_first_match = F.col("rule_no") == F.col("winner")
    opposite_direction = F.when(
        F.col("category").isin(*CREDIT_CATEGORIES), "debit"
    ).otherwise("credit")
    return rule_results.groupBy("rule_no", "category").agg(
        sum_where(matched, "count").alias("matched_rows"),
        sum_where(is_first_match, "count").alias("won_rows"),
        sum_where(matched & ~is_first_match, "count").alias("shadowed_rows"),
        sum_where(
            is_first_match & (F.col("true_category") != F.col("category")), "count"
        ).alias("wrong_label_rows"),
        sum_where(
            is_first_match & (F.col("direction") == opposite_direction), "count"
        ).alias("wrong_direction_rows"),
    )


def _prepare_rule_matcher(
    ledger: DataFrame, bitmask: RuleBitmask | None
) -> tuple[DataFrame, Callable[[NarrationRule], Column]]:
    return (
        (_with_upper_case(ledger), _matches_rule)
        if bitmask is None
        else (ledger, bitmask.matches)
    )


def _with_upper_case(ledger: DataFrame) -> DataFrame:
    """Add `_upper`. Upper-casing once and testing for substrings is ten times as fast as case-insensitive regexes."""
    return ledger.withColumn("_upper", F.upper("narration_raw"))


def _matches_rule(rule: NarrationRule) -> Column:
    """Prefilter by substring, then confirm on the original text, since upper-casing can expand a letter into several."""
    upper = F.col("_upper")
    text = F.col("narration_raw")
    matchers = (
        (rule.anywhere, contains_term),
        (rule.words, contains_word),
        (rule.before_digit, contains_before_digit),
    )
    has_term = any_of(
        [
            *(
                upper.contains(term.upper()) & matcher(text, term)
                for terms, matcher in matchers
                for term in terms
            ),
            *(text.rlike(f"(?iU){pattern}") for pattern in rule.patterns),
        ]
    )
    return (
        has_term
        if rule.direction is None
        else (F.col("direction") == rule.direction) & has_term
    )
