"""Analyst tools for tuning narration rules: find misclassifications, evaluate draft rules and suggest keywords."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lendrank.functions.logic import array_literal
from lendrank.functions.numeric import sum_where
from lendrank.operators.narration import RuleBitmask, classify_narrations
from lendrank.schemas import INT, LONG, TEXT, struct
from lendrank.settings import NarrationRule, NarrationSettings
from lendrank.sources.scratch import materialize
from lendrank.sources.small import collect_bounded, create_local_df

MAX_DRAFT_RULES = 10_000
_ASCII_LOWERCASE = "abcdefghijklmnopqrstuvwxyz"
_LEARNED_RULES_SCHEMA = struct(
    round_no=INT, token=TEXT, category=TEXT, gain=LONG, rows_covered=LONG
)


def to_narration_template(narration: Column) -> Column:
    """Normalize a narration to a template: uppercase ASCII letters, mask numbers with '#' and collapse whitespace."""
    masked = F.regexp_replace(
        F.regexp_replace(F.coalesce(narration, F.lit("")), "[0-9]+", "#"),
        r"[ \t\r\n]+",
        " ",
    )
    return F.trim(F.translate(masked, _ASCII_LOWERCASE, _ASCII_LOWERCASE.upper()))


def find_misclassified_templates(
    classified: DataFrame, max_per_label: int = 20
) -> DataFrame:
    """Return the most frequent misclassified narration templates for each ground-truth label."""
    template_counts = (
        classified.filter(F.col("true_category") != F.col("predicted_category"))
        .groupBy(
            "true_category",
            "predicted_category",
            to_narration_template(F.col("narration_raw")).alias("template"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
    # A constant limit on the row number lets Spark apply the per-label limit in each task before the shuffle.
    window = Window.partitionBy("true_category").orderBy(
        F.desc("n_rows"), "template", "predicted_category"
    )
    top_n = template_counts.withColumn("list_no", F.row_number().over(window)).filter(
        F.col("list_no") <= max_per_label
    )
    return top_n.select(
        "true_category", "list_no", "template", "predicted_category", "n_rows"
    )


def prepend_draft_rules(
    settings: NarrationSettings, drafts: DataFrame
) -> NarrationSettings:
    """Return a copy of the settings with the draft keyword rules prepended in ascending `rule_id` order."""
    rows = (
        collect_bounded(drafts, MAX_DRAFT_RULES, "draft rules")
        .sort_by("rule_id")
        .to_pylist()
    )
    rules = (
        NarrationRule(
            row["category"], anywhere=(row["keyword"],), direction=row["direction"]
        )
        for row in rows
    )
    return replace(settings, rules=(*rules, *settings.rules))


def count_category_transitions(
    ledger: DataFrame,
    current: NarrationSettings,
    draft: NarrationSettings,
    bitmask: RuleBitmask | None = None,
) -> DataFrame:
    """Count rows by customer, ground-truth label, `current_category` and `draft_category` in a single pass."""
    for name, settings in (("current_category", current), ("draft_category", draft)):
        ledger = classify_narrations(ledger, settings, bitmask).withColumnRenamed(
            "predicted_category", name
        )
    grouped = ledger.groupBy(
        "current_category", "draft_category", "true_category", "customer_id"
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def summarize_draft_impact(transitions: DataFrame) -> DataFrame:
    """Count rows, customers, fixes and regressions per category pair in the output of `count_category_transitions`."""
    current = F.col("current_category")
    draft = F.col("draft_category")
    label = F.col("true_category")
    return transitions.groupBy(current, draft).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        sum_where((label == draft) & (label != current), "n_rows").alias("n_fixed"),
        sum_where((label != draft) & (label == current), "n_rows").alias("n_broken"),
    )


def learn_keyword_rules(
    classified: DataFrame, fallback: str, max_rules: int = 10
) -> DataFrame:
    """Greedily select the keywords that correct the most labelled rows currently assigned the fallback category.

    A keyword's gain is the number of rows it would fix minus the number it would break. Rows covered by a selected
    keyword are excluded from later iterations. The ledger is scanned once; iterations run on its aggregated token sets.
    """
    letters_only = F.upper(F.regexp_replace("narration_raw", "[^A-Za-z]+", " "))
    tokens = F.array_distinct(F.regexp_extract_all("letters", F.lit("[A-Z]{3,}"), 0))
    token_sets = materialize(
        classified.filter(
            F.col("true_category").isNotNull()
            & (F.col("predicted_category") == fallback)
        )
        .groupBy(letters_only.alias("letters"), "true_category")
        .count()
        .select(tokens.alias("tokens"), "true_category", "count")
    )
    rules: list[Row] = []
    while len(rules) < max_rules:
        is_covered = F.arrays_overlap(
            "tokens", array_literal([rule.token for rule in rules])
        )
        best = _find_best_keyword(token_sets.filter(~is_covered), fallback)
        if best is None:
            break
        rules.append(best)
    return create_local_df(
        classified.sparkSession,
        [(i, *rule) for i, rule in enumerate(rules, 1)],
        _LEARNED_RULES_SCHEMA,
    )


def _find_best_keyword(token_sets: DataFrame, fallback: str) -> Row | None:
    label = F.col("true_category")
    occurrences = token_sets.withColumn("token", F.explode("tokens"))
    label_counts = occurrences.groupBy("token", label).agg(F.sum("count").alias("n"))
    token_stats = label_counts.groupBy("token").agg(
        F.min(F.when(label != fallback, F.struct(-F.col("n"), label, "n"))).alias(
            "commonest"
        ),
        sum_where(label == fallback, "n").alias("broken"),
        F.sum("n").alias("rows_covered"),
    )
    candidates = token_stats.select(
        "token",
        F.col("commonest.true_category").alias("category"),
        (F.col("commonest.n") - F.col("broken")).alias("gain"),
        "rows_covered",
    )
    return candidates.filter(F.col("gain") > 0).orderBy(F.desc("gain"), "token").first()
