"""Queries that evaluate and tune the narration classification rules."""

from pyspark.sql import DataFrame, SparkSession

from lendrank import schemas
from lendrank.operators import narration, rule_tuning
from lendrank.plans import training
from lendrank.plans.book import LeadBook
from lendrank.plans.workspace import Source, Workspace


def narration_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rules' overall accuracy and per-label recall against the ground-truth labels."""
    return narration.compute_accuracy(
        narration.count_label_pairs(LeadBook(spark, source).classified_ledger)
    )


def narration_confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions by ground-truth label and predicted category."""
    book = LeadBook(spark, source)
    return narration.compute_confusion_matrix(
        narration.count_label_pairs(book.classified_ledger), book.settings.narration
    )


def narration_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each rule matches, is shadowed by an earlier rule, or conflicts with the label or direction."""
    book = LeadBook(spark, source)
    return narration.audit_rules(book.ledger, book.settings.narration)


def misread_narration_templates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 20 most frequent misclassified narration templates per label."""
    return rule_tuning.find_misclassified_templates(
        LeadBook(spark, source).classified_ledger
    )


def draft_rule_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the category changes, fixes and regressions that the analysts' draft rules would cause."""
    book = LeadBook(spark, source)
    draft_settings = rule_tuning.prepend_draft_rules(
        book.settings.narration, book.inputs.read(schemas.DRAFT_RULES)
    )
    return rule_tuning.summarize_draft_impact(
        rule_tuning.count_category_transitions(
            book.ledger, book.settings.narration, draft_settings
        )
    )


def grow_narration_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Greedily select up to 10 new keywords, each correcting the most rows still in the fallback category."""
    book = LeadBook(spark, source)
    return rule_tuning.learn_keyword_rules(
        book.classified_ledger, book.settings.narration.fallback
    )


def train_narration_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Train a classifier on the ground-truth labels and return each transaction's rule and model categories."""
    workspace = Workspace.scratch(spark, source)
    training.train_narration_classifier(workspace)
    return workspace.outputs.read(training.LEARNED_CATEGORIES)
