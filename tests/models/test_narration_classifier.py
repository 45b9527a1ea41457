import re

import pytest

from lendrank import schemas
from lendrank.errors import ModelError, SizeLimitError
from lendrank.models.narration_classifier import (
    compare_rules_with_classifier,
    evaluate_holdout,
)
from lendrank.operators.narration import classify_narrations
from lendrank.plans.book import LeadBook
from lendrank.queries.narrations import train_narration_classifier
from lendrank.settings import ModelLimits
from lendrank.sources.scratch import ROWS_PER_TASK_CONF
from lendrank.sources.tables import Folder
from tests.support import configured, stored_plans, table_of


def test_classifier_outperforms_rules_on_holdout(spark, small_dir):
    comparison_df = train_narration_classifier(spark, small_dir)
    assert (
        comparison_df.count()
        == LeadBook(spark, small_dir).ledger.select("transaction_id").distinct().count()
    )
    holdout_size, rule_accuracy, learned_accuracy = evaluate_holdout(
        comparison_df
    ).first()
    assert (
        0.17
        <= holdout_size / comparison_df.filter("true_category IS NOT NULL").count()
        <= 0.23
    )
    assert comparison_df.filter("is_holdout AND true_category IS NULL").isEmpty()
    assert learned_accuracy > rule_accuracy + 0.03


def test_unlabelled_ledger_raises_model_error(spark):
    with pytest.raises(ModelError, match="no labelled transaction"):
        compare_rules_with_classifier(
            classify_narrations(
                table_of(spark, schemas.LEDGER, [{"transaction_id": "t"}])
            ),
            42,
        )


def test_trains_on_150_labels_unless_label_limit_is_lower(spark):
    labels = [first + second for first in "abcdefghij" for second in "klmnopqrstuvwxy"]
    records = (
        {
            "transaction_id": str(i),
            "narration_raw": f"{label} {label * 2}",
            "true_category": label,
        }
        for i, label in enumerate(labels * 10)
    )
    ledger = classify_narrations(table_of(spark, schemas.LEDGER, records))
    assert (
        evaluate_holdout(compare_rules_with_classifier(ledger, 42))
        .first()
        .learned_accuracy
        == 1
    )
    with pytest.raises(SizeLimitError, match="limits.narration_labels"):
        compare_rules_with_classifier(ledger, 42, ModelLimits(narration_labels=149))


def test_deduplication_partition_count_scales_with_ledger_size(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    records = [
        {"transaction_id": f"T{i}", "narration_raw": "SAL", "true_category": "salary"}
        for i in range(num_partitions)
    ]
    Folder(spark, str(tmp_path)).write(
        schemas.LEDGER, table_of(spark, schemas.LEDGER, records * 2)
    )
    with configured(spark, {ROWS_PER_TASK_CONF: "2"}), stored_plans(spark) as plans:
        assert (
            train_narration_classifier(spark, str(tmp_path)).count() == num_partitions
        )
    assert re.findall(
        r"Exchange hashpartitioning\(transaction_id#\d+, (\d+)\)", plans[0]
    ) == [str(num_partitions)]
    assert "Aggregate" not in plans[0].partition("Exchange ")[2]
