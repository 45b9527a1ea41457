"""A challenger model for the narration rules: naive Bayes trained on the tokens of hand-labelled narrations.

Naive Bayes trains on token counts in a single pass, which matters when the training set is the whole ledger.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.errors import ModelError
from lendrank.functions.logic import array_literal
from lendrank.operators.encoding import encode_category
from lendrank.operators.sampling import in_rough_holdout
from lendrank.settings import DEFAULTS, ModelLimits
from lendrank.sources.scratch import materialize
from lendrank.sources.small import collect_bounded

_NUM_HASH_FEATURES = 1 << 16
# Most hash buckets are empty. Low smoothing keeps them from outweighing the few tokens of a rare category.
_SMOOTHING = 0.001


def compare_rules_with_classifier(
    classified_df: DataFrame, seed: int, limits: ModelLimits = DEFAULTS.limits
) -> DataFrame:
    """Return each transaction's rule-based and learned categories. Holdout labels are excluded from training."""
    is_labelled = F.col("true_category").isNotNull()
    letters_only = F.lower(
        F.regexp_replace(F.coalesce("narration_raw", F.lit("")), r"[^\p{L}\p{M}]+", " ")
    )
    transactions_df = materialize(
        classified_df.select(
            "transaction_id",
            "true_category",
            F.col("predicted_category").alias("rule_category"),
            (is_labelled & in_rough_holdout("transaction_id", seed)).alias(
                "is_holdout"
            ),
            F.trim(letters_only).alias("wording"),
        ).distinct()
    )
    # Narrations repeat heavily once serial numbers are stripped, so collapse duplicates into weighted examples.
    train_df = transactions_df.filter(is_labelled & ~F.col("is_holdout"))
    examples_df = materialize(train_df.groupBy("wording", "true_category").count())
    labels_df = examples_df.select("true_category").distinct()
    labels = collect_bounded(
        labels_df, limits.narration_labels, "labels (see limits.narration_labels)"
    )
    labels = sorted(labels[0].to_pylist())
    if not labels:
        raise ModelError(
            "Cannot train the narration classifier: no labelled transaction is left to learn from."
        )

    words = F.split("wording", " ")
    classifier = Pipeline(
        stages=[
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            NaiveBayes(
                weightCol="count",
                smoothing=_SMOOTHING,
                probabilityCol="",
                rawPredictionCol="",
            ),
        ]
    ).fit(
        examples_df.withColumns(
            {"words": words, "label": encode_category(F.col("true_category"), labels)}
        )
    )
    learned_category = F.get(array_literal(labels), F.col("prediction").cast("int"))
    return classifier.transform(transactions_df.withColumn("words", words)).select(
        "transaction_id",
        "true_category",
        "rule_category",
        "is_holdout",
        learned_category.alias("learned_category"),
    )


def evaluate_holdout(comparison_df: DataFrame) -> DataFrame:
    """Return one row with rule and classifier accuracy on the holdout from `compare_rules_with_classifier`."""
    accuracies = (
        F.avg(
            (F.col(f"{source}_category") == F.col("true_category")).cast("int")
        ).alias(f"{source}_accuracy")
        for source in ("rule", "learned")
    )
    return comparison_df.filter("is_holdout").agg(
        F.count("*").alias("n_transactions"), *accuracies
    )
