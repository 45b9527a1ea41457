"""Model explainability: exact per-customer SHAP values and summaries derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import array_literal
from lendrank.models.inputs import INCOME, INTENT
from lendrank.models.saved import SavedModel
from lendrank.operators.ranking import is_in_top_quintile
from lendrank.sources.scratch import repartition_by_row_count

DRIVER_COLUMNS = {INCOME: "affordability_drivers", INTENT: "intent_drivers"}
NUM_TOP_DRIVERS = 4
_DISPLAY_DECIMALS = 4
_CUSTOMERS_PER_TASK = 2_000


def compute_feature_contributions(
    features_df: DataFrame, model: SavedModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per customer and feature. A customer's contributions plus `base_value` equal the model output."""
    shap_df = _compute_shap_values(features_df, model, keep)
    return shap_df.select(
        "*", F.posexplode_outer("shares").alias("place", "contribution")
    ).select(
        "customer_id",
        F.lit(model.name).alias("model_name"),
        F.get(array_literal(model.inputs), "place").alias("feature"),
        "contribution",
        F.lit(model.base_value).alias("base_value"),
        *keep,
    )


def compute_feature_importance(features_df: DataFrame, model: SavedModel) -> DataFrame:
    """Rank features by mean absolute SHAP value over the given customers, in descending order."""
    mean_abs_shap = F.array(
        *(F.avg(F.abs(F.col("shares")[i])) for i in range(len(model.inputs)))
    )
    importance_df = (
        _compute_shap_values(features_df, model)
        .agg(F.count("*").alias("sample_size"), mean_abs_shap.alias("means"))
        .select(
            "sample_size",
            F.posexplode(_sort_by_magnitude(F.col("means"), model)).alias(
                "place", "entry"
            ),
        )
    )
    return importance_df.select(
        F.lit(model.name).alias("model_name"),
        "entry.feature",
        "entry.label",
        F.col("entry.value").alias("mean_abs_contribution"),
        (F.col("place") + 1).alias("importance_rank"),
        "sample_size",
    )


def get_top_drivers(
    features_df: DataFrame, model: SavedModel, top_n: int = NUM_TOP_DRIVERS
) -> DataFrame:
    """Return each customer's top features by absolute SHAP value.

    Order and direction are computed before rounding. Ties are broken by the model's feature order.
    """

    def format_driver(entry: Column) -> Column:
        return F.struct(
            entry["feature"].alias("feature"),
            entry["label"].alias("label"),
            F.round(entry["value"], _DISPLAY_DECIMALS).alias("shap"),
            F.when(entry["value"] >= 0, "positive")
            .otherwise("negative")
            .alias("direction"),
        )

    drivers = F.transform(
        F.slice(_sort_by_magnitude(F.col("shares"), model), 1, top_n), format_driver
    )
    return _compute_shap_values(features_df, model).select(
        "customer_id", drivers.alias(DRIVER_COLUMNS[model.name])
    )


def merge_explanations(
    income_drivers_df: DataFrame, intent_drivers_df: DataFrame
) -> DataFrame:
    """Full outer join both models' drivers by customer, filling missing driver lists with empty arrays."""
    joined_df = income_drivers_df.join(intent_drivers_df, "customer_id", "full")
    return joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in DRIVER_COLUMNS.values()}
    )


def explode_drivers(explanations_df: DataFrame) -> DataFrame:
    """Flatten nested explanations to one row per driver, with its 1-based position in the list."""
    return (
        explanations_df.unpivot(
            "customer_id", list(DRIVER_COLUMNS.values()), "driver_list", "entries"
        )
        .select(
            "customer_id",
            "driver_list",
            F.posexplode("entries").alias("place", "entry"),
        )
        .select(
            "customer_id",
            "driver_list",
            (F.col("place") + 1).alias("driver_no"),
            "entry.feature",
            "entry.label",
            F.col("entry.shap").alias("contribution"),
            "entry.direction",
        )
    )


def get_top_negative_drivers(
    leads_df: DataFrame, explanations_df: DataFrame
) -> DataFrame:
    """Return each model's most negative listed driver, if any, for leads outside the top quintile."""
    lower_ranked_df = leads_df.filter(
        ~is_in_top_quintile(F.col("rank"), leads_df.count())
    ).join(explanations_df, "customer_id", "left")
    columns = []
    for name in DRIVER_COLUMNS.values():
        top_negative = F.get(
            F.filter(name, lambda entry: entry["direction"] == "negative"), 0
        )
        prefix = name.removesuffix("_drivers")
        columns += top_negative["feature"].alias(f"{prefix}_obstacle"), top_negative[
            "shap"
        ].alias(f"{prefix}_effect")
    return lower_ranked_df.select("customer_id", "rank", *columns)


def _sort_by_magnitude(values: Column, model: SavedModel) -> Column:
    """Pair each value with its feature name and label, then sort by descending magnitude and model feature order."""
    input_indices = array_literal(
        [model.inputs.index(feature.name) for feature in model.features], "int"
    )
    names = array_literal([feature.name for feature in model.features])
    labels = array_literal([feature.label for feature in model.features])

    def build_entry(input_idx: Column, feature_idx: Column) -> Column:
        return F.struct(
            (-F.abs(values[input_idx])).alias("order"),
            feature_idx.alias("listed_at"),
            names[feature_idx].alias("feature"),
            labels[feature_idx].alias("label"),
            values[input_idx].alias("value"),
        )

    return F.sort_array(F.transform(input_indices, build_entry))


def _compute_shap_values(
    features_df: DataFrame, model: SavedModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's SHAP values in the `shares` array column."""
    input_df = repartition_by_row_count(
        features_df.select("customer_id", *keep, *model.source_columns),
        _CUSTOMERS_PER_TASK,
    )
    return input_df.select("customer_id", *keep, model.contributions().alias("shares"))
