"""Exact model evaluation metrics. Classification labels are 0 or 1; unlabelled rows are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import case_when
from lendrank.functions.numeric import (
    ceil_div,
    coalesce_zero,
    safe_divide,
    safe_divide_or_zero,
    sum_where,
)
from lendrank.operators.ordering import with_position, with_running_total
from lendrank.operators.ranking import ranking_order
from lendrank.schemas import OCCUPATIONS
from lendrank.sources.scratch import materialize
from lendrank.sources.small import single_row_df

_INTEGRAL_DECIMAL_TYPE = "decimal(19,0)"


def compute_regression_metrics(
    df: DataFrame, actual_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with MAE, MAPE (over non-zero actuals) and R squared."""
    error = F.col(prediction_col) - F.col(actual_col)
    return df.filter(F.col(actual_col).isNotNull()).agg(
        F.count("*").alias("n_customers"),
        F.avg(F.abs(error)).alias("mae"),
        (100 * F.avg(F.abs(safe_divide(error, F.col(actual_col))))).alias("mape_pct"),
        (1 - safe_divide(F.avg(error * error), F.var_pop(actual_col))).alias(
            "r_squared"
        ),
    )


def compute_roc_auc(
    df: DataFrame, label_col: str, score_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC per group: the fraction of positive-negative pairs that are ranked correctly.

    Uses the Mann-Whitney U statistic to avoid a cross join. Each positive counts 1 for every negative with a lower
    score and 0.5 for every negative with the same score.
    """
    counts_by_score = (
        _filter_labelled(df, label_col)
        .groupBy(*groups, score_col)
        .agg(
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.count_if(F.col(label_col) == 0).alias("negatives"),
        )
    )
    doubled_u_per_positive = 2 * F.col("running_total") - F.col("negatives")
    doubled_u = F.sum(
        F.col("positives").cast(_INTEGRAL_DECIMAL_TYPE)
        * doubled_u_per_positive.cast(_INTEGRAL_DECIMAL_TYPE)
    )
    return (
        with_running_total(counts_by_score, "negatives", [score_col], groups)
        .groupBy(*groups)
        .agg(
            coalesce_zero(F.sum("positives")).alias("n_positive"),
            coalesce_zero(F.sum("negatives")).alias("n_negative"),
            safe_divide(doubled_u, 2.0 * F.sum("positives") * F.sum("negatives")).alias(
                "auc"
            ),
        )
    )


def compute_roc_auc_by_occupation(
    df: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute ROC AUC for 'all', each standard occupation and 'other'. Empty segments still get a row."""
    occupation = F.col("occupation_type")
    occupation_segment = case_when(
        [(occupation.isin(*OCCUPATIONS), occupation)], "other"
    )
    segmented = df.withColumn(
        "segment", F.explode(F.array(F.lit("all"), occupation_segment))
    )
    auc_by_segment = compute_roc_auc(segmented, label_col, score_col, ["segment"])
    segments = single_row_df(df.sparkSession).select(
        F.explode(F.lit(["all", *OCCUPATIONS, "other"])).alias("segment")
    )
    return segments.join(auc_by_segment, "segment", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def compute_precision_recall(
    df: DataFrame, label_col: str, score_col: str, thresholds_pct: Sequence[int] = (50,)
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per threshold. Scores at or above the threshold predict 1."""
    is_positive = F.col(label_col) == 1
    confusion_matrices = []
    for threshold_pct in thresholds_pct:
        predicted_positive = F.col(score_col) >= threshold_pct / 100
        confusion_matrices.append(
            F.struct(
                F.lit(threshold_pct).alias("threshold_pct"),
                F.count_if(predicted_positive & is_positive).alias("true_positives"),
                F.count_if(predicted_positive & ~is_positive).alias("false_positives"),
                F.count_if(~predicted_positive & is_positive).alias("false_negatives"),
                F.count_if(~predicted_positive & ~is_positive).alias("true_negatives"),
            )
        )
    true_positives = F.col("true_positives")
    return (
        _filter_labelled(df, label_col)
        .agg(F.array(*confusion_matrices).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn(
            "precision",
            safe_divide_or_zero(
                true_positives, true_positives + F.col("false_positives")
            ),
        )
        .withColumn(
            "recall",
            safe_divide_or_zero(
                true_positives, true_positives + F.col("false_negatives")
            ),
        )
    )


def compute_precision_at_k(
    df: DataFrame,
    label_col: str,
    score_col: str,
    percents: Sequence[int] = (10, 20, 30),
) -> DataFrame:
    """Compute precision in the top k percent of rows by score, along with the overall base rate."""
    ranked = with_position(
        materialize(
            _filter_labelled(df, label_col).select("customer_id", label_col, score_col)
        ),
        ranking_order(score_col),
    )
    return summarize_top_percents(ranked, percents, [label_col]).select(
        "top_pct",
        F.col("slice_size").alias("n_customers"),
        F.col(f"{label_col}.rate").alias("precision_at_k"),
        F.col(f"{label_col}.overall_rate").alias("base_rate"),
    )


def compute_calibration(
    df: DataFrame, label_col: str, score_col: str, num_buckets: int = 10
) -> DataFrame:
    """Compute the mean predicted probability, observed rate and Brier score per equal-width probability bucket."""
    bucket = F.least(
        F.floor(num_buckets * F.col(score_col)), F.lit(num_buckets - 1)
    ).cast("int")
    return (
        _filter_labelled(df, label_col)
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.count("*").alias("n_customers"),
            F.avg(score_col).alias("mean_probability"),
            F.avg(label_col).alias("application_rate"),
            F.avg((F.col(score_col) - F.col(label_col)) ** 2).alias("brier_score"),
        )
    )


def summarize_top_percents(
    ranked: DataFrame, percents: Sequence[int], flag_cols: Sequence[str]
) -> DataFrame:
    """Summarize the top `top_pct` percent of rows, rounded down. Requires `position` and `population` columns.

    Returns one row per percent, even for an empty slice, with `slice_size`, `population_size` and a struct per flag:
    `hits` counts values equal to 1, `rate` is the mean of non-null values, and `overall_*` is the same over all rows.
    """
    aggs = {"size": F.count("*")}
    for flag in flag_cols:
        aggs |= {
            f"{flag}_hits": F.count_if(F.col(flag) == 1),
            f"{flag}_sum": F.sum(flag),
            f"{flag}_n": F.count(flag),
        }
    percentile_bucket = ceil_div(100 * F.col("position"), F.col("population")).alias(
        "narrowest_slice"
    )
    bucket_totals = ranked.groupBy(percentile_bucket).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    totals = (
        bucket_totals.unionByName(
            single_row_df(ranked.sparkSession), allowMissingColumns=True
        )
        .withColumn("top_pct", F.explode(F.lit(list(percents))))
        .groupBy("top_pct")
        .agg(
            *(
                sum_where(F.col("narrowest_slice") <= F.col("top_pct"), name).alias(
                    name
                )
                for name in aggs
            ),
            *(coalesce_zero(F.sum(name)).alias(f"all_{name}") for name in aggs),
        )
    )
    flag_stats = (
        F.struct(
            F.col(f"{flag}_hits").alias("hits"),
            safe_divide(F.col(f"{flag}_sum"), F.col(f"{flag}_n")).alias("rate"),
            F.col(f"all_{flag}_hits").alias("overall_hits"),
            safe_divide(F.col(f"all_{flag}_sum"), F.col(f"all_{flag}_n")).alias(
                "overall_rate"
            ),
        ).alias(flag)
        for flag in flag_cols
    )
    sizes = F.col("size").alias("slice_size"), F.col("all_size").alias(
        "population_size"
    )
    return totals.select("top_pct", *sizes, *flag_stats).orderBy("top_pct")


def _filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    return df.filter(F.col(label_col).isin(0, 1))
