"""Ordinal encoding of the intent model's categorical features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import array_literal
from lendrank.operators.joins import lookup_join
from lendrank.operators.ordering import with_position
from lendrank.sources.small import collect_bounded

CODE_SUFFIX = "_enc"
NULL_CATEGORY = "nan"


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's distinct values in code point order, and count customers per value."""
    counts = (
        df.unpivot([], list(columns), "column_name", "category")
        .fillna({"category": NULL_CATEGORY})
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_customers"))
    )
    return with_position(counts, ["category"], groups=["column_name"]).select(
        "column_name",
        "category",
        (F.col("position") - 1).cast("int").alias("code"),
        "n_customers",
    )


def collect_category_lists(
    codes: DataFrame, columns: Sequence[str], max_categories: int
) -> dict[str, list[str]]:
    """Collect each column's categories in code order, the format in which they are saved with a model."""
    sorted_rows = (
        collect_bounded(codes, max_categories, "categories (see limits.categories)")
        .sort_by("code")
        .to_pylist()
    )
    return {
        name: [row["category"] for row in sorted_rows if row["column_name"] == name]
        for name in columns
    }


def encode_category(value: Column, categories: Sequence[str | None]) -> Column:
    """Return the zero-based index of the value's first occurrence in `categories`, or -1 for an unseen value."""
    return (
        F.array_position(
            array_literal(categories), F.coalesce(value, F.lit(NULL_CATEGORY))
        )
        - 1
    ).cast("int")


def encode(df: DataFrame, categories: Mapping[str, Sequence[str | None]]) -> DataFrame:
    """Add `<column>_enc` for every column in `categories`."""
    encoded_columns = {
        name + CODE_SUFFIX: encode_category(F.col(name), values)
        for name, values in categories.items()
    }
    return df.withColumns(encoded_columns)


def encode_by_join(
    df: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like `encode`, but join to the output of `fit_category_codes`, so that cardinality is not limited."""
    for name in columns:
        column_codes = codes.filter(F.col("column_name") == name).select(
            F.col("category").alias("_category"), "code"
        )
        keyed = df.withColumn("_category", F.coalesce(name, F.lit(NULL_CATEGORY)))
        joined = lookup_join(
            keyed, column_codes, ["_category"], spread_by="customer_id", how="left"
        )
        df = joined.select(
            *df.columns, F.coalesce("code", F.lit(-1)).alias(name + CODE_SUFFIX)
        )
    return df
