"""Corpus table readers, and the id and text normalization shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendrank.sources import files

_ROW_GROUP_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across all cores if it is too small for Parquet to split."""
    df = read_table(spark, data_dir, name)
    is_small = (
        files.get_size_bytes(spark, f"{data_dir}/{name}.parquet") <= _ROW_GROUP_BYTES
    )
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small else df


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: Column) -> DataFrame:
    """Drop rows with a null id and keep the row with the largest `order_by` value for each id.

    The id column is checked for duplicates first, to avoid shuffling the other columns when ids are already unique.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if df.groupBy(F.col(id_column).alias("id")).count().filter("count > 1").isEmpty():
        return df
    top_row = F.max_by(F.struct("*"), order_by).alias("row")
    return df.groupBy(F.col(id_column).alias("id")).agg(top_row).select("row.*")


def select_texts_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one (`doc_id`, `text`) row per id. If an id has several texts, keep the one that sorts last."""
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return deduplicate_by_id(texts, "doc_id", F.col("text"))
