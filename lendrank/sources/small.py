"""Transfer small tables, such as rules and models, between Spark and the driver with an explicit size limit."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendrank.errors import SizeLimitError


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table. Raises `SizeLimitError` above `max_rows` rather than truncating."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise SizeLimitError(
            f"Found more than {max_rows:,} {description}, which is more than this job holds in memory."
        )
    return arrow_table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers and gives Spark exact size statistics."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, used to preserve a report's fixed rows on empty input."""
    return spark.range(1, numPartitions=1).select()
