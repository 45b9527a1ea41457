"""Stream Parquet files from a landing directory, enforcing the declared schema on every file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendrank import schemas
from lendrank.functions.logic import case_when
from lendrank.schemas import Table

# Spark reads a column missing from a file as null unless the schema specifies a default. These sentinel defaults never
# occur in real records, so they distinguish a missing column from a null value.
_MISSING_COLUMN_SENTINELS = {
    schemas.TEXT: "'\ufffe\uffff'",
    schemas.INT: "-2147483587",
    schemas.LONG: "-9223372036854775783L",
    schemas.DOUBLE: "-1.2345678901E300D",
    schemas.MONEY: "-9182736455463728.19BD",
    schemas.DATE: "DATE '9876-05-04'",
    schemas.TIME: "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
    schemas.VECTOR: "array(-1.2345678E38F)",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: Table, max_files_per_batch: int
) -> DataFrame:
    """Stream the declared columns from files arriving anywhere under `landing_dir`.

    Each file may use any of a column's aliases. If a file lacks a column that the job uses, the query fails with an
    error naming the file and column, before any output is written for that micro-batch.
    """
    fields = [
        StructField(
            name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]},
        )
        for field in table.schema
        for name in table.spellings(field.name)
    ]
    reader = spark.readStream.schema(StructType(fields)).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    stream_df = reader.parquet(landing_dir, recursiveFileLookup=True)
    return stream_df.select(
        *(
            _resolve_column_aliases(table, field).alias(field.name)
            for field in table.schema
        )
    )


def _resolve_column_aliases(table: Table, field: StructField) -> Column:
    sentinel = F.expr(_MISSING_COLUMN_SENTINELS[field.dataType])
    alias_cols = [F.col(f"`{name}`") for name in table.spellings(field.name)]
    error_message = F.concat(
        F.col("_metadata.file_path"),
        F.lit(f" lacks the column {field.name} of {table.name}."),
    )
    return case_when(
        ((~col.eqNullSafe(sentinel), col) for col in alias_cols),
        F.raise_error(error_message),
    )
