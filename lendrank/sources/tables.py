"""Read and write Parquet, CSV and JSON tables, enforcing a declared schema on every read."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lendrank.errors import MissingDataError, SchemaError, SettingsError
from lendrank.schemas import Table
from lendrank.session import get_shuffle_partitions
from lendrank.settings import TableSource
from lendrank.sources import files
from lendrank.sources.small import collect_bounded

log = logging.getLogger(__name__)

CSV_MULTILINE_CONF = "spark.lendrank.csvLineBreaks"
"""Set to false if no CSV field contains a line break, so that Spark can split a file across tasks."""

_MAX_LOGGED_REPORT_ROWS = 40
_MAX_JSON_LAYOUTS = 10_000
_BYTES_PER_TASK = 4 << 20
_SPARK_FILE_PREFIXES = ("part-", "_", ".")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that never occurs, an empty field is read as null and a quoted empty field as an empty string.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"nullValue": "\ufffe", "mode": "FAILFAST"}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Multiline CSV files are not splittable, so cap the number of records per file.
_CSV_WRITE_OPTIONS = _CSV_OPTIONS | _TIMESTAMP_OPTIONS | {"maxRecordsPerFile": 250_000}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_WRITE_OPTIONS,
    "json": {"ignoreNullFields": False} | _TIMESTAMP_OPTIONS,
}
FORMATS = tuple(_WRITE_OPTIONS)

# A source type may be cast to a declared type in the same family.
_TYPE_FAMILIES = (
    NumericType,
    StringType,
    ArrayType,
    (DateType, TimestampType, TimestampNTZType),
)


@dataclass(frozen=True)
class Folder:
    """A folder with one file or subfolder per table, such as `customer_master.parquet` or `ranked_leads.csv`."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"
    sources: Sequence[TableSource] = ()

    def __post_init__(self) -> None:
        if self.table_format not in FORMATS:
            raise SettingsError(
                f"Unknown table format {self.table_format!r}; choose one of {', '.join(FORMATS)}."
            )

    def child(self, name: str) -> "Folder":
        """Return a `Folder` for the named subdirectory."""
        return replace(self, root=f"{self.root}/{name}")

    def path(self, table: Table, table_format: str | None = None) -> str:
        """Return the table's output path."""
        return f"{self.root}/{table.name}.{table_format or self.table_format}"

    def find(self, table: Table, table_format: str | None = None) -> str:
        """Resolve the table's path in the given format, or else in any format, trying this folder's default first.

        Without a format, the last candidate is the table name with no extension, as is common for Parquet datasets in
        a data lake. A path configured in `sources` overrides all other candidates.
        """
        if path := self._source(table).path:
            candidates = [
                path if path.startswith("/") or ":/" in path else f"{self.root}/{path}"
            ]
        elif table_format:
            candidates = [self.path(table, table_format)]
        else:
            formats = dict.fromkeys([self.table_format, *FORMATS])
            candidates = [
                *(self.path(table, fmt) for fmt in formats),
                f"{self.root}/{table.name}",
            ]
        for path in candidates:
            if files.exists(self.spark, path):
                return path
        raise MissingDataError(
            f"Table {table.name} is missing; looked for {', '.join(candidates)}."
        )

    def read(self, table: Table, table_format: str | None = None) -> DataFrame:
        """Read the table and conform it to its declared schema."""
        return read_table(
            self.spark, self.find(table, table_format), self.as_stored(table)
        )

    def as_stored(self, table: Table) -> Table:
        """Return the table definition with the column name mapping from `sources` applied."""
        column_mapping = self._source(table).columns
        if unknown_columns := sorted(column_mapping.keys() - set(table.columns)):
            raise SettingsError(
                f"Table {table.name} has no declared column {', '.join(unknown_columns)}."
            )
        return replace(table, stored_as=column_mapping)

    def write(
        self, table: Table, df: DataFrame, table_format: str | None = None
    ) -> None:
        """Write the table's declared columns, overwriting any previous output."""
        write_table(df.select(*table.columns), self.path(table, table_format))

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Write a metrics table as JSON under `reports` and log its first rows."""
        path = f"{self.root}/reports/{name}.json"
        write_table(metrics_df, path)
        if log.isEnabledFor(logging.INFO):
            lines = self.spark.read.text(path).take(_MAX_LOGGED_REPORT_ROWS)
            log.info("%s:\n%s", name, "\n".join(line.value for line in lines))

    def _source(self, table: Table) -> TableSource:
        return next(
            (source for source in self.sources if source.table == table.name),
            TableSource(table.name),
        )


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a file or directory, inferring the format from its extension and defaulting to Parquet."""
    if (
        files.exists(spark, f"{path}/_temporary")
        and files.get_completion_time(spark, path) is None
    ):
        raise MissingDataError(
            f"Table {table.name} is unfinished: the job that writes {path} has not completed."
        )
    reader = {"parquet": _read_parquet, "csv": _read_csv, "json": _read_json}[
        _infer_format(path)
    ]
    return reader(spark, path, table)


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a directory, inferring the format from its extension and defaulting to Parquet.

    Existing Spark output is overwritten. If the path contains any other files, the write fails and leaves them intact.
    """
    if non_spark_files := [
        name
        for name in files.list_names(df.sparkSession, path)
        if not name.startswith(_SPARK_FILE_PREFIXES)
    ]:
        raise SettingsError(
            f"Will not replace {path}: {non_spark_files[0]} was not written by Spark."
        )
    table_format = _infer_format(path)
    df.write.format(table_format).options(**_WRITE_OPTIONS[table_format]).mode(
        "overwrite"
    ).save(path)
    log.info("Wrote %s", path)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns such as ' Customer I.D.' to their plain form, `customer_id`."""
    return df.toDF(*map(_normalize_column_name, df.columns))


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns in order. Missing columns raise an error instead of being null-filled."""
    if df.schema == table.schema and not table.stored_as:
        return df
    df = normalize_columns(df)
    df = df.select(*_resolve_column_names(df.columns, table).values()).toDF(
        *table.columns
    )
    for field in table.schema:
        source_type = df.schema[field.name].dataType
        if not _is_compatible_type(source_type, field.dataType):
            raise SchemaError(
                f"Column {field.name} of {table.name} is {source_type.simpleString()}, "
                f"but must be {field.dataType.simpleString()}."
            )
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in table.schema)
    )


def _normalize_column_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_").replace(".", "")


def _resolve_column_names(
    source_columns: Sequence[str], table: Table
) -> dict[str, str]:
    """Map each declared column to its name in the source file."""
    by_normalized_name = {_normalize_column_name(name): name for name in source_columns}
    matches_by_column = {
        column: [
            by_normalized_name[name]
            for name in map(_normalize_column_name, table.spellings(column))
            if name in by_normalized_name
        ]
        for column in table.columns
    }
    if missing := [
        table.spellings(column)[0]
        for column, matches in matches_by_column.items()
        if not matches
    ]:
        raise SchemaError(
            f"Table {table.name} lacks the column(s) {', '.join(missing)}."
        )
    return {column: matches[0] for column, matches in matches_by_column.items()}


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    same_family = any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in _TYPE_FAMILIES
    )
    return same_family or source_type == target_type


def _infer_format(path: str) -> str:
    extension = path.rstrip("/").rpartition(".")[2]
    return extension if extension in FORMATS else "parquet"


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet, skipping the schema inference job if a file footer already has the declared names and types."""
    source_types = {
        field.name: field.type for field in files.read_parquet_schema(spark, path) or ()
    }
    matches_schema = all(
        source_types.get(field.name) == field.type
        for field in to_arrow_schema(table.schema)
    )
    reader = (
        spark.read.schema(table.schema)
        if matches_schema and not table.stored_as
        else spark.read
    )
    return conform_to_schema(reader.parquet(path), table)


def _read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV using the header's column order and the declared types. All files must have the same header."""
    is_multiline = spark.conf.get(CSV_MULTILINE_CONF, "true").lower() != "false"
    options = _CSV_READ_OPTIONS | {"multiLine": is_multiline}
    header = spark.read.options(**options).csv(path).columns
    types = {
        alias: table.schema[column].dataType
        for column, alias in _resolve_column_names(header, table).items()
    }
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )
    df = conform_to_schema(
        spark.read.options(**options).schema(schema).csv(path, enforceSchema=False),
        table,
    )
    return _repartition_large_files(df, path) if is_multiline else df


def _read_json(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read JSON Lines or JSON array files, detecting the layout from the first character.

    Records may omit null fields, but every declared column must appear at least once in each file that has records.
    Validating this takes an extra pass over the data.
    """
    first_chars = (
        files.read_first_character(spark, uri)
        for uri in spark.read.text(path).inputFiles()
    )
    is_array = next(filter(None, first_chars), "") == "["
    options = {"multiLine": is_array, "mode": "FAILFAST"}

    variant_df = spark.read.options(**options, singleVariantColumn="record").json(path)
    record_array = F.coalesce(
        F.col("record").try_cast("array<variant>"), F.array("record")
    )
    field_names = F.flatten(
        F.transform(
            record_array, lambda record: F.map_keys(record.cast("map<string, variant>"))
        )
    )
    fields_df = variant_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.explode_outer(field_names).alias("name"),
    )
    field_sets = (
        fields_df.groupBy("file")
        .agg(F.sort_array(F.collect_set("name")))
        .drop("file")
        .distinct()
    )
    field_sets = collect_bounded(
        field_sets, _MAX_JSON_LAYOUTS, "sets of JSON field names"
    )[0].to_pylist()
    mappings = [
        _resolve_column_names(field_set, table) for field_set in field_sets
    ] or [{column: column for column in table.columns}]

    alias_map = {
        alias: column for mapping in mappings for column, alias in mapping.items()
    }
    schema = StructType(
        [
            StructField(alias, table.schema[column].dataType)
            for alias, column in alias_map.items()
        ]
    )
    df = spark.read.options(**options).schema(schema).json(path)
    alias_groups = (
        [f"`{alias}`" for alias, target in alias_map.items() if target == column]
        for column in table.columns
    )
    df = df.select(*(F.coalesce(*aliases) for aliases in alias_groups)).toDF(
        *table.columns
    )
    return _repartition_large_files(df, path) if is_array else df


def _repartition_large_files(df: DataFrame, path: str) -> DataFrame:
    """Repartition data read from a few large, non-splittable files to increase downstream parallelism."""
    spark = df.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_partitions = min(
        files.get_size_bytes(spark, path) // _BYTES_PER_TASK, max_partitions
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * len(df.inputFiles()) > 0
        else df
    )
