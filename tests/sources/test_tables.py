import gzip
import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendrank import schemas
from lendrank.errors import MissingDataError, SchemaError, SettingsError
from lendrank.settings import TableSource
from lendrank.sources import files
from lendrank.sources.tables import CSV_MULTILINE_CONF, FORMATS, Folder
from tests.support import assert_same_rows, configured, get_physical_plan, table_of

# Synthetic narrations covering edge cases that commonly break text formats.
NARRATIONS = [
    None,
    "",
    " padded ",
    'a,"b"',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#note",
    "किराया 🎂",
    "x" * 9000,
]


@pytest.mark.parametrize("table_format", FORMATS)
def test_round_trip_preserves_ledger_rows(spark, tmp_path, table_format):
    records = [
        {
            "transaction_id": f"#{i}",
            "txn_date": date(2024, 2, 29),
            "amount": Decimal("-0.05"),
            "narration_raw": text,
        }
        for i, text in enumerate(NARRATIONS)
    ]
    ledger_df = table_of(spark, schemas.LEDGER, records)
    folder = Folder(spark, str(tmp_path), table_format)
    folder.write(schemas.LEDGER, ledger_df)
    folder.write(schemas.LEDGER, ledger_df)
    assert_same_rows(folder.read(schemas.LEDGER), ledger_df)


@pytest.mark.parametrize("table_format", FORMATS)
def test_round_trip_preserves_microsecond_timestamps(spark, tmp_path, table_format):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 6, 30, 0, 0, 0, 1), None]
    events_df = table_of(
        spark,
        schemas.EVENTS,
        [{"event_id": "e", "event_time": ts} for ts in timestamps],
    )
    folder = Folder(spark, str(tmp_path), table_format)
    folder.write(schemas.EVENTS, events_df)
    assert_same_rows(folder.read(schemas.EVENTS), events_df)


def test_reads_csv_with_aliased_and_reordered_columns(spark, tmp_path):
    (tmp_path / "behavioral_log.csv").write_text(
        "Customer I.D., Event Id,Branch,timestamp,EVENT_TYPE,product_viewed,session_duration_seconds\n"
        "c,e,north,2025-01-02 03:04:05,app_login,none,20\n"
    )
    assert tuple(Folder(spark, str(tmp_path)).read(schemas.EVENTS).first()) == (
        ("e", "c", datetime(2025, 1, 2, 3, 4, 5), "app_login", "none", 20)
    )


def test_mismatched_csv_headers_raise_instead_of_swapping_columns(spark, tmp_path):
    (table_dir := tmp_path / "loan_outcomes.csv").mkdir()
    (table_dir / "a.csv").write_text(
        "customer_id,applied_flag,converted_flag,loan_type,application_amount\na,1,0,,\n"
    )
    (table_dir / "b.csv").write_text(
        "customer_id,converted_flag,applied_flag,loan_type,application_amount\nb,0,1,,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        Folder(spark, str(tmp_path)).read(schemas.OUTCOMES).select(
            "applied_flag"
        ).collect()


@pytest.mark.parametrize(
    "layout",
    [
        json.dumps,
        lambda rows: "\n" + json.dumps(rows, indent=4),
        lambda rows: "\n".join(map(json.dumps, rows)),
    ],
    ids=["array", "indented array", "lines"],
)
def test_reads_leads_from_json_array_or_json_lines(spark, tmp_path, layout):
    leads = [
        {"customer_id": "a", "rank": 1, "percentile": 50.0},
        {"customer_id": "b", "rank": 2, "applied_flag": 1},
    ]
    leads[0] = dict.fromkeys(schemas.RANKED_LEADS.columns) | leads[0]
    (tmp_path / "ranked_leads.json").write_text(layout(leads))
    actual_df = Folder(spark, str(tmp_path)).read(schemas.RANKED_LEADS)
    assert_same_rows(actual_df, table_of(spark, schemas.RANKED_LEADS, leads))


def test_reads_partitioned_dataset_without_extension_and_prunes_partitions(
    spark, tmp_path
):
    ledger_df = table_of(
        spark, schemas.LEDGER, ({"txn_date": date(2025, 6, day)} for day in (1, 2))
    )
    ledger_df.write.partitionBy("txn_date").parquet(
        str(tmp_path / "transaction_ledger")
    )
    actual_df = Folder(spark, str(tmp_path)).read(schemas.LEDGER)
    assert_same_rows(actual_df, ledger_df)
    assert "PartitionFilters: [isnotnull(txn_date" in get_physical_plan(
        actual_df.filter("txn_date = '2025-06-01'")
    )


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    table_of(spark, schemas.LEDGER, []).drop("amount").write.parquet(
        str(tmp_path / "transaction_ledger.parquet")
    )
    with pytest.raises(SchemaError, match="lacks the column.*amount"):
        Folder(spark, str(tmp_path)).read(schemas.LEDGER)


def test_numeric_column_casts_other_numeric_types_but_rejects_strings(spark, tmp_path):
    path = str(tmp_path / "transaction_ledger.parquet")
    folder = Folder(spark, str(tmp_path))
    ledger_df = table_of(spark, schemas.LEDGER, [{"amount": Decimal("1.25")}])
    ledger_df.withColumn("amount", ledger_df.amount.cast("double")).write.parquet(path)
    assert folder.read(schemas.LEDGER).first().amount == Decimal("1.25")
    ledger_df.withColumn("amount", ledger_df.amount.cast("string")).write.parquet(
        path, mode="overwrite"
    )
    with pytest.raises(SchemaError, match="amount .* is string"):
        folder.read(schemas.LEDGER)


@pytest.mark.parametrize("existing", ["ranked_leads.csv", "ranked_leads.csv/notes.txt"])
def test_does_not_overwrite_files_not_written_by_spark(spark, tmp_path, existing):
    (tmp_path / existing).parent.mkdir(exist_ok=True)
    (tmp_path / existing).write_text("keep me")
    with pytest.raises(SettingsError, match="Will not replace"):
        Folder(spark, str(tmp_path), "csv").write(
            schemas.RANKED_LEADS, table_of(spark, schemas.RANKED_LEADS, [])
        )
    assert (tmp_path / existing).read_text() == "keep me"


def test_reading_partially_written_table_raises(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write(
        schemas.RANKED_LEADS, table_of(spark, schemas.RANKED_LEADS, [{"rank": 1}])
    )
    (tmp_path / "ranked_leads.parquet/_SUCCESS").unlink()
    (tmp_path / "ranked_leads.parquet/_temporary").mkdir()
    with pytest.raises(MissingDataError, match="unfinished"):
        folder.read(schemas.RANKED_LEADS)


def test_error_message_identifies_missing_table_or_unknown_format(spark, tmp_path):
    with pytest.raises(MissingDataError, match="ranked_leads.csv"):
        Folder(spark, str(tmp_path)).read(schemas.RANKED_LEADS, "csv")
    with pytest.raises(SettingsError, match="xlsx"):
        Folder(spark, str(tmp_path), "xlsx")


@pytest.mark.parametrize(
    "layout", [json.dumps, lambda record: json.dumps([record])], ids=["lines", "array"]
)
def test_each_json_file_allows_aliases_but_requires_all_columns(
    spark, tmp_path, layout
):
    (table_dir := tmp_path / "transaction_ledger.json").mkdir()
    base_record = dict.fromkeys(set(schemas.LEDGER.columns) - {"txn_date"})
    (table_dir / "a.json").write_text(layout(base_record | {"txn_date": "2025-01-01"}))
    (table_dir / "b.json").write_text(
        layout(base_record | {" Date": "2025-01-02", "extra": [1]})
    )
    assert sorted(
        row.txn_date.day
        for row in Folder(spark, str(tmp_path)).read(schemas.LEDGER).collect()
    ) == [1, 2]
    (table_dir / "c.json").write_text(layout(base_record))
    with pytest.raises(SchemaError, match="lacks the column.*txn_date"):
        Folder(spark, str(tmp_path)).read(schemas.LEDGER)


def test_json_layout_detection_reads_only_start_of_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so reading its single line in full would fail.
    (path := tmp_path / "a b.json.gz").write_bytes(
        gzip.compress(f"\ufeff \t{list(range(200_000))}".encode())[:-1000]
    )
    assert files.read_first_character(spark, path.as_uri()) == "["


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    lines = (f"C{i},1,0,{'home' * 50},5" for i in range(60_000))
    (tmp_path / "loan_outcomes.csv").write_text(
        "\n".join([",".join(schemas.OUTCOMES.columns), *lines])
    )
    for multiline in ("true", "false"):
        with configured(
            spark,
            {CSV_MULTILINE_CONF: multiline, "spark.sql.files.maxPartitionBytes": "5m"},
        ):
            df = Folder(spark, str(tmp_path)).read(schemas.OUTCOMES)
            assert ("Exchange" in get_physical_plan(df)) == (multiline == "true")
            partition_sizes = [
                row["count"]
                for row in df.groupBy(F.spark_partition_id()).count().collect()
            ]
        assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000


@pytest.mark.parametrize("table_format", FORMATS)
def test_table_source_overrides_path_and_column_names(spark, tmp_path, table_format):
    source_table = schemas.Table(
        "labels", schemas.extend_table(schemas.OUTCOMES, product=schemas.TEXT).schema
    )
    df = table_of(spark, source_table, [{"loan_type": "a", "product": "b"}])
    Folder(spark, str(tmp_path), table_format).write(source_table, df)
    source = TableSource(
        "loan_outcomes", f"labels.{table_format}", {"loan_type": "Product"}
    )
    assert (
        Folder(spark, str(tmp_path), sources=[source])
        .read(schemas.OUTCOMES)
        .first()
        .loan_type
        == "b"
    )


@pytest.mark.parametrize(
    "extra_columns", [0, 1_500], ids=["short footer", "long footer"]
)
def test_reads_same_parquet_rows_with_or_without_footer_schema_lookup(
    spark, tmp_path, extra_columns
):
    outcomes = table_of(
        spark, schemas.OUTCOMES, [{"customer_id": "A", "applied_flag": 1}]
    ).toArrow()
    columns = {f"extra_{i}": [i] for i in range(extra_columns)}
    path = str(tmp_path / "loan_outcomes.parquet")
    pq.write_table(
        pa.table(
            columns | {name: outcomes[name] for name in reversed(outcomes.column_names)}
        ),
        path,
    )
    assert (files.read_parquet_schema(spark, path) is None) == bool(extra_columns)
    assert_same_rows(Folder(spark, str(tmp_path)).read(schemas.OUTCOMES), outcomes)


def test_large_partition_is_written_as_multiple_csv_files(spark, tmp_path):
    table = schemas.Table("numbers", schemas.struct(id=schemas.LONG))
    folder = Folder(spark, str(tmp_path), "csv")
    folder.write(table, spark.range(600_000, numPartitions=1))
    parts = [
        path.read_text().split()[1:]
        for path in sorted(tmp_path.glob("numbers.csv/part-*"))
    ]
    assert max(map(len, parts)) <= 250_000
    assert [int(value) for part in parts for value in part] == list(range(600_000))
    assert folder.read(table).count() == 600_000
