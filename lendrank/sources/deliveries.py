"""Strict validation of inbound CSV records and headers against each feed's declared schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lendrank import schemas
from lendrank.functions.logic import (
    any_of,
    array_literal,
    prevent_filter_pushdown,
    case_when,
)
from lendrank.functions.text import normalized_name
from lendrank.schemas import Table

STATUS_ACCEPTED = "ok"
HEADER_LINE_NO = 1

# A field is either quoted, with inner quotes doubled, or has no quotes. Possessive quantifiers prevent backtracking.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Required format for each data type. Spark's casts alone would also accept '1e5', ' 7' or '2025-6'.
_TYPE_PATTERNS = {
    schemas.INT: r"-?[0-9]{1,9}",
    schemas.DOUBLE: r"-?[0-9]++(?:\.[0-9]++)?",
    schemas.MONEY: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIME: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
_FLAG_PATTERN = "[01]"


@dataclass(frozen=True)
class Feed:
    """An inbound CSV feed: its target table, required (non-null) columns and 0/1 flag columns.

    `contradiction` is a SQL predicate that rejects records whose fields are individually valid but inconsistent.
    """

    name: str
    table: Table
    required: tuple[str, ...]
    flags: tuple[str, ...] = ()
    contradiction: str = "false"


LEDGER_FEED = Feed("ledger", schemas.LEDGER, required=("transaction_id", "customer_id"))
BEHAVIOR_FEED = Feed("behavior", schemas.EVENTS, required=("event_id", "customer_id"))
CUSTOMER_FEED = Feed("customers", schemas.CUSTOMERS, required=("customer_id",))
OUTCOME_FEED = Feed(
    "outcomes",
    schemas.OUTCOMES,
    required=("customer_id",),
    flags=("applied_flag", "converted_flag"),
    contradiction="converted_flag = 1 AND applied_flag = 0",
)
FEEDS = {
    feed.name: feed
    for feed in (LEDGER_FEED, BEHAVIOR_FEED, CUSTOMER_FEED, OUTCOME_FEED)
}


def validate_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's data lines into typed columns and add a validation `status`.

    The status is the first that applies of bad_shape, missing_key, bad_value, inconsistent and ok.
    The typed columns are meaningful only when the status is 'ok'.
    """
    fields = feed.table.schema.fields
    line = F.col("raw_line")
    is_well_formed = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    )
    string_schema = ", ".join(f"{field.name} string" for field in fields)
    # Prepend a dummy field, or the parser would treat a leading U+FEFF as a byte order mark and strip it.
    raw_fields = F.when(
        is_well_formed,
        F.from_csv(
            F.concat(F.lit(","), line),
            f"_spare string, {string_schema}",
            {"escape": '"'},
        ),
    )

    parse_failures = (
        _get_raw_field(field.name).isNotNull() & F.col(field.name).isNull()
        for field in fields
        if field.dataType != schemas.TEXT
    )
    rejection_rules = [
        (F.col("_fields").isNull(), "bad_shape"),
        (any_of(F.col(name).isNull() for name in feed.required), "missing_key"),
        (any_of(parse_failures), "bad_value"),
        (F.expr(feed.contradiction), "inconsistent"),
    ]
    return (
        lines.filter(
            (F.col("feed") == feed.name) & (F.col("line_no") != HEADER_LINE_NO)
        )
        .withColumn("_fields", prevent_filter_pushdown(raw_fields))
        .withColumns({field.name: _parse_field(field, feed) for field in fields})
        .withColumn("status", case_when(rejection_rules, STATUS_ACCEPTED))
        .drop("_fields")
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return one row per inbound file with its normalised header and how it differs from the feed's schema."""
    line = F.col("raw_line")
    actual_names = F.col("names")
    expected_names = F.col("expected")
    headers = lines.filter(
        (F.col("line_no") == HEADER_LINE_NO) & F.col("feed").isin(*FEEDS)
    ).withColumns(
        {
            "names": F.when(
                line != "", F.transform(F.split(line, ","), normalized_name)
            ).otherwise(F.array()),
            "expected": case_when(
                (F.col("feed") == name, array_literal(feed.table.columns))
                for name, feed in FEEDS.items()
            ),
        }
    )
    return headers.select(
        "line_id",
        "feed",
        "file_name",
        F.array_join(actual_names, ",").alias("normalized_header"),
        F.size(F.array_except(expected_names, actual_names)).alias("missing_count"),
        F.size(F.array_except(actual_names, expected_names)).alias("extra_count"),
        (actual_names == expected_names).alias("matches_schema"),
    )


def _get_raw_field(name: str) -> Column:
    return F.col(f"_fields.{name}")


def _parse_field(field: StructField, feed: Feed) -> Column:
    """Cast the field to its declared type, returning null if it is empty or not in the required format."""
    raw_value = _get_raw_field(field.name)
    if field.dataType == schemas.TEXT:
        return raw_value
    pattern = (
        _FLAG_PATTERN if field.name in feed.flags else _TYPE_PATTERNS[field.dataType]
    )
    return F.when(
        raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(field.dataType)
    )
