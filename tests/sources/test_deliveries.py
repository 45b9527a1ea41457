import csv
import itertools
from datetime import datetime

import pytest

from lendrank import schemas
from lendrank.schemas import TEXT, Table, struct
from lendrank.sources.deliveries import FEEDS, Feed, validate_headers, validate_records
from tests.support import collect_by_key, table_of

# Synthetic inbound lines, most of them deliberately malformed.
EXPECTED_STATUSES = {
    "ledger": {
        "T,C,2024-02-29,-1234567890123456.5,debit,UPI,text,emi": "ok",
        "T,C,,,,,,": "ok",
        None: "bad_shape",
        "": "bad_shape",
        "T,C,,,,,": "bad_shape",
        "T,C,,,,,,,": "bad_shape",
        'T,C,,,,,"open,': "bad_shape",
        'T,C,,,,,"a"b,': "bad_shape",
        '"",C,nonsense,,,,,': "missing_key",
        "T,C,2025-02-29,,,,,": "bad_value",
        "T,C,0000-01-01,,,,,": "bad_value",
        "T,C,2025-6-1,,,,,": "bad_value",
        "T,C,,1.234,,,,": "bad_value",
        "T,C,, 1,,,,": "bad_value",
        "T,C,,1\n,,,,": "bad_value",
        "T,C,,१,,,,": "bad_value",
        "T,C,,12345678901234567,,,,": "bad_value",
    },
    "behavior": {
        "E,C,2025-03-09 02:30:00,anything,,-1": "ok",
        "E,C,2025-03-09T02:30:00,,,": "bad_value",
        "E,C,2025-03-09 23:59:60,,,": "bad_value",
        "E,C,,,,1234567890": "bad_value",
        "E,,,,,": "missing_key",
    },
    "customers": {
        "C,-5,,,,0.5,,a|b,,3,": "ok",
        "C,30.0,,,,,,,,,": "bad_value",
        "C,,,,,NaN,,,,,": "bad_value",
    },
    "outcomes": {
        "C,,1,,": "ok",
        "C,0,1,,": "inconsistent",
        "C,0,1,,x": "bad_value",
        "C,2,0,,": "bad_value",
    },
}


def make_inbound_lines(spark, feed, lines, line_no=2):
    records = (
        {
            "line_id": i,
            "feed": feed,
            "line_no": line_no,
            "received_at": datetime(2025, 7, 1),
            "raw_line": line,
        }
        for i, line in enumerate(lines)
    )
    return table_of(spark, schemas.INBOUND_LINES, records)


@pytest.mark.parametrize("feed", EXPECTED_STATUSES)
def test_assigns_first_matching_status_to_each_line(spark, feed):
    validated_df = validate_records(
        make_inbound_lines(spark, feed, EXPECTED_STATUSES[feed]), FEEDS[feed]
    )
    assert (
        dict(validated_df.select("raw_line", "status").collect())
        == EXPECTED_STATUSES[feed]
    )


@pytest.mark.parametrize("feed", EXPECTED_STATUSES)
def test_preserves_leading_bom_in_first_field(spark, feed):
    line = "\ufeff" + next(iter(EXPECTED_STATUSES[feed]))
    validated_df = validate_records(
        make_inbound_lines(spark, feed, [line]), FEEDS[feed]
    )
    assert validated_df.select("status", FEEDS[feed].table.columns[0]).first() == (
        "ok",
        line[:2],
    )


def test_parsing_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_strict_csv(line):
        try:
            (fields,) = csv.reader([line.replace("\n", "N")], strict=True)
        except csv.Error:
            return None
        fields = [field.replace("N", "\n") for field in fields]
        encodings = (
            {'"' + field.replace('"', '""') + '"', field if '"' not in field else '"'}
            for field in fields
        )
        is_strict = len(fields) == 2 and line in map(
            ",".join, itertools.product(*encodings)
        )
        return tuple(field or None for field in fields) if is_strict else None

    lines = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product('",\\ #\n', repeat=length)
    ]
    feed = Feed("pairs", Table("pairs", struct(a=TEXT, b=TEXT)), required=())
    validated = collect_by_key(
        validate_records(make_inbound_lines(spark, feed.name, lines), feed), "raw_line"
    )
    parsed = {
        line: (row["a"], row["b"]) if row["status"] == "ok" else None
        for line, row in validated.items()
    }
    assert parsed == {line: parse_strict_csv(line) for line in lines}


def test_parses_long_quoted_field_without_truncation(spark):
    line = 'T,C,,,,,"' + 'a"",' * 100_000 + '",'
    assert (
        validate_records(make_inbound_lines(spark, "ledger", [line]), FEEDS["ledger"])
        .first()
        .narration_raw
        == 'a",' * 100_000
    )


def test_normalises_headers_before_validation(spark):
    headers = {
        " Customer I.D.,APPLIED FLAG,converted_flag,loan_type,application_amount": (
            0,
            0,
            True,
        ),
        "applied_flag,customer_id,converted_flag,loan_type,application_amount": (
            0,
            0,
            False,
        ),
        "customer_id,Branch,branch,": (4, 2, False),
        "": (5, 0, False),
        None: (5, 0, False),
    }
    results = (
        validate_headers(make_inbound_lines(spark, "outcomes", headers, line_no=1))
        .orderBy("line_id")
        .collect()
    )
    assert [
        (row.missing_count, row.extra_count, row.matches_schema) for row in results
    ] == list(headers.values())
