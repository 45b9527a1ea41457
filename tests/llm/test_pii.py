"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from lendrank.llm import checksums, pii, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key

CARD_NUMBER = "4111111111111111"
EXPECTED_PII = {
    "😀 write to ann.lee+x@mail.example.org.": [
        ("email", "ann.lee+x@mail.example.org")
    ],
    "from 192.0.2.17, not 192.0.2.256": [("ip", "192.0.2.17")],
    "host 2001:db8::8a2e:7334 at 12:30:45 in std::vector": [
        ("ip", "2001:db8::8a2e:7334")
    ],
    "pay 4111 1111 1111 1111, not 4111 1111 1111 1112": [
        ("card", "4111 1111 1111 1111")
    ],
    "ring +44 20 7946 0958 now": [("phone", "+44 20 7946 0958")],
    f"+1 (202) 555-0143 {CARD_NUMBER}": [
        ("phone", "+1 (202) 555-0143"),
        ("card", CARD_NUMBER),
    ],
    "to GB82 WEST 1234 5698 7654 32 BIC X, not GB83WEST12345698765432": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "Phone: 202-555-0143": [("phone", "202-555-0143")],
    "just 202-555-0143": [],
    "call about order 202-555-0143": [],
    "Aadhaar 2341 2341 2346, not 2341 2341 2347": [("national_id", "2341 2341 2346")],
    "item 2341 2341 2346": [],
    "SSN 078-05-1120, not 000-05-1120": [("national_id", "078-05-1120")],
    "Licensed under version 4.0. In 2024, 1,250,000 of 3.14159265358979 came at 10:30.": [],
}


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        doubled = (
            digit * 2 if position % 2 else digit
            for position, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_detection_combines_patterns_checksums_and_context(spark):
    for row in pii.detect_pii(make_documents(spark, EXPECTED_PII)).collect():
        assert [
            (span.kind, row.text[span.start : span.end]) for span in row.pii_spans
        ] == EXPECTED_PII[row.text]


def test_context_words_adjust_score(spark):
    detected_df = pii.detect_pii(
        make_documents(
            spark, [f"{word} {CARD_NUMBER}" for word in ("Visa", "see", "invoice")]
        )
    )
    assert [
        row.pii_spans[0].score for row in detected_df.orderBy("doc_id").collect()
    ] == [1.0, 0.75, 0.5]


def test_query_includes_all_reference_spans(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *"@.-+( )_é😀\n",
        ".",
        "a",
        "b.c",
        "a@b.c",
        "0",
        "25",
        "0007",
        "256",
        "1.2.3",
        "555 0143",
        "+49",
        CARD_NUMBER,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EXPECTED_PII,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1_500)),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_key(queries.personal_data_spans(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        spans = find_reference_spans(text or "")
        labels = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            rows[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(labels).encode()).hexdigest()
        ), text
        assert set(labels) <= set(rows[doc_id]["spans"].split(","))
        for kind in ("email", "ip", "card", "phone"):
            assert rows[doc_id][f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_detects_pii_at_end_of_very_long_text(spark):
    prefixes = [
        "a" * 500_000,
        "7" * 500_000,
        "1.2.3." + "9" * 100_000,
        "+1" + " " * 200_000,
        random_text(50_000, 1),
    ]
    rows = pii.detect_pii(
        make_documents(spark, [f"{prefix} ; a@example.org" for prefix in prefixes])
    ).collect()
    assert [[span.kind for span in row.pii_spans] for row in rows] == [["email"]] * len(
        prefixes
    )


def test_redact_replaces_only_pii_spans(spark):
    expected_redactions = {
        "é a@example.org, 192.0.2.1.": "é [EMAIL], [IP].",
        f"to {CARD_NUMBER}@example.org now": "to [EMAIL] now",
    }
    docs = with_conflicting_columns(
        make_documents(spark, [*expected_redactions, *EDGE_CASE_TEXTS]), "pii_spans"
    )
    redacted = pii.redact(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        *expected_redactions.values(),
        *EDGE_CASE_TEXTS,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, "a@b.c")] * 2, "doc_id long, text string"), "pii_spans"
    )
    assert [len(row.pii_spans) for row in pii.detect_pii(docs).collect()] == [1, 1]
    assert (
        pii.detect_pii(make_documents(spark, [])).collect()
        == pii.redact(make_documents(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("passes", "number"),
    [
        (checksums.passes_luhn, CARD_NUMBER),
        (checksums.passes_verhoeff, "2363"),
        (checksums.passes_mod97, "NO9386011117947"),
    ],
)
def test_checksum_detects_single_digit_errors(passes, number):
    variants = {
        number[:i] + digit + number[i + 1 :]
        for i in range(2, len(number))
        for digit in "0123456789"
    }
    assert list(filter(passes, variants)) == [number]
