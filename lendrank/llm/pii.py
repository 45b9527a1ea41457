"""Detect and redact personally identifiable information (PII).

Each recognizer finds candidate spans with a regex and checks them with a validator. Context words then raise or lower
the score, so a weak pattern, such as ten bare digits, is reported only near a word like "phone".
Each text is processed independently, in time linear in its length, with no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.llm import checksums
from lendrank.llm.batches import ColumnArrays, add_batch_columns, temp_column_name
from lendrank.llm.corpus import sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPANS_SCHEMA = "pii_spans array<struct<kind string, start int, end int, score double, recognizer string>>"


class PiiSpan(NamedTuple):
    """A PII match from code point offset `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float
    recognizer: str


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one format of one PII type.

    `clue` is a cheap RE2 prefilter that every match must contain. Texts that do not match it are skipped.
    """

    name: str
    kind: str
    pattern: str
    clue: str
    score: float
    confirm: Callable[[str], bool] = bool
    supporting_words: tuple[str, ...] = ()
    opposing_words: tuple[str, ...] = ()

    def find(self, text: str) -> Iterator[PiiSpan]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                yield PiiSpan(
                    self.kind,
                    *match.span(),
                    self._score(text, *match.span()),
                    self.name,
                )

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        context_words = set(_CONTEXT_WORD_PATTERN.findall(context.lower()))
        has_supporting = not context_words.isdisjoint(self.supporting_words)
        has_opposing = not context_words.isdisjoint(self.opposing_words)
        return min(
            1.0, max(0.0, self.score + CONTEXT_WEIGHT * (has_supporting - has_opposing))
        )


# Context words in English, French, German and Spanish.
_EMAIL_WORDS = ("email", "mail", "contact", "courriel", "kontakt", "correo")
_ADDRESS_WORDS = ("ip", "host", "server", "client", "address", "adresse", "dirección")
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "kreditkarte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)
_ACCOUNT_WORDS = ("iban", "account", "bank", "transfer", "compte", "konto", "cuenta")
_VERSION_WORDS = ("version", "release", "build", "section")
_ITEM_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# High-confidence patterns: opposing words never lower their score below MIN_SCORE. (*SKIP) and the
# lookbehind do not affect the matches; they stop a failed search from restarting inside the same long run.
CORE_RECOGNIZERS = (
    Recognizer(
        name="email",
        kind="email",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        clue="@",
        score=0.875,
        supporting_words=_EMAIL_WORDS,
    ),
    Recognizer(
        name="ipv4",
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"\.[0-9]+\.[0-9]",
        score=0.75,
        confirm=checksums.is_ipv4_address,
        supporting_words=_ADDRESS_WORDS,
        opposing_words=_VERSION_WORDS,
    ),
    Recognizer(
        name="card",
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9]++)++",
        clue="(?:[0-9][ -]?){13}",
        score=0.75,
        confirm=checksums.is_card_number,
        supporting_words=_CARD_WORDS,
        opposing_words=_ITEM_WORDS,
    ),
    Recognizer(
        name="international_phone",
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.75,
        confirm=checksums.is_phone_number,
        supporting_words=_PHONE_WORDS,
    ),
)

# The first two handle numbers adjacent to other digits, which the greedy patterns above would include in the match.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        name="card_among_digits",
        kind="card",
        pattern=r"(?<![\w.])[2-6][0-9]{3}(?:[0-9]{9,15}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})(?!\w)",
        clue="(?:[0-9][ -]?){13}",
        score=0.625,
        confirm=checksums.is_card_number,
        supporting_words=_CARD_WORDS,
        opposing_words=_ITEM_WORDS,
    ),
    Recognizer(
        name="phone_with_area_code",
        kind="phone",
        pattern=r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        clue=r"\([0-9]{2,4}\)",
        score=0.625,
        confirm=checksums.is_phone_number,
        supporting_words=_PHONE_WORDS,
        opposing_words=_ITEM_WORDS,
    ),
    Recognizer(
        name="national_phone",
        kind="phone",
        pattern=r"(?<![\w.+-])0?[0-9]{3}[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![\w-])",
        clue="[0-9]{3}[ .-]?[0-9]{4}",
        score=0.375,
        supporting_words=_PHONE_WORDS,
        opposing_words=_ITEM_WORDS,
    ),
    Recognizer(
        name="ipv6",
        kind="ip",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        clue="::[0-9A-Fa-f]|(?::[0-9A-Fa-f]{1,4}){7}",
        score=0.625,
        confirm=checksums.is_ipv6_address,
        supporting_words=_ADDRESS_WORDS,
    ),
    Recognizer(
        name="iban",
        kind="iban",
        pattern=(
            r"\b[A-Z]{2}[0-9]{2}"
            r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){1,6})\b"
        ),
        clue="[A-Z]{2}[0-9]{2}",
        score=0.75,
        confirm=checksums.is_iban,
        supporting_words=_ACCOUNT_WORDS,
    ),
    Recognizer(
        name="aadhaar",
        kind="national_id",
        pattern=r"\b[2-9][0-9]{3} ?[0-9]{4} ?[0-9]{4}\b",
        clue="[0-9]{4} ?[0-9]{4}",
        score=0.375,
        confirm=checksums.is_aadhaar_number,
        supporting_words=("aadhaar", "aadhar", "uid", "uidai"),
    ),
    Recognizer(
        name="social_security",
        kind="national_id",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="-[0-9]{2}-[0-9]{4}",
        score=0.5,
        confirm=checksums.is_social_security_number,
        supporting_words=("ssn", "social", "security"),
        opposing_words=_ITEM_WORDS,
    ),
)
RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def detect_pii(
    docs: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `pii_spans` column with every `PiiSpan` in the full text scoring at least `min_score`, sorted by position.

    Spans of different kinds may overlap. Within a kind, earlier recognizers take precedence. Null and empty texts have
    no spans. All rows (including duplicates) and columns are preserved, except that an existing `pii_spans` column is
    overwritten. Empty input returns no rows.
    """

    def detect_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        for texts in batches:
            yield [_detect_spans(texts, recognizers, min_score)]

    return add_batch_columns(
        docs, sanitize_text(text_column), detect_partition, _SPANS_SCHEMA
    )


def redact(
    docs: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans share the placeholder of the earliest one. Texts without spans, including nulls, are unchanged.
    """

    def redact_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        for texts in batches:
            texts_with_spans = zip(
                texts, _detect_spans(texts, recognizers, min_score), strict=True
            )
            yield [
                [
                    _mask_spans(text.as_py(), spans) if spans else None
                    for text, spans in texts_with_spans
                ]
            ]

    redacted_col = temp_column_name()
    redacted = add_batch_columns(
        docs, sanitize_text(text_column), redact_partition, f"{redacted_col} string"
    )
    return redacted.withColumn(text_column, F.coalesce(redacted_col, text_column)).drop(
        redacted_col
    )


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[PiiSpan]]:
    spans: list[list[PiiSpan]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.clue)
        ).to_pylist():
            covered = {
                pos
                for span in spans[row]
                if span.kind == recognizer.kind
                for pos in range(span.start, span.end)
            }
            candidates = (
                span
                for span in recognizer.find(texts[row].as_py())
                if span.score >= min_score
            )
            spans[row] += [
                span
                for span in candidates
                if covered.isdisjoint(range(span.start, span.end))
            ]
    return [
        sorted(row_spans, key=lambda span: (span.start, -span.end))
        for row_spans in spans
    ]


def _mask_spans(text: str, spans: list[PiiSpan]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
