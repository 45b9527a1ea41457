"""Column expressions for matching, cleaning and labelling text."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendrank.functions.logic import any_of, case_when

WHITE_SPACE = r"\p{IsWhite_Space}"
# Java lookbehind only steps by code point if the pattern contains a non-BMP character, so the class includes one.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}]"

# Rupee multipliers for the amount units commonly used in India.
MONEY_UNIT_MULTIPLIERS = {
    "lakh": 100_000,
    "crore": 10_000_000,
    "k": 1_000,
    "thousand": 1_000,
}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` only removes spaces."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms as a literal substring."""
    return any_of(text.contains(term) for term in terms)


def contains_term(text: Column, term: str) -> Column:
    """Check whether the text contains the term, ignoring case."""
    return text.rlike(f"(?iu){re.escape(term)}")


def contains_word(text: Column, word: str) -> Column:
    """Check for a case-insensitive whole-word match, with no adjacent Unicode letter, digit or underscore.

    The lookbehind comes after the literal so that the regex engine can skip ahead to candidate matches.
    """
    escaped = re.escape(word)
    return text.rlike(
        f"(?iu:{escaped})(?!{_WORD_CHARACTER})(?<!{_WORD_CHARACTER}(?iu:{escaped}))"
    )


def contains_before_digit(text: Column, term: str) -> Column:
    """Check whether the text contains the term immediately followed by a Unicode decimal digit, ignoring case."""
    return text.rlike(rf"(?iu){re.escape(term)}\p{{Nd}}")


def fill_unknown(text: Column) -> Column:
    """Replace null or empty strings with 'unknown'."""
    return F.when(text != "", text).otherwise("unknown")


def display_label(key: Column, labels: Mapping[str, str]) -> Column:
    """Map a key to its display label, falling back to the key itself."""
    return case_when(
        ((key == label_key, label) for label_key, label in labels.items()), key
    )


def join_codes(*codes: Column) -> Column:
    """Concatenate the non-null codes in order, separated by '|'."""
    return F.concat_ws("|", *codes)


def normalized_name(name: Column) -> Column:
    """Normalize a column name: trim, lowercase, replace spaces with underscores and remove dots."""
    return F.translate(F.lower(strip(name)), " .", "_")


def parse_money_amount(number: Column, unit: Column) -> Column:
    """Parse a free-form number such as '1,00,000' or '1.5' and an optional unit into rupees; null if unparseable."""
    leading_number = F.regexp_extract(
        F.translate(number, ",", ""), r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)", 0
    )
    rupees_per_unit = case_when(
        ((unit == name, rupees) for name, rupees in MONEY_UNIT_MULTIPLIERS.items()), 1
    )
    return leading_number.try_cast("double") * rupees_per_unit
