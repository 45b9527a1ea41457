"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendrank.sources.small import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  padded  words \n\n",
    "it's  they'll 'tis O'Neil ''s !'s\n'd",
    "naïve Ünïcödé ΐ ǰ İ ß 漢字かな 😀👩‍🚀  nbsp em\x85next\x1cfile",
    "nul \x00 inside",
    "<|endoftext|> is ordinary text",
    "12345 3.14 ½ ٣ x2",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from rows and a DDL schema."""
    return create_local_df(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with one row per text and IDs starting at 0."""
    return table(
        spark,
        (
            (i, text, "en", "web", text and len(text) or 0)
            for i, text in enumerate(texts)
        ),
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("clutter")))


def words(count: int, seed: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words. Different seeds give independent sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(count)]


def random_text(count: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of `count` random words."""
    return " ".join(words(count, seed, alphabet))


def replace_words(
    original: list[str], positions: Iterable[int], suffix: object = ""
) -> list[str]:
    """Return a copy of `original` with the words at the given positions replaced."""
    positions = set(positions)
    return [
        f"edit{i}x{suffix}" if i in positions else word
        for i, word in enumerate(original)
    ]
