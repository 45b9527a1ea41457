"""Reading a table of free-text lead requests: which product, occupation, income, outcomes and how many leads."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import case_when
from lendrank.functions.text import (
    MONEY_UNIT_MULTIPLIERS,
    WHITE_SPACE,
    contains_any,
    parse_money_amount,
)
from lendrank.functions.vectors import NORM_EPSILON
from lendrank.settings import DEFAULTS, RequestSettings, TagPhrases
from lendrank.sources.small import collect_bounded

MAX_PROTOTYPES = 10_000
MAX_LEAD_LIMIT = 2**31 - 1

# The wording of limits, income bounds and outcomes. Within an outcome, the earlier value wins.
LIMIT_KEYWORDS = ("top", "first")
INCOME_BOUND_PHRASES = {
    "min_income": ("above", "over", "more than", "greater than"),
    "max_income": ("below", "under", "less than"),
}
OUTCOME_PHRASES = {
    "applied": {0: ("haven't applied", "not applied", "no applied"), 1: ("applied",)},
    "converted": {0: ("not converted",), 1: ("converted",)},
}


def with_phrase_tags(
    requests: DataFrame, settings: RequestSettings = DEFAULTS.requests
) -> DataFrame:
    """Add `product` and `occupation`: the first tag with a phrase anywhere in the text, else null."""
    tags = {
        "product": _match_phrase_tag(settings.products),
        "occupation": _match_phrase_tag(settings.occupations),
    }
    return _with_lower_case(requests).withColumns(tags).drop("_lower")


def with_tags(
    requests: DataFrame,
    prototypes: DataFrame,
    settings: RequestSettings = DEFAULTS.requests,
) -> DataFrame:
    """Tag by phrase and, where none fits, by the prototype nearest to the request's embedding.

    `product_source` and `occupation_source` tell which of the two it was, or 'none'.
    """
    known = (
        collect_bounded(prototypes, MAX_PROTOTYPES, "tag prototypes")
        .sort_by("prototype_id")
        .to_pylist()
    )
    tagged = with_phrase_tags(requests, settings)
    columns = {}
    for group in ("product", "occupation"):
        by_phrase = F.col(group)
        candidates = [
            (row["tag_name"], row["embedding"])
            for row in known
            if row["tag_group"] == group
        ]
        by_meaning = find_nearest_tag(
            F.when(by_phrase.isNull(), F.col("embedding")),
            candidates,
            settings.min_similarity,
        )
        sources = [
            (by_phrase.isNotNull(), "phrase"),
            (by_meaning.isNotNull(), "embedding"),
        ]
        columns |= {
            group: F.coalesce(by_phrase, by_meaning),
            f"{group}_source": case_when(sources, "none"),
        }
    return tagged.withColumns(columns)


def find_nearest_tag(
    vector: Column,
    prototypes: Sequence[tuple[str, Sequence[float]]],
    min_similarity: float,
) -> Column:
    """The tag of the prototype with the highest cosine similarity above the minimum; the earlier one wins a tie.

    Vectors of different sizes are not compared, and a null or non-finite element gives a similarity of NaN, which
    never wins. Array functions in SQL are interpreted element by element, so this runs on Arrow batches instead.
    """
    targets = [
        (tag, np.array(values, dtype=np.float64))
        for tag, values in prototypes
        if values
    ]

    @F.arrow_udf("string")
    def most_similar(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
        tags = np.full(len(vectors), None, dtype=object)
        for size in {len(target) for _, target in targets}:
            rows = np.flatnonzero(sizes == size)
            matrix = (
                vectors.take(rows)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .astype(np.float64)
                .reshape(-1, size)
            )
            lengths = np.linalg.norm(matrix, axis=1)
            to_beat = np.full(len(rows), min_similarity)
            for tag, target in (entry for entry in targets if len(entry[1]) == size):
                with np.errstate(invalid="ignore"):
                    similarity = (matrix * target).sum(axis=1) / (
                        lengths * np.linalg.norm(target) + NORM_EPSILON
                    )
                tags[rows[similarity > to_beat]] = tag
                to_beat = np.fmax(to_beat, similarity)
        return pa.array(tags, pa.string())

    return most_similar(vector)


def with_constraints(
    requests: DataFrame, settings: RequestSettings = DEFAULTS.requests
) -> DataFrame:
    """Add `lead_limit`, and `min_income`, `max_income`, `applied` and `converted`, which are null if not asked for."""
    text = F.col("_lower")
    outcomes = {
        name: case_when(
            (contains_any(text, phrases), value) for value, phrases in wordings.items()
        )
        for name, wordings in OUTCOME_PHRASES.items()
    }
    bounds = {
        name: _parse_income_bound(text, words)
        for name, words in INCOME_BOUND_PHRASES.items()
    }
    constraints = (
        {"lead_limit": _parse_lead_limit(text, settings.default_limit)}
        | bounds
        | outcomes
    )
    return _with_lower_case(requests).withColumns(constraints).drop("_lower")


def with_filters(
    requests: DataFrame,
    prototypes: DataFrame,
    settings: RequestSettings = DEFAULTS.requests,
) -> DataFrame:
    """Add everything that `lendrank.operators.matching` needs to answer the requests."""
    return with_constraints(with_tags(requests, prototypes, settings), settings)


def _with_lower_case(requests: DataFrame) -> DataFrame:
    return requests.withColumn("_lower", F.lower("request_text"))


def _match_phrase_tag(tags: Sequence[TagPhrases]) -> Column:
    cases = (
        (contains_any(F.col("_lower"), map(str.lower, entry.phrases)), entry.tag)
        for entry in tags
    )
    return case_when(cases).cast("string")


def _parse_lead_limit(text: Column, default: int) -> Column:
    # Read as a double, a number of any length compares correctly with the largest limit.
    numbers = (
        F.regexp_extract(text, f"{word}{WHITE_SPACE}*([0-9]+)", 1).try_cast("double")
        for word in LIMIT_KEYWORDS
    )
    asked = F.coalesce(*numbers)
    return (
        F.when(asked > 0, F.least(asked, F.lit(MAX_LEAD_LIMIT)))
        .otherwise(default)
        .cast("int")
    )


def _parse_income_bound(text: Column, words: Sequence[str]) -> Column:
    pieces = (
        "income",
        f"(?:{'|'.join(words)})",
        "([0-9,.]+)",
        f"({'|'.join(MONEY_UNIT_MULTIPLIERS)})?",
    )
    pattern = f"{WHITE_SPACE}*".join(pieces)
    return parse_money_amount(
        F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)
    )
