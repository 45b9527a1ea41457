import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lendrank.llm.batches import add_batch_columns, map_groups
from lendrank.llm.corpus import select_texts_by_id, sanitize_text
from lendrank.llm.words import ngram_hashes, split_words
from tests.llm.samples import table
from tests.support import get_physical_plan


def test_map_groups_does_not_split_groups_across_batches(spark, tiny_batches):
    df = spark.range(3_000).select(F.floor(F.sqrt("id")).alias("key"), "id")

    def summarize_groups(batch, groups):
        return (
            (batch["id"][group.start].as_py(), group.stop - group.start)
            for group in groups
        )

    actual = map_groups(
        df, ["key"], ["id"], summarize_groups, "first long, size long"
    ).collect()
    assert sorted(actual) == [
        (key**2, min(3_000, (key + 1) ** 2) - key**2) for key in range(55)
    ]


def test_filter_on_added_column_evaluates_udf_once(spark):
    doubled_df = add_batch_columns(
        spark.range(4),
        F.col("id"),
        lambda batches: ([2 * b.to_numpy()] for b in batches),
        "id long",
    )
    assert get_physical_plan(doubled_df.filter("id > 2")).count("ArrowEvalPython") == 1
    assert [row.id for row in doubled_df.filter("id > 2").collect()] == [4, 6]


def test_select_texts_by_id_deduplicates_and_drops_null_ids(spark):
    docs_df = table(
        spark,
        [(1, "a"), (1, "b"), (1, None), (None, "c"), (2, None), (2, None)],
        "doc_id long, text string",
    )
    assert sorted(select_texts_by_id(docs_df, "doc_id", "text").collect()) == [
        (1, "b"),
        (2, ""),
    ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    corrupted_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )  # Synthetic data.
    assert corrupted_df.select(sanitize_text("text")).first()[0] == "a�b"


def test_ngram_hashes_are_equal_iff_words_are_equal():
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("abc"), size)) for size in (0, 4, 5, 300, 6, 200)]
    tokenized = split_words(pa.array(texts))
    hashes, offsets = ngram_hashes(tokenized.hashes(), tokenized.offsets, 5)
    ngrams = [
        tuple(tokens[i : i + 5])
        for tokens in map(str.split, texts)
        for i in range(len(tokens) - 4)
    ]
    assert np.diff(offsets).tolist() == [0, 0, 1, 296, 2, 196]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )
