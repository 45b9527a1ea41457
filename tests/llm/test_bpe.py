import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from lendrank.errors import ModelError, SettingsError
from lendrank.llm import bpe, queries
from lendrank.llm.vocabulary import (
    TOKENIZER_DIR_ENV_VAR,
    SPLIT_PATTERN,
    Vocabulary,
    load_vocabulary,
    split_by_pattern,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("' \n strevlmdé1!😀\x1c", max_size=12), max_size=20))
def test_split_by_pattern_matches_regex_findall(texts):
    words = split_by_pattern(pa.array(texts, pa.string()))
    actual = pa.ListArray.from_arrays(words.offsets, words.distinct.take(words.ids))
    assert actual.to_pylist() == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, tokenizer, tiny_batches
):
    random_unicode = "".join(
        map(chr, random.Random(0).sample(range(0xE000, 0x40000), 3_000))
    )
    boundary_texts = ["a" * (bpe.LONG_WORD_BYTES + delta) for delta in (-1, 0, 1)]
    long_texts = [
        random_text(100_000, 1),
        "a" * 50_000,
        " " * 5_000 + "x",
        random_text(5_000, 2).replace(" ", ""),
    ]
    texts = [*EDGE_CASE_TEXTS, random_unicode, *boundary_texts, *long_texts]
    rows = collect_by_key(
        bpe.decode(bpe.encode(make_documents(spark, texts), vocabulary), vocabulary),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["token_ids"] == tokenizer.encode_ordinary(text or "")
        assert rows[doc_id]["decoded"] == (text or "").encode()


def test_merges_lowest_rank_first_and_breaks_ties_leftmost(spark):
    tiny_vocab = Vocabulary(
        "tiny", SINGLE_BYTE_VOCAB | {b"bc": 256, b"aa": 257, b"ab": 258}
    )
    rows = collect_by_key(
        bpe.encode(make_documents(spark, ["aaa", "abc", "aaaaa"]), tiny_vocab), "doc_id"
    )
    assert [rows[doc_id]["token_ids"] for doc_id in range(3)] == [
        [257, 97],
        [97, 256],
        [257, 257, 97],
    ]


def test_word_cache_eviction_does_not_change_token_ids(
    spark, vocabulary, tokenizer, tiny_batches, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_TOKENS", 100)
    texts = [random_text(200, seed, "abc") for seed in range(8)]
    rows = collect_by_key(
        bpe.encode(make_documents(spark, texts).coalesce(1), vocabulary), "doc_id"
    )
    assert [rows[doc_id]["token_ids"] for doc_id in range(8)] == list(
        map(tokenizer.encode_ordinary, texts)
    )


def test_null_and_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [104, 999]]
    decoded_df = bpe.decode(
        table(spark, enumerate(id_lists), "n int, token_ids array<int>"),
        Vocabulary("b", SINGLE_BYTE_VOCAB),
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    byte_vocab = Vocabulary("bytes", SINGLE_BYTE_VOCAB)
    docs_df = with_conflicting_columns(
        table(spark, [(None, "a")] * 2, "doc_id long, text string"),
        "token_ids",
        "decoded",
        "word",
    )
    round_trip_df = bpe.decode(bpe.encode(docs_df, byte_vocab), byte_vocab)
    assert round_trip_df.collect() == [(None, "a", [97], b"a", "clutter")] * 2
    assert bpe.round_trip(docs_df, byte_vocab).collect() == round_trip_df.collect()
    assert "Exchange" not in get_physical_plan(round_trip_df)
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), byte_vocab), byte_vocab
        ).collect()
        == []
    )


def test_invalid_or_missing_vocabulary_raises(monkeypatch):
    with pytest.raises(ModelError, match="single bytes"):
        Vocabulary("short", {b"a": 0})
    with pytest.raises(ModelError, match="same rank"):
        Vocabulary("tied", SINGLE_BYTE_VOCAB | {b"aa": 7})
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(SettingsError, match=TOKENIZER_DIR_ENV_VAR):
        load_vocabulary()


def test_token_round_trip_query_hashes_every_document(
    spark, tiny_dir, tmp_path, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        *pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist(),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_key(queries.token_round_trip(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(raw_text or "" for raw_text in texts):
        token_ids = tokenizer.encode_ordinary(text)
        assert rows.pop(doc_id) == {
            "doc_id": doc_id,
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                " ".join(map(str, token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
    assert not rows
