from pathlib import Path

import pytest

from lendrank.llm.token_counts import (
    RejectedBatchError,
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from lendrank.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)
WEB = ("web", "en", "v1")
BOOKS = ("books", "en", "v1")
UNKNOWN = (None, None, "v1")


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals"))


def collect_totals(rollup):
    return {row[:3]: row[3:] for row in rollup.totals().collect()}


def test_counts_tokens_of_full_text_for_each_vocabulary(spark, vocabulary, tokenizer):
    byte_vocabulary = Vocabulary("bytes", {bytes([byte]): byte for byte in range(256)})
    texts = [*EDGE_CASE_TEXTS, random_text(60_000, 1), "a" * 100_000]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "counts", "n_tokens", "tokenizer_version"
    )
    counts = collect_by_key(
        count_tokens(docs, [vocabulary, byte_vocabulary]), "doc_id", "tokenizer_version"
    )
    for doc_id, text in enumerate(texts):
        assert counts[doc_id, vocabulary.version]["n_tokens"] == len(
            tokenizer.encode_ordinary(text or "")
        )
        assert (
            counts[doc_id, "bytes"]["n_tokens"]
            == counts[doc_id, "bytes"]["n_bytes"]
            == len((text or "").encode())
        )
    assert count_tokens(make_documents(spark, []), [byte_vocabulary]).collect() == []
    assert (
        count_tokens(make_documents(spark, [None]), [byte_vocabulary]).first().n_tokens
        == 0
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, rollup):
    assert collect_totals(rollup) == {}
    rollup.commit(
        build_insert_deltas(
            table(
                spark,
                [(*WEB, 10, 40), (*WEB, 10, 40), (*UNKNOWN, None, 5)],
                COUNTS_SCHEMA,
            )
        ),
        "first",
    )
    assert collect_totals(rollup) == {WEB: (2, 20, 80), UNKNOWN: (1, 0, 5)}
    rollup.commit(
        build_update_deltas(
            table(spark, [(*WEB, 10, 40)], COUNTS_SCHEMA),
            table(spark, [(*BOOKS, 7, 30)], COUNTS_SCHEMA),
        ),
        "moved",
    )
    rollup.commit(
        build_delete_deltas(table(spark, [(*UNKNOWN, None, 5)], COUNTS_SCHEMA)),
        "2025/07 takedown",
    )
    rollup.commit(build_insert_deltas(table(spark, [], COUNTS_SCHEMA)), 4)
    assert collect_totals(rollup) == {WEB: (1, 10, 40), BOOKS: (1, 7, 30)}
    assert rollup.committed_batches() == ["first", "moved", "2025/07 takedown", "4"]


def test_commit_is_idempotent_after_partial_write(spark, rollup):
    deltas = build_insert_deltas(table(spark, [(*WEB, 10, 40)], COUNTS_SCHEMA))
    assert rollup.commit(deltas, "a") and rollup.commit(deltas, "b")
    Path(rollup.path, "000000001-b", "_SUCCESS").unlink()
    assert collect_totals(rollup) == {WEB: (1, 10, 40)}
    assert [rollup.commit(deltas, batch_id) for batch_id in "bab"] == [
        True,
        False,
        False,
    ]
    assert collect_totals(rollup) == {WEB: (2, 20, 80)}


def test_batch_deleting_nonexistent_rows_is_rejected_atomically(spark, rollup):
    with pytest.raises(RejectedBatchError, match="books"):
        rollup.commit(
            build_update_deltas(
                table(spark, [(*BOOKS, 1, 1)], COUNTS_SCHEMA),
                table(spark, [(*WEB, 1, 1)], COUNTS_SCHEMA),
            ),
            "wrong",
        )
    assert rollup.committed_batches() == []


def test_commit_works_as_foreach_batch_sink(spark, rollup, tmp_path):
    for _ in range(2):
        table(spark, [(*WEB, 3, 9)], COUNTS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "landed"))
    stream_df = (
        spark.readStream.schema(COUNTS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "landed"))
    )
    writer = (
        build_insert_deltas(stream_df)
        .writeStream.foreachBatch(rollup.commit)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert collect_totals(rollup) == {WEB: (2, 6, 18)}
