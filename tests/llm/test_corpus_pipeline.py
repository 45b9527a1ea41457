import pytest

import corpus_pipeline
from lendrank.llm.corpus import read_table
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.slow
def test_pipeline_applies_every_stage(spark, small_dir, tmp_path, tokenizer):
    corpus_pipeline.run(spark, small_dir, str(tmp_path))
    raw, labels = (
        collect_by_key(read_table(spark, small_dir, name), "doc_id")
        for name in ("documents", "labels")
    )
    stage_dfs = [
        read_table(spark, str(tmp_path), name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.dtypes == read_table(spark, small_dir, "documents").dtypes
        for df in stage_dfs[:-1]
    )
    filtered, deduped, redacted, resampled, encoded = (
        collect_by_key(df, "doc_id") for df in stage_dfs
    )

    label_matches = [
        (doc_id in filtered) == (label["quality"] > label["toxic"])
        for doc_id, label in labels.items()
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
    assert deduped.keys() < filtered.keys() and len(
        {row["text"] for row in deduped.values()}
    ) == len(deduped)
    assert redacted.keys() == deduped.keys() and any(
        "[EMAIL]" in row["text"] for row in redacted.values()
    )
    for doc_id, row in redacted.items():
        assert "@" not in row["text"] and row["n_chars"] == len(row["text"])
        assert row == raw[doc_id] or "[" in row["text"]

    def english_share(rows):
        return sum(row["lang"] == "en" for row in rows.values()) / len(rows)

    assert (
        resampled.keys() < redacted.keys()
        and english_share(resampled) < english_share(redacted) - 0.1
    )
    assert {doc_id: row["token_ids"] for doc_id, row in encoded.items()} == {
        doc_id: tokenizer.encode_ordinary(row["text"])
        for doc_id, row in resampled.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    table(
        spark, [(4, 1, 0), (4, 1, 0), (5, None, None), (None, 0, 1)], LABELS_SCHEMA
    ).write.parquet(str(tmp_path / "labels.parquet"))
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_text(40_000, 1)])
    ]
    docs_df = table(
        spark, [*rows, rows[5], (None, "no id", "en", "web", 5)], DOCUMENTS_SCHEMA
    )
    docs_df = with_conflicting_columns(
        docs_df,
        "kept",
        "document",
        "class_id",
        "rate",
        "pii_spans",
        "token_ids",
        "n_tokens",
    )
    result = stage(spark, docs_df, str(tmp_path)).toArrow()

    assert len(result) == docs_df.count() - {
        "quality_classifier": 4,
        "near_duplicates": 1,
    }.get(name, 0)
    if name != "bpe_encoding":
        assert result.column_names == docs_df.columns
        assert {
            value for column in result.columns[5:] for value in column.to_pylist()
        } == {"clutter"}
    assert (
        stage(spark, table(spark, [], DOCUMENTS_SCHEMA), str(tmp_path)).collect() == []
    )
