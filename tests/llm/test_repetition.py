import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from lendrank.llm import queries
from lendrank.llm.repetition import add_repetition_metrics
from lendrank.llm.suffix_array import build_suffix_array
from lendrank.llm.words import split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def find_repeated_ngrams(words, length):
    """Return the start offsets of each n-gram of the given length that occurs more than once."""
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - length + 1):
        starts_by_ngram[tuple(words[start : start + length])].append(start)
    return [starts for starts in starts_by_ngram.values() if len(starts) > 1]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abc", max_size=24), max_size=4), st.integers(1, 4))
def test_maximal_repeats_and_coverage_match_brute_force(texts, min_length):
    expected_repeats, expected_mask = [], []
    for doc_index, words in enumerate(texts):
        padded, covered_positions = f"^{words}$", set()
        for length in range(min_length, len(words)):
            for starts in find_repeated_ngrams(words, length):
                if all(
                    len({padded[start + boundary] for start in starts}) > 1
                    for boundary in (0, length + 1)
                ):
                    expected_repeats.append((doc_index, length, len(starts)))
                    covered_positions.update(
                        start + offset for start in starts for offset in range(length)
                    )
        expected_mask += [
            position in covered_positions for position in range(len(words))
        ]
    suffix_array = build_suffix_array(
        split_words(pa.array(map(" ".join, texts), pa.string()))
    )
    assert sorted(suffix_array.maximal_repeats(min_length)) == sorted(expected_repeats)
    assert suffix_array.repeated_words(min_length).tolist() == expected_mask


def test_rejects_text_exceeding_coverage_or_repeat_length_limit(spark):
    short_repeat = random_text(6, 1)
    long_repeat = random_text(101, 2)
    texts = [
        f"{short_repeat} {random_text(100, 3)} {short_repeat}",
        f"{short_repeat} {random_text(10, 3)} {short_repeat}",
        f"{long_repeat} {random_text(3_000, 4)} {long_repeat}",
        "again " * 200_000,
    ]
    rows = (
        add_repetition_metrics(make_documents(spark, texts))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.passes_repetition_rules for row in rows] == [True, False, False, False]
    assert [row.longest_repeat for row in rows] == [6, 6, 101, 199_999]
    assert rows[0].repeat_spans == [(0, 6), (106, 112)]
    assert rows[2].covered_fraction < 0.1 and rows[3].covered_fraction == 1


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, [(None, None)] * 2, "doc_id long, text string"),
        "n_words",
        "covered_fraction",
    )
    metrics_df = add_repetition_metrics(docs).select(
        "n_words", "covered_fraction", "repeat_spans", "passes_repetition_rules"
    )
    assert metrics_df.collect() == [(0, 0.0, [], True)] * 2
    assert add_repetition_metrics(make_documents(spark, [])).collect() == []


def test_query_matches_python_reference(spark, tiny_dir, tmp_path):
    repetitive_texts = [
        "a <b>\n\n \n\n \na <b>\na <b> \n \n \na <b>\r\n$%&|#*",
        "x " * 5,
        "x " * 6,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist(),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_key(queries.repetition_verdicts(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(raw_text or "" for raw_text in texts):
        words = re.findall(r"[^ \t-\r]+", text)
        non_blank_lines = [
            line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")
        ]
        n_repeat_words = len(
            {
                start + offset
                for starts in find_repeated_ngrams(words, 5)
                for start in starts
                for offset in range(5)
            }
        )
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
            "n_repeat_words": n_repeat_words,
            "base_failed": len(words) < 10 or 5 * n_repeat_words > len(words),
        }
        assert {name: rows[doc_id][name] for name in expected} == expected
        assert not (rows[doc_id]["kept"] and expected["base_failed"])
        assert rows[doc_id]["kept"] or n_repeat_words or len(words) < 10
