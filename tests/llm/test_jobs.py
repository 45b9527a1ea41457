import pytest

from lendrank.llm import __main__ as command_line
from lendrank.llm import queries
from tests.support import (
    LARGE_DATA_CONFS,
    assert_same_rows,
    configured,
    losing_shuffle_output,
)


def test_cli_writes_query_result(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["repetition_verdicts", tiny_dir, str(tmp_path / "verdicts")])
    assert (
        spark.read.parquet(str(tmp_path / "verdicts"))
        .filter("kept IS NOT NULL")
        .count()
        == 200
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_classes, queries.repeated_passages, queries.archived_pages],
)
def test_results_are_unchanged_after_executor_loss(spark, tiny_dir, query):
    expected = query(spark, tiny_dir).toArrow()
    with configured(spark, LARGE_DATA_CONFS), losing_shuffle_output(
        spark, every_seconds=0.8, at_most=6
    ):
        actual = query(spark, tiny_dir).toArrow()
    assert_same_rows(actual, expected)
