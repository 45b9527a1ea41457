from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendrank.errors import MissingDataError
from lendrank.schemas import INT, TEXT, Table, struct
from lendrank.sources.keyed_table import NUM_BUCKETS_CONF, MANIFEST_FILENAME, KeyedTable
from lendrank.sources.small import create_local_df
from lendrank.sources.tables import Folder
from tests.support import LARGE_DATA_CONFS, configured, get_physical_plan

PAIRS = Table("pairs", struct(key=TEXT, value=INT))


@pytest.fixture
def table(spark, tmp_path):
    with configured(spark, {NUM_BUCKETS_CONF: "1"}):
        yield KeyedTable(Folder(spark, str(tmp_path)), PAIRS, ["key"], max_parts=3)


def pairs(spark, values):
    return create_local_df(spark, values.items(), PAIRS.schema)


def test_reads_latest_row_per_key_before_and_after_compaction(spark, table):
    expected = {}
    for updates in (
        {"a": 1, None: 1, "z": 1},
        {"a": 2, "b": 2},
        {None: 3, "b": None},
        {},
        {"a": 5},
    ):
        table.upsert(pairs(spark, updates))
        expected |= updates
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    superseded = table.superseded_paths()
    assert len(superseded) == 4
    assert all(Path(path).is_dir() for path in superseded)


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, table):
    table.upsert(pairs(spark, {"a": 1}))
    table.upsert(pairs(spark, {"a": 2, "half": 2}))
    (Path(table.root) / "000000001-changes" / MANIFEST_FILENAME).unlink()
    assert dict(table.read().collect()) == {"a": 1}
    table.upsert(pairs(spark, {"b": 3}))
    assert (
        dict(table.read().collect())
        == dict(table.changes_since("").collect())
        == {"a": 1, "b": 3}
    )


def test_single_key_read_and_compaction_skip_other_buckets(spark, table):
    expected = {str(i): 0 for i in range(100)}
    with configured(spark, {NUM_BUCKETS_CONF: "8"}):
        table.upsert(pairs(spark, expected))
    initial_version = table.version()
    initial_files = set(table.read().inputFiles())
    for value in (1, 2, 3):
        table.upsert(pairs(spark, {"7": value}), source_version=f"v{value}")

    pruned_df = table.read(near=pairs(spark, {"7": None}))
    (bucket_file,) = pruned_df.inputFiles()
    assert "compacted" in bucket_file and dict(pruned_df.collect())["7"] == 3
    assert len(initial_files & set(table.read().inputFiles())) == 7
    assert dict(table.read().collect()) == expected | {"7": 3}
    assert sorted(table.changes_since(initial_version).collect()) == [
        ("7", 1),
        ("7", 2),
        ("7", 3),
    ]
    assert table.source_version() == "v3"


def test_failed_upsert_preserves_existing_data(spark, table):
    table.upsert(pairs(spark, {"a": 1}))
    with pytest.raises(Exception, match="stopped halfway"):
        table.upsert(
            table.read().withColumn(
                "value", F.raise_error("stopped halfway").cast("int")
            )
        )
    assert dict(table.read().collect()) == {"a": 1}


def test_reading_nonexistent_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingDataError):
        table.read()


def test_read_after_small_upsert_prefilters_rows_before_join(spark, table):
    existing = {str(i): i for i in range(20_000)} | {None: 0}
    updates = {"7": None, None: 1, "new": 2}
    table.upsert(pairs(spark, existing))
    table.upsert(pairs(spark, updates))
    with configured(spark, LARGE_DATA_CONFS):
        assert "bit_or(" in get_physical_plan(table.read())
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            (existing | updates).items(), key=str
        )
