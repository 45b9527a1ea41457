import pytest
from pyspark.sql import functions as F

from lendrank.operators.copies import STREAM_PRE_DEDUP_CONF, deduplicate
from tests.support import configured


def test_deduplicates_skewed_key_in_streaming_and_batch(spark, tmp_path):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=2).select(
        key.alias("key"), (key * 2).alias("payload")
    )
    df.write.parquet(str(tmp_path / "in"))

    deduped_df = deduplicate(
        spark.readStream.schema(df.schema).parquet(str(tmp_path / "in")), "key"
    )
    query = deduped_df.writeStream.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()

    expected = sorted(df.distinct().collect())
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == expected
    assert sorted(deduplicate(df, "key").collect()) == expected


@pytest.mark.parametrize(
    ("settings", "passes"), [({}, 1), ({STREAM_PRE_DEDUP_CONF: "true"}, 2)]
)
def test_stream_uses_one_state_operator_unless_pre_dedup_is_enabled(
    spark, tmp_path, settings, passes
):
    df = spark.range(300, numPartitions=2).select((F.col("id") % 100).alias("key"))
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "out", "progress")
    )
    df.write.parquet(input_dir)
    with configured(spark, settings):
        deduped_df = deduplicate(
            spark.readStream.schema(df.schema).parquet(input_dir), "key"
        )
    query = deduped_df.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    )
    query.awaitTermination()
    assert len(query.lastProgress.stateOperators) == passes
    assert sorted(key for (key,) in spark.read.parquet(output_dir).collect()) == list(
        range(100)
    )
