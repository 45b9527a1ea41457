"""From raw documents to token ids: filter by quality, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last preserve
their input columns, regardless of name. Every stage processes texts without truncation and accepts an empty table.
Only the deduplication stage treats duplicate rows specially, and only it requires an id.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendrank.llm import bpe, pii
from lendrank.llm.corpus import read_repartitioned, read_table
from lendrank.llm.jaccard_join import drop_near_duplicates
from lendrank.llm.mixing import MixTarget
from lendrank.llm.queries import grade_documents, fit_language_mix
from lendrank.llm.vocabulary import load_vocabulary
from lendrank.session import build_session
from lendrank.sources.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic, and those whose text is null or has no words."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return (
        grade_documents(packed_df, read_table(spark, sf_dir, "labels"))
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of duplicate rows and exact or near duplicates.

    Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null text stays null."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def even_out_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages. Rates are capped at 1, since upsampling would reintroduce duplicates.

    Language is inferred from the text, so `lang` may be null. Texts with no words fall back to the language priors.
    """
    return fit_language_mix(
        docs, read_table(spark, sf_dir, "labels"), MixTarget(max_rate=1.0)
    ).resample(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `lang`, `source`, `n_tokens` and `token_ids`. Null text yields no tokens."""
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return bpe.encode(docs, load_vocabulary()).select(
        "doc_id", "lang", "source", n_tokens, "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("pii_redaction", redact_personal_data),
    ("mixing", even_out_languages),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is materialized as Parquet under `output_dir` (default: a new directory in `spark.checkpoint.dir`).
    This truncates the lineage, so losing an executor recomputes at most part of one stage.
    """
    stage_output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{stage_output_dir}/{name}.parquet")
        docs = read_table(spark, stage_output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
