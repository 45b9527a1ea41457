"""Predefined queries that each run one corpus operator with default settings on a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendrank.llm import bpe, pii, warc
from lendrank.llm.corpus import read_repartitioned, read_table, sanitize_text
from lendrank.llm.domains import fit_domain_classifier
from lendrank.llm.jaccard_join import JaccardJoin
from lendrank.llm.mixing import Mix, MixTarget, fit_mix
from lendrank.llm.neighbours import build_index
from lendrank.llm.passages import find_duplicate_passages
from lendrank.llm.quality import fit_quality_model, grades_from_flags
from lendrank.llm.repetition import (
    add_repetition_metrics,
    repeated_line_count,
    symbol_count,
)
from lendrank.llm.vocabulary import load_vocabulary
from lendrank.operators.joins import filter_by_keys
from lendrank.sources.scratch import new_scratch_path

MIN_GOOD_GRADE = 2
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_QUERY_ID_MODULUS = 50
_NUM_NEIGHBOURS = 5


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return bpe.round_trip(
        read_repartitioned(spark, data_dir, "documents"), load_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the spans found by the core recognizers."""
    docs_with_pii = pii.detect_pii(read_repartitioned(spark, data_dir, "documents"))
    core_names = [recognizer.name for recognizer in pii.CORE_RECOGNIZERS]

    def filter_spans(recognizer_names: list[str]) -> Column:
        return F.filter(
            "pii_spans", lambda span: span["recognizer"].isin(recognizer_names)
        )

    return docs_with_pii.select(
        "doc_id",
        *(
            F.size(filter_spans([recognizer.name]))
            .cast("long")
            .alias(f"n_{recognizer.kind}")
            for recognizer in pii.CORE_RECOGNIZERS
        ),
        F.sha2(_format_spans_by_kind(filter_spans(core_names)), 256).alias(
            "base_sha256"
        ),
        _format_spans_by_kind(F.col("pii_spans")).alias("spans"),
        F.size("pii_spans").cast("long").alias("n_spans"),
    )


def language_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language (first on ties), sampling rate and copy count in a rebalanced mix."""
    mix = fit_language_mix(
        read_repartitioned(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
    )
    argmax_position = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    domain = F.element_at(F.lit(list(mix.targets)), argmax_position).alias("domain")
    return mix.draw().select(
        "doc_id", "n_tokens", domain, "posteriors", "rate", "n_copies"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % _QUERY_ID_MODULUS == 0), _NUM_NEIGHBOURS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalize them with duplicate payloads as revisits, and read them back."""
    scratch_dir = new_scratch_path(spark, "archives")
    manifest = warc.write_archives(
        read_repartitioned(spark, data_dir, "pages"), f"{scratch_dir}/monolithic"
    )
    warc.normalize_archives(
        manifest, f"{scratch_dir}/indexed", warc.plan_revisits(manifest)
    )
    return warc.resolve_revisits(
        warc.read_indexed_records(warc.read_index(spark, f"{scratch_dir}/indexed"))
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the word count and repetition filters."""
    with_metrics = add_repetition_metrics(
        read_repartitioned(spark, data_dir, "documents")
    )
    num_words = F.col("n_words")
    num_repeat_words = F.col("n_repeat_words")
    base_failed = (num_words < _MIN_WORDS) | (
        100 * num_repeat_words > _MAX_REPEAT_PERCENT * num_words
    )
    return with_metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        symbol_count(sanitize_text("text")).alias("n_symbols"),
        repeated_line_count(sanitize_text("text")).alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("passes_repetition_rules")).alias("kept"),
        "covered_fraction",
        "longest_repeat",
        "n_maximal_repeats",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being good, and whether it passes the filter."""
    graded = grade_documents(
        read_repartitioned(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return JaccardJoin(read_repartitioned(spark, data_dir, "documents")).classes()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return find_duplicate_passages(read_repartitioned(spark, data_dir, "documents"))


def grade_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on the documents with quality and toxicity labels, then grade all documents."""
    return fit_quality_model(docs, grades_from_flags(labels)).grade(
        docs, MIN_GOOD_GRADE
    )


def fit_language_mix(
    docs: DataFrame, labels: DataFrame, target: MixTarget = MixTarget()
) -> Mix:
    """Fit a data mix by predicted language. `lang` is trusted only for labelled documents, to train the classifier."""
    classifier = fit_domain_classifier(
        filter_by_keys(docs, labels.select("doc_id")), "lang"
    )
    return fit_mix(classifier.memberships(docs), classifier.domains, target)


def _format_spans_by_kind(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by kind (in recognizer order), then start."""
    kinds = F.lit(
        list(dict.fromkeys(recognizer.kind for recognizer in pii.RECOGNIZERS))
    )

    def to_sort_key(span: Column) -> Column:
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            F.array_position(kinds, span["kind"]), span["start"], label.alias("label")
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sort_key))["label"], ",")
