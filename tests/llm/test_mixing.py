import numpy as np
import pytest

from lendrank.errors import SettingsError, SizeLimitError
from lendrank.llm import queries
from lendrank.llm.corpus import read_table
from lendrank.llm.domains import UNKNOWN_DOMAIN, fit_domain_classifier
from lendrank.llm.mixing import MixTarget, fit_mix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan

DOMAINS = ("code", "law", "news")
MEMBERSHIPS_SCHEMA = (
    "doc_id long, text_hash long, n_rows long, n_tokens long, posteriors array<double>"
)


@pytest.fixture(scope="module")
def classifier(spark):
    labelled = [
        (random_text(3_000, 1, "ab"), "first"),
        (random_text(3_000, 2, "xy"), "second"),
        ("ab", None),
        (None, "second"),
    ]
    return fit_domain_classifier(
        table(spark, [*labelled, ("", "first")], "text string, topic string"), "topic"
    )


@pytest.fixture(scope="module")
def soft_corpus(spark):
    """Token counts and soft domain posteriors for 2,000 documents, as arrays and as a memberships DataFrame."""
    rng = np.random.default_rng(0)
    token_counts = rng.integers(50, 150, 2_000)
    posteriors = rng.dirichlet([1.2, 0.5, 0.3], 2_000)
    rows = [
        (i, i, 1, count, probs)
        for i, (count, probs) in enumerate(
            zip(token_counts.tolist(), posteriors.tolist())
        )
    ]
    return token_counts, posteriors, table(spark, rows, MEMBERSHIPS_SCHEMA)


def test_mixed_domain_text_splits_posterior_between_domains(spark, classifier):
    half = random_text(30, 3, "ab")
    texts = [
        random_text(50_000, 4, "ab"),
        random_text(30, 5, "xy"),
        f"{half} {half.translate(str.maketrans('ab', 'xy'))}",
        None,
    ]
    rows = (
        classifier.memberships(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.n_tokens for row in rows] == [50_000, 30, 60, 0]
    assert [row.posteriors[0] for row in rows] == pytest.approx(
        [1, 0, 0.5, 0.5], abs=0.1
    )
    assert [sum(row.posteriors) for row in rows] == pytest.approx([1] * 4)


def test_expected_and_sampled_token_counts_match_targets(soft_corpus):
    token_counts, posteriors, memberships_df = soft_corpus
    mix = fit_mix(
        memberships_df,
        DOMAINS,
        MixTarget({"code": 1, "law": 2, "news": 2}, total_tokens=100_000),
    )
    sampled = mix.draw().orderBy("doc_id").toArrow()
    rates = sampled["rate"].to_numpy()
    copies = sampled["n_copies"].to_numpy()
    assert rates.min() == 0 and rates.max() <= 4
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [20_000, 40_000, 40_000], rel=1e-3
    )
    assert (copies * token_counts) @ posteriors == pytest.approx(
        [20_000, 40_000, 40_000], rel=0.08
    )


def test_infeasible_targets_fall_back_to_least_squares_mix(soft_corpus, caplog):
    token_counts, posteriors, memberships_df = soft_corpus
    mix = fit_mix(
        memberships_df,
        DOMAINS,
        MixTarget({"news": 1}, total_tokens=60_000, max_rate=1, tolerance=0.01),
    )
    rates = np.zeros(len(token_counts))
    available_tokens = token_counts @ posteriors
    for _ in range(5_000):
        rates = np.clip(
            rates
            + posteriors
            @ (
                ([0, 0, 60_000] - (rates * token_counts) @ posteriors)
                / available_tokens
            ),
            0,
            1,
        )
    assert list(mix.expected.values()) == pytest.approx(
        (rates * token_counts) @ posteriors, rel=0.05
    )
    assert "nearest mix" in caplog.text


def test_default_targets_smooth_domain_distribution_within_max_rate():
    assert MixTarget().tokens({"a": 900, "b": 100, "c": 0}) == pytest.approx(
        {"a": 750, "b": 250, "c": 0}
    )
    assert MixTarget(max_rate=1).tokens({"a": 900, "b": 100}) == pytest.approx(
        {"a": 300, "b": 100}
    )
    with pytest.raises(SettingsError, match="poetry"):
        MixTarget({"poetry": 1}).tokens({"a": 1})


def test_resample_handles_duplicate_rows_null_ids_and_conflicting_columns(
    spark, classifier
):
    rows = [(1, random_text(40, 1, "ab"))] * 2 + [
        (None, random_text(40, 2, "ab")),
        (1, random_text(40, 3, "xy")),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"),
        "rate",
        "n_copies",
        "text_hash",
        "word",
    )
    mix = fit_mix(
        classifier.memberships(docs_df),
        classifier.domains,
        MixTarget({"first": 1}, total_tokens=240),
    )
    resampled_df = mix.resample(docs_df)
    assert sorted(resampled_df.collect(), key=str) == sorted(
        docs_df.collect()[:3] * 2, key=str
    )
    assert not any(
        keyword
        in get_physical_plan(resampled_df)
        + get_physical_plan(classifier.memberships(docs_df))
        for keyword in ("Python", "Arrow")
    )


@pytest.mark.parametrize("texts", [[], [None], EDGE_CASE_TEXTS])
def test_resample_keeps_all_rows_without_labels(spark, texts):
    docs_df = make_documents(spark, texts)
    mix = queries.fit_language_mix(docs_df, table(spark, [], "doc_id long"))
    assert list(mix.targets) == [UNKNOWN_DOMAIN]
    assert mix.resample(docs_df).orderBy("doc_id").collect() == docs_df.collect()


def test_exceeding_max_domains_raises(spark):
    with pytest.raises(SizeLimitError):
        fit_domain_classifier(make_documents(spark, "abc"), "doc_id", max_domains=2)


def test_language_mix_query_classifies_unlabelled_documents_and_upsamples_rare_languages(
    spark, small_dir
):
    rates = collect_by_key(queries.language_mix_rates(spark, small_dir), "doc_id")
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    unlabelled = (
        docs_df.join(labels_df, "doc_id", "left_anti")
        .select("doc_id", "lang")
        .collect()
    )
    assert len(rates) == docs_df.count()
    assert (
        np.mean([rates[doc_id]["domain"] == lang for doc_id, lang in unlabelled]) > 0.97
    )
    english_rate, spanish_rate = (
        np.mean([rates[doc_id]["rate"] for doc_id, lang in unlabelled if lang == code])
        for code in ("en", "es")
    )
    assert english_rate < 1 < spanish_rate
