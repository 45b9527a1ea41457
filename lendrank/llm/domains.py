"""Naive Bayes classifier that computes each document's domain probabilities using only DataFrame functions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.errors import SizeLimitError
from lendrank.llm.corpus import sanitize_text
from lendrank.sources.scratch import materialize

UNKNOWN_DOMAIN = "unknown"
WORD_BUCKETS = 1 << 16


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. `evidence` has a row per word bucket seen in training, with its log-likelihood for domain k in `in_<k>`."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash`, `n_rows`, `n_tokens` and `posteriors`, the last ordered like `domains`.

        Rows with the same id and text are deduplicated and counted in `n_rows`. `n_tokens` is the full text's word count.
        A text that is null, empty or has only unseen words gets the priors. Words are not independent, so the summed
        log-likelihood is divided by the square root of the word count; a text spanning two domains then belongs to both.
        Other columns are ignored, and empty input returns no rows.
        """
        domain_indices = range(len(self.domains))
        words = docs.select("doc_id", text_hash().alias("text_hash"), "text").select(
            "doc_id",
            "text_hash",
            F.posexplode_outer(_tokenize_text()).alias("position", "word"),
        )
        # Safe to broadcast: at most WORD_BUCKETS rows, with one value per domain.
        scored_words = words.withColumn("bucket", _bucket()).join(
            F.broadcast(self.evidence), "bucket", "left"
        )
        totals = scored_words.groupBy("doc_id", "text_hash").agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
            F.count("position").alias("n_words"),
            *(
                F.coalesce(F.sum(f"in_{k}"), F.lit(0.0)).alias(f"in_{k}")
                for k in domain_indices
            ),
        )
        damping = F.sqrt(F.col("n_rows") * F.greatest("n_words", F.lit(1)))
        logits = F.array(
            *(self.log_priors[k] + F.col(f"in_{k}") / damping for k in domain_indices)
        )
        odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
        odds_sum = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        return (
            totals.withColumn("logits", logits)
            .withColumn("odds", odds)
            .select(
                "doc_id",
                "text_hash",
                "n_rows",
                F.expr("n_words div n_rows").alias("n_tokens"),
                F.transform("odds", lambda x: x / odds_sum).alias("posteriors"),
            )
        )


def fit_domain_classifier(
    labelled_df: DataFrame, domain_column: str, max_domains: int = 64
) -> DomainClassifier:
    """Fit a classifier on hashed word counts per domain. Raise `SizeLimitError` for more than `max_domains` domains.

    Rows with a null domain are ignored. If no rows remain, the classifier has the single domain `UNKNOWN_DOMAIN`.
    """
    labelled_df = labelled_df.select(
        F.col(domain_column).cast("string").alias("domain"), "text"
    ).dropna(subset="domain")
    doc_counts = dict(
        labelled_df.groupBy("domain").count().orderBy("domain").take(max_domains + 1)
    ) or {UNKNOWN_DOMAIN: 1}
    if len(doc_counts) > max_domains:
        raise SizeLimitError(
            f"Column {domain_column} has more than {max_domains} domains; raise max_domains."
        )

    words = labelled_df.select("domain", F.explode(_tokenize_text()).alias("word"))
    bucket_counts = words.groupBy(_bucket().alias("bucket"), "domain").count()
    domain_cols = [f"in_{k}" for k in range(len(doc_counts))]
    pivot_exprs = (
        F.sum(F.when(F.col("domain") == domain, F.col("count")).otherwise(0))
        for domain in doc_counts
    )
    counts = materialize(
        bucket_counts.groupBy("bucket").agg(*pivot_exprs).toDF("bucket", *domain_cols)
    )
    totals = counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in domain_cols)
    ).first()
    log_likelihoods = {
        name: F.log((F.col(name) + 1) / (totals[name] + WORD_BUCKETS))
        for name in domain_cols
    }
    log_priors = tuple(
        math.log(count / sum(doc_counts.values())) for count in doc_counts.values()
    )
    return DomainClassifier(
        tuple(doc_counts), log_priors, counts.withColumns(log_likelihoods)
    )


def text_hash() -> Column:
    """Hash the `text` column to distinguish texts with a duplicate or null id."""
    return F.xxhash64("text")


def _tokenize_text() -> Column:
    return F.regexp_extract_all(sanitize_text("text"), F.lit(r"\S+"), 0)


def _bucket() -> Column:
    return F.when(
        F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))
    )
