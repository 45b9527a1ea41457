"""Resample a corpus to target domain weights, given probabilistic domain memberships.

Sampling document i at rate r[i] contributes an expected r[i] * tokens[i] * posterior[i, k] tokens to domain k.
Projected gradient descent finds the rates in [0, max_rate] that minimise the sum over domains of
(expected - target)^2 / supply. The rates stay distributed: each step collects only one total per domain to the driver.
Only built-in DataFrame functions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.errors import SettingsError
from lendrank.llm.batches import temp_column_name
from lendrank.llm.domains import text_hash
from lendrank.sources.scratch import materialize

log = logging.getLogger(__name__)

_STEPS_PER_CHECKPOINT = 6


@dataclass(frozen=True)
class MixTarget:
    """Target domain mix and solver settings.

    `weights` defaults to each domain's token count raised to the power `flattening`, which upweights small domains.
    `total_tokens` defaults to the corpus size, capped so that no domain needs a sampling rate above `max_rate`.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    total_tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-3
    max_steps: int = 200

    def tokens(self, supply: Mapping[str, float]) -> dict[str, float]:
        """Return the target token count per domain, given the available tokens per domain."""
        weights = {
            domain: n_tokens**self.flattening
            for domain, n_tokens in supply.items()
            if n_tokens
        }
        weights = weights if self.weights is None else self.weights
        if unknown := sorted(set(weights) - set(supply)):
            raise SettingsError(
                f"The classifier does not know the domain(s) {', '.join(unknown)}."
            )
        if min([*weights.values(), self.max_rate, self.total_tokens or 0]) < 0:
            raise SettingsError(
                "Weights, total_tokens and max_rate must not be negative."
            )
        shares = {
            domain: weight / sum(weights.values())
            for domain, weight in weights.items()
            if weight
        }
        max_totals = (
            self.max_rate * supply[domain] / share for domain, share in shares.items()
        )
        total = (
            min([sum(supply.values()), *max_totals])
            if self.total_tokens is None
            else self.total_tokens
        )
        return {domain: total * shares.get(domain, 0.0) for domain in supply}


@dataclass(frozen=True)
class Mix:
    """Memberships with their fitted sampling `rate`, plus available, target and expected token counts per domain."""

    rates: DataFrame
    supply: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    def draw(self, seed: int = 0) -> DataFrame:
        """Add `n_copies` by unbiased stochastic rounding of the rate, using a seeded hash of the document."""
        uniform = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 16
        ) / float(1 << 48)
        return self.rates.withColumn(
            "n_copies", F.floor(F.col("rate") + uniform).cast("int")
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Replicate each row `n_copies` times (see `draw`). `docs` must be the documents the rates were fitted on.

        Duplicate rows share one draw. Null ids and texts are sampled like any other value, and temporary column
        names avoid collisions with the input columns.
        """
        id_col, hash_col, count_col, copy_col = (temp_column_name() for _ in range(4))
        sampled_df = (
            self.draw(seed)
            .filter("n_copies > 0")
            .select("doc_id", "text_hash", "n_copies")
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
            text_hash() == F.col(hash_col)
        )
        joined_df = docs.join(
            sampled_df.toDF(id_col, hash_col, count_col), join_condition
        )
        return joined_df.withColumn(
            copy_col, F.explode(F.sequence(F.lit(1), count_col))
        ).drop(id_col, hash_col, count_col, copy_col)


def fit_mix(
    memberships: DataFrame, domains: Sequence[str], target: MixTarget = MixTarget()
) -> Mix:
    """Fit a sampling rate for each row of `DomainClassifier.memberships`.

    Starts from uniform rates and stops when every domain total is within tolerance of its target, or when the totals
    converge. Infeasible targets therefore return the closest mix and log a warning. Documents with no tokens do not
    affect the fit, and a table with no tokens at all has targets of 0.
    """
    state_df = materialize(
        memberships.select("doc_id", "text_hash", "n_rows", "n_tokens", "posteriors")
    )
    supply = _compute_expected_tokens(state_df, F.lit(1.0), domains)
    targets = target.tokens(supply)
    tolerances = {
        domain: target.tolerance * (targets[domain] or supply[domain])
        for domain in domains
    }

    initial_rate = min(
        target.max_rate,
        sum(targets.values()) / sum(supply.values()) if any(supply.values()) else 1,
    )
    state_df = state_df.withColumns(
        dict.fromkeys(["rate", "last_rate"], F.lit(float(initial_rate)))
    )
    expected = prev_expected = {
        domain: initial_rate * n_tokens for domain, n_tokens in supply.items()
    }
    steps_since_restart = 0
    for step in range(1, target.max_steps + 1):
        if _is_within_tolerance(expected, targets, tolerances):
            break
        # Nesterov momentum. Totals are linear in the rates, so the lookahead totals need no extra pass over the data.
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = {
            domain: expected[domain]
            + momentum * (expected[domain] - prev_expected[domain])
            for domain in domains
        }
        residuals = {
            domain: (targets[domain] - lookahead[domain]) / (supply[domain] or 1)
            for domain in domains
        }
        state_df = _projected_gradient_step(
            state_df, list(residuals.values()), momentum, target.max_rate
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state_df = materialize(state_df)
        prev_expected, expected = expected, _compute_expected_tokens(
            state_df, F.col("rate"), domains
        )
        if _is_within_tolerance(
            expected, lookahead, tolerances, 0.02
        ) and _is_within_tolerance(expected, prev_expected, tolerances, 0.1):
            break
        should_restart = (
            sum(
                residuals[domain] * (expected[domain] - prev_expected[domain])
                for domain in domains
            )
            < 0
        )
        steps_since_restart = 0 if should_restart else steps_since_restart + 1

    if not _is_within_tolerance(expected, targets, tolerances):
        log.warning(
            "The nearest mix found has the tokens %s, against targets of %s.",
            expected,
            targets,
        )
    return Mix(state_df.drop("last_rate"), supply, targets, expected)


def _projected_gradient_step(
    state_df: DataFrame, residuals: Sequence[float], momentum: float, max_rate: float
) -> DataFrame:
    """Apply one gradient step with momentum and clip the rates to [0, max_rate].

    Posteriors sum to 1, so with token-weighted rates the Lipschitz constant, and hence the step size, is 1.
    """
    neg_gradient = sum(
        F.col("posteriors")[k] * residual for k, residual in enumerate(residuals)
    )
    updated_rate = (
        F.col("rate") + momentum * (F.col("rate") - F.col("last_rate")) + neg_gradient
    )
    projected_rate = F.least(
        F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
    )
    return state_df.withColumns({"rate": projected_rate, "last_rate": F.col("rate")})


def _compute_expected_tokens(
    state_df: DataFrame, rate: Column, domains: Sequence[str]
) -> dict[str, float]:
    sampled_tokens = rate * F.col("n_rows") * F.col("n_tokens")
    totals = state_df.agg(
        *(F.sum(sampled_tokens * F.col("posteriors")[k]) for k in range(len(domains)))
    ).first()
    return {domain: total or 0.0 for domain, total in zip(domains, totals, strict=True)}


def _is_within_tolerance(
    actual: dict[str, float],
    reference: dict[str, float],
    tolerances: dict[str, float],
    scale: float = 1.0,
) -> bool:
    return all(
        abs(actual[domain] - reference[domain]) <= scale * tolerance
        for domain, tolerance in tolerances.items()
    )
