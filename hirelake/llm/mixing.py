"""Resample a corpus to target domain weights when domain membership is probabilistic.

A document sampled at rate ``r`` adds ``r * n_tokens * posterior`` expected tokens to each domain.
Projected gradient descent finds bounded rates that minimize the squared error between those totals
and the targets. Each step is one aggregation that returns a few values per domain to the driver.
Rates are never stored or collected: each task recomputes them by replaying the steps so far, so no
state is lost when an executor fails.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.graphs import ConvergenceError
from hirelake.sources.scratch import materialize

# Line search grid: each iteration tries these multiples of the safe step and picks the best.
_STEP_SIZES = 2 ** np.arange(0, 12.25, 0.25)
_DOCUMENTS_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"


@dataclass(frozen=True)
class _DescentState:
    """Initial rate and step history, used to recompute sampling rates from posteriors."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), self.start)
        for step in self.steps:
            rates = np.clip(rates - posteriors @ step, 0, self.max_rate)
        return rates


def fit_rates(
    documents: DataFrame,
    weights: Sequence[float],
    token_share: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 500,
) -> DataFrame:
    """Add a ``rate`` from 0 to ``max_rate`` to rows of ``doc_id``, ``n_tokens``, ``posteriors``.

    The budget is ``token_share`` times the total token count, allocated in proportion to
    ``weights`` (one per domain, on any scale). Descent stops when every expected total is within
    ``tolerance * budget`` of its target or, for infeasible targets, when the loss stops improving.

    Documents with equal posteriors get equal rates, and duplicate rows are counted separately.
    Null or negative token counts become 0. Null or wrong-length posteriors become all zeros, which
    leaves the rate at ``token_share``. Extra columns are ignored, and empty input produces empty
    output.
    """
    domain_weights = np.array(weights, float)
    if (
        (domain_weights < 0).any()
        or (len(domain_weights) and not domain_weights.sum())
        or min(token_share, max_rate) < 0
    ):
        raise ValueError(
            "weights and rates must not be negative, and some weight positive"
        )
    num_domains = len(domain_weights)
    documents = materialize(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id",
            "greatest(bigint(n_tokens), 0L) AS n_tokens",
            f"""if(size(posteriors) = {num_domains},
                   transform(posteriors, p -> coalesce(nanvl(double(p), 0D), 0D)),
                   array_repeat(0D, {num_domains})) AS posteriors""",
        )
    )
    state = _DescentState(float(min(token_share, max_rate)), max_rate)
    budget = token_share * (documents.agg(F.sum("n_tokens")).first()[0] or 0)
    if budget and num_domains:
        targets = budget * domain_weights / domain_weights.sum()
        state = _run_descent(documents, state, targets, tolerance * budget, max_steps)

    def add_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "rate", pa.array(state.rates(_to_posterior_matrix(batch)))
            )

    return documents.mapInArrow(add_rates, f"{_DOCUMENTS_SCHEMA}, rate double")


def sample_copy_counts(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies``, each document's count in the mix, by stochastically rounding its ``rate``.

    The random value depends only on ``doc_id`` and ``seed``, so task retries are deterministic.
    """
    uniform_noise = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (
        1 << 40
    )
    return documents.withColumn("copies", F.floor(F.col("rate") + uniform_noise))


def _run_descent(
    documents: DataFrame,
    state: _DescentState,
    targets: np.ndarray,
    abs_tolerance: float,
    max_steps: int,
) -> _DescentState:
    """Minimize the squared residuals, weighted by the inverse of the domains' Gram matrix.

    With this preconditioner a unit step is exact until a rate hits a bound, regardless of domain
    imbalance or overlap. Larger steps compensate for documents whose rates are clipped.
    """
    gram = _sum_over_batches(
        documents,
        lambda token_counts, posteriors: posteriors.T * token_counts @ posteriors,
    )
    gram = gram.reshape(len(targets), -1)
    # Ridge regularization prevents a very rare domain from dominating the loss.
    preconditioner = np.linalg.inv(gram + np.diag(0.01 * targets + abs_tolerance))
    residuals = _compute_residuals(
        documents, state, np.zeros((len(targets), 1)), targets
    )[0]
    loss = residuals @ preconditioner @ residuals
    for _ in range(max_steps):
        if np.abs(residuals).max() <= abs_tolerance:
            return state
        candidate_steps = np.outer(preconditioner @ residuals, _STEP_SIZES)
        candidate_residuals = _compute_residuals(
            documents, state, candidate_steps, targets
        )
        losses = np.einsum(
            "sd,de,se->s", candidate_residuals, preconditioner, candidate_residuals
        )
        best_index = losses.argmin()
        if losses[best_index] >= loss * (1 - 1e-4):
            return state
        state = replace(state, steps=(*state.steps, candidate_steps[:, best_index]))
        residuals = candidate_residuals[best_index]
        loss = losses[best_index]
    raise ConvergenceError(f"the mix is still improving after {max_steps} steps")


def _compute_residuals(
    documents: DataFrame,
    state: _DescentState,
    candidate_steps: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return expected minus target tokens after each candidate step, shaped (steps, domains)."""

    def compute_expected_tokens(
        token_counts: np.ndarray, posteriors: np.ndarray
    ) -> np.ndarray:
        rates = state.rates(posteriors)[:, None] - posteriors @ candidate_steps
        return np.clip(rates, 0, state.max_rate).T * token_counts @ posteriors

    return (
        _sum_over_batches(documents, compute_expected_tokens).reshape(-1, len(targets))
        - targets
    )


def _sum_over_batches(
    documents: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(token_counts, posteriors)`` over all batches and return a flat array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_results = (
            batch_fn(batch["n_tokens"].to_numpy(), _to_posterior_matrix(batch))
            for batch in batches
        )
        values = np.ravel(sum(batch_results, 0.0))
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    totals = (
        documents.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return np.array([value for _, value in sorted(totals.collect())])


def _to_posterior_matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["posteriors"].flatten().to_numpy()
    return values.reshape(len(batch), len(values) // max(len(batch), 1))
