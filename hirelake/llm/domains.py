"""Train a domain classifier on labelled documents and predict per-domain probabilities."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hirelake.llm.arrays import (
    bounded_slices,
    counts_to_offsets,
    hash_strings,
    split_words,
    split_text_batches,
)
from hirelake.llm.inputs import select_document_texts
from hirelake.llm.sampling import sample_labelled_documents
from hirelake.sources.tables import ensure_parallelism

SLOT_BITS = 18

_BATCH_BYTES = 1 << 19
_NUM_FOLDS = 4
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes classifier over hashed words, with posteriors calibrated by softmax regression.

    Naive Bayes alone is overconfident on all but short texts. The regression uses each domain's
    mean log-likelihood per word instead, so a text mixing two domains gets probability for both.
    """

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray
    coefficients: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return posteriors of shape (texts, domains) and the word count of each text."""
        buckets, word_counts = _hash_words(texts)
        return (
            _softmax(
                _build_features(self.log_likelihoods, buckets, word_counts)
                @ self.coefficients
            ),
            word_counts,
        )


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 12 << 20,
) -> DomainModel:
    """Train a domain classifier on the documents listed in ``labels`` (``doc_id``, ``domain``).

    Training uses a sample of untruncated texts limited by ``max_documents`` and ``max_bytes``. Rare
    domains are oversampled, and sample weights restore the true priors. Null labels are ignored;
    if there are no labels, the model has no domains.
    """
    domain_labels = labels.selectExpr("doc_id", "string(domain) AS domain")
    sample = sample_labelled_documents(
        docs, domain_labels, "domain", max_documents, max_bytes
    )
    if not sample.labels:
        return DomainModel(
            (), np.zeros((1 << SLOT_BITS, 0), np.float32), np.zeros((3, 0))
        )
    domains, classes, class_counts = np.unique(
        sample.labels, return_inverse=True, return_counts=True
    )
    byte_lengths = pc.binary_length(sample.texts).to_numpy()
    hashed_batches = [
        _hash_words(sample.texts[batch_slice])
        for batch_slice in bounded_slices(byte_lengths, _BATCH_BYTES)
    ]
    buckets, word_counts = map(np.concatenate, zip(*hashed_batches))
    flat_indices = buckets * len(domains) + np.repeat(classes, word_counts)

    # Train the regression on out-of-fold likelihoods so they match what unseen texts would get.
    features = np.empty((len(classes), len(domains) + 3))
    for fold in range(_NUM_FOLDS):
        is_holdout_text = np.arange(len(classes)) % _NUM_FOLDS == fold
        is_holdout_word = np.repeat(is_holdout_text, word_counts)
        train_log_likelihoods = _compute_log_likelihoods(
            flat_indices[~is_holdout_word], len(domains)
        )
        features[is_holdout_text] = _build_features(
            train_log_likelihoods,
            buckets[is_holdout_word],
            word_counts[is_holdout_text],
        )
    weights = (
        np.array([sample.population[domain] for domain in domains]) / class_counts
    )[classes]
    coefficients = _fit_softmax_regression(
        features, np.eye(len(domains))[classes], weights / weights.mean()
    )
    return DomainModel(
        tuple(domains.tolist()),
        _compute_log_likelihoods(flat_indices, len(domains)),
        coefficients,
    )


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each ``doc_id`` with its ``n_tokens`` (word count) and per-domain ``posteriors``.

    Texts are never truncated; null or blank texts have no tokens. Rows with a null id are dropped,
    and rows are deduplicated by id, keeping the maximum text. Extra columns are ignored, and empty
    input produces empty output.
    """

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            posteriors, word_counts = model.classify(batch["text"])
            offsets = np.arange(len(batch) + 1) * len(model.domains)
            posterior_lists = pa.ListArray.from_arrays(offsets, posteriors.ravel())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": word_counts,
                    "posteriors": posterior_lists,
                }
            )

    schema = "doc_id long, n_tokens long, posteriors array<double>"
    return ensure_parallelism(select_document_texts(docs)).mapInArrow(
        classify_batches, schema
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, word_counts = split_words(pc.ascii_lower(texts))
    return (hash_strings(words) >> np.uint64(64 - SLOT_BITS)).astype(
        np.int64
    ), word_counts


def _compute_log_likelihoods(flat_indices: np.ndarray, num_domains: int) -> np.ndarray:
    """Return the smoothed log ratio of in-domain to mean word frequency per (bucket, domain)."""
    counts = np.bincount(flat_indices, minlength=num_domains << SLOT_BITS).reshape(
        -1, num_domains
    )
    frequencies = (counts / np.maximum(counts.sum(axis=0), 1)).astype(np.float32) + 1e-9
    return np.log(0.05 + 0.95 * frequencies / frequencies.mean(axis=1, keepdims=True))


def _build_features(
    log_likelihoods: np.ndarray, buckets: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build per-text features: mean log-likelihoods, word repetition rate, log length, intercept."""
    sums = np.zeros((len(word_counts), log_likelihoods.shape[1]))
    starts = counts_to_offsets(word_counts)[:-1][word_counts > 0]
    sums[word_counts > 0] = np.add.reduceat(
        log_likelihoods.take(buckets, axis=0), starts
    )
    pairs = np.sort(
        np.repeat(np.arange(len(word_counts)), word_counts) << SLOT_BITS | buckets
    )
    repeat_counts = np.bincount(
        pairs[1:][pairs[1:] == pairs[:-1]] >> SLOT_BITS, minlength=len(word_counts)
    )
    means = np.column_stack((sums, repeat_counts)) / np.maximum(word_counts, 1)[:, None]
    return np.column_stack((means, np.log1p(word_counts), np.ones(len(word_counts))))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit ridge softmax regression using Newton steps with Böhning's fixed Hessian bound."""
    l2_penalty = 0.1
    weighted_features = features.T * weights
    inverse_hessian = np.linalg.inv(
        weighted_features @ features / 2 + l2_penalty * np.eye(features.shape[1])
    )
    coefficients = previous = np.zeros((features.shape[1], targets.shape[1]))
    for step in range(_NEWTON_STEPS):
        lookahead = coefficients + step / (step + 3) * (coefficients - previous)
        gradient = (
            weighted_features @ (_softmax(features @ lookahead) - targets)
            + l2_penalty * lookahead
        )
        coefficients, previous = lookahead - inverse_hessian @ gradient, coefficients
    return coefficients
