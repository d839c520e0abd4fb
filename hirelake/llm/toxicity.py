"""Toxicity scoring with a bidirectional recurrent network over overlapping word windows.

Each word's input vector concatenates its word embedding with the sum of its character n-gram
embeddings, which generalize to inflected and misspelled forms. A document's score is the maximum
over its windows, so toxic content is not diluted in long documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hirelake.llm.arrays import counts_to_offsets, is_run_start, split_text_batches
from hirelake.llm.inputs import select_document_texts
from hirelake.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from hirelake.llm.sampling import sample_labelled_documents
from hirelake.llm.windows import HASH_BUCKET_BITS, UNKNOWN, Vocabulary, WindowedTexts
from hirelake.sources.tables import ensure_parallelism

EMBEDDING_SIZE = 4
HIDDEN_SIZE = 8

_BATCH_BYTES = 2 << 20
_SCORING_BATCH_WINDOWS = 2048
_WINDOWS_PER_POOL = (32, 56, 8)
_FOLDS, _EPOCHS, _STEPS_PER_EPOCH = 5, 15, 20
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.02
_EVIDENCE_SCALE = 4
_DOUBTED_SHARE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: vocabulary, word and character n-gram embeddings, and RNN weights."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    network: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if it has no words."""
        windowed = WindowedTexts.of(texts, self.vocabulary)
        scores = np.zeros(len(texts))
        logits = self.window_logits(windowed).astype(np.float64)
        np.maximum.at(scores, windowed.window_texts, sigmoid(logits))
        return scores

    def window_logits(self, texts: WindowedTexts) -> np.ndarray:
        """Return the toxicity logit for each window."""
        vectors = self.embed(texts, np.arange(len(texts.word_slots)))
        logits = np.empty(len(texts.window_starts), np.float32)
        for start in range(0, len(logits), _SCORING_BATCH_WINDOWS):
            windows = slice(start, start + _SCORING_BATCH_WINDOWS)
            codes, is_word = texts.words_in(windows)
            inputs = _inputs(vectors, codes, is_word)
            logits[windows] = ForwardPass(self.network, inputs, is_word).logits
        return logits

    def embed(self, texts: WindowedTexts, codes: np.ndarray) -> np.ndarray:
        """Return the input vectors for the distinct words identified by ``codes``."""
        slots, counts = texts.grams_of(codes)
        ngram_sums = np.add.reduceat(
            self.embeddings.take(slots, axis=0), counts_to_offsets(counts)[:-1]
        )
        return np.hstack(
            (self.embeddings.take(texts.word_slots[codes], axis=0), ngram_sums)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses a class-balanced sample of full texts, capped by ``max_documents`` and
    ``max_bytes``. Other label values are ignored, and conflicting labels resolve to toxic. If
    either class has no non-blank text, the model classifies everything as non-toxic.
    """
    int_labels = labels.selectExpr("doc_id", "try_cast(toxic AS int) AS toxic")
    sample = sample_labelled_documents(
        docs, int_labels.filter("toxic IN (0, 1)"), "toxic", max_documents, max_bytes
    )
    odds = (sample.population[1] + 1) / (sample.population[0] + 1)
    return train(sample.texts, np.array(sample.labels, bool), odds, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a toxicity ``score`` from 0 to 1 per ``doc_id``, in one pass without a shuffle.

    Every window is scored, regardless of text length. Null or blank text scores 0, and identical
    texts get the same score. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the greatest text. Extra columns are ignored, and empty input yields no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    return ensure_parallelism(select_document_texts(docs)).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def train(
    texts: pa.Array, is_toxic: np.ndarray, odds: float, seed: int = 0
) -> ToxicityModel:
    """Fit a model on document-level labels, given the corpus's prior ``odds`` of toxic text.

    The first embedding dimension is a target encoding rather than a learned weight: it measures how
    strongly the word or n-gram indicates toxicity. Each epoch trains on one fold using out-of-fold
    counts, so the feature is as noisy during training as it is on unseen texts.
    """
    rng = np.random.default_rng(seed)
    fold_rows = _build_stratified_folds(texts, is_toxic)
    model = ToxicityModel(
        Vocabulary.of(map(texts.take, fold_rows) if fold_rows else [texts[:0]]),
        np.zeros((1 << HASH_BUCKET_BITS, EMBEDDING_SIZE), np.float32),
        init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng),
    )
    if not fold_rows:
        model.network["intercept"] -= 10
        return model

    folds = [
        (WindowedTexts.of(texts.take(rows), model.vocabulary), is_toxic[rows])
        for rows in fold_rows
    ]
    fold_doc_freqs = [_count_document_frequencies(*fold) for fold in folds]
    total_doc_freqs = sum(fold_doc_freqs)
    optimizer = Adam(model.network)
    for epoch in range(_EPOCHS):
        fold = epoch % len(folds)
        model.embeddings[:, 0] = _compute_toxicity_evidence(
            total_doc_freqs - fold_doc_freqs[fold]
        )
        for batch in islice(
            _iter_training_batches(model, *folds[fold], epoch > 0, rng),
            _STEPS_PER_EPOCH,
        ):
            _train_step(
                model, optimizer, folds[fold][0], *batch, pace=1 - epoch / _EPOCHS
            )
    model.embeddings[:, 0] = _compute_toxicity_evidence(total_doc_freqs)
    # Apply a prior correction, since batches were sampled at a 1:2 toxic-to-clean ratio.
    model.network["intercept"] += np.log(2 * odds)
    return model


def _build_stratified_folds(texts: pa.Array, is_toxic: np.ndarray) -> list[np.ndarray]:
    """Split the row indices of distinct, non-blank texts into folds that each have both classes."""
    rows = np.unique(texts.dictionary_encode().indices, return_index=True)[1]
    rows = rows[pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy()[rows] > 0]
    rows = rows[np.argsort(is_toxic[rows], kind="stable")]
    num_folds = min(_FOLDS, *np.bincount(is_toxic[rows], minlength=2))
    return [rows[fold::num_folds] for fold in range(num_folds)]


def _iter_training_batches(
    model: ToxicityModel,
    texts: WindowedTexts,
    is_toxic: np.ndarray,
    is_trained: bool,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield mini-batches of window indices and their targets indefinitely.

    Labels are document-level, so each text is represented by its highest-scoring window: the most
    likely positive in a toxic text, or the hardest negative in a clean one. The lowest-scoring
    positives are excluded, since label noise would teach the model that clean text is toxic.
    """
    if is_trained:
        logits = model.window_logits(texts)
    else:
        codes, is_word = texts.words_in(slice(None))
        evidence = model.embed(texts, np.arange(len(texts.word_slots))).sum(axis=1)
        logits = (evidence[codes] * is_word).max(axis=0)
    targets = is_toxic[texts.window_texts]
    ranked_windows = np.lexsort((-logits, texts.window_texts))
    top_windows = ranked_windows[is_run_start(texts.window_texts[ranked_windows])]
    positives = top_windows[targets[top_windows]]
    positives = positives[
        np.argsort(logits[positives])[int(_DOUBTED_SHARE * len(positives)) :]
    ]
    pools = positives, top_windows[~targets[top_windows]], np.flatnonzero(~targets)
    while True:
        windows = np.concatenate(
            [
                rng.choice(*pool_and_size)
                for pool_and_size in zip(pools, _WINDOWS_PER_POOL)
            ]
        )
        yield windows, targets[windows]


def _inputs(vectors: np.ndarray, codes: np.ndarray, is_word: np.ndarray) -> np.ndarray:
    inputs = vectors.take(codes, axis=0)
    inputs[~is_word] = 0
    return inputs


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    texts: WindowedTexts,
    windows: np.ndarray,
    targets: np.ndarray,
    pace: float,
) -> None:
    """Take one gradient step on a batch's cross-entropy loss, scaling learning rates by ``pace``.

    Embeddings use plain SGD, so updates to rare words stay too small to memorize training texts.
    """
    codes, is_word = texts.words_in(windows)
    unique_codes, codes = np.unique(codes, return_inverse=True)
    vectors = model.embed(texts, unique_codes)
    forward = ForwardPass(
        model.network, _inputs(vectors, codes, is_word), is_word, True
    )
    d_network, d_inputs = forward.gradients(
        (sigmoid(forward.logits) - targets) / len(targets)
    )
    optimizer.step(d_network, pace * _NETWORK_RATE)
    updates = np.zeros_like(vectors)
    np.add.at(updates, codes[is_word], -pace * _EMBEDDING_RATE * d_inputs[is_word])
    updates[:, ::EMBEDDING_SIZE] = 0
    slots, counts = texts.grams_of(unique_codes)
    np.add.at(
        model.embeddings, texts.word_slots[unique_codes], updates[:, :EMBEDDING_SIZE]
    )
    np.add.at(
        model.embeddings, slots, np.repeat(updates[:, EMBEDDING_SIZE:], counts, axis=0)
    )
    model.embeddings[UNKNOWN] = 0


def _count_document_frequencies(
    texts: WindowedTexts, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the document frequency of each word and n-gram, indexed by (label, slot).

    An n-gram counts up to three times per text if it appears in different words, which favors
    word stems.
    """
    doc_freqs = np.zeros((2, 1 << HASH_BUCKET_BITS), np.int32)
    for label, start, stop in zip(
        is_toxic.astype(int), texts.text_bounds, texts.text_bounds[1:]
    ):
        codes = np.unique(texts.codes[start:stop])
        slots, word_counts = np.unique(texts.grams_of(codes)[0], return_counts=True)
        doc_freqs[label, texts.word_slots[codes]] += 1
        doc_freqs[label, slots] += np.minimum(word_counts, 3)
    doc_freqs[:, UNKNOWN] = 0
    return doc_freqs


def _compute_toxicity_evidence(doc_freqs: np.ndarray) -> np.ndarray:
    """Score each slot by how far its toxic document rate exceeds the base rate.

    The rate is estimated conservatively, using the Wilson lower bound at three standard deviations.
    """
    seen_in_toxic = doc_freqs[1] > 0
    clean, toxic = (
        label_freqs[seen_in_toxic].astype(float) for label_freqs in doc_freqs
    )
    base_rate = toxic.sum() / max(doc_freqs.sum(), 1)
    total = clean + toxic
    lower_bound = (toxic + 4.5 - 3 * np.sqrt(toxic * clean / total + 2.25)) / (
        total + 9
    )
    evidence = np.zeros(seen_in_toxic.shape, np.float32)
    evidence[seen_in_toxic] = (
        _EVIDENCE_SCALE * np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    )
    return evidence
