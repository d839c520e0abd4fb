"""Split texts into overlapping word windows with hashed word and character n-gram features."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import (
    ODD_MULTIPLIER,
    counts_to_offsets,
    sliding_uint64,
    expand_runs,
    flatten_strings,
    hash_strings,
    is_run_start,
    concat_ranges,
    mix64,
    split_words,
)

WINDOW_WORDS = 40
STRIDE_WORDS = 34

NGRAM_BYTES = 4
MAX_PREFIX_BYTES = 8

HASH_BUCKET_BITS = 20
UNKNOWN = 0


@dataclass(frozen=True)
class Vocabulary:
    """Words and character n-grams, assigned to buckets by the high bits of their hashes.

    Each bucket stores the low bits of its feature's hash to detect collisions. Otherwise some of
    the millions of harmless words in a corpus would share a bucket with a toxic one.
    """

    owners: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.Array]) -> "Vocabulary":
        """Build a vocabulary. On a bucket collision, keep the feature seen in the most ``batches``."""
        batch_hashes = []
        for texts in batches:
            words = _normalize_words(split_words(texts)[0].unique())
            hashes = np.sort(
                np.concatenate((hash_strings(words), _hash_ngrams(words)[0]))
            )
            batch_hashes.append(hashes[is_run_start(hashes)])
        hashes, counts = np.unique(np.concatenate(batch_hashes), return_counts=True)
        fingerprints = np.zeros(1 << HASH_BUCKET_BITS, np.uint32)
        for count in range(1, len(batch_hashes) + 1):
            fingerprints[_hash_buckets(hashes[counts == count])] = hashes[
                counts == count
            ]
        return cls(fingerprints)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket of each hash, or ``UNKNOWN`` if it is out of vocabulary."""
        buckets = _hash_buckets(hashes)
        return np.where(
            self.owners[buckets] == hashes.astype(np.uint32), buckets, UNKNOWN
        )


@dataclass(frozen=True)
class WindowedTexts:
    """A batch of dictionary-encoded texts. A word's *code* is its index among the distinct words."""

    codes: np.ndarray
    text_bounds: np.ndarray
    word_slots: np.ndarray
    gram_slots: np.ndarray
    gram_bounds: np.ndarray
    window_texts: np.ndarray
    window_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Vocabulary) -> "WindowedTexts":
        """Split texts into windows covering every word. A text's last window ends at its last word."""
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        distinct_words = _normalize_words(encoded.dictionary)
        ngram_hashes, ngram_offsets = _hash_ngrams(distinct_words)
        last_starts = np.maximum(word_counts - WINDOW_WORDS, 0)
        text_offsets = counts_to_offsets(word_counts)
        text_ids, window_indices = expand_runs(
            -(-last_starts // STRIDE_WORDS) + (word_counts > 0)
        )
        return cls(
            codes=encoded.indices.to_numpy(),
            text_bounds=text_offsets,
            word_slots=vocabulary.slots(hash_strings(distinct_words)),
            gram_slots=vocabulary.slots(ngram_hashes),
            gram_bounds=ngram_offsets,
            window_texts=text_ids,
            window_starts=text_offsets[text_ids]
            + np.minimum(window_indices * STRIDE_WORDS, last_starts[text_ids]),
        )

    def words_in(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word codes with shape (position, window) and a mask that is false for padding."""
        positions = self.window_starts[windows] + np.arange(WINDOW_WORDS)[:, None]
        is_word = positions < self.text_bounds[self.window_texts[windows] + 1]
        return self.codes.take(positions, mode="clip"), is_word

    def grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the character n-gram buckets of the given words and the n-gram count per word."""
        counts = self.gram_bounds[codes + 1] - self.gram_bounds[codes]
        return self.gram_slots[concat_ranges(self.gram_bounds[codes], counts)], counts


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words), punctuation).cast(pa.string())


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-gram hashes and each word's offsets into it.

    A word yields its n-grams of ``NGRAM_BYTES`` bytes, with spaces as boundary markers, plus its
    prefixes of ``NGRAM_BYTES`` to ``MAX_PREFIX_BYTES`` bytes. Even an empty word yields one n-gram.
    """
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(" ", words, " " * (NGRAM_BYTES - 1), "")
    )
    starts = offsets[:-1]
    sizes = np.diff(offsets) - NGRAM_BYTES
    packed_bytes = sliding_uint64(data)
    ngram_counts = np.maximum(sizes - NGRAM_BYTES + 3, 1)
    ngram_offsets = counts_to_offsets(
        ngram_counts
        + np.clip(sizes, NGRAM_BYTES - 1, MAX_PREFIX_BYTES)
        - NGRAM_BYTES
        + 1
    )
    hashes = np.empty(ngram_offsets[-1], np.uint64)
    ngrams = packed_bytes[concat_ranges(starts, ngram_counts)] & np.uint64(
        256**NGRAM_BYTES - 1
    )
    hashes[concat_ranges(ngram_offsets[:-1], ngram_counts)] = ngrams * ODD_MULTIPLIER
    for index_from_end, length in enumerate(
        range(NGRAM_BYTES, MAX_PREFIX_BYTES + 1), 1
    ):
        word_indices = np.flatnonzero(sizes >= length)
        prefixes = packed_bytes[starts[word_indices] + 1] & np.uint64(256**length - 1)
        hashes[ngram_offsets[word_indices + 1] - index_from_end] = mix64(prefixes)
    return hashes, ngram_offsets


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BUCKET_BITS)).astype(np.int32)
