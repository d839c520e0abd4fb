"""Word shingles and prefix-filter signatures. Similar shingle sets always share a signature.

Signatures follow the partitioned k-wise scheme of Wang et al., "Local Similarity Search for
Unstructured Text" (SIGMOD 2016).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import (
    ODD_MULTIPLIER,
    counts_to_offsets,
    expand_runs,
    hash_strings,
    is_run_start,
    concat_ranges,
    mix64,
    split_words,
)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    offsets = counts_to_offsets(counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = hash_strings(words)
    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        hashes *= ODD_MULTIPLIER
        hashes += padded[position : position + len(hashes)]
    hashes = mix64(hashes)
    stops = offsets[:-1] + np.maximum(counts - width + 1, counts > 0)
    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in zip(offsets, stops))
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def min_required_overlap(size: int, threshold_pct: int) -> int:
    """Return the minimum overlap a set of ``size`` tokens needs to meet the Jaccard threshold."""
    return -(-size * threshold_pct // 100)


def prefix_signatures(
    tokens: np.ndarray,
    counts: np.ndarray,
    size: int,
    threshold_pct: int,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set of ``size`` tokens and each one's overlap bound (*reach*).

    ``tokens`` are those shared with other sets, at least :func:`min_required_overlap` of them, and
    ``counts`` are their frequencies. Tokens are ordered rarest first. Those with a frequency up to
    the first of the ``class_limits`` are single-token signatures; up to the second, they combine in
    pairs; and so on. The prefix is extended until a set that shares none of its signatures cannot
    reach the required overlap. The overlap of two sets is at most the bound of their first shared
    signature.
    """
    order = np.lexsort((tokens, counts))
    tokens = tokens[order]
    arities = 1 + np.searchsorted(class_limits, counts[order])
    min_overlap = min_required_overlap(size, threshold_pct)
    num_singles = min(len(tokens) - min_overlap + 1, np.count_nonzero(arities == 1))
    parts = [(tokens[:num_singles], len(tokens) - np.arange(num_singles))]
    tokens = tokens[num_singles:]
    arities = arities[num_singles:]
    if len(tokens) >= min_overlap:
        # Tokens combine only within a partition, and the partition count grows with the set size,
        # keeping the signature count linear. Two sets match under the partitioning determined by
        # the smaller one's log2 size.
        for log2_size in range(min_overlap.bit_length() - 1, size.bit_length()):
            slack = min_required_overlap(1 << log2_size, threshold_pct) - 1
            num_partitions = slack // sum(range(len(class_limits) + 1))
            scheme = (
                (arities, num_partitions)
                if num_partitions
                else (np.ones_like(arities), 1)
            )
            signatures, overlap_bounds = _build_prefix_combinations(
                tokens, *scheme, min_overlap
            )
            parts.append((signatures + np.uint64(log2_size), overlap_bounds))
    signatures, overlap_bounds = zip(*parts)
    return np.concatenate(signatures), np.concatenate(overlap_bounds)


def _build_prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, num_partitions: int, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the extended prefix's combinations per class and partition, with overlap bounds."""
    buckets = arities * num_partitions + (tokens % np.uint64(num_partitions)).astype(
        np.int64
    )
    bucket_order = np.argsort(buckets, kind="stable")
    rank_in_bucket = expand_runs(np.bincount(buckets))[1]
    # A set that shares no k-combination of a bucket's n tokens lacks at least n - k + 1 of them.
    adds_coverage = np.empty(len(tokens), bool)
    adds_coverage[bucket_order] = rank_in_bucket >= arities[bucket_order] - 1
    overlap_bounds = (len(tokens) - counts_to_offsets(adds_coverage)[:-1])[bucket_order]
    tokens = tokens[bucket_order]
    arities = arities[bucket_order]
    parts = []
    for arity in range(arities[0], arities[-1] + 1):
        token_idx = np.flatnonzero((arities == arity) & (overlap_bounds >= min_overlap))
        signatures = tokens[token_idx]
        bounds = overlap_bounds[token_idx]
        for _ in range(arity - 1):
            rows, steps = expand_runs(rank_in_bucket[token_idx])
            token_idx = token_idx[rows] - 1 - steps
            bounds = bounds[rows]
            signatures = signatures[rows] * ODD_MULTIPLIER + tokens[token_idx]
        parts.append((signatures, bounds))
    signatures, overlap_bounds = zip(*parts)
    return np.concatenate(signatures), np.concatenate(overlap_bounds)
