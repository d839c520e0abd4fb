"""Suffix array construction for one text shard by two-stage sort (Itoh and Tanaka, SPIRE 1999)."""

import numpy as np

from hirelake.llm.arrays import (
    counts_to_offsets,
    sliding_uint64,
    is_run_start,
    concat_ranges,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparing bytes. They
    fill the tails of their first-byte buckets. The remaining L-type suffixes are placed by induced
    sorting: each is larger than its successor, so a single ascending scan of the buckets reaches
    the successor first and writes the suffix to the next free slot in its own bucket.
    """
    suffix_array = np.empty(len(data), np.int64)
    if len(data) == 0:
        return suffix_array
    is_s_type = _is_s_type(data)
    bucket_offsets = counts_to_offsets(np.bincount(data, minlength=256))
    s_suffixes = _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    s_starts = bucket_offsets[1:] - s_counts
    suffix_array[concat_ranges(s_starts, s_counts)] = s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        l_suffixes = successors[successors > 0] - 1
        l_suffixes = l_suffixes[~is_s_type[l_suffixes]]
        first_bytes = data[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        np.add(bucket_heads, counts, out=bucket_heads)

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        # A run of identical bytes appends suffixes to the bucket currently being scanned.
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        induce(suffix_array[s_starts[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, up to ``depth`` bytes."""
    windows = sliding_uint64(data, depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    rows = np.arange(1, len(suffix_array))
    for offset in range(0, depth, 8):
        diff_bits = (
            windows[suffix_array[rows] + offset]
            ^ windows[suffix_array[rows - 1] + offset]
        )
        has_mismatch = diff_bits != 0
        mismatched_bytes = diff_bits[has_mismatch].view(np.uint8).reshape(-1, 8) != 0
        lcp[rows[has_mismatch]] = offset + mismatched_bytes.argmax(axis=1)
        rows = rows[~has_mismatch]
    lcp[rows] = depth
    lcp[1:] = np.minimum(
        lcp[1:], len(data) - np.maximum(suffix_array[1:], suffix_array[:-1])
    )
    return np.minimum(lcp, depth)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, whose first byte is less than the next differing byte."""
    run_starts = np.flatnonzero(is_run_start(data))
    is_s_run = np.append(data[run_starts[1:]] > data[run_starts[:-1]], False)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(data)))


def _radix_sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes in place with an MSD radix sort, breaking ties on a few more bytes per pass."""
    windows = sliding_uint64(data, depth)
    tied_indices = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    offset = 0
    while offset < depth and len(tied_indices):
        # Each 64-bit sort key packs the tie group id, followed by as many suffix bytes as fit.
        key_bytes = (64 - max(int(group_ids[-1]).bit_length(), 1)) // 8
        tied_starts = starts[tied_indices]
        keys = windows[tied_starts + offset].byteswap() >> np.uint64(64 - 8 * key_bytes)
        keys |= group_ids << np.uint64(8 * key_bytes)
        sort_order = np.argsort(keys, kind="stable" if offset else "quicksort")
        starts[tied_indices] = tied_starts[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        offset += key_bytes
    return starts
