"""Executor-side NumPy and Arrow helpers for ragged arrays, hashing and tokenization."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Strings up to this many bytes use vectorized hashing; longer ones are hashed individually.
_SHORT_STRING_BYTES = 32


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``, or holding one oversized item."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets into that buffer."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, plus ``padding`` offsets past the end.

    Bytes past the end of ``data`` read as zero.
    """
    padded = np.concatenate((data, np.zeros(padding + 8, np.uint8)))
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = flatten_strings(strings)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    windows = sliding_uint64(data)
    hashes = sizes.astype(np.uint64) * ODD_MULTIPLIER
    for byte_pos in range(0, _SHORT_STRING_BYTES, 8):
        rows = np.flatnonzero(sizes > byte_pos)
        excess_bits = (8 * np.maximum(byte_pos + 8 - sizes[rows], 0)).astype(np.uint64)
        hashes[rows] = mix64(
            hashes[rows] ^ (windows[starts[rows] + byte_pos] << excess_bits)
        )
    for row in np.flatnonzero(sizes > _SHORT_STRING_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return hashes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return all words in order with the count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, counts
    empty_token_rows = np.searchsorted(
        np.cumsum(counts), np.flatnonzero(~is_word), "right"
    )
    return words.filter(is_word), counts - np.bincount(
        empty_token_rows, minlength=len(counts)
    )
