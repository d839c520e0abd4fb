"""Cache token ids per word to avoid tokenizing the same word repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import hash_strings

EncodeWords = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Lexicon:
    """Cache of token ids per word. The ids of entry ``n`` are ``ids[bounds[n] : bounds[n + 1]]``.

    The cache is direct-mapped: each word hashes to one slot, and hits are verified by comparing
    bytes. A word whose slot holds another word is re-encoded. The cache is cleared once its entries
    exceed ``max_bytes``.
    """

    def __init__(self, max_bytes: int = 24 << 20, slot_bits: int = 22):
        self._max_bytes = max_bytes
        self._slot_bits = slot_bits
        self._clear()

    def entries(self, words: pa.Array, encode: EncodeWords) -> np.ndarray:
        """Return the entry indices for distinct ``words``, valid until the next call.

        ``encode`` receives the cache misses and returns their concatenated ids and per-word counts.
        """
        if self._words.nbytes + self.ids.nbytes + self.bounds.nbytes > self._max_bytes:
            self._clear()
        slots = (hash_strings(words) >> np.uint64(64 - self._slot_bits)).astype(
            np.int64
        )
        entries = self._noted[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        if len(misses):
            is_empty_slot = entries[misses] == 0
            entries[misses] = self._add(words.take(misses), encode)
            self._noted[slots[misses[is_empty_slot]]] = entries[misses[is_empty_slot]]
        return entries

    def _add(self, words: pa.Array, encode: EncodeWords) -> np.ndarray:
        token_ids, token_counts = encode(words)
        self._words = pa.concat_arrays([self._words, words])
        self.bounds = np.concatenate(
            (self.bounds, len(self.ids) + np.cumsum(token_counts))
        )
        self.ids = np.concatenate((self.ids, token_ids))
        return np.arange(len(self._words) - len(words), len(self._words))

    def _clear(self) -> None:
        # Entry 0 is an empty-word sentinel that all unused slots point to.
        self._noted = np.zeros(1 << self._slot_bits, np.int32)
        self._words = pa.array([b""], pa.binary())
        self.ids, self.bounds = np.empty(0, "<u4"), np.zeros(2, np.int64)
