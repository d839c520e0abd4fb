"""Tokenize documents and split their token ids into pieces of bounded length."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hirelake.llm.arrays import (
    to_binary_array,
    bounded_slices,
    counts_to_offsets,
    expand_runs,
    flatten_strings,
    concat_ranges,
    split_text_batches,
)
from hirelake.llm.lexicon import Lexicon
from hirelake.sources.tables import ensure_parallelism

_BATCH_BYTES = 2 << 20
_STEP_BYTES = 1 << 19
_WORDS_PER_STRING = 128
_EMPTY_IDS = np.empty(0, "<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 1024, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and split into pieces of up to ``max_length``.

    Returns one row per piece: ``doc_id``, the ``start`` token offset, the piece's ``length``, the
    document's total ``doc_tokens``, and the ``ids`` as little-endian uint32 values. The tokenizer's
    JSON file is read on the driver and broadcast to the executors.

    Each row is treated as a document, so duplicates in a data mix are tokenized once per occurrence
    and null ids are preserved. Texts are never truncated; null or empty text yields only
    ``eos_token_id``. Extra columns are ignored, and empty input yields no rows.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    definition = Path(tokenizer_path).read_text("utf-8")
    by_word = _preserves_word_boundaries(json.loads(definition))
    # Python workers reuse broadcast values across tasks, so an encoder stored in one is built once
    # per worker and keeps its word cache. Results do not depend on the cache contents.
    state_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = state_broadcast.value
        for batch in split_text_batches(batches, _BATCH_BYTES):
            if "encoder" not in worker_state:
                worker_state["encoder"] = Encoder(worker_state["definition"], by_word)
            for rows, ids, counts in worker_state["encoder"].encode(batch["text"]):
                ids = np.insert(ids, np.cumsum(counts), eos_token_id)
                yield _build_piece_batch(
                    batch["doc_id"][rows], ids, counts + 1, max_length
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return ensure_parallelism(texts).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


class Encoder:
    """A batch tokenizer with optional per-word caching.

    A byte-level tokenizer never merges a word with a following space, newline, comma or period.
    For these tokenizers, ``by_word`` encodes only the words not yet cached in ``lexicon``, which
    produces the same ids at a fraction of the cost.
    """

    def __init__(self, definition: str, by_word: bool, lexicon: Lexicon | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._lexicon = lexicon or Lexicon()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Byte-level tokens use one character per byte, whereas added tokens are plain text.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int32)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, concatenated token ids, token count per text) for each sub-batch."""
        if not self._by_word:
            for rows in bounded_slices(pc.binary_length(texts).to_numpy(), _STEP_BYTES):
                yield rows, *self._encode_whole(texts[rows])
            return
        data, text_offsets = flatten_strings(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        entries = self._lexicon.entries(words.dictionary, self._encode_words)
        ids = self._lexicon.ids
        starts = self._lexicon.bounds[entries]
        tokens_per_word = self._lexicon.bounds[entries + 1] - starts
        codes = words.indices.to_numpy()
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        for rows in bounded_slices(np.diff(text_offsets), _STEP_BYTES):
            slice_bounds = first_word_indices[rows.start : rows.stop + 1]
            slice_codes = codes[slice_bounds[0] : slice_bounds[-1]]
            counts = np.diff(
                counts_to_offsets(tokens_per_word[slice_codes])[
                    slice_bounds - slice_bounds[0]
                ]
            )
            yield rows, ids[
                concat_ranges(starts[slice_codes], tokens_per_word[slice_codes])
            ], counts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count per word.

        Words that cannot merge are encoded together as long strings, which is several times faster
        than encoding them individually. Word boundaries are then recovered from token byte lengths.
        """
        data, word_offsets = flatten_strings(words)
        needs_split = ~_word_boundary_mask(data)[word_offsets]
        needs_split[::_WORDS_PER_STRING] = True
        strings = to_binary_array(data, word_offsets[needs_split]).view(pa.string())
        slices = bounded_slices(np.diff(word_offsets[needs_split]), _STEP_BYTES // 16)
        ids = np.concatenate(
            [_EMPTY_IDS, *(self._encode_whole(strings[rows])[0] for rows in slices)]
        )
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings),
            _EMPTY_IDS.dtype,
        )
        return ids, np.array([len(encoding) for encoding in encodings])


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    spans_words = (
        token["lstrip"]
        or token["rstrip"]
        or not set(token["content"]).isdisjoint(" \n,.")
        for token in definition.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition.get("normalizer"))
        and not any(spans_words)
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over all byte offsets, including the end offset.

    A boundary is a space or newline not preceded by whitespace, or a comma or period preceded by a
    lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    previous = data[:-1]
    current = data[1:]
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (previous >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary[1:-1] |= ((current == ord(",")) | (current == ord("."))) & after_letter
    return is_boundary


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    rows, piece_indices = expand_runs(-(-counts // max_length))
    piece_offsets = np.append(
        counts_to_offsets(counts)[rows] + piece_indices * max_length, len(ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": piece_indices * max_length,
            "length": np.diff(piece_offsets),
            "doc_tokens": counts[rows],
            "ids": to_binary_array(ids, piece_offsets),
        }
    )
