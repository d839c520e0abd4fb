"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``min_bytes`` bytes within a document. Its *anchor* is its minimizer:
the smallest hash of the shorter substrings inside it. Equal windows have equal anchors, and
adjacent windows usually share one, so a text splits into *segments*: the bytes of consecutive
windows with the same anchor.

1. Count anchors across the corpus. A window with a unique anchor has no duplicate.
2. Shard the remaining segments by anchor, which co-locates all occurrences of a window.
3. Build a suffix array per shard. Equal windows are adjacent in it, with a common prefix of
   ``min_bytes``; mark all but the first occurrence.
4. Cogroup the marks with their documents and remove the marked spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_array,
    counts_to_offsets,
    sliding_uint64,
    flatten_strings,
    is_run_start,
    mix64,
)
from hirelake.llm.blocks import (
    CountLookup,
    TextBlocks,
    group_round_robin,
    balanced_group_count,
)
from hirelake.llm.inputs import select_document_texts
from hirelake.llm.suffixes import build_lcp_array, build_suffix_array
from hirelake.operators.joins import join_totals
from hirelake.sources.scratch import materialize

SHARD_BYTES = 2 << 20

_SCAN_BYTES = 1 << 15
_MARKS_SCHEMA = "doc_id long, start long, stop long"
_SEGMENTS_SCHEMA = (
    "anchor long, occurrences long, doc_id long, start long, bytes binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, skew_threshold: int = 32768
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one; occurrences
    may overlap. Substrings are matched on the original input and never cross documents. Returns
    each ``doc_id`` with the ``n_bytes`` of its UTF-8 text, the maximal removed ``spans``
    (``start``, ``stop``) and the ``kept`` bytes, which are binary as a span can split a character.

    An anchor with more than ``skew_threshold`` segments would overload a shard. Its windows are
    compared by a distributed aggregation instead, with the same result.

    Texts are never truncated. Null is treated as empty, and texts shorter than ``min_bytes`` are
    unchanged. Rows with a null id are dropped, and duplicate ids keep the greatest text. Other
    columns are ignored. Empty input produces an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_document_texts(docs)
    blocks = TextBlocks.of(texts)
    segments = materialize(_find_shared_segments(blocks, min_bytes))
    total_bytes, max_occurrences = segments.agg(
        F.sum(F.length("bytes")), F.max("occurrences")
    ).first()
    num_shards = balanced_group_count(
        docs.sparkSession, (total_bytes or 0) / SHARD_BYTES
    )

    def mark_shard(shard: pa.Table) -> pa.Table:
        return _mark_duplicate_windows(shard, min_bytes)

    sharded = segments.filter(F.col("occurrences") <= skew_threshold).selectExpr(
        f"int(pmod(anchor, {num_shards})) AS shard", "doc_id", "start", "bytes"
    )
    marks = group_round_robin(sharded, "shard").applyInArrow(mark_shard, _MARKS_SCHEMA)
    if (max_occurrences or 0) > skew_threshold:
        skewed_segments = segments.filter(F.col("occurrences") > skew_threshold)
        marks = marks.union(_mark_skewed_duplicates(skewed_segments, min_bytes))
    duplicate_docs = blocks.copies.filter(F.col("n_bytes") >= min_bytes)
    marks = marks.union(duplicate_docs.selectExpr("doc_id", "0L", "bigint(n_bytes)"))
    return (
        blocks.in_blocks(texts)
        .cogroup(blocks.in_blocks(marks))
        .applyInArrow(_remove_marked_spans, _RESULT_SCHEMA)
    )


def _find_shared_segments(blocks: TextBlocks, min_bytes: int) -> DataFrame:
    """Return the segments of distinct texts whose anchor occurs more than once."""

    def extract_anchors(block: pa.Table) -> np.ndarray:
        return _split_segments(*flatten_strings(block["text"]), min_bytes)[0]

    def select_shared(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        data, offsets = flatten_strings(block["text"])
        anchors, starts, stops = _split_segments(data, offsets, min_bytes)
        counts = lookup_counts(anchors)
        anchors, starts, stops, counts = (
            x[counts > 1] for x in (anchors, starts, stops, counts)
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        text = data.tobytes()
        segments = [
            text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return pa.table(
            {
                "anchor": anchors.view(np.int64),
                "occurrences": counts,
                "doc_id": block["doc_id"].take(rows),
                "start": starts - offsets[rows],
                "bytes": pa.array(segments, pa.binary()),
            }
        )

    return blocks.map_with_counts(
        extract_anchors, min_bytes // 3, select_shared, _SEGMENTS_SCHEMA
    )


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the segment anchors, starts and stops for the texts concatenated in ``data``."""
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for first, last in zip(offsets[:-1].tolist(), (offsets[1:] - window_size).tolist()):
        for start in range(first, last + 1, _SCAN_BYTES):
            stop = min(start + _SCAN_BYTES, last + 1)
            anchors, positions = _find_anchor_changes(
                data[start : stop + window_size - 1], window_size
            )
            boundaries = np.append(positions + start, stop)
            parts.append((anchors, boundaries[:-1], boundaries[1:]))
    anchors, starts, ends = map(np.concatenate, zip(*parts))
    return mix64(anchors), starts, ends + window_size - 1


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors in a chunk of text and the start position of each anchor's segment."""
    hashes = sliding_uint64(data)[: len(data) - 7] * ODD_MULTIPLIER
    ngram_size = 8
    while 4 * ngram_size <= window_size:
        head = hashes[:-ngram_size]
        hashes = (head ^ (head >> np.uint64(29))) * ODD_MULTIPLIER + hashes[ngram_size:]
        ngram_size *= 2
    # Store the position in the low bits to distinguish occurrences of the same anchor.
    position_mask = np.uint64((1 << (_SCAN_BYTES + window_size).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    num_ngrams = window_size - ngram_size + 1
    compared = 1
    while compared < num_ngrams:
        step = min(compared, num_ngrams - compared)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        compared = compared + step
    positions = np.flatnonzero(is_run_start(minimizers))
    anchors = hashes[minimizers[positions] & position_mask]
    # Periodic text repeats its anchor every few bytes. Keep two segments so the anchor counts as
    # duplicated; after that, one per window length is enough.
    is_new_anchor = is_run_start(anchors)
    keep_mask = (
        is_new_anchor
        | np.roll(is_new_anchor, 1)
        | is_run_start(positions // window_size)
    )
    return anchors[keep_mask], positions[keep_mask]


def _mark_duplicate_windows(shard: pa.Table, window_size: int) -> pa.Table:
    """Return spans covering all but the first occurrence of each window in a shard."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    encoded = shard["bytes"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Identical segments are sorted only once. The dictionary is in first-occurrence order, so of
    # two equal windows, the one at the lower offset in `data` comes first in the corpus.
    is_first = is_run_start(np.maximum.accumulate(codes))
    data, offsets = flatten_strings(encoded.dictionary)
    sizes = np.diff(offsets)
    is_window_start = _interval_mask(
        offsets[:-1], offsets[1:] - window_size + 1, len(data)
    )
    suffix_array = build_suffix_array(data, window_size)
    suffix_array = suffix_array[is_window_start[suffix_array]]
    is_group_start = build_lcp_array(data, suffix_array, window_size) < window_size
    first_positions = np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    duplicate_positions = np.sort(suffix_array[suffix_array != first_positions])
    starts, ends = _merge_intervals(duplicate_positions, duplicate_positions + 1)
    segments = np.searchsorted(offsets, starts, "right") - 1

    rows = np.concatenate(
        (np.flatnonzero(is_first)[segments], np.flatnonzero(~is_first))
    )
    positions = shard["start"].to_numpy()[rows]
    positions[: len(starts)] += starts - offsets[segments]
    lengths = np.concatenate((ends - starts + window_size - 1, sizes[codes[~is_first]]))
    marks = {
        "doc_id": shard["doc_id"].take(rows),
        "start": positions,
        "stop": positions + lengths,
    }
    return pa.table(marks)


def _mark_skewed_duplicates(segments: DataFrame, window_size: int) -> DataFrame:
    """Mark duplicates without sharding, by aggregating equal segments and then equal windows."""
    first_occurrences, duplicate_segments = _split_first_and_duplicates(
        segments.select("doc_id", "start", "bytes")
    )
    windows = first_occurrences.selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {window_size})) AS shift"
    ).selectExpr(
        "first.doc_id",
        "first.start + shift AS start",
        f"substring(bytes, shift + 1, {window_size}) AS bytes",
    )
    return duplicate_segments.union(_split_first_and_duplicates(windows)[1])


def _split_first_and_duplicates(substrings: DataFrame) -> tuple[DataFrame, DataFrame]:
    position = F.struct("doc_id", "start")
    first_occurrences = substrings.groupBy("bytes").agg(F.min(position).alias("first"))
    duplicates = join_totals(substrings, first_occurrences, "bytes").filter(
        position != F.col("first")
    )
    return first_occurrences, duplicates.selectExpr(
        "doc_id", "start", "start + length(bytes) AS stop"
    )


def _remove_marked_spans(block: pa.Table, marks: pa.Table) -> pa.Table:
    """Merge the marks of a block's documents into spans and remove those spans from the texts."""
    ids, (data, offsets) = block["doc_id"].to_numpy(), flatten_strings(block["text"])
    id_order = np.argsort(ids)
    rows = id_order[np.searchsorted(ids, marks["doc_id"].to_numpy(), sorter=id_order)]
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, stops = (
        np.sort(marks[name].to_numpy() + padded_offsets[rows])
        for name in ("start", "stop")
    )
    starts, stops = _merge_intervals(starts, stops)
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, padded_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], stops - padded_offsets[rows]], ["start", "stop"]
    )
    retained_bytes = data[~_interval_mask(starts - rows, stops - rows, len(data))]
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                retained_bytes,
                offsets - counts_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. ``starts`` and ``stops`` must each be ascending."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > stops[:-1]
    return starts[is_group_start], stops[np.roll(is_group_start, -1)]


def _interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the sorted, disjoint intervals."""
    lengths = np.diff(np.column_stack((starts, stops)).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
