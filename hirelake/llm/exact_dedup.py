"""Exact deduplication using composable polynomial fingerprints and byte-for-byte verification.

The fingerprint of bytes ``b`` is the sum of ``b[i] * HASH_BASE ** i`` modulo a prime. A chunk at
byte offset ``s`` contributes its own fingerprint times ``HASH_BASE ** s``, so the chunks of a large
document can be hashed in separate tasks and summed with a regular aggregation.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.arrays import (
    to_binary_array,
    expand_runs,
    flatten_strings,
    split_text_batches,
)
from hirelake.llm.inputs import select_document_texts, filter_by_ids
from hirelake.operators.joins import join_totals
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import materialize

MERSENNE_PRIME = (1 << 61) - 1
HASH_BASE = 0x0B5AD4ECEDA1CE2B

# Target documents per salt bucket (tile) when comparing a group with its canonical document.
# Buckets grow beyond this size once there are several per task.
TILE_DOCUMENTS = 256

_BATCH_BYTES = 1 << 20
_LIMB_BITS = 21
_DEDUP_KEY_COLUMNS = ["fingerprint", "n_bytes"]


class PolynomialHasher:
    """Compute fingerprints for chunks of up to ``chunk_bytes`` bytes (at most 16 MiB)."""

    def __init__(self, chunk_bytes: int, modulus: int = MERSENNE_PRIME):
        if not 0 < chunk_bytes <= 1 << 24 or not 1 < modulus <= MERSENNE_PRIME:
            raise ValueError(
                "chunk_bytes must be at most 2**24, and modulus below 2**61"
            )
        powers = [1]
        for _ in range(chunk_bytes - 1):
            powers.append(powers[-1] * HASH_BASE % modulus)
        # Split powers into limbs small enough for a dot product with bytes to be exact in float64.
        shifts = np.arange(0, 63, _LIMB_BITS)[:, None]
        self._limbs = (np.array(powers) >> shifts & (1 << _LIMB_BITS) - 1).astype(
            np.float64
        )
        self.modulus = modulus

    def term(self, chunk: np.ndarray, start: int = 0) -> int:
        """Return the fingerprint contribution of a chunk at byte offset ``start``."""
        limb_sums = (self._limbs[:, : len(chunk)] @ chunk.astype(np.float64)).tolist()
        chunk_hash = sum(
            int(limb_sum) << _LIMB_BITS * index
            for index, limb_sum in enumerate(limb_sums)
        )
        return chunk_hash * pow(HASH_BASE, start, self.modulus) % self.modulus


def group_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1 << 15, modulus: int = MERSENNE_PRIME
) -> DataFrame:
    """Group documents with identical text after collapsing ASCII whitespace runs to one space.

    Returns each ``doc_id`` with ``keep_id`` (the minimum id in its group), ``group_size``, a
    ``kept`` flag, and the ``text_sha256`` of its normalized text, which is informational only.
    Texts with matching fingerprints are compared chunk by chunk, so neither ``modulus`` nor
    ``chunk_bytes`` affects the result.

    Texts are never truncated or trimmed, and null text is treated as empty. Rows with a null id are
    dropped, and rows are deduplicated by id, keeping the maximum text. Extra columns are ignored,
    and empty input produces empty output.
    """
    texts = select_document_texts(docs)
    members = materialize(
        _with_canonical_ids(
            materialize(compute_fingerprints(texts, chunk_bytes, modulus))
        )
    )
    candidates = members.filter("members > 1")
    chunks = materialize(_chunk_texts(filter_by_ids(texts, candidates), chunk_bytes))
    # Regroup hash collisions until every text matches its group's canonical document.
    has_collisions = False
    while not (
        collisions := materialize(_find_hash_collisions(candidates, chunks))
    ).isEmpty():
        candidates = materialize(
            _with_canonical_ids(candidates.join(collisions, "doc_id", "left_semi"))
        )
        members = materialize(
            members.join(collisions, "doc_id", "left_anti").unionByName(candidates)
        )
        has_collisions = True
    if has_collisions:
        group_sizes = members.groupBy("keep_id").agg(F.count("*").alias("members"))
        members = join_totals(members.drop("members"), group_sizes, "keep_id")
    return members.selectExpr(
        "doc_id",
        "keep_id",
        "members AS group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, modulus: int = MERSENNE_PRIME
) -> DataFrame:
    """Compute ``fingerprint``, ``n_bytes`` and ``text_sha256`` of normalized text per ``doc_id``.

    Each text's first chunk is hashed in the task that reads it. Only the rest are shuffled.
    """
    hasher = PolynomialHasher(chunk_bytes, modulus)

    def compute_terms(chunks: pa.RecordBatch) -> pa.Array:
        (data, offsets), starts = (
            flatten_strings(chunks["chunk"]),
            chunks["start"].to_pylist(),
        )
        chunk_start_pairs = zip(np.split(data, offsets[1:-1]), starts)
        return pa.array([hasher.term(*pair) for pair in chunk_start_pairs], pa.int64())

    def hash_first_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            data, offsets = _normalize_whitespace(batch["text"])
            chunks = _build_chunk_batch(batch["doc_id"], data, offsets, chunk_bytes)
            is_first = chunks["start"].to_numpy() == 0
            digests = [
                hashlib.sha256(text).hexdigest()
                for text in np.split(data, offsets[1:-1])
            ]
            summaries = pa.StructArray.from_arrays(
                [compute_terms(chunks.filter(is_first)), np.diff(offsets), digests],
                ["term", "n_bytes", "text_sha256"],
            )
            summary_indices = pa.array(np.cumsum(is_first) - 1, mask=~is_first)
            unhashed_indices = pa.array(np.arange(len(chunks)), mask=is_first)
            chunks = chunks.set_column(
                2, "chunk", chunks["chunk"].take(unhashed_indices)
            )
            yield chunks.append_column("summary", summaries.take(summary_indices))

    def hash_remaining_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batches:
            yield pa.record_batch(
                {"doc_id": chunks["doc_id"], "term": compute_terms(chunks)}
            )

    summary_field = "summary struct<term: long, n_bytes: long, text_sha256: string>"
    partially_hashed = materialize(
        texts.mapInArrow(
            hash_first_chunks, f"doc_id long, start long, chunk binary, {summary_field}"
        )
    )
    remaining_terms = (
        partially_hashed.filter("start > 0")
        .drop("summary")
        .repartition("doc_id", "start")
        .mapInArrow(hash_remaining_chunks, "doc_id long, term long")
    )
    return (
        partially_hashed.filter("start = 0")
        .select("doc_id", "summary.*")
        .unionByName(remaining_terms, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.expr(
                f"bigint(sum(cast(term AS decimal(20))) % {modulus}) AS fingerprint"
            ),
            F.max("n_bytes").alias("n_bytes"),
            F.max("text_sha256").alias("text_sha256"),
        )
    )


def _with_canonical_ids(fingerprints: DataFrame) -> DataFrame:
    """Add ``keep_id`` and the number of ``members`` with the same fingerprint and length."""
    fingerprints = fingerprints.select("doc_id", "text_sha256", *_DEDUP_KEY_COLUMNS)
    groups = fingerprints.groupBy(_DEDUP_KEY_COLUMNS).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("members")
    )
    return join_totals(fingerprints, groups, _DEDUP_KEY_COLUMNS)


def _find_hash_collisions(members: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the ids of members with a chunk that differs from the canonical one at that offset."""
    # One task replicates a canonical chunk, so cap the salt buckets regardless of group size.
    max_salt_buckets = F.lit(4 * shuffle_partitions(members.sparkSession))
    member_chunks = chunks.join(members.filter("members > 1"), "doc_id").withColumn(
        "tiles", F.least(F.ceil(F.col("members") / TILE_DOCUMENTS), max_salt_buckets)
    )
    canonical_chunks = member_chunks.filter("doc_id = keep_id").selectExpr(
        "keep_id",
        "start",
        "explode(sequence(0L, tiles - 1)) AS tile",
        "chunk AS expected",
    )
    candidate_chunks = member_chunks.filter("doc_id != keep_id").selectExpr(
        "keep_id", "start", "pmod(xxhash64(doc_id), tiles) AS tile", "doc_id", "chunk"
    )
    chunk_pairs = candidate_chunks.join(canonical_chunks, ["keep_id", "start", "tile"])
    return chunk_pairs.filter("chunk != expected").select("doc_id")


def _chunk_texts(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield _build_chunk_batch(
                batch["doc_id"], *_normalize_whitespace(batch["text"]), chunk_bytes
            )

    return texts.mapInArrow(split_into_chunks, "doc_id long, start long, chunk binary")


def _build_chunk_batch(
    ids: pa.Array, data: np.ndarray, offsets: np.ndarray, size: int
) -> pa.RecordBatch:
    """Split texts into chunks with ``start`` offsets. An empty text produces one empty chunk."""
    row_indices, chunk_indices = expand_runs(
        np.maximum(-(-np.diff(offsets) // size), 1)
    )
    chunks = to_binary_array(
        data, np.append(offsets[row_indices] + chunk_indices * size, len(data))
    )
    return pa.record_batch(
        {
            "doc_id": ids.take(row_indices),
            "start": chunk_indices * size,
            "chunk": chunks,
        }
    )


def _normalize_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of ASCII whitespace to one space and return the bytes and text offsets."""
    data, offsets = flatten_strings(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated_space[offsets] = False
    normalized = data.copy()
    normalized[is_space & (data != 0x20)] = 0x20
    return normalized[~is_repeated_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )
