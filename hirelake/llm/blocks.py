"""Partition deduplicated texts into bounded-size blocks and count their keys across the corpus.

Near-duplicate and repeated-passage detection both derive hundreds of hashes per text and need the
few that occur more than once in the corpus. Each block pre-aggregates its hashes, so a hot key adds
only one entry per block to its bucket. Entries are shuffled as one row of packed arrays per block
and bucket, which is much smaller than one row per entry.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_strings,
    is_run_start,
)
from hirelake.llm.inputs import exclude_ids
from hirelake.operators.joins import join_totals
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
BUCKET_KEYS = 1 << 20

_PACKED_COUNTS_SCHEMA = "bucket int, block int, slots binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint32).max

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TextBlocks:
    """A corpus split into ``originals`` and their exact duplicates, ``copies``.

    An original (``doc_id``, ``text``) has the lowest ID among documents with the same text. Each
    duplicate has a ``doc_id``, ``original_id`` and ``n_bytes``.
    """

    originals: DataFrame
    copies: DataFrame
    total_bytes: int
    block_count: int

    @classmethod
    def of(cls, documents: DataFrame) -> "TextBlocks":
        """Split documents into originals and duplicates. Requires unique IDs and non-null text."""
        digests = materialize(
            documents.selectExpr(
                "doc_id",
                "unhex(sha2(text, 256)) AS digest",
                "octet_length(text) AS n_bytes",
            )
        )
        duplicate_groups = (
            digests.groupBy("digest")
            .agg(F.min("doc_id").alias("original_id"), F.count("*").alias("members"))
            .filter("members > 1")
        )
        duplicates = join_totals(digests, duplicate_groups, "digest").filter(
            "doc_id != original_id"
        )
        duplicates = materialize(duplicates.select("doc_id", "original_id", "n_bytes"))
        # Add a fixed per-row overhead so empty texts still count towards the size.
        total_bytes = (
            digests.agg(F.sum(F.col("n_bytes").cast("long") + 64)).first()[0] or 0
        )
        block_count = balanced_group_count(
            documents.sparkSession, total_bytes / BLOCK_BYTES
        )
        return cls(
            exclude_ids(documents, duplicates), duplicates, total_bytes, block_count
        )

    def in_blocks(self, df: DataFrame) -> GroupedData:
        """Group rows by ``block``, assigned by hashing ``doc_id``."""
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(self.block_count)).cast("int")
        return group_round_robin(df.withColumn("block", block_id), "block")

    def map_with_counts(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        bytes_per_key: int,
        map_func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit hashes from ``extract_keys``, then run ``map_func`` per block of originals.

        ``map_func`` also receives a lookup from the block's hashes to their corpus-wide counts.
        Hashes are truncated to their leading bits, so collisions inflate about one count in 4,000.
        Counts are never underestimated, and all blocks see the same count for a hash.
        """
        num_partitions = shuffle_partitions(self.originals.sparkSession)
        num_buckets = max(
            ceil(self.total_bytes / bytes_per_key / BUCKET_KEYS), num_partitions
        )
        dropped_bits = np.uint64(max(32 - (num_buckets - 1).bit_length(), 1))

        def count_block_keys(block: pa.Table) -> pa.Table:
            return _pack_counts(
                extract_keys(block) >> dropped_bits, block["block"][0].as_py()
            )

        def map_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
            slots, counts = _unpack_counts(global_counts)

            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                query_slots = keys >> dropped_bits
                indices = np.searchsorted(slots, query_slots)
                return np.where(slots[indices] == query_slots, counts[indices], 1)

            return map_func(block, lookup_counts)

        # Spark shuffles the texts once and reuses the exchange for both passes.
        partial_counts = self.in_blocks(self.originals).applyInArrow(
            count_block_keys, _PACKED_COUNTS_SCHEMA
        )
        global_counts = group_round_robin(partial_counts, "bucket").applyInArrow(
            _filter_repeated_slots, _PACKED_COUNTS_SCHEMA
        )
        cogrouped = self.in_blocks(self.originals).cogroup(
            group_round_robin(global_counts, "block")
        )
        return cogrouped.applyInArrow(map_block, schema)


def balanced_group_count(spark: SparkSession, min_groups: float) -> int:
    """Round ``min_groups`` up to a positive multiple of the shuffle partition count."""
    num_partitions = shuffle_partitions(spark)
    return max(ceil(min_groups / num_partitions), 1) * num_partitions


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by an integer column, assigning groups to partitions round-robin.

    Hash partitioning would give some tasks twice their share of the groups.
    """
    return df.repartitionById(shuffle_partitions(df.sparkSession), group_col).groupBy(
        group_col
    )


def _pack_counts(slots: np.ndarray, block_id: int) -> pa.Table:
    """Pack a block's slot counts. The high bits select the bucket; the low 32 bits are stored."""
    slots = np.sort(slots)
    run_starts = np.flatnonzero(is_run_start(slots))
    counts = np.diff(run_starts, append=len(slots))
    slots = slots[run_starts]
    buckets = (slots >> np.uint64(32)).astype(np.int32)
    offsets = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id, np.int32),
            "slots": to_binary_array(slots.astype(np.uint32), offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _filter_repeated_slots(packs: pa.Table) -> pa.Table:
    """Replace one bucket's partial counts with totals, keeping slots that occur more than once."""
    data, offsets = flatten_strings(packs["slots"])
    slots = data.view(np.uint32)
    counts = flatten_strings(packs["counts"])[0].view(np.uint32)
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    indexed_slots = np.sort(slots.astype(np.int64) << 32 | np.arange(len(slots)))
    order = indexed_slots & 0xFFFFFFFF
    group_ids = np.cumsum(is_run_start(indexed_slots >> 32)) - 1
    totals = np.empty(len(slots), np.uint32)
    totals[order] = np.minimum(np.bincount(group_ids, counts[order]), _MAX_COUNT)[
        group_ids
    ]
    is_repeated = totals > 1
    offsets = counts_to_offsets(is_repeated)[offsets // 4]
    columns = {
        "bucket": packs["bucket"],
        "block": packs["block"],
        "slots": to_binary_array(slots[is_repeated], offsets),
        "counts": to_binary_array(totals[is_repeated], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _unpack_counts(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted slots and their counts, ending with a max-value sentinel slot."""
    packs = packs.sort_by("bucket")
    data, offsets = flatten_strings(packs["slots"])
    buckets = np.repeat(
        packs["bucket"].to_numpy().astype(np.uint64), np.diff(offsets) // 4
    )
    slots = buckets << np.uint64(32) | data.view(np.uint32)
    counts = flatten_strings(packs["counts"])[0].view(np.uint32)
    return np.append(slots, ~np.uint64(0)), np.append(counts.astype(np.int64), 1)
