"""Pack pieces into training sequences using shortest-pack-first histogram packing (SPFHP).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Planning uses
only counts: the plan maps each *pattern* (a list of piece lengths) to the number of sequences that
use it. Its size depends on the sequence length rather than the corpus size, so it is broadcast, and
each piece is assigned a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import materialize

Pattern = tuple[int, ...]

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "base",
)


def pack_pieces(pieces: DataFrame, max_length: int = 1024) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and ``offset``.

    Sequences are numbered from 0, hold at most ``max_length`` tokens and have no gaps. Pieces of
    equal length are distinguished by id and start; duplicate rows each get their own slot.
    Raises ``ValueError`` if a length is null or outside 1 to ``max_length``. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input produces
    an empty result.
    """
    return pack_materialized(materialize(pieces), max_length)


def pack_materialized(pieces: DataFrame, max_length: int) -> DataFrame:
    """Pack pieces that are already cheap to scan repeatedly. See :func:`pack_pieces`."""
    spark = pieces.sparkSession
    pieces, histogram = pieces.drop("sequence_id", "offset"), compute_length_histogram(
        pieces, max_length
    )
    # Most pieces are full length, so salt the ranking window to avoid skew.
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(shuffle_partitions(spark)))
    salted = pieces.select("length", salt.alias("stripe"), F.struct("*").alias("piece"))
    salt_counts = materialize(salted.groupBy("length", "stripe").count())
    slots = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _iter_slots(plan_packs(histogram, max_length))
    ]
    slots = pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    salted_window = Window.partitionBy("length", "stripe").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        salted.join(
            salt_counts.withColumn("earlier", rank_offset), ["length", "stripe"]
        )
        .withColumn("rank", F.col("earlier") + F.row_number().over(salted_window) - 1)
        .join(F.broadcast(spark.createDataFrame(slots)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "base + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def compute_length_histogram(pieces: DataFrame, max_length: int) -> dict[int, int]:
    """Count pieces by ``length``, validating that each length is from 1 to ``max_length``."""
    histogram = dict(pieces.groupBy("length").count().take(max_length + 1))
    if not all(length is not None and 0 < length <= max_length for length in histogram):
        raise ValueError(f"every length must be from 1 to {max_length}")
    return histogram


def assemble_sequences(packed: DataFrame, max_length: int = 1024) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per ``sequence_id``.

    ``ids`` is padded with id 0 to ``max_length``. ``lengths`` lists the piece lengths in order, so
    a trainer can build its attention mask.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.length").alias("lengths"),
            F.rpad(token_ids, 4 * max_length, F.lit(b"\0")).alias("ids"),
        )
    )


def plan_packs(histogram: Mapping[int, int], max_length: int) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern for a histogram of piece lengths.

    Lengths are processed longest first. Each piece goes into the currently shortest pack if it
    fits, and otherwise into a new one. Each length adds at most three patterns.
    """
    packs: list[tuple[int, Pattern, int]] = []

    def push_pack(pattern: Pattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(packs, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= max_length:
            _, pattern, count = heapq.heappop(packs)
            num_extended = min(count, remaining)
            push_pack((*pattern, length), num_extended)
            push_pack(pattern, count - num_extended)
            remaining -= num_extended
        per_pack = max_length // length
        push_pack((length,) * per_pack, remaining // per_pack)
        push_pack((length,) * (remaining % per_pack), 1)
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in packs:
        plan[pattern] += count
    return plan


def _iter_slots(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement of each length in each pattern, as ``_SLOT_COLUMNS``."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, count in sorted(plan.items(), reverse=True):
        base_offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += count * per_sequence
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, base_offset
            base_offset += per_sequence * length
        first_sequence += count
