"""Split pieces further to reduce the padding left by packing them whole.

A corpus with varied lengths has enough short pieces to fill every gap, but one dominated by a few
lengths does not: 600-token pieces leave about 40% of every 1,024-token sequence empty. Like packs,
splits are planned from the length histogram alone, so the plan does not grow with the corpus.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.packing import (
    Pattern,
    compute_length_histogram,
    pack_materialized,
    plan_packs,
)
from hirelake.sources.scratch import materialize

_ID_BYTES = 4


def pack_with_splitting(
    pieces: DataFrame,
    max_length: int = 1024,
    max_padding: float = 0.01,
    slim: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Pack pieces with ``ids`` like :func:`~hirelake.llm.packing.pack_pieces`, allowing splits.

    If packing whole pieces exceeds the minimum sequence count by a fraction above ``max_padding``,
    some are split to reduce the overhead to roughly that fraction. The choice depends only on
    ``doc_id`` and ``start``, so duplicate rows are split the same way, as are rows with a null id.

    ``slim`` can replace the ids with a smaller representation before pieces are materialized and
    shuffled; ``pieces`` is then recomputed if any splits are needed. Nulls, extra columns and empty
    input are handled as in ``pack_pieces``.
    """
    materialized = materialize(slim(pieces))
    split_plan = plan_splits(
        compute_length_histogram(materialized, max_length), max_length, max_padding
    )
    if any(len(pattern) > 1 for pattern in split_plan):
        materialized = materialize(
            slim(
                _split_pieces(
                    materialized if "ids" in materialized.columns else pieces,
                    split_plan,
                )
            )
        )
    return pack_materialized(materialized, max_length)


def plan_splits(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> Counter[Pattern]:
    """Return the piece count per split pattern: a tuple of part lengths, just one if unsplit.

    Each iteration removes the emptiest packs and splits their pieces to fit the gaps in the rest.
    Stops when the sequence overhead is within ``max_padding`` or no longer decreases.
    """
    split_plan = Counter({(length,): count for length, count in histogram.items()})
    min_packs = -(
        -sum(length * count for length, count in histogram.items()) // max_length
    )
    max_extra_packs = int(min_packs * max_padding)
    pack_plan = plan_packs(histogram, max_length)
    while pack_plan.total() > min_packs + max_extra_packs:
        candidate_splits = split_plan.copy()
        for split in _find_gap_filling_splits(
            pack_plan, min_packs + max_extra_packs // 2, max_length
        ):
            _record_split(candidate_splits, *split)
        candidate_packs = plan_packs(_count_part_lengths(candidate_splits), max_length)
        if candidate_packs.total() >= pack_plan.total():
            break
        split_plan = candidate_splits
        pack_plan = candidate_packs
    return split_plan


def _find_gap_filling_splits(
    pack_plan: Counter[Pattern], target_packs: int, max_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, head length, count) splits that fit all pieces into ``target_packs`` packs.

    The fullest packs are retained, and the longest unplaced pieces go to the largest gaps. Each
    step exhausts a piece length or a gap size and adds only smaller ones, so there are at most
    ``2 * max_length`` steps.
    """
    surplus = pack_plan.total() - target_packs
    removed_packs = Counter()
    gaps = Counter()
    for pattern in sorted(pack_plan, key=lambda pattern: (sum(pattern), pattern)):
        removed_packs[pattern] = min(pack_plan[pattern], surplus)
        gaps[max_length - sum(pattern)] += pack_plan[pattern] - removed_packs[pattern]
        surplus -= removed_packs[pattern]
    unplaced = _count_part_lengths(removed_packs)
    gap = max_length
    for length in range(max_length, 0, -1):
        while unplaced[length]:
            while not gaps[gap]:
                gap -= 1
            count = min(unplaced[length], gaps[gap])
            unplaced[length] -= count
            gaps[gap] -= count
            if length > gap:
                unplaced[length - gap] += count
                yield length, gap, count
            else:
                gaps[gap - length] += count


def _record_split(
    split_plan: Counter[Pattern], length: int, head_length: int, count: int
) -> None:
    """Split ``count`` parts of ``length`` at ``head_length``, preferring already split pieces."""
    while count:
        pattern = max((pattern for pattern in split_plan if length in pattern), key=len)
        index = pattern.index(length)
        num_split = min(split_plan[pattern], count)
        split_plan[
            (*pattern[:index], head_length, length - head_length, *pattern[index + 1 :])
        ] += num_split
        split_plan[pattern] -= num_split
        count -= num_split
        if not split_plan[pattern]:
            del split_plan[pattern]


def _count_part_lengths(patterns: Mapping[Pattern, int]) -> Counter[int]:
    length_counts: Counter[int] = Counter()
    for pattern, count in patterns.items():
        for length in pattern:
            length_counts[length] += count
    return length_counts


def _split_pieces(pieces: DataFrame, split_plan: Mapping[Pattern, int]) -> DataFrame:
    """Split each piece by a hash-assigned pattern for its length, in the planned proportions."""
    totals = Counter()
    bucket_offsets = Counter()
    parts = []
    for pattern, count in split_plan.items():
        totals[sum(pattern)] += count
    for pattern, count in sorted(split_plan.items()):
        length = sum(pattern)
        bucket_range = {
            "lots": totals[length],
            "first": bucket_offsets[length],
            "last": bucket_offsets[length] + count - 1,
        }
        for offset, size in zip(accumulate(pattern, initial=0), pattern):
            parts.append(
                {"length": length, "skip": offset, "size": size} | bucket_range
            )
        bucket_offsets[length] += count
    plan_df = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(parts))
    bucket = F.pmod(F.xxhash64("piece.doc_id", "piece.start", F.lit("cut")), "lots")
    part = (
        F.col("piece")
        .withField("start", F.expr("piece.start + skip"))
        .withField("length", F.col("size"))
        .withField(
            "ids",
            F.expr(f"substr(piece.ids, {_ID_BYTES} * skip + 1, {_ID_BYTES} * size)"),
        )
    )
    return (
        pieces.select("length", F.struct("*").alias("piece"))
        .join(F.broadcast(plan_df), "length")
        .filter(bucket.between(F.col("first"), F.col("last")))
        .select(part.alias("piece"))
        .select("piece.*")
    )
