"""Near-duplicate detection using an exact Jaccard self-join on word shingles with prefix filtering.

1. Count shingles across the corpus. A shingle unique to one text cannot be in any intersection,
   so most documents are pruned for having too few shared shingles to match.
2. Index the remaining documents by signatures of their rarest shingles: single shingles when they
   are rare, combinations when they are frequent (see :mod:`hirelake.llm.shingles`).
3. Verify documents that share a signature by comparing their shingle sets.

A group of a million near duplicates has 500 billion edges, nearly all redundant for connectivity.
:func:`group_near_duplicates` therefore verifies each document against a single pivot first, then
pairs only documents that are not yet connected. This preserves the connected components.
Use :func:`similarity_join` when every matching pair is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.arrays import split_text_batches
from hirelake.llm.blocks import CountLookup, TextBlocks
from hirelake.llm.components import find_connected_components
from hirelake.llm.inputs import select_document_texts
from hirelake.llm.shingles import (
    min_required_overlap,
    prefix_signatures,
    build_shingle_sets,
)
from hirelake.operators.joins import join_totals
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import empty_dataframe

# Target documents per salt bucket (tile) when pairing documents that share a signature.
TILE_DOCUMENTS = 256

# Sets that appear in more candidate pairs than this are verified across multiple tasks.
TILE_PAIRS = 256

# Comparing two postings costs about 1% of the per-posting cost of a pivot iteration.
PAIRS_PER_POSTING = 32

_POSTING_COLUMNS = ("doc_id", "size", "reach", "component")
_BYTES_PER_WORD = 6
_BATCH_BYTES = 1 << 19
_SETS_SCHEMA = "doc_id long, size long, shared array<long>, signature array<long>, reach array<long>"


@dataclass(frozen=True)
class SimilarityJoin:
    """Join result: ``members`` maps ``doc_id`` to ``class_id``; ``links`` holds matching classes.

    Each link has a ``class_id``, a smaller ``partner_id``, and the ``overlap`` and Jaccard
    ``similarity`` of their shingle sets.
    """

    members: DataFrame
    links: DataFrame


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 75,
    class_limits: Sequence[int] = (64, 16384),
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its group's minimum id.

    A document's shingles are its distinct n-grams of ``width`` words, after ASCII lowercasing and
    splitting on ASCII whitespace. Two documents match if their Jaccard similarity is at least
    ``threshold_pct`` percent (inclusive), and matches are grouped transitively. Shingles are
    compared by 64-bit hash. ``class_limits`` are the frequencies above which shingles are indexed
    in pairs, triples and so on; they affect performance but not the result.

    Texts are never truncated. A text with fewer than ``width`` words is a single shingle; a null or
    blank text has no shingles and matches nothing, not even its duplicates. Rows with a null id are
    dropped, and rows are deduplicated by id, keeping the maximum text. Extra columns are ignored,
    and empty input produces empty output.
    """
    shingle_sets, duplicates = _build_sets_and_duplicates(
        docs, width, threshold_pct, class_limits
    )
    components = _find_components(
        shingle_sets.filter("reach IS NOT NULL"), threshold_pct
    )
    canonical_docs = shingle_sets.join(components, "doc_id", "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, doc_id) AS component_id"
    )
    return _with_duplicates(canonical_docs, duplicates)


def similarity_join(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 75,
    class_limits: Sequence[int] = (64, 16384),
) -> SimilarityJoin:
    """Return every matching pair of distinct texts once, with its Jaccard similarity.

    Exact duplicates form a class identified by their minimum id, and pairs link classes. Each null
    or blank text is its own class. See :func:`group_near_duplicates` for parameters and edge cases.
    Output size is quadratic in the size of a near-duplicate group.
    """
    shingle_sets, duplicates = _build_sets_and_duplicates(
        docs, width, threshold_pct, class_limits
    )
    indexed_sets = shingle_sets.filter("reach IS NOT NULL")
    postings = _build_inverted_index(indexed_sets)
    shared_postings = postings.join(
        materialize(_find_cross_component_signatures(postings)), "signature"
    )
    pairs = materialize(
        _find_remaining_candidates(materialize(shared_postings), threshold_pct)
    )
    classes = shingle_sets.selectExpr(
        "doc_id", "size AS n_shingles", "doc_id AS component_id"
    )
    return SimilarityJoin(
        _with_duplicates(classes, duplicates).selectExpr(
            "doc_id", "component_id AS class_id"
        ),
        _verify_pairs(pairs, indexed_sets, threshold_pct).withColumnRenamed(
            "doc_id", "class_id"
        ),
    )


def _build_sets_and_duplicates(
    docs: DataFrame, width: int, threshold_pct: int, class_limits: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    blocks = TextBlocks.of(select_document_texts(docs))
    return (
        materialize(
            _build_indexed_sets(blocks, width, threshold_pct, sorted(class_limits))
        ),
        blocks.copies,
    )


def _with_duplicates(canonical_docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add exact duplicates, which inherit the canonical component unless they have no shingles."""
    duplicate_results = join_totals(
        duplicates,
        canonical_docs.withColumnRenamed("doc_id", "original_id"),
        "original_id",
    )
    component_expr = "if(n_shingles = 0, doc_id, component_id) AS component_id"
    return canonical_docs.unionByName(
        duplicate_results.selectExpr("doc_id", "n_shingles", component_expr)
    )


def _build_inverted_index(shingle_sets: DataFrame) -> DataFrame:
    """Return one posting per set and signature, with each set in its own ``component``."""
    return shingle_sets.selectExpr(
        "doc_id", "size", "inline(arrays_zip(signature, reach))", "doc_id AS component"
    )


def _build_indexed_sets(
    blocks: TextBlocks, width: int, threshold_pct: int, class_limits: Sequence[int]
) -> DataFrame:
    """Compute each distinct text's set ``size`` and, unless pruned, shared shingles and signatures."""

    def shingle_block(block: pa.Table) -> list[np.ndarray]:
        batches = split_text_batches(block.to_batches(), _BATCH_BYTES)
        return [
            shingles
            for batch in batches
            for shingles in build_shingle_sets(batch["text"], width)
        ]

    def build_index_entry(shingles: np.ndarray, counts: np.ndarray) -> tuple:
        size, shared = len(shingles), shingles[counts > 1]
        if size == 0 or len(shared) < min_required_overlap(size, threshold_pct):
            return None, None, None
        signatures, overlap_bounds = prefix_signatures(
            shared, counts[counts > 1], size, threshold_pct, class_limits
        )
        return shared.view(np.int64), signatures.view(np.int64), overlap_bounds

    def index_block(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        shingle_sets = shingle_block(block)
        entry_columns = zip(
            *(
                build_index_entry(shingles, lookup_counts(shingles))
                for shingles in shingle_sets
            )
        )
        list_arrays = [
            pa.array(column, pa.list_(pa.int64())) for column in entry_columns
        ]
        columns = [
            block["doc_id"],
            pa.array(map(len, shingle_sets), pa.int64()),
            *list_arrays,
        ]
        return pa.table(columns, ["doc_id", "size", "shared", "signature", "reach"])

    return blocks.map_with_counts(
        lambda block: np.concatenate(shingle_block(block)),
        _BYTES_PER_WORD,
        index_block,
        _SETS_SCHEMA,
    )


def _find_components(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the connected ``component`` of every ``doc_id`` with at least one match.

    Pivot iterations continue while unresolved pairs far outnumber the postings and each iteration
    at least halves them. The remaining candidates are then compared exhaustively.
    """

    def find_edges(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(pairs, shingle_sets, threshold_pct).select(
            "doc_id", "partner_id"
        )

    postings = _build_inverted_index(shingle_sets)
    components = empty_dataframe(
        shingle_sets.sparkSession, "doc_id long, component long"
    )
    set_count, posting_count = shingle_sets.agg(
        F.count("*"), F.sum(F.size("reach"))
    ).first()
    if not posting_count:
        return components
    unresolved_count = float("inf")
    for iteration in count():
        postings = materialize(_with_pivots(postings, threshold_pct, iteration))
        edges = find_edges(materialize(_select_pivot_pairs(postings, threshold_pct)))
        components = find_connected_components(edges.union(components), 2 * set_count)
        postings = (
            postings.join(
                components.withColumnRenamed("component", "joined"), "doc_id", "left"
            )
            .withColumn("component", F.coalesce("joined", "doc_id"))
            .select("signature", *_POSTING_COLUMNS)
        )
        unresolved_signatures = materialize(_find_cross_component_signatures(postings))
        previous_count = unresolved_count
        unresolved_count = unresolved_signatures.agg(F.sum("undecided")).first()[0]
        if not unresolved_count:
            return components
        postings = postings.join(unresolved_signatures, "signature")
        if (
            unresolved_count <= PAIRS_PER_POSTING * posting_count
            or 2 * unresolved_count > previous_count
        ):
            break
    pairs = materialize(
        _find_remaining_candidates(materialize(postings), threshold_pct)
    )
    if not (pair_count := pairs.count()):
        return components
    return find_connected_components(
        find_edges(pairs).union(components), pair_count + set_count
    )


def _with_pivots(postings: DataFrame, threshold_pct: int, iteration: int) -> DataFrame:
    """Keep postings that could match another with the same signature, and add that signature's
    pivot as ``partner``.

    The first iteration picks the document with the smallest fraction of its shingles before the
    signature, which is the original document if there is one. Later iterations pick at random.
    """
    pivot_rank = (
        F.xxhash64("doc_id", F.lit(iteration)) if iteration else F.expr("-reach / size")
    )
    # A posting can only match sets whose size times `threshold_pct` is within this bound.
    size_bound = F.col("reach") * (100 + threshold_pct) - F.col("size") * threshold_pct
    signature_stats = postings.groupBy("signature").agg(
        F.min(F.struct(pivot_rank.alias("turn"), *_POSTING_COLUMNS)).alias("partner"),
        F.min("size").alias("least_size"),
        F.max(size_bound).alias("most_slack"),
        F.count("*").alias("holders"),
    )
    return (
        join_totals(postings, signature_stats.filter("holders > 1"), "signature")
        .filter(size_bound >= F.col("least_size") * threshold_pct)
        .filter(F.col("most_slack") >= F.col("size") * threshold_pct)
        .select("signature", *_POSTING_COLUMNS, "partner")
    )


def _is_candidate_pair(threshold_pct: int) -> Column:
    """Check that a posting and its ``partner`` are unconnected and could meet the threshold."""
    max_overlap = F.least("reach", "partner.reach")
    can_meet_threshold = (
        max_overlap * (100 + threshold_pct)
        >= (F.col("size") + F.col("partner.size")) * threshold_pct
    )
    return (F.col("component") != F.col("partner.component")) & can_meet_threshold


def _select_pivot_pairs(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Select at most one ``partner_id`` per ``doc_id``: its top-ranked candidate pivot."""
    best_pivot = F.min_by("partner.doc_id", "partner.turn").alias("partner_id")
    return (
        postings.filter(_is_candidate_pair(threshold_pct))
        .groupBy("doc_id")
        .agg(best_pivot)
    )


def _find_cross_component_signatures(postings: DataFrame) -> DataFrame:
    """Find signatures spanning components, with the ``largest`` and a cross-component pair count."""
    member_count = F.col("count").cast("double")
    return (
        postings.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.ceil(F.sum("count") / TILE_DOCUMENTS).alias("tiles"),
            ((F.sum(member_count) ** 2 - F.sum(member_count * member_count)) / 2).alias(
                "undecided"
            ),
        )
        .filter("undecided > 0")
    )


def _find_remaining_candidates(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate pairs that share a signature but belong to different components.

    At least one side of each pair is outside the signature's largest component, so members of that
    component are never compared with each other.
    """
    minority_postings = postings.filter("component != largest").select(
        "signature",
        F.expr("explode(sequence(0L, tiles - 1)) AS tile"),
        F.struct(*_POSTING_COLUMNS).alias("partner"),
    )
    return (
        postings.withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
        .join(minority_postings, ["signature", "tile"])
        .filter(_is_candidate_pair(threshold_pct))
        .selectExpr(
            "greatest(doc_id, partner.doc_id) AS doc_id",
            "least(doc_id, partner.doc_id) AS partner_id",
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the materialized pairs that meet the threshold, adding ``overlap`` and ``similarity``.

    A pair is only a few bytes until its sets are joined, so Spark would not detect the skew caused
    by a large group's pivot. Hot keys are therefore salted, with their sets replicated per bucket.
    """
    max_salt_buckets = F.lit(4 * shuffle_partitions(shingle_sets.sparkSession))
    hot_keys = materialize(
        pairs.selectExpr("explode(array(doc_id, partner_id)) AS doc_id")
        .groupBy("doc_id")
        .agg(
            F.least(F.ceil(F.count("*") / TILE_PAIRS), max_salt_buckets).alias("tiles")
        )
        .filter("tiles > 1")
    )
    salted_sets = shingle_sets.join(hot_keys, "doc_id", "left").selectExpr(
        "doc_id",
        "explode(sequence(0L, coalesce(tiles, 1) - 1)) AS tile",
        "size",
        "shared",
    )
    partner_sets = salted_sets.toDF(
        "partner_id", "partner_tile", "partner_size", "theirs"
    )
    salt = F.expr("pmod(xxhash64(doc_id, partner_id), coalesce(tiles, 1))")
    for id_col, salt_col in (("doc_id", "tile"), ("partner_id", "partner_tile")):
        pairs = pairs.join(hot_keys.toDF(id_col, "tiles"), id_col, "left")
        pairs = pairs.withColumn(salt_col, salt).drop("tiles")
    overlap = F.size(F.array_intersect("shared", "theirs")).cast("long")
    total_size = F.col("size") + F.col("partner_size")
    similarity = overlap / (total_size - overlap)
    return (
        pairs.join(partner_sets, ["partner_id", "partner_tile"])
        .join(salted_sets, ["doc_id", "tile"])
        .filter(overlap * (100 + threshold_pct) >= total_size * threshold_pct)
        .select(
            "doc_id",
            "partner_id",
            overlap.alias("overlap"),
            similarity.alias("similarity"),
        )
    )
