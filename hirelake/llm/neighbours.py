"""Approximate nearest-neighbour search by inner product: cross-polytope LSH with exact reranking.

Each vector is assigned to one bucket per hash table, and each query probes the buckets most likely
to contain its neighbours. The two sides are cogrouped and each bucket is scored as one matrix
product. The number of probes depends on the data, so it is calibrated against brute-force search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.arrays import expand_runs, is_run_start
from hirelake.llm.cross_polytope import CrossPolytopeHash
from hirelake.llm.inputs import deduplicate_by_key
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import empty_dataframe, ensure_parallelism

# Buckets with more than TILE_ROWS vectors or queries are split into tiles. A task holds about
# GROUP_ROWS rows at a time.
TILE_ROWS = 1024
GROUP_ROWS = 16384

_STEP_ROWS = 1024
_CANDIDATES_SCHEMA = "query_id long, vec_id array<long>, score array<double>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``probes`` per table, and the ``recall`` on the sample."""

    neighbours: DataFrame
    probes: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    tables: int = 12,
    bucket_rows: int = 128,
    sample_size: int = 256,
    seed: int = 0,
) -> SearchResult:
    """Find the top ``k`` vectors for each query. Both inputs need ``vec_id`` and ``embedding``.

    ``neighbours`` has up to ``k`` rows per ``query_id``, with a 1-based ``rank``, ``vec_id`` and
    ``score`` (the double-precision inner product). Ties go to the smaller id, and self-matches are
    excluded. The probe count is increased until a sample of up to ``sample_size`` queries reaches
    ``target_recall`` against an exact search. Buckets hold about ``bucket_rows`` vectors.

    Vectors that are null, empty, zero, or contain a null or non-finite component are dropped, and
    shorter ones are zero-padded. Rows with a null id are dropped, and duplicate ids keep the
    greatest vector. Other columns are ignored. Empty input produces an empty result.
    """
    spark = vectors.sparkSession
    # Among identical vectors, only the k + 1 smallest ids can appear in any result.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = (
        _filter_valid_vectors(vectors)
        .withColumn("place", duplicate_rank)
        .filter(F.col("place") <= k + 1)
    )
    vectors, queries = materialize(vectors.drop("place")), materialize(
        _filter_valid_vectors(queries)
    )
    shape_aggs = F.count("*"), F.max(F.size("embedding"))
    shapes = [df.agg(*shape_aggs).first() for df in (vectors, queries)]
    (vector_count, query_count), dimensions = zip(*shapes)
    if not vector_count or not query_count:
        return SearchResult(empty_dataframe(spark, _RESULT_SCHEMA), 0, 1.0)

    scorer = _Scorer(max(dimensions), k)
    bits = max(round(log2(vector_count / max(bucket_rows, 4 * k))), 0)
    hash_family = CrossPolytopeHash.draw(
        scorer.dimension, bits, tables if bits else 1, seed
    )
    sample = (
        queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    )
    probes, sample_recall = _calibrate_probes(
        hash_family,
        scorer,
        _find_exact_neighbours(vectors, sample, scorer),
        target_recall,
    )

    bucketed_vectors = _assign_buckets(
        ensure_parallelism(vectors), hash_family, scorer, 1
    )
    bucketed_queries = _assign_buckets(
        ensure_parallelism(queries), hash_family, scorer, probes
    )
    row_count = len(hash_family.signs) * (vector_count + probes * query_count)
    candidates = _top_k_per_group(
        bucketed_vectors, bucketed_queries, scorer, _group_count(vectors, row_count)
    )
    merged = _top_k_per_query(
        candidates, scorer, _group_count(vectors, tables * probes * query_count)
    )
    neighbours = merged.selectExpr("query_id", "posexplode(arrays_zip(vec_id, score))")
    return SearchResult(
        neighbours.selectExpr("query_id", "pos + 1 AS rank", "col.*"),
        probes,
        sample_recall,
    )


@dataclass(frozen=True)
class _Scorer:
    """Exact scorer run inside tasks. Results have one row per query, with top-k ids and scores."""

    dimension: int
    k: int

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        mask = (
            np.arange(self.dimension)
            < pc.list_value_length(embeddings).to_numpy()[:, None]
        )
        matrix = np.zeros(mask.shape)
        matrix[mask] = pc.list_flatten(embeddings).to_numpy()
        return matrix

    def search(
        self, queries: pa.Table, vectors: pa.Table, blocks: list[tuple]
    ) -> pa.Table:
        """Return the top k vectors per query. Each block is a (query slice, vector slice) pair."""
        query_matrix = self.matrix(queries["embedding"])
        vector_matrix = self.matrix(vectors["embedding"])
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = vectors["vec_id"].to_numpy()
        # Rounding in a matrix product varies by position, so use it only to select candidates,
        # with a tolerance. Rescoring in a fixed summation order gives equal vectors equal scores.
        tolerances = (
            1e-12
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(vector_matrix).max(initial=0)
        )
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for rows, columns in blocks:
            products = query_matrix[rows] @ vector_matrix[columns].T
            kth = max(products.shape[1] - self.k - 1, 0)
            thresholds = np.partition(products, kth, axis=1)[:, kth] - tolerances[rows]
            row, column = np.nonzero(products >= thresholds[:, None])
            row = row + rows.start
            column = column + columns.start
            for start in range(0, len(row), _STEP_ROWS):
                query_idx = row[start : start + _STEP_ROWS]
                vector_idx = column[start : start + _STEP_ROWS]
                scores = (query_matrix[query_idx] * vector_matrix[vector_idx]).sum(
                    axis=1
                )
                candidates.append((query_ids[query_idx], vec_ids[vector_idx], scores))
        return self._best(*map(np.concatenate, zip(*candidates)))

    def merge(self, candidates: pa.Table) -> pa.Table:
        """Merge partial results into a single top-k row per query."""
        counts = pc.list_value_length(candidates["vec_id"]).to_numpy()
        flattened = (
            pc.list_flatten(candidates[name]).to_numpy() for name in ("vec_id", "score")
        )
        return self._best(
            np.repeat(candidates["query_id"].to_numpy(), counts), *flattened
        )

    def _best(
        self, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        order = np.lexsort((vec_ids, -scores, query_ids))
        order = order[query_ids[order] != vec_ids[order]]
        order = order[is_run_start(query_ids[order]) | is_run_start(vec_ids[order])]
        starts = np.flatnonzero(is_run_start(query_ids[order]))
        order = order[expand_runs(np.diff(starts, append=len(order)))[1] < self.k]
        offsets = np.append(np.flatnonzero(is_run_start(query_ids[order])), len(order))
        return pa.table(
            {
                "query_id": query_ids[order[offsets[:-1]]],
                "vec_id": pa.ListArray.from_arrays(offsets, vec_ids[order]),
                "score": pa.ListArray.from_arrays(offsets, scores[order]),
            }
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_rows = rows.filter(f"{is_finite} AND exists(embedding, x -> x != 0)")
    return deduplicate_by_key(
        valid_rows.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )


def _group_count(rows: DataFrame, row_count: int) -> int:
    return max(ceil(row_count / GROUP_ROWS), shuffle_partitions(rows.sparkSession))


def _find_exact_neighbours(
    vectors: DataFrame, sample: pa.Table, scorer: _Scorer
) -> tuple[pa.Table, ...]:
    """Return the sampled queries and their true neighbours from a batched brute-force scan."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for batch in batches:
            block = slice(0, len(sample)), slice(0, len(batch))
            results.append(scorer.search(sample, batch, [block]))
            results = [scorer.merge(pa.concat_tables(results))]
        for top_k in results:
            yield from top_k.to_batches()

    top_k = _top_k_per_query(
        vectors.mapInArrow(scan_partition, _CANDIDATES_SCHEMA), scorer, len(sample)
    )
    pairs = top_k.selectExpr("query_id", "explode(vec_id) AS vec_id")
    # Safe to broadcast: there are at most k pairs per sampled query.
    return sample, vectors.join(F.broadcast(pairs), "vec_id").toArrow()


def _calibrate_probes(
    hash_family: CrossPolytopeHash,
    scorer: _Scorer,
    exact_results: tuple[pa.Table, ...],
    target_recall: float,
) -> tuple[int, float]:
    """Return the fewest probes per table that reach ``target_recall``, and the recall achieved."""
    sample, ground_truth = exact_results
    if not len(ground_truth):
        return 1, 1.0
    neighbour_buckets = hash_family.buckets(scorer.matrix(ground_truth["embedding"]))
    query_indices = pc.index_in(ground_truth["query_id"], sample["vec_id"]).to_numpy()
    max_probes = 8
    while True:
        probed = hash_family.buckets(scorer.matrix(sample["embedding"]), max_probes)
        hits = np.array(
            [
                (probed[i] == buckets).any(axis=0)
                for i, buckets in zip(query_indices, neighbour_buckets)
            ]
        )
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= min(target_recall, 1):
            probe_idx = int(np.argmax(recalls >= min(target_recall, 1)))
            return probe_idx + 1, float(recalls[probe_idx])
        max_probes *= 2


def _assign_buckets(
    rows: DataFrame, hash_family: CrossPolytopeHash, scorer: _Scorer, probes: int
) -> DataFrame:
    """Hash the vectors and return one row per vector and LSH ``bucket``."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(min(_STEP_ROWS, _STEP_ROWS**2 // probes**2), 1)
        for batch in batches:
            for chunk in (
                batch[start : start + step] for start in range(0, len(batch), step)
            ):
                buckets = hash_family.buckets(scorer.matrix(chunk["embedding"]), probes)
                offsets = np.arange(len(chunk) + 1) * buckets[0].size
                bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
                yield chunk.append_column("bucket", bucket_lists)

    hashed = materialize(
        rows.mapInArrow(add_buckets, f"{rows.schema.toDDL()}, bucket array<long>")
    )
    return hashed.withColumn("bucket", F.explode("bucket"))


def _top_k_per_group(
    vectors: DataFrame, queries: DataFrame, scorer: _Scorer, num_groups: int
) -> DataFrame:
    """Score all buckets. Skewed ones are tiled, pairing each vector tile with each query tile."""
    sides = [
        vectors.selectExpr("bucket", "1 AS held"),
        queries.selectExpr("bucket", "0 AS held"),
    ]
    skewed_buckets = materialize(
        sides[0]
        .union(sides[1])
        .groupBy("bucket")
        .agg(
            F.ceil(F.sum("held") / TILE_ROWS).alias("entry_tiles"),
            F.ceil(F.sum(1 - F.col("held")) / TILE_ROWS).alias("lookup_tiles"),
        )
        .filter("greatest(entry_tiles, lookup_tiles) > 1")
    )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str):
        cells = (
            rows.join(skewed_buckets, "bucket", "left")
            .withColumn(
                salt_col, F.expr(f"pmod(xxhash64(vec_id), greatest({salt_col}s, 1))")
            )
            .withColumn(
                replica_col,
                F.expr(f"explode(sequence(0L, greatest({replica_col}s, 1) - 1))"),
            )
            .selectExpr(
                "vec_id",
                "embedding",
                "xxhash64(bucket, entry_tile, lookup_tile) AS cell",
            )
        )
        return cells.withColumn("group", F.pmod("cell", F.lit(num_groups))).groupBy(
            "group"
        )

    def search_group(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        query_table, vector_table = query_table.sort_by("cell"), vector_table.sort_by(
            "cell"
        )
        cells = np.intersect1d(query_table["cell"], vector_table["cell"])
        cell_slices = (
            map(
                slice,
                *(
                    np.searchsorted(table["cell"], cells, side)
                    for side in ("left", "right")
                ),
            )
            for table in (query_table, vector_table)
        )
        return scorer.search(query_table, vector_table, list(zip(*cell_slices)))

    return (
        salt_and_group(queries, "lookup_tile", "entry_tile")
        .cogroup(salt_and_group(vectors, "entry_tile", "lookup_tile"))
        .applyInArrow(search_group, _CANDIDATES_SCHEMA)
    )


def _top_k_per_query(
    candidates: DataFrame, scorer: _Scorer, num_groups: int
) -> DataFrame:
    def merge_group(results: pa.Table) -> pa.Table:
        return scorer.merge(results)

    grouped = candidates.withColumn(
        "group", F.pmod(F.xxhash64("query_id"), F.lit(num_groups))
    )
    return grouped.groupBy("group").applyInArrow(merge_group, _CANDIDATES_SCHEMA)
