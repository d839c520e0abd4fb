"""Test the generic operators against brute-force implementations in plain Python."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.operators import baskets, graphs, near_duplicates, neighbours, rules
from hirelake.operators.near_duplicates import similar_pairs, spanning_pairs
from hirelake.operators.ranking import exact_quantiles
from tests.brute_force import connected_components, jaccard, modularity, pagerank
from tests.small_tables import RULES, TITLES
from tests.support import assert_rows, create_df

SETS_SCHEMA = "set_id bigint, scope int, items array<int>"
EDGES_SCHEMA = "node_a int, node_b int, weight bigint"


def generate_similar_sets(seed, sizes, count):
    """Generate distinct sorted sets, many of which differ by only a few items."""
    rng, sets = random.Random(seed), set()
    for size in sizes:
        base = set(rng.sample(range(60), size))
        for _ in range(count):
            subset = set(rng.sample(sorted(base), max(1, size - rng.randrange(4))))
            sets.add(
                tuple(sorted(subset | set(rng.sample(range(60), rng.randrange(3)))))
            )
    return sorted(sets)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_near_duplicates_match_brute_force(spark, threshold):
    sets = generate_similar_sets(
        0, sizes=[2, 5, 9, 12, 14, 15, 16, 22, 30, 45], count=25
    )
    sets_to_extend = enumerate(sets[::3] * 2, start=10)
    sets += [
        (*items, *range(10 * n, 10 * n + 1 + n % 3)) for n, items in sets_to_extend
    ]
    rows = [(n, n % 7 // 6, list(items)) for n, items in enumerate(sets)]
    expected = [
        (a[0], b[0], float(jaccard(a[2], b[2])))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and jaccard(a[2], b[2]) >= threshold
    ]
    assert_rows(similar_pairs(create_df(spark, SETS_SCHEMA, rows), threshold), expected)
    spanning = spanning_pairs(create_df(spark, SETS_SCHEMA, rows), threshold).collect()
    assert connected_components(spanning) == connected_components(
        pair[:2] for pair in expected
    )


@pytest.mark.parametrize("size", [9, 20])
def test_spanning_pair_count_is_linear_in_set_variants(spark, size):
    rows = [(n, 0, [*range(size), 100 + n]) for n in range(300)]
    assert (
        spanning_pairs(create_df(spark, SETS_SCHEMA, rows), Fraction(4, 5)).count()
        == 299
    )


def test_nearest_neighbours_are_exact_on_small_input(spark):
    sets = dict(
        enumerate(
            [
                *generate_similar_sets(1, [1, 2, 3, 5, 8, 25], 15),
                *[(1, 2)] * 9,
                (999,),
                (),
            ]
        )
    )
    df = create_df(spark, "row_id bigint, items array<int>", sets.items())
    actual = defaultdict(list)
    for row in neighbours.find_nearest_neighbours(df, 5).orderBy("rank").collect():
        assert row.similarity == float(
            jaccard(sets[row.row_id], sets[row.neighbour_id])
        )
        actual[row.row_id].append((-row.similarity, row.neighbour_id))
        assert row.rank == len(actual[row.row_id]) and row.neighbour_id != row.row_id
    for row_id, items in sets.items():
        candidates = (
            other
            for other_id, other in sets.items()
            if other_id != row_id and set(other) & set(items)
        )
        expected = sorted(-float(jaccard(items, other)) for other in candidates)[:5]
        assert [similarity for similarity, _ in actual[row_id]] == expected
        assert actual[row_id] == sorted(set(actual[row_id]))


def generate_random_sets(count: int, size: int) -> list[list[int]]:
    """Generate random sets from a small vocabulary, so that every item is frequent."""
    rng = random.Random(count)
    return [sorted(rng.sample(range(60), size)) for _ in range(count)]


def test_neighbour_candidates_scale_linearly(spark):
    schema = "set_id bigint, items array<int>"
    dfs = (
        create_df(spark, schema, enumerate(generate_random_sets(count, 12)))
        for count in (1000, 2000)
    )
    small_count, large_count = (neighbours.score_candidates(df).count() for df in dfs)
    assert large_count <= 2.1 * small_count


def test_nearest_neighbours_are_near_optimal_with_frequent_items(spark):
    sets = generate_random_sets(2000, 12)
    matrix = np.array([np.isin(range(60), items) for items in sets], float)
    overlap = matrix @ matrix.T - 12 * np.eye(len(sets))
    optimal = np.sort(overlap / (24 - overlap))[:, -5:].sum(axis=1)
    df = create_df(spark, "row_id bigint, items array<int>", enumerate(sets))
    actual = (
        neighbours.find_nearest_neighbours(df, 5)
        .groupBy("row_id")
        .sum("similarity")
        .collect()
    )
    assert sum(total >= 0.9 * optimal[row_id] for row_id, total in actual) >= 0.9 * len(
        sets
    )


def test_long_set_candidates_scale_with_match_count(spark):
    def count_candidates(count: int) -> int:
        sets = generate_random_sets(count, 16)
        sets += [[*items, 60] for items in sets[::10]]
        df = create_df(
            spark, SETS_SCHEMA, [(n, 0, items) for n, items in enumerate(sets)]
        )
        df = df.withColumn("unshared", F.lit(0))
        return (
            near_duplicates.long_set_candidates(df, df, Fraction(4, 5))
            .distinct()
            .count()
        )

    assert 100 <= count_candidates(1000) <= 110 and 200 <= count_candidates(2000) <= 230


@pytest.fixture
def shopping(spark):
    transactions = (
        generate_similar_sets(2, [1, 4, 7], 20) * 2
        + generate_similar_sets(2, [1, 4], 9)
        + [()]
    )
    df = create_df(spark, "id bigint, listed array<int>", enumerate(transactions))
    return transactions, baskets.to_baskets(df, "id", F.col("listed"))


@pytest.mark.parametrize("tile_size", [3, baskets.TILE_SIZE])
def test_pair_counts(shopping, monkeypatch, tile_size):
    monkeypatch.setattr(baskets, "TILE_SIZE", tile_size)
    transactions, baskets_df = shopping
    expected = Counter(
        pair for items in transactions for pair in combinations(items, 2)
    )
    assert_rows(
        baskets.pair_counts(baskets_df),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_frequent_itemsets(shopping):
    transactions, baskets_df = shopping
    counts = Counter(
        s
        for items in transactions
        for size in (2, 3, 4)
        for s in combinations(items, size)
    )
    actual = baskets.frequent_itemsets(baskets_df, min_weight=6, max_size=4).collect()
    expected = [(items, count) for items, count in counts.items() if count >= 6]
    assert_rows([(tuple(items), weight) for items, weight in actual], expected)


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(rng.sample(range(150), 2) for _ in range(90)),
    ]
    components_df = graphs.connected_components(
        create_df(spark, "node_a int, node_b int", edges)
    )
    assert_rows(components_df, connected_components(edges).items())


@pytest.mark.parametrize("broadcast_nodes", [0, graphs.MAX_BROADCAST_NODES])
def test_pagerank_matches_reference(spark, monkeypatch, broadcast_nodes):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", broadcast_nodes)
    star = [(0, leaf, leaf**4) for leaf in range(1, 9)]
    isolated_edge = (20, 21, 1)
    edges = [*star, isolated_edge, (8, 9, 1), (9, 10, 3), (10, 8, 2)]
    scores = {
        row.node: row.score
        for row in graphs.pagerank(create_df(spark, EDGES_SCHEMA, edges)).collect()
    }
    assert scores == pytest.approx(pagerank(edges), rel=1e-7)


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(graphs.ConvergenceError):
        graphs.pagerank(
            create_df(spark, EDGES_SCHEMA, [(0, 1, 1), (1, 2, 5)]), max_steps=1
        )


def test_community_detection_on_ring_of_cliques(spark):
    cliques = [range(start, start + 5) for start in range(0, 20, 5)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 20, 1) for clique in cliques]
    labels = dict(
        graphs.communities(create_df(spark, EDGES_SCHEMA, edges))
        .drop("degree")
        .collect()
    )
    assert labels == {node: clique[0] for clique in cliques for node in clique}
    assert modularity(edges, labels) > 0.7


def test_exact_quantiles_across_buckets(spark):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "repeats": [1, 1, 1, 2, 9, 9],
        "wide": [
            rng.randrange(-(2**31), 2**31) >> rng.randrange(20) for _ in range(201)
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "quarter": 0.25, "median": 0.5, "most": 1.0}
    assert_rows(
        exact_quantiles(
            create_df(spark, "name string, amount int", rows),
            ["name"],
            "amount",
            quantiles,
        ),
        [
            (n, len(v), *np.quantile(v, list(quantiles.values())).tolist())
            for n, v in groups.items()
        ],
    )


def test_rule_matches_are_unchanged_above_inline_limit(spark, monkeypatch):
    titles_df = create_df(spark, "title string", [(title,) for title in TITLES])

    def collect_matches():
        matched_df = rules.match_rules(
            titles_df, create_df(spark, "title_rules", RULES), "title"
        )
        return [
            (row.title, row.taxonomy, tuple(row.matches))
            for row in matched_df.collect()
        ]

    inline_matches = collect_matches()
    monkeypatch.setattr(rules, "MAX_INLINE_RULES", 2)
    assert_rows(collect_matches(), inline_matches)
