import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import components as linking
from hirelake.llm import jaccard
from hirelake.llm.shingles import (
    min_required_overlap,
    prefix_signatures,
    build_shingle_sets,
)
from tests.brute_force import connected_components
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    texts_by_id,
)
from tests.support import assert_rows, create_df


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(rows) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in texts_by_id(rows).items()
    }
    groups = connected_components(
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 7 * overlap >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    )
    return [
        (doc_id, len(shingle_set), groups.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate many pairs near the similarity threshold from edit chains and a shared passage."""
    rng, texts = random.Random(0), []
    for size in (12, 40, 70, 200):
        variants = [generate_text(size, size).split()]
        for _ in range(20):
            words = list(rng.choice(variants))
            for _ in range(1 + rng.randrange(1 + size // 25)):
                words.insert(
                    rng.randrange(len(words) + 1), generate_text(rng.random(), 1)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text('passage', 40)} {generate_text(n, n % 20)}" for n in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("class_limits", "pairs_per_posting"), [((64, 16384), 32), ((2, 10), 0)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, class_limits, pairs_per_posting
):
    monkeypatch.setattr(jaccard, "PAIRS_PER_POSTING", pairs_per_posting)
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard, "TILE_PAIRS", 3)
    threshold_texts = ["a b c d e f g", "a b c d e f g h"]
    short_texts = ["Two Words", "two\twords ", "two", "two words too", "É", "é"]
    rows = [
        *enumerate(make_near_duplicate_texts() + threshold_texts + short_texts),
        *edge_case_documents(),
    ]
    result_df = jaccard.group_near_duplicates(
        make_documents_df(spark, rows), class_limits=class_limits
    )
    assert_rows(result_df, brute_force_groups(rows))


def test_similarity_join_finds_all_links_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard, "TILE_PAIRS", 3)
    rows = [
        *enumerate(make_near_duplicate_texts() + ["Two Words", "two words"] * 2),
        *edge_case_documents(),
    ]
    texts, canonical_ids = texts_by_id(rows), {}
    expected_members = [
        (doc_id, canonical_ids.setdefault(text, doc_id) if shingles(text) else doc_id)
        for doc_id, text in texts.items()
    ]
    shingle_sets = {doc_id: shingles(text) for text, doc_id in canonical_ids.items()}
    expected_links = [
        (b, a, overlap, overlap / union_size)
        for a, b in combinations(shingle_sets, 2)
        if 4 * (overlap := len(shingle_sets[a] & shingle_sets[b]))
        >= 3 * (union_size := len(shingle_sets[a] | shingle_sets[b]))
    ]
    result = jaccard.similarity_join(
        make_documents_df(spark, rows), class_limits=(4, 30)
    )
    assert len(expected_links) > 100
    assert_rows(result.links, expected_links)
    assert_rows(result.members, expected_members)


def test_similarity_join_handles_empty_input(spark):
    result = jaccard.similarity_join(make_documents_df(spark, []))
    assert result.links.collect() == result.members.collect() == []


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb é\n\v\x1c\xa0", max_size=40), min_size=2, max_size=2))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashed = build_shingle_sets(pa.array(texts), 5)
    unhashed = list(map(shingles, texts))
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(np.intersect1d(*hashed)) == len(unhashed[0] & unhashed[1])


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_sets_at_threshold_share_signature_after_positional_filter(percent):
    rng = np.random.default_rng(percent)
    for _ in range(400):
        union_size = int(rng.integers(1, 300))
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        counts = rng.integers(rng.integers(1, 7), 8, union_size)
        overlap = min_required_overlap(union_size, percent)
        left_only_size = int(rng.integers(0, union_size - overlap + 1))
        signature_sets = []
        for subset in (
            slice(0, left_only_size + overlap),
            slice(left_only_size, union_size),
        ):
            size = subset.stop - subset.start
            keys, overlap_bounds = prefix_signatures(
                tokens[subset], counts[subset], size, percent, (1, 5)
            )
            signature_sets.append(set(keys[overlap_bounds >= overlap]))
        assert signature_sets[0] & signature_sets[1]


def test_combining_frequent_tokens_reduces_candidate_pairs():
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(0, 2**64, 2000, np.uint64)
    token_sets = [rng.choice(vocabulary, 100, replace=False) for _ in range(300)]

    def count_candidate_pairs(class_limits) -> int:
        counts = np.full(100, 15)
        keys = (
            prefix_signatures(tokens, counts, 100, 75, class_limits)[0]
            for tokens in token_sets
        )
        return sum(n * (n - 1) for n in Counter(np.concatenate(list(keys))).values())

    assert 4 * count_candidate_pairs(class_limits=(2,)) < count_candidate_pairs(
        class_limits=(99,)
    )


def test_signature_count_is_linear_in_number_of_frequent_tokens():
    tokens = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    keys, _ = prefix_signatures(
        tokens, np.full(len(tokens), 10**9), len(tokens), 75, (64, 16384)
    )
    assert len(keys) < 5 * len(tokens)


def test_connected_components_merge_across_link_groups(spark, monkeypatch):
    monkeypatch.setattr(linking, "GROUP_LINKS", 20)
    chain = random.Random(1).sample(range(100), 50)
    links = [*zip(chain, chain[1:]), (200, 201)]
    result_df = linking.find_connected_components(
        create_df(spark, "a long, b long", links), len(links)
    )
    assert_rows(result_df, connected_components(links).items())
