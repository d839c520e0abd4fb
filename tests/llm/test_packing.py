import heapq
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.cutting import pack_with_splitting, plan_splits
from hirelake.llm.lexicon import Lexicon
from hirelake.llm.packing import pack_pieces, plan_packs, assemble_sequences
from hirelake.llm.tokens import Encoder, tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df

FRAGMENTS = [
    *"abZ1.,é字💰' \n\r\t\xa0\x85\x1c\u2003\u2028\u3000\0",
    *["'s", "  ", "\n\n", "...", "<|endoftext|>", " the"],
]


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return resolve_tokenizer_path(queries.TOKENIZER_FILENAME, tokenizer_dir)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def encode_token_ids(tokenizer, text) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def sequence_sizes(packed) -> list[int]:
    """Return the token count of each sequence, asserting that pieces have no gaps or overlaps."""
    sizes = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def assert_tokens_packed_once(packed, token_ids_by_doc: dict) -> None:
    packed_counts = Counter()
    for piece in sorted(packed):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def count_planned_sequences(split_plan, max_length: int) -> int:
    histogram = Counter()
    for split_lengths, count in split_plan.items():
        for length in split_lengths:
            histogram[length] += count
    return plan_packs(histogram, max_length).total()


@pytest.mark.parametrize("limits", [{}, {"max_bytes": 500}, {"slot_bits": 2}], ids=str)
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer, tokenizer_path, limits
):
    encoder = Encoder(Path(tokenizer_path).read_text("utf-8"), True, Lexicon(**limits))

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
        )
    )
    def assert_matches_tokenizer(texts):
        ((_, token_ids, counts),) = encoder.encode(pa.array(texts))
        expected = [encode_token_ids(tokenizer, text)[:-1].tolist() for text in texts]
        assert (token_ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_lexicon_caches_encoded_words_until_full():
    lexicon, cache_misses = Lexicon(max_bytes=200), []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return np.ones(len(words), "<u4"), np.ones(len(words), int)

    for words in ([b"a", b"b"], [b"b", b"c"], [b"a", b"x" * 300], [b"a"]):
        lexicon.entries(pa.array(words), encode)
    assert cache_misses == [b"a", b"b", b"c", b"x" * 300, b"a"]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_pieces_cover_all_tokens_of_every_row(spark, tokenizer_dir, name):
    path = resolve_tokenizer_path(name, tokenizer_dir)
    rows = edge_case_documents()
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        (
            doc_id,
            start,
            len(token_ids[start:][:500]),
            len(token_ids),
            token_ids[start:][:500].tobytes(),
        )
        for doc_id, token_ids in (
            (doc_id, encode_token_ids(reference_tokenizer, text))
            for doc_id, text in rows
        )
        for start in range(0, len(token_ids), 500)
    ]
    assert_rows(
        tokenize_into_pieces(make_documents_df(spark, rows), path, max_length=500),
        expected,
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        shortest = (
            heapq.heappop(pack_sizes)
            if pack_sizes and pack_sizes[0] + length <= 32
            else 0
        )
        heapq.heappush(pack_sizes, shortest + length)
    plan = plan_packs(histogram, 32)
    assert sorted(map(sum, plan.elements())) == sorted(pack_sizes)
    assert (
        Counter(length for pattern in plan.elements() for length in pattern)
        == histogram
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert len(plan_packs({n: 10**12 // n for n in range(1, 1025)}, 1024)) <= 3 * 1024


def test_duplicate_pieces_get_distinct_positions_and_keep_extra_columns(spark):
    rows = [(1, 0, 3)] * 50 + [(None, None, 10)] * 3 + [(2, 0, 1)] * 4
    pieces_df = with_conflicting_columns(
        create_df(spark, "doc_id long, start long, length long", rows)
    )
    packed = pack_pieces(pieces_df, max_length=10).collect()
    assert_rows([piece[:3] for piece in packed], rows)
    assert Counter(sequence_sizes(packed)) == {10: 4, 9: 16}
    assert {piece.rank for piece in packed} == {"extra"}


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            create_df(
                spark,
                "doc_id long, start long, length long",
                [(1, 0, 11), (2, 0, None)],
            ),
            10,
        )


def test_sequences_preserve_piece_order_and_are_padded(spark, tokenizer_path):
    docs_df = make_documents_df(spark, [(n, generate_text(n, n)) for n in range(12)])
    packed_df = pack_pieces(tokenize_into_pieces(docs_df, tokenizer_path, 16), 16)
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    for row in assemble_sequences(packed_df, 16).collect():
        pieces = pieces_by_sequence.pop(row.sequence_id)
        assert row.ids == b"".join(piece.ids for piece in pieces).ljust(64, b"\0")
        assert row.lengths == [piece.length for piece in pieces]
    assert not pieces_by_sequence


def test_packing_efficiency_on_generated_documents(spark, tables_dir, tokenizer):
    docs = read_table_rows(tables_dir, "documents")
    token_ids_by_doc = {
        row["doc_id"]: encode_token_ids(tokenizer, row["text"]) for row in docs
    }
    packed = queries.packed_pieces(spark, tables_dir).collect()
    assert_tokens_packed_once(packed, token_ids_by_doc)
    sizes = sequence_sizes(packed)
    assert max(sizes) <= 1024 and np.mean(sizes) >= 0.99 * 1024


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 400)))
def test_splitting_preserves_pieces_and_never_adds_sequences(histogram):
    split_plan = plan_splits(histogram, 32, 0.01)
    reconstructed_histogram = Counter()
    for split_lengths, count in split_plan.items():
        assert min(split_lengths) > 0 and count > 0
        reconstructed_histogram[sum(split_lengths)] += count
    assert reconstructed_histogram == histogram
    assert count_planned_sequences(split_plan, 32) <= plan_packs(histogram, 32).total()


def test_splitting_bounds_padding_for_any_uniform_length():
    for length in range(1, 1025):
        split_plan = plan_splits({length: 10**12}, 1024, 0.01)
        assert (
            count_planned_sequences(split_plan, 1024) * 1024 <= 1.0101 * length * 10**12
        )


def test_pieces_that_pack_efficiently_are_not_split():
    histogram = {n: 10**12 // n for n in range(1, 1025)}
    assert plan_splits(histogram, 1024, 0.01) == {
        (n,): count for n, count in histogram.items()
    }


def test_packing_efficiency_for_documents_over_half_the_sequence_length(
    spark, tokenizer
):
    rows = list(
        enumerate([" the" * 599] * 3000 + [None, "", generate_text("long", 3000)])
    )
    packed = queries.tokenize_and_pack(make_documents_df(spark, rows)).collect()
    assert_tokens_packed_once(
        packed, {doc_id: encode_token_ids(tokenizer, text) for doc_id, text in rows}
    )
    sizes = sequence_sizes(packed)
    assert max(sizes) <= 1024 and np.mean(sizes) >= 0.97 * 1024
    assert sum(piece.length == 600 for piece in packed) > 1500


def test_splitting_preserves_tokens_and_columns_with_duplicate_or_null_doc_ids(spark):
    token_ids = np.arange(6, dtype="<u4")
    rows = [(doc_id, 20, 6, token_ids.tobytes()) for doc_id in [*range(200), 7, None]]
    pieces_df = with_conflicting_columns(
        create_df(spark, "doc_id long, start long, length long, ids binary", rows)
    )
    packed = pack_with_splitting(pieces_df, max_length=10).collect()
    token_counts = Counter()
    for piece in packed:
        assert piece.ids == token_ids[piece.start - 20 :][: piece.length].tobytes()
        assert (piece.size, piece.piece) == ("extra", "extra")
        token_counts[piece.doc_id] += piece.length
    assert token_counts == dict.fromkeys(range(200), 6) | {7: 12, None: 6}
    assert len(sequence_sizes(packed)) < 140
