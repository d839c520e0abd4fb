import random
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import queries, repeats
from hirelake.llm.repeats import remove_repeats
from hirelake.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    texts_by_id,
)
from tests.support import assert_rows


def brute_force_remove_repeats(rows, window: int):
    seen = set()
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                is_duplicate[start : start + window] = True
            seen.add(substring)
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        deduped_bytes = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        yield doc_id, len(data), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), deduped_bytes


def make_texts_with_repeats(window: int) -> list[str]:
    rng = random.Random(window)
    passage = generate_text("passage", window)
    excerpts = (
        passage[rng.randrange(window) :][: rng.randrange(3 * window)] for _ in range(40)
    )
    texts = [
        generate_text(n, n % 9) + text + generate_text(-n - 99, n % 7)
        for n, text in enumerate(excerpts)
    ]
    min_length_text = "".join(rng.choices("0123456789", k=window))
    split_across_docs = [min_length_text[:5], min_length_text[5:]]
    periodic_texts = [
        "ab" * window,
        "é" * window,
        "c" * window,
        "d" * (window + 1),
        passage * 2,
    ]
    return [
        *texts,
        *split_across_docs,
        *[min_length_text, min_length_text[1:]] * 2,
        *periodic_texts,
    ]


@pytest.mark.parametrize(("window", "max_sorted"), [(100, 10**6), (100, 3), (9, 10**6)])
def test_removes_repeats_after_first_occurrence(spark, window, max_sorted):
    rows = [*enumerate(make_texts_with_repeats(window)), *edge_case_documents()]
    results = remove_repeats(
        make_documents_df(spark, rows[::-1]), window, max_sorted
    ).collect()
    assert_rows(
        [(*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results],
        brute_force_remove_repeats(rows, window),
    )


def test_total_segment_size_is_bounded_for_periodic_text():
    _, starts, stops = repeats._split_segments(
        np.zeros(100_000, np.uint8), np.array([0, 100_000]), 100
    )
    assert (stops - starts).sum() < 250_000


def test_repeats_match_brute_force_on_generated_documents(spark, tables_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tables_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_remove_repeats(rows, 100)
    ]
    assert_rows(queries.repeated_passages(spark, tables_dir), expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abaababaab"])),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(fragments, depth):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert [prefix for prefix, _ in groupby(padded)] == sorted(set(padded))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp
