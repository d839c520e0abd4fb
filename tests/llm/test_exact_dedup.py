import re
from collections import defaultdict
from hashlib import sha256

import pytest

from hirelake.llm import exact_dedup, inputs
from hirelake.llm.exact_dedup import (
    HASH_BASE,
    MERSENNE_PRIME,
    group_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    texts_by_id,
)
from tests.support import assert_rows, create_df


def normalize_whitespace(text: str) -> bytes:
    return re.sub("[ \t-\r]+", " ", text).encode()


def expected_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        groups[normalize_whitespace(text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_groups_duplicates_after_normalizing_whitespace(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TILE_DOCUMENTS", 4)
    texts = ["a b", "a\t\r\n b", "a\vb", " a b", "a b ", "a\xa0b", "A b", "ab", "ab\0"]
    texts += ["a third of all rows"] * 30
    rows = [*enumerate(reversed(texts)), *edge_case_documents()]
    assert_rows(
        group_exact_duplicates(make_documents_df(spark, rows)),
        expected_duplicate_groups(rows),
    )


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_BROADCAST_IDS", 0)
    # Modulo 2, equal-length texts collide if their byte sums have the same parity.
    rows = list(enumerate(["xxxxxa", "xxxxxc", "xxxxxa", "xxxxxe", "xxxxxc", "xxxxxb"]))
    actual = group_exact_duplicates(
        make_documents_df(spark, rows), chunk_bytes=4, modulus=2
    )
    assert_rows(actual, expected_duplicate_groups(rows))


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 15])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    rows = [(1, generate_text(1, 200).replace("a ", "a \n")), (2, ""), (3, "7 bytes")]
    expected = [
        (
            doc_id,
            sum(
                byte * HASH_BASE**i for i, byte in enumerate(normalize_whitespace(text))
            )
            % MERSENNE_PRIME,
        )
        for doc_id, text in rows
    ]
    actual = compute_fingerprints(
        create_df(spark, "doc_id long, text string", rows), chunk_bytes
    )
    assert_rows(actual.select("doc_id", "fingerprint"), expected)
