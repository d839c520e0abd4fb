"""Tests for domain classification and mixing, using two synthetic languages."""

from collections import Counter

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.domains import predict_domain_posteriors, fit_domains
from hirelake.llm.mixing import sample_copy_counts, fit_rates
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df

LANGUAGES = {"north": "sk ur gr im".split(), "south": "la ia no ve".split()}


def rates(spark, rows, *fit_args) -> np.ndarray:
    schema = "doc_id long, n_tokens long, posteriors array<double>"
    posteriors_df = with_conflicting_columns(
        create_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])
    )
    return np.array(
        [row.rate for row in sorted(fit_rates(posteriors_df, *fit_args).collect())]
    )


def test_sampling_rates_meet_token_targets_within_bounds(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 1000, 500)
    posteriors = rng.dirichlet([0.6, 0.3, 0.1], 500)
    sampling_rates = rates(
        spark, zip(token_counts.tolist(), posteriors.tolist()), [1, 1, 2], 0.5, 4.0
    )
    shares = sampling_rates * token_counts @ posteriors / token_counts.sum()
    assert shares == pytest.approx([1 / 8, 1 / 8, 1 / 4], abs=1e-4)
    assert sampling_rates.min() == 0 and sampling_rates.max() <= 4


def test_infeasible_targets_are_approximated_within_bounds(spark):
    rows = [(90, [1.0, 0.0, 0.0]), (10, [0.0, 1.0, 0.0])]
    assert rates(spark, rows, [45, 45, 10], 1.0, 2.0) == pytest.approx(
        [0.5, 2.0], abs=0.01
    )


def test_malformed_rows_keep_initial_rate_and_equal_posteriors_get_equal_rates(spark):
    rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, None]),
        (None, [1.0, 0.0]),
        (80, [float("nan"), 1.0]),
    ]
    sampling_rates = rates(spark, [*rows, (0, None), (-4, [1.0])], [1, 1])
    assert sampling_rates == pytest.approx([2.5, 2.5, 2.5, 0.625, 1, 1], abs=1e-3)


def test_copy_counts_are_unbiased_and_independent_of_partitioning(spark):
    rates_df = spark.range(20_000).selectExpr("id AS doc_id", "1.25D AS rate")
    copy_histogram = Counter(
        row.copies for row in sample_copy_counts(rates_df).collect()
    )
    assert copy_histogram.keys() == {1, 2} and copy_histogram[2] == pytest.approx(
        5000, rel=0.05
    )
    assert_rows(
        sample_copy_counts(rates_df.repartition(5)), sample_copy_counts(rates_df)
    )


def test_mixed_text_has_posterior_mass_in_both_domains(spark):
    labels = [(n, "north" if n % 3 else "south") for n in range(120)]
    train_df = make_documents_df(
        spark,
        [(n, generate_text(n, 20 + n % 50, LANGUAGES[domain])) for n, domain in labels],
    )
    model = fit_domains(
        train_df, create_df(spark, "doc_id long, domain string", [*labels, (5, None)])
    )
    north, south = (
        generate_text("new", 25, syllables) for syllables in LANGUAGES.values()
    )
    rows = [(1, north), (2, south), (3, f"{north} {south}"), *edge_case_documents()]
    predictions = {
        row.doc_id: row
        for row in predict_domain_posteriors(
            make_documents_df(spark, rows), model
        ).collect()
    }
    assert model.domains == ("north", "south")
    assert (
        predictions[1].posteriors[0]
        > 0.95
        > predictions[3].posteriors[0]
        > 0.05
        > predictions[2].posteriors[0]
    )
    assert all(sum(row.posteriors) == pytest.approx(1) for row in predictions.values())
    expected_counts = {
        doc_id: len(text.split()) for doc_id, text in texts_by_id(rows).items()
    }
    assert {
        doc_id: row.n_tokens for doc_id, row in predictions.items()
    } == expected_counts


def test_domain_mix_matches_target_weights_on_generated_documents(spark, tables_dir):
    results = queries.domain_mix(spark, tables_dir).collect()
    total_tokens = sum(row.n_tokens for row in results)
    for domain, weight in queries.MIX_WEIGHTS.items():
        domain_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in results
        )
        assert domain_tokens / total_tokens == pytest.approx(weight, abs=2e-4)
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(tables_dir, "documents")
    }
    labelled_ids = {row["doc_id"] for row in read_table_rows(tables_dir, "labels")}
    is_correct = [
        max(set(languages.values()), key=row.posteriors.get) == languages[row.doc_id]
        for row in results
        if row.doc_id not in labelled_ids and row.posteriors[queries.LOW_QUALITY] < 0.5
    ]
    assert (
        len(results) == len(languages)
        and len(is_correct) > 400
        and np.mean(is_correct) > 0.97
    )
