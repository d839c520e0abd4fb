"""Tests for the corpus pipeline, using synthetic documents and a made-up toxic word."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    write_corpus,
)

SYLLABLES = {"en": "th er an ing ed ly".split(), "de": "sch ei ung ge ach tz".split()}


def make_labelled_document(doc_id: int) -> tuple:
    language = "de" if doc_id % 2 else "en"
    toxic_suffix = " grobnitz" * (doc_id % 5 == 0)
    text = generate_text(doc_id, 60, SYLLABLES[language]) + toxic_suffix
    return doc_id, text, language, "made up", len(text)


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tokenizer_dir) -> str:
    docs = [make_labelled_document(doc_id) for doc_id in range(200)]
    docs.append((300, docs[1][1].replace(" ", "\n"), *docs[1][2:]))
    docs.append((301, docs[2][1] + " th", *docs[2][2:]))
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(150)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_each_stage_receives_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(sorted(row.doc_id for row in docs.collect()))
            return stage(spark, docs, sf_dir)

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, folder).collect()

    clean_ids = [doc_id for doc_id in range(200) if doc_id % 5]
    _, non_toxic_ids, exact_deduped_ids, near_deduped_ids, sampled_ids = stage_inputs
    assert (non_toxic_ids, exact_deduped_ids, near_deduped_ids) == (
        [*clean_ids, 300, 301],
        [*clean_ids, 301],
        clean_ids,
    )
    english_count, german_count = (
        sum(doc_id % 2 == parity for doc_id in sampled_ids) for parity in (0, 1)
    )
    assert (
        set(sampled_ids) < set(clean_ids)
        and 60 <= english_count <= 78
        and 17 <= german_count <= 37
    )
    assert sorted({piece.doc_id for piece in packed}) == sampled_ids


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_toxic, set()),
        (corpus_pipeline.drop_exact_copies, {1001, 1003, 1006}),
        (corpus_pipeline.drop_near_copies, {1006, 1007}),
        (corpus_pipeline.mix_domains, None),
    ],
)
def test_filters_return_edge_case_rows_unmodified_and_deduplicated(
    spark, folder, stage, dropped
):
    docs_df = make_documents_df(spark, edge_case_documents())
    results = stage(spark, docs_df, folder).collect()
    eligible_rows = {
        row for row in docs_df.collect() if row.doc_id and row.text != "first version"
    }
    assert (
        results and len(set(results)) == len(results) and set(results) <= eligible_rows
    )
    assert (
        dropped is None
        or {row.doc_id for row in eligible_rows - set(results)} == dropped
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
