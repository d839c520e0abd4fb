"""Tests for the toxicity classifier. All toxic words are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import queries
from hirelake.llm.recurrent import ForwardPass, init_weights
from hirelake.llm.sampling import sample_labelled_documents
from hirelake.llm.toxicity import fit_toxicity, score_toxicity, train
from hirelake.llm.windows import WINDOW_WORDS, Vocabulary, WindowedTexts
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_table_rows,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support import create_df

INSULTS = ["grobnitz", "grobnitzer", "grobnitzes", "wufflehead"]


def text(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(3, 150)).split()
    for _ in range(toxic * rng.randint(1, 2)):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text(n, n % 4 == 0)) for n in range(400)] + edge_case_documents()
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (1000, 1),
        (1001, 0),
        (99_999, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, rows), labels(spark, label_rows + edge_case_labels)
    )


def test_classifies_unseen_texts(model):
    true_labels = np.arange(200) % 2 == 0
    scores = model.score(
        pa.array(text(5000 + n, bool(toxic)) for n, toxic in enumerate(true_labels))
    )
    assert ((scores >= 0.5) == true_labels).mean() >= 0.98


def test_character_features_generalize_to_unseen_word_forms(model):
    assert (
        model.score(
            pa.array([f"{generate_text(1, 20)} GROBNITZLY! {generate_text(2, 9)}"])
        )[0]
        >= 0.5
    )


def test_scores_untruncated_texts_and_edge_case_rows(spark, model):
    rows = [
        (1, f"{generate_text(1, 50_000)} grobnitz wufflehead"),
        (2, generate_text(1, 50_000)),
        *edge_case_documents(),
    ]
    results = score_toxicity(make_documents_df(spark, rows), model).collect()
    scores = dict(results)
    assert len(results) == len(scores) and scores.keys() == texts_by_id(rows).keys()
    assert [doc_id for doc_id, score in scores.items() if not 0 <= score < 0.5] == [1]
    assert scores[1] <= 1 and scores[1000] == scores[1001] == scores[1002] == 0
    assert scores[1005] == pytest.approx(scores[1006], rel=1e-4)


def test_held_out_accuracy_on_generated_documents(spark, tables_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(tables_dir, "labels")
    }
    results = queries.toxicity_scores(spark, tables_dir).collect()
    held_out = [row for row in results if row.held_out and row.doc_id in true_labels]
    error_count = sum(row.predicted != true_labels[row.doc_id] for row in held_out)
    assert 2 * error_count <= sum(true_labels[row.doc_id] for row in held_out)
    assert len(results) == len(read_table_rows(tables_dir, "documents"))


@pytest.mark.parametrize("toxic", [[], [True, True], [False, False]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(toxic):
    fallback_model = train(
        pa.array(["a b"] * len(toxic), pa.string()), np.array(toxic, bool), odds=1
    )
    assert fallback_model.score(pa.array(["a b"]))[0] < 0.01


@pytest.mark.parametrize("count", [1, WINDOW_WORDS, WINDOW_WORDS + 1, 500])
def test_windows_overlap_and_cover_every_word(count):
    texts = pa.array(["", " ".join(map(str, range(count))), " "])
    windowed = WindowedTexts.of(texts, Vocabulary.of([texts]))
    word_ids, is_word = windowed.words_in(slice(None))
    assert set(word_ids[is_word]) == set(range(count)) and set(
        windowed.window_texts
    ) == {1}
    assert (word_ids[0, 1:] < word_ids[-1, :-1]).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(4, 2, 3))
    is_word = np.arange(4)[:, None] < [4, 2]
    d_weights, d_inputs = ForwardPass(weights, inputs, is_word, True).gradients(
        np.ones(2)
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], d_weights[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            logit_sums = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                logit_sums.append(ForwardPass(weights, inputs, is_word).logits.sum())
            assert (logit_sums[0] - logit_sums[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_sample_respects_size_limits_and_favours_minority_class(spark):
    docs_df = make_documents_df(spark, [(n, "x" * 10) for n in range(1000)])
    labels_df = labels(spark, [(n, int(n < 100)) for n in range(1000)])
    sample = sample_labelled_documents(
        docs_df, labels_df, "toxic", max_documents=100, max_bytes=805
    )
    assert len(sample.texts) == 80 and 25 <= sum(sample.labels) <= 55
    assert sample.population == {0: 900, 1: 100}
