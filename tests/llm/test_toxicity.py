"""Test the toxicity classifier's gradients, sliding windows and held-out accuracy. All insults here are synthetic."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from deedflow.llm import queries
from deedflow.llm.toxicity import inputs
from deedflow.llm.toxicity.network import ForwardPass, init_weights
from deedflow.llm.toxicity.scoring import (
    drop_toxic,
    score_toxicity,
    sample_training_data,
)
from deedflow.llm.toxicity.training import TrainingConfig, fit
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_text, read_texts
from tests.support import assert_same_rows, column, make_df, collect_rows, stored_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model():
    insults = ["grubwit", "grubface", "grubling", "grubber"]
    labels = np.arange(400) % 2 == 1
    texts = [
        f"{random_text(i, i % 70)} {insults[i % 8 // 2] * bool(is_toxic)} {random_text(i + 999, 1 + i % 50)}"
        for i, is_toxic in enumerate(labels)
    ]
    return fit(pa.array(texts), labels, TrainingConfig())


def test_every_document_is_scored(spark, corpus_dir):
    result = queries.toxicity_scores(spark, corpus_dir)
    assert_same_rows(
        result.select("doc_id", "held_out"),
        [(doc_id, is_held_out(doc_id)) for doc_id, _ in read_texts(corpus_dir)],
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in collect_rows(result)
    )


def test_held_out_recall_and_false_positive_rate(spark, corpus_folders):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in stored_rows(corpus_folders["large"], "labels")
    }
    scored = collect_rows(
        queries.toxicity_scores(spark, corpus_folders["large"]).filter("held_out")
    )
    clean_preds, toxic_preds = (
        [row["predicted"] for row in scored if labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9 and np.mean(clean_preds) <= 0.02


def test_detects_single_insult_regardless_of_position_and_text_length(model):
    long_text = random_text(5000, 20_000)
    toxic_texts = [
        f"GRUBWIT! {long_text}",
        f"{long_text} grubwit",
        f"{long_text} grubwit {long_text}",
        "grubwit",
        f"{random_text(1, 9)} grublings",
    ]
    assert (model.score(pa.array(toxic_texts)) >= 0.5).all()
    assert (
        model.score(pa.array([long_text, "kalomi", "words never seen before"])) < 0.5
    ).all()


def test_edge_case_texts_are_scored_and_texts_without_words_score_zero(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "you grubwit"])
    assert column(score_toxicity(docs, model).filter("doc_id < 3"), "score") == [
        0,
        0,
        0,
    ]
    assert column(drop_toxic(docs, model), "doc_id") == list(
        range(len(EDGE_CASE_TEXTS))
    )


def test_scores_match_reference_forward_pass_over_all_windows(model):
    weights = {name: values.astype(float) for name, values in model.weights.items()}

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def run_gru(vectors, direction):
        state = np.zeros(weights["recurrent"].shape[-1])
        for vector in vectors:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update = sigmoid(input_proj[0] + hidden_proj[0])
            reset = sigmoid(input_proj[1] + hidden_proj[1])
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def score_window(words):
        vectors = np.vstack(
            [model.embed(*model.look_up(pa.array([word]))) for word in words]
        )
        padded = np.pad(vectors, ((0, inputs.WINDOW - len(words)), (0, 0)))
        hidden_states = np.hstack(
            [list(run_gru(padded, 0)), list(run_gru(padded[::-1], 1))[::-1]]
        )[: len(words)]
        attention = np.exp(hidden_states @ weights["attention"])
        return sigmoid(
            attention @ hidden_states / attention.sum() @ weights["output"]
            + weights["output_bias"][0]
        )

    def score_text(text):
        words = re.findall(r"\w+", text.lower())
        starts = range(
            0, max(1, len(words) - inputs.WINDOW + inputs.STRIDE), inputs.STRIDE
        )
        return max(
            score_window(words[start : start + inputs.WINDOW]) for start in starts
        )

    texts = [random_text(size, size) for size in (1, 32, 33, 56, 57)] + [
        f"{random_text(7, 130)}, Grubling! {random_text(8, 3)}"
    ]
    assert model.score(pa.array(texts)) == pytest.approx(
        list(map(score_text, texts)), rel=1e-3, abs=1e-7
    )


def test_scores_are_independent_of_batching(model):
    texts = [random_text(1, 5), "grubwit", "", random_text(2, 100)]
    unbatched_scores = [model.score(pa.array([text]))[0] for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-5)


@pytest.mark.parametrize(
    "count", [1, inputs.WINDOW, inputs.WINDOW + 1, inputs.WINDOW + inputs.STRIDE, 1000]
)
def test_windows_overlap_and_cover_every_word(count):
    windows = inputs.build_windows(np.arange(count + 3), np.array([count, 0, 3]))
    assert set(windows.row(0).ravel()) - {inputs.PADDING_INDEX} == set(range(count))
    assert all(
        set(window) & set(next_window)
        for window, next_window in zip(windows.row(0), windows.row(0)[1:])
    )
    assert windows.lengths[1:].tolist() == [0, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    sequence = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])
    weight_grads, input_grads = ForwardPass(
        weights, sequence, mask, for_training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (sequence, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = ForwardPass(weights, sequence, mask).logits @ logit_grads
            values[index] += 1e-7
            after = ForwardPass(weights, sequence, mask).logits @ logit_grads
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_training_sample_excludes_invalid_labels_and_held_out_documents(spark):
    docs = make_df(
        spark,
        [(doc_id, f"text {doc_id}") for doc_id in (*range(40), 7, None)],
        "doc_id long, text string",
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(3, 50)] + [
        (None, 1),
        (0, None),
        (1, 2),
        (6, 1),
    ]
    expected = [
        (f"text {doc_id}", doc_id % 2 == 1 or doc_id == 6)
        for doc_id in range(3, 40)
        if not is_held_out(doc_id)
    ]
    assert_same_rows(
        sample_training_data(docs, make_df(spark, labels, LABELS_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    "bound", [TrainingConfig(max_rows=10), TrainingConfig(max_bytes=100)]
)
def test_training_sample_respects_row_and_byte_limits(spark, bound):
    docs = make_documents(spark, [f"text {doc_id:05d}" for doc_id in range(100)])
    sample = sample_training_data(
        docs,
        make_df(spark, [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA),
        bound,
    )
    assert column(sample, "toxic") == [False] * 5 + [True] * 5
