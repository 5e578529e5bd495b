"""Tests for language identification, including GRU gradients and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworth.llm import gru, queries
from tallyworth.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_language,
)
from tests.llm.samples import collect_sorted_column, documents, prose
from tests.rows import collect_multiset

# Two synthetic languages that share an alphabet and differ only in character order.
FORWARD = ["abc", "def", "ghi"]
BACKWARD = ["cba", "fed", "ihg"]
SHORT_TRAINING_CONFIG = TrainingConfig(steps=120, batch_windows=16, window_bytes=16)


@pytest.fixture(scope="module")
def lessons(spark):
    texts = [prose(40, seed, FORWARD if seed % 2 else BACKWARD) for seed in range(40)]
    return documents(
        spark, [*texts, None, "12", "abc"], lang=["bw", "fw"] * 20 + ["x", "y", None]
    )


@pytest.fixture(scope="module")
def model(lessons):
    return fit_language_model(lessons, training=SHORT_TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(5, size=(7, 4), dtype=np.uint8)
    labels = np.array([0, 2, 1, 2])
    windows[4:, 1] = gru.PADDING

    def compute_loss(perturbed_weights: gru.Weights) -> float:
        true_class_probs = gru.predict_position_probs(perturbed_weights, windows)[
            labels, :, np.arange(4)
        ]
        return -np.log(true_class_probs[windows.T != gru.PADDING]).mean()

    for name, gradient in (
        gru.compute_gradients(weights, windows, labels)._asdict().items()
    ):
        delta, param = 1e-6 * rng.normal(size=gradient.shape), getattr(weights, name)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: param + step}))
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    weights = gru.init_weights(2, 8, np.random.default_rng(0))

    def predict_middle_prob(data: bytes) -> float:
        return gru.predict_position_probs(
            weights, np.frombuffer(data, np.uint8)[:, None]
        )[0, 1, 0]

    assert (
        len(
            {
                predict_middle_prob(b"abc"),
                predict_middle_prob(b"xbc"),
                predict_middle_prob(b"abx"),
            }
        )
        == 3
    )
    assert predict_middle_prob(b"abc\xff\xff") == pytest.approx(
        predict_middle_prob(b"abc"), abs=1e-6
    )


def test_language_probabilities_are_weighted_by_segment_length(model):
    mixed_text = f"{prose(10_000, 1, FORWARD)} {prose(30_000, 2, BACKWARD)}"
    assert model.languages == ("bw", "fw")
    assert model.probabilities(pa.array([mixed_text]))[0] == pytest.approx(
        [0.75, 0.25], abs=0.03
    )


def test_identify_language_handles_edge_cases(spark, model):
    texts = [None, "", "12 ?! ½", "defabc", "defabc", "fedcba"]
    docs_df = documents(spark, texts, score=texts, _best=texts)
    predictions_df = identify_language(docs_df, model)
    assert collect_sorted_column(predictions_df, "lang_pred") == ["und"] * 3 + [
        "fw",
        "fw",
        "bw",
    ]
    assert collect_sorted_column(predictions_df, "score") == pytest.approx(
        [0] * 3 + [1] * 3, abs=0.1
    )
    assert identify_language(docs_df.limit(0), model).count() == 0


def test_training_is_independent_of_partitioning(lessons, model):
    retrained_model = fit_language_model(
        lessons.repartition(5), training=SHORT_TRAINING_CONFIG
    )
    assert all(map(np.array_equal, retrained_model.weights, model.weights))


@pytest.mark.parametrize("known, answer", [("none", ("und", 0)), ("fw", ("fw", 1))])
def test_handles_training_data_with_zero_or_one_language(spark, lessons, known, answer):
    degenerate_model = fit_language_model(lessons.filter(F.col("lang") == known))
    predictions_df = identify_language(documents(spark, ["cba"]), degenerate_model)
    assert collect_multiset(predictions_df, "lang_pred", "score") == {answer: 1}


def test_held_out_accuracy(spark, larger_sample_dir):
    ground_truth_df = queries.read_table(spark, larger_sample_dir, "documents")
    held_out_df = queries.document_languages(spark, larger_sample_dir).filter(
        "held_out"
    )
    match_counts = collect_multiset(
        held_out_df.join(ground_truth_df, "doc_id").selectExpr("lang_pred = lang")
    )
    assert match_counts[True,] > 0.97 * match_counts.total() > 250
