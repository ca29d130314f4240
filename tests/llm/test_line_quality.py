"""Tests for the CRF against brute-force enumeration, and for the quality classifier on held-out and edge-case texts."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    random_article,
    create_documents_df,
    random_junk_line,
    edge_case_documents,
    random_sentence,
)
from tests.support import assert_rows_equal
from tillhouse.llm import crf
from tillhouse.llm.line_features import FEATURE_NAMES, extract_line_features
from tillhouse.llm.line_quality import drop_low_quality, fit_line_quality

BOUNDS = np.array([0, 0, 4, 5, 5, 11])


def brute_force_probabilities(
    emissions: np.ndarray, transition_weight: float
) -> dict[tuple, float]:
    """Compute the probability of every possible label sequence for one chain."""
    label_sequences = list(product((0, 1), repeat=len(emissions)))
    potentials = np.exp(
        [
            emissions @ labels
            + transition_weight * sum(a == b for a, b in pairwise(labels))
            for labels in label_sequences
        ]
    )
    return dict(zip(label_sequences, potentials / potentials.sum()))


@pytest.mark.parametrize("stickiness", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force(stickiness):
    emissions = np.random.default_rng(1).normal(0, 2, BOUNDS[-1])
    distributions = [
        brute_force_probabilities(emissions[start:end], stickiness)
        for start, end in pairwise(BOUNDS)
    ]
    expected = [
        sum(np.array(labels) * prob for labels, prob in distribution.items())
        for distribution in distributions
    ]
    assert np.allclose(
        crf.marginals(emissions, stickiness, BOUNDS), np.concatenate(expected)
    )


def test_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(BOUNDS[-1], 3))
    labels = rng.integers(0, 2, BOUNDS[-1])
    parameters = rng.normal(size=4)

    def reference_loss(weights: np.ndarray) -> float:
        chains = [slice(*span) for span in pairwise(BOUNDS)]
        return -sum(
            np.log(
                brute_force_probabilities(features[chain] @ weights[:-1], weights[-1])[
                    tuple(labels[chain])
                ]
            )
            for chain in chains
        )

    loss, gradient = crf.negative_log_likelihood(parameters, features, labels, BOUNDS)
    assert loss == pytest.approx(reference_loss(parameters))
    assert np.allclose(
        gradient,
        [
            (reference_loss(parameters + delta) - loss) / 1e-6
            for delta in 1e-6 * np.eye(4)
        ],
        atol=1e-4,
    )


def test_extracts_features_per_line():
    lines = extract_line_features(
        pa.array(["", "go go Go on go!\n \nÉ 12\r\nÉ 12", "É 12"])
    )
    first_line = dict(zip(FEATURE_NAMES, lines.features[0]))
    assert (lines.bounds.tolist(), lines.numbers.tolist()) == (
        [0, 0, 3, 4],
        [0, 2, 3, 0],
    )
    assert lines.lengths.tolist() == [15, 4, 4, 4]
    assert (
        first_line["repeated_words"],
        first_line["stuttered_words"],
        first_line["ends_a_sentence"],
    ) == pytest.approx((0.4, 0.4, 1))
    assert lines.features[:, FEATURE_NAMES.index("repeated_line")].tolist() == [
        0,
        1,
        1,
        0,
    ]


def make_uniform_documents(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    junk_texts = [
        "\n".join(random_junk_line(rng) for _ in range(rng.randint(1, 4)))
        for _ in range(count)
    ]
    return [
        (
            (doc_id, random_article(rng), 1)
            if doc_id % 4
            else (doc_id, junk_texts[doc_id], 0)
        )
        for doc_id in range(count)
    ]


def make_mixed_documents(seed: int, count: int) -> list[tuple[int, str, list[int]]]:
    rng = random.Random(seed)
    label_sequences = [rng.choices((0, 1), k=6) for _ in range(count)]
    texts = [
        "\n".join(
            random_sentence(rng, 25) if is_good else random_junk_line(rng)
            for is_good in labels
        )
        for labels in label_sequences
    ]
    return list(zip(range(count), texts, label_sequences))


@pytest.fixture(scope="module")
def model(spark):
    train_df = create_documents_df(
        spark,
        make_uniform_documents(seed=1, count=200),
        "doc_id long, text string, label int",
    )
    return fit_line_quality(train_df, train_df)


def test_model_trained_on_document_labels_classifies_held_out_documents(spark, model):
    rows = make_uniform_documents(seed=2, count=80)
    held_out_df = create_documents_df(spark, [row[:2] for row in rows])
    filtered_df = drop_low_quality(held_out_df, model, threshold=0.3)
    assert filtered_df.columns == held_out_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, _, is_good in rows if is_good],
    )


def test_predicts_line_labels_and_weights_score_by_line_length(spark):
    schema = "doc_id long, text string, label array<int>"
    train_df = create_documents_df(
        spark, make_mixed_documents(seed=3, count=100), schema
    )
    model = fit_line_quality(train_df, train_df)
    held_out_df = create_documents_df(
        spark, make_mixed_documents(seed=4, count=30), schema
    )
    for text, labels, lines, score in held_out_df.select(
        "text", "label", model.label_lines(), model.score()
    ).collect():
        assert [int(line.good) for line in lines] == labels
        lengths = [len(line) for line in text.split("\n")]
        assert score == pytest.approx(
            np.average([line.probability for line in lines], weights=lengths)
        )


def test_scores_all_edge_cases_and_blank_text_scores_zero(spark, model):
    scores = (
        create_documents_df(spark, edge_case_documents())
        .select("doc_id", model.score())
        .collect()
    )
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert_rows_equal(
        create_documents_df(spark, edge_case_documents()[:3]).select(
            model.score(), model.label_lines()
        ),
        [(0.0, [])] * 3,
    )
    assert drop_low_quality(create_documents_df(spark, []), model, 0.3).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, "unlabelled", None)]])
def test_score_defaults_to_one_half_without_labelled_lines(spark, rows):
    train_df = create_documents_df(spark, rows, "doc_id long, text string, label int")
    assert_rows_equal(
        create_documents_df(spark, [(1, "a\nb")]).select(
            fit_line_quality(train_df, train_df).score()
        ),
        [(0.5,)],
    )
